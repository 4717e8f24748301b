"""Positional postings: one row per key and distinct term of a text, with the positions where the term occurs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import as_column
from orderloom.functions.text import words
from orderloom.operators.frames import with_columns_evaluated_once


def build_postings(df: DataFrame, text_column: str, *keep_columns: str) -> DataFrame:
    """Build postings with ``keep_columns``, ``term`` and ``positions`` (zero-based word offsets in ascending order).

    Tokens are sorted and grouped within each row, so indexing needs no shuffle and very common terms
    do not cause skew.
    """
    tokens = F.col("_tokens")
    terms = F.col("_terms")
    starts = F.col("_starts")
    positioned_terms = F.transform(
        words(text_column),
        lambda word, pos: F.struct(word.alias("term"), pos.alias("place")),
    )

    def get_run_start(token: Column, index: Column) -> Column:
        return F.when(
            (index == 0) | (token["term"] != tokens[index - 1]["term"]), index
        )

    passthrough = [as_column(name) for name in keep_columns]
    runs = with_columns_evaluated_once(
        with_columns_evaluated_once(df, _tokens=F.sort_array(positioned_terms)),
        _terms=tokens["term"],
        _places=tokens["place"],
        _starts=F.array_compact(F.transform(tokens, get_run_start)),
    ).select(
        *passthrough,
        terms,
        "_places",
        starts,
        F.posexplode(starts).alias("_run", "_start")
    )
    start = F.col("_start")
    end = F.coalesce(F.get(starts, F.col("_run") + 1), F.size(terms))
    return runs.select(
        *passthrough,
        terms[start].alias("term"),
        F.slice("_places", start + 1, end - start).alias("positions")
    )


def dictionary(postings: DataFrame) -> DataFrame:
    """Return the document frequency (``rows``) and total ``occurrences`` for each ``field`` and ``term``."""
    return postings.groupBy("field", "term").agg(
        F.count("*").alias("rows"), F.sum(F.size("positions")).alias("occurrences")
    )


def format_positions() -> Column:
    """Format the positions as a comma-separated string for display."""
    return F.array_join(F.col("positions").cast("array<string>"), ",").alias(
        "positions"
    )
