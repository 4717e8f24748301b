"""Word and phrase search in a stored index. Results are not ranked."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.fulltext.index import FullTextIndex
from orderloom.functions.columns import as_column
from orderloom.functions.text import words
from orderloom.operators.frames import (
    with_columns_evaluated_once,
    create_local_df,
    union_all,
)


@dataclass(frozen=True)
class Search:
    """A word or phrase query on one indexed column. The query is tokenized the same way as indexed text."""

    column: str
    text: str


def contains(
    table: DataFrame, index: FullTextIndex, column: str, text: str
) -> DataFrame:
    """Return the rows of ``table`` whose ``column`` contains the word or phrase."""
    matches = table.join(
        find_matching_keys(index, all_of=[Search(column, text)]), index.key, "left_semi"
    )
    return matches.select(*map(as_column, table.columns))


def find_matching_keys(
    index: FullTextIndex,
    all_of: Sequence[Search] = (),
    any_of: Sequence[Search] = (),
    none_of: Sequence[Search] = (),
) -> DataFrame:
    """Return the distinct keys of the rows that match a boolean combination of searches."""
    if not all_of and not any_of:
        raise ValueError("A search needs something that must be found")
    searches = list(dict.fromkeys([*all_of, *any_of, *none_of]))
    phrases = _tokenize_searches(index, searches)
    if len(phrases) == 1 and len(phrases[0]) == 1 and not none_of:
        return _load_postings(index, searches, phrases).select(as_column(index.key))
    has_match = {
        search: F.size(F.col("starts")[i]) > 0 for i, search in enumerate(searches)
    }
    conditions = [has_match[search] for search in all_of] + [
        ~has_match[search] for search in none_of
    ]
    if any_of:
        conditions.append(reduce(or_, (has_match[search] for search in any_of)))
    return (
        _starts(index, searches, phrases)
        .filter(reduce(and_, conditions))
        .select(as_column(index.key))
    )


def occurrences(index: FullTextIndex, searches: Sequence[Search]) -> DataFrame:
    """Return ``hits`` (including overlapping matches) and ``first_position`` for each search and matching row."""
    if not searches:
        raise ValueError("There is nothing to search for")
    searches = list(dict.fromkeys(searches))
    key = as_column(index.key)
    search_idx = F.col("place")
    return (
        _starts(index, searches, _tokenize_searches(index, searches))
        .select(key, F.posexplode("starts").alias("place", "starts"))
        .filter(F.size("starts") > 0)
        .select(
            F.lit([search.column for search in searches])[search_idx].alias("field"),
            F.lit([search.text for search in searches])[search_idx].alias("search"),
            key,
            F.size("starts").alias("hits"),
            F.array_min("starts").alias("first_position"),
        )
    )


def _tokenize_searches(
    index: FullTextIndex, searches: Sequence[Search]
) -> list[list[str]]:
    """Tokenize each search with the same Spark expression used at index time."""
    texts = create_local_df(
        index.spark, [(search.text,) for search in searches], "text string"
    )
    phrases = [row[0] for row in texts.select(words("text")).collect()]
    for search, phrase in zip(searches, phrases):
        if not phrase:
            raise ValueError(f"The search {search.text!r} has no word")
    return phrases


def _load_postings(
    index: FullTextIndex, searches: Sequence[Search], phrases: list[list[str]]
) -> DataFrame:
    terms_by_column: dict[str, set[str]] = {}
    for search, phrase in zip(searches, phrases):
        terms_by_column.setdefault(search.column, set()).update(phrase)
    return union_all(
        index.postings(column).filter(F.col("term").isin(sorted(terms)))
        for column, terms in terms_by_column.items()
    )


def _starts(
    index: FullTextIndex, searches: Sequence[Search], phrases: list[list[str]]
) -> DataFrame:
    """Return each key that contains a query term, with ``starts``: an array of match start positions per search.

    All searches share one pruned scan and one shuffle. Each key collects at most one posting per query term.
    """
    entry = F.struct(F.concat_ws(" ", "field", "term"), "positions")
    positions_by_key = (
        _load_postings(index, searches, phrases)
        .groupBy(as_column(index.key))
        .agg(F.map_from_entries(F.collect_list(entry)).alias("places"))
    )

    def get_candidate_starts(term: Column, offset: Column) -> Column:
        positions = F.coalesce(F.try_element_at("places", term), F.array())
        return F.transform(positions, lambda position: position - offset)

    def find_phrase_starts(phrase: Column) -> Column:
        candidate_starts = F.transform(phrase, get_candidate_starts)
        return F.aggregate(
            candidate_starts,
            get_candidate_starts(phrase[0], F.lit(0)),
            F.array_intersect,
        )

    lookup_keys = [
        [f"{search.column} {word}" for word in phrase]
        for search, phrase in zip(searches, phrases)
    ]
    return with_columns_evaluated_once(
        positions_by_key, starts=F.transform(F.lit(lookup_keys), find_phrase_starts)
    )
