"""Bulk phrase search against a phrase table of any size.

Joining texts to phrases on single words would pair every text containing a common word with every phrase
containing it. Instead, each token position generates only the few n-grams that could match a phrase, and
those candidates are equi-joined to the phrases. The cost scales with the number of words and matches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.fulltext.index import FullTextIndex
from orderloom.functions.columns import ColumnOrName, as_column
from orderloom.functions.text import words
from orderloom.operators.frames import with_columns_evaluated_once, union_all
from orderloom.operators.joins import prepare_for_skew_join, anti_join
from orderloom.runtime import checkpoint_df

# Lookahead in words per token position. Longer phrases are matched by prefix, then verified against the text.
HEAD_WORDS = 4

# Broadcast the phrases if their total length is at most this many characters. Otherwise use a shuffle join.
BROADCAST_CHARACTERS = 4_000_000


def normalize_phrase(text: ColumnOrName) -> Column:
    """Tokenize a text and join its words with single spaces. Returns an empty string if it has no words."""
    return F.array_join(words(text), " ")


class PhraseSet:
    """Phrases to search for, built from a DataFrame with ``field`` and ``phrase`` columns (see ``normalize_phrase``)."""

    def __init__(self, phrases: DataFrame):
        terms = F.split("phrase", " ")
        self._phrases = checkpoint_df(
            phrases.filter(F.col("phrase") != "")
            .select("field", "phrase")
            .distinct()
            .withColumns(
                {
                    "length": F.size(terms),
                    "head": F.substring_index("phrase", " ", HEAD_WORDS),
                }
            )
        )
        max_words, total_chars = (
            self._phrases.agg(F.max("length"), F.sum(F.length("phrase")))
            .fillna(0)
            .collect()[0]
        )
        self._has_long_phrases = max_words > HEAD_WORDS
        self._is_small = total_chars <= BROADCAST_CHARACTERS

    def find_in_table(
        self, table: DataFrame, keys: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        """Return the distinct ``keys``, ``field`` and ``phrase`` of the matches in the table's text columns."""
        fields = (
            F.struct(F.lit(name).alias("field"), words(name).alias("terms"))
            for name in columns
        )
        return self._find(
            table.select(*map(as_column, keys), F.inline(F.array(*fields))), keys
        )

    def find_in_index(self, index: FullTextIndex) -> DataFrame:
        """Return the distinct key, ``field`` and ``phrase`` of the matches, using only the postings.

        Each text's token sequence is rebuilt from the postings of the phrases' terms. An empty placeholder
        token replaces each run of other words, so that no phrase matches across a gap.
        """
        vocabulary = self._phrases.select(
            "field", F.explode(F.split("phrase", " ")).alias("term")
        )
        positioned_terms = F.transform(
            "positions", lambda position: F.struct(position.alias("place"), "term")
        )
        tokens = F.col("tokens")

        def insert_gap_marker(token: Column, i: Column) -> Column:
            is_adjacent = (i > 0) & (tokens[i - 1]["place"] == token["place"] - 1)
            return F.when(is_adjacent, F.array(token["term"])).otherwise(
                F.array(F.lit(""), token["term"])
            )

        texts = (
            index.postings()
            .join(self._joinable(vocabulary.distinct()), ["field", "term"], "left_semi")
            .groupBy(as_column(index.key), "field")
            .agg(
                F.sort_array(F.flatten(F.collect_list(positioned_terms))).alias(
                    "tokens"
                )
            )
        )
        return self._find(
            with_columns_evaluated_once(
                texts, terms=F.flatten(F.transform(tokens, insert_gap_marker))
            ),
            [index.key],
        )

    def _find(self, texts: DataFrame, keys: Sequence[str]) -> DataFrame:
        id_columns = [*map(as_column, keys), "field"]
        first_word = F.substring_index("head", " ", 1).alias("term")
        # After deduplication, each word has at most HEAD_WORDS rows, no matter how many phrases start with it.
        prefix_sizes = self._phrases.select(
            "field", first_word, F.least("length", F.lit(HEAD_WORDS)).alias("size")
        )
        prefixes = (
            texts.select(
                *id_columns, "terms", F.posexplode("terms").alias("place", "term")
            )
            .select(
                *id_columns,
                "place",
                "term",
                F.slice("terms", F.col("place") + 1, HEAD_WORDS).alias("ahead"),
            )
            .join(self._joinable(prefix_sizes.distinct()), ["field", "term"])
            .select(
                *id_columns,
                "place",
                F.array_join(F.slice("ahead", 1, F.col("size")), " ").alias("head"),
            )
        )
        candidates = prefixes.select(*id_columns, F.col("head").alias("phrase"))
        if self._has_long_phrases:
            candidates = union_all([candidates, self._extend(prefixes, texts, keys)])
        matches = candidates.join(
            self._joinable(self._phrases), ["field", "phrase"], "left_semi"
        )
        return matches.select(*id_columns, "phrase").distinct()

    def _joinable(self, phrase_df: DataFrame) -> DataFrame:
        """Hint the join strategy by measured size. Spark underestimates exploded texts and might broadcast them."""
        return (
            F.broadcast(phrase_df)
            if self._is_small
            else prepare_for_skew_join(phrase_df).hint("merge")
        )

    def _extend(
        self, prefixes: DataFrame, texts: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Extend long-phrase prefixes to full-length candidates. Each text is joined once for all its positions."""
        id_columns = [*map(as_column, keys), "field"]
        lengths = (
            self._phrases.filter(F.col("length") > HEAD_WORDS)
            .select("field", "head", "length")
            .distinct()
        )
        return (
            prefixes.join(self._joinable(lengths), ["field", "head"])
            .groupBy(*id_columns)
            .agg(F.collect_list(F.struct("place", "length")).alias("candidates"))
            .join(texts, [*keys, "field"])
            .select(*id_columns, "terms", F.inline("candidates"))
            .select(
                *id_columns,
                F.array_join(
                    F.slice("terms", F.col("place") + 1, F.col("length")), " "
                ).alias("phrase"),
            )
        )


def parse_saved_searches(requests: DataFrame) -> DataFrame:
    """Convert requests with ``target`` and ``search`` columns to ``request_id``, ``field`` and normalized ``phrase``."""
    return requests.select(
        "request_id",
        F.col("target").alias("field"),
        normalize_phrase("search").alias("phrase"),
    )


def run_saved_searches(index: FullTextIndex, requests: DataFrame) -> DataFrame:
    """Return the hits for each saved search, or one row with status ``not_indexed``, ``no_words`` or ``no_hit``."""
    searches = parse_saved_searches(requests)
    is_indexed = F.col("field").isin(index.columns)
    matches = checkpoint_df(PhraseSet(searches.filter(is_indexed)).find_in_index(index))
    hits = matches.join(searches, ["field", "phrase"]).withColumn(
        "status", F.lit("hit")
    )
    miss_reason = (
        F.when(~is_indexed, "not_indexed")
        .when(F.col("phrase") == "", "no_words")
        .otherwise("no_hit")
    )
    misses = anti_join(searches, matches, ["field", "phrase"]).withColumn(
        "status", miss_reason
    )
    return union_all([hits, misses]).select(
        "request_id", as_column(index.key), "status"
    )
