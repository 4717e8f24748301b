"""Match extract rows without an id to stored accounts, so that a merge does not insert duplicates.

An account is a candidate for a row if their names match, ignoring case, accents, punctuation and one
typo, or if they share a natural key. Rows that have an id provide the training data for the match weight
of each comparison level (Fellegi and Sunter, "A theory for record linkage", 1969).
"""

import math
from collections import Counter
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import normalize_name, match_key
from orderloom.jobs.payloads import account_key
from orderloom.operators.frames import (
    with_columns_evaluated_once,
    create_local_df,
    union_all,
)
from orderloom.operators.joins import prepare_for_skew_join
from orderloom.runtime import checkpoint_df
from orderloom.sources.store import TableStore, Version

WEIGHTS = "match_weights"

# The fields compared between a row and a candidate, and the comparison levels of each.
COMPARISONS = {
    "name": ("same", "similar", "similar_but_short", "different", "unknown"),
    "company_id": ("same", "different", "unknown"),
    "card_key": ("same", "different", "unknown"),
    "price_list": ("same", "different", "unknown"),
}
_PRIOR = "prior"

# A typo in a name shorter than this often produces another valid name, so it gets a separate weight.
SHORT_NAME_LETTERS = 5

_ACCOUNT_ATTRIBUTES = ("company_id", "card_code", "card_name", "price_list")
_DETAIL_FIELDS = tuple(name for name in COMPARISONS if name != "name")
_KEY_PREFIX = "KEY "


def match_accounts(
    extract: DataFrame, accounts: DataFrame, store: TableStore, threshold: float = 0.5
) -> DataFrame:
    """Return the extract rows without an id, adding ``matched_client_id`` (null if the account is likely new).

    ``match_probability`` and ``name_agreement`` describe the row's best candidate, if it has one.
    """
    pairs = checkpoint_df(build_candidate_pairs(extract, accounts))
    model = train_match_model(label_pairs(pairs, accounts), store)
    best_candidates = select_best_candidates(
        pairs.filter(F.isnull("row.client_id")), model
    )
    rows_without_id = extract.filter(F.isnull("client_id")).withColumn(
        "row", _row_struct()
    )
    return rows_without_id.join(
        prepare_for_skew_join(best_candidates), "row", "left"
    ).select(
        *_ACCOUNT_ATTRIBUTES,
        F.when(F.col("match_probability") >= threshold, F.col("candidate_id")).alias(
            "matched_client_id"
        ),
        "match_probability",
        "name_agreement",
    )


def build_candidate_pairs(extract: DataFrame, accounts: DataFrame) -> DataFrame:
    """Pair each distinct extract ``row`` with each ``candidate_id`` and compute their comparison levels.

    Blocking avoids a cross join of records with the same name. Among the accounts with a given name or natural
    key, a row is paired only with the lowest id for each combination of matching and null detail fields. No
    other account in that group matches on more fields, so the most likely candidate is always included.
    """
    incoming = _with_match_features(
        extract.select("client_id", *_ACCOUNT_ATTRIBUTES).distinct()
    ).select(
        _row_struct().alias("row"), "name", "key_handle", F.col("traits").alias("given")
    )
    stored = _with_match_features(accounts).select(
        "client_id", "name", "key_handle", F.col("traits").alias("stored")
    )
    incoming = checkpoint_df(incoming)
    stored = checkpoint_df(stored)

    null_mask = sum(
        F.col("stored")[field].isNull().cast("int") * 2**bit
        for bit, field in enumerate(_DETAIL_FIELDS)
    )
    indexed = stored.select(
        "client_id",
        "stored",
        null_mask.alias("gaps"),
        F.explode(F.array("name", "key_handle")),
    )
    indexed = indexed.withColumnRenamed("col", "handle").filter(F.isnotnull("handle"))
    block_candidates = (
        indexed.withColumn("scope", F.explode(_blocking_keys("stored")))
        .groupBy("handle", "gaps", "scope")
        .agg(
            F.min("client_id").alias("candidate_id"),
            F.min_by("stored", "client_id").alias("stored"),
        )
    )
    by_name = incoming.join(
        prepare_for_skew_join(_find_similar_names(incoming, stored)), "name"
    ).selectExpr("row", "given", "handle")
    by_key = incoming.selectExpr("row", "given", "key_handle AS handle")
    pairs = (
        union_all([by_name, by_key])
        .join(
            prepare_for_skew_join(indexed.select("handle", "gaps").distinct()), "handle"
        )
        .withColumn("scope", F.explode(_blocking_keys("given")))
        .join(
            prepare_for_skew_join(block_candidates).hint("merge"),
            ["handle", "gaps", "scope"],
        )
        .groupBy("row", "given", "candidate_id", "stored")
        .agg(F.bool_or(~F.col("handle").startswith(_KEY_PREFIX)).alias("names_similar"))
    )
    levels = (_comparison_level(field).alias(field) for field in COMPARISONS)
    return pairs.select(
        "row",
        "candidate_id",
        F.col("stored.account_key").alias("candidate_key"),
        *levels,
    )


def label_pairs(pairs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the pairs whose row has an id, labeled with ``is_match``.

    A stored duplicate of the row's own account is neither a positive nor a negative example, so it is excluded.
    """
    account_keys = accounts.select("client_id", account_key().alias("own_key"))
    is_match = F.col("client_id") == F.col("candidate_id")
    is_same_client = (F.col("own_key") == F.col("candidate_key")).eqNullSafe(True)
    return (
        pairs.withColumn("client_id", F.col("row.client_id"))
        .filter(F.isnotnull("client_id"))
        .join(account_keys, "client_id", "left")
        .filter(is_match | ~is_same_client)
        .withColumn("is_match", is_match)
    )


def train_match_model(labeled_pairs: DataFrame, store: TableStore) -> Version:
    """Estimate the log-odds weight of each comparison level from labeled pairs and publish the weights."""
    # Safe to collect: at most two rows per level in COMPARISONS.
    counts_df = (
        labeled_pairs.withColumn("evidence", F.explode(_feature_labels()))
        .groupBy("evidence", "is_match")
        .count()
    )
    counts = Counter(
        {(feature, is_match): count for feature, is_match, count in counts_df.collect()}
    )
    weights = [
        (_PRIOR, math.log((counts[_PRIOR, True] + 1) / (counts[_PRIOR, False] + 1)))
    ]
    for field, levels in COMPARISONS.items():
        for feature in (f"{field} {level}" for level in levels):
            m_probability, u_probability = (
                (counts[feature, is_match] + 1)
                / (counts[_PRIOR, is_match] + len(levels))
                for is_match in (True, False)
            )
            weights.append((feature, math.log(m_probability / u_probability)))
    return store.publish(
        {
            WEIGHTS: create_local_df(
                store.spark, weights, "evidence string, weight double"
            ).coalesce(1)
        }
    )


def select_best_candidates(pairs: DataFrame, model: Version) -> DataFrame:
    """Return each row's most likely ``candidate_id`` and its ``match_probability``, breaking ties by lowest id."""
    weights = F.create_map(
        *(F.lit(item) for entry in model.read(WEIGHTS).collect() for item in entry)
    )
    log_odds = F.aggregate(
        _feature_labels(), F.lit(0.0), lambda acc, feature: acc + weights[feature]
    )
    sort_key = F.struct(
        (-log_odds).alias("against"),
        "candidate_id",
        F.col("name").alias("name_agreement"),
    )
    best_candidates = pairs.groupBy("row").agg(F.min(sort_key).alias("best"))
    probability = (1 / (1 + F.exp("best.against"))).alias("match_probability")
    return best_candidates.select(
        "row", "best.candidate_id", probability, "best.name_agreement"
    )


def _row_struct() -> Column:
    return F.struct("client_id", *_ACCOUNT_ATTRIBUTES)


def _with_match_features(df: DataFrame) -> DataFrame:
    normalized = with_columns_evaluated_once(
        df,
        name=F.nullif(normalize_name("card_name"), F.lit("")),
        card_key=match_key("card_code"),
        account_key=account_key(),
    )
    # The uppercase prefix prevents natural keys from colliding with names, which are lowercased.
    prefixed_key = F.concat(F.lit(_KEY_PREFIX), "account_key")
    return normalized.withColumns(
        {"traits": F.struct(*COMPARISONS, "account_key"), "key_handle": prefixed_key}
    )


def _blocking_keys(struct_column: str) -> Column:
    """Return one blocking key per subset of the struct's detail fields, with excluded fields set to null."""
    combinations = (
        F.struct(
            *(
                F.when(F.lit(used), F.col(struct_column)[field]).alias(field)
                for field, used in zip(_DETAIL_FIELDS, mask)
            )
        )
        for mask in product((False, True), repeat=len(_DETAIL_FIELDS))
    )
    return F.array_distinct(F.array(*combinations))


def _find_similar_names(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Pair each incoming ``name`` with stored names (``handle``) that match after at most one deletion from each.

    Names that share a deletion variant differ from it by one character, so their number is bounded by the
    alphabet rather than the table size. Variants are hashed, so even very long names are cheap to shuffle.
    """
    name, position = F.col("name"), F.col("place")
    incoming, stored = (
        df.select(name, F.xxhash64(name).alias("id")).dropna().distinct()
        for df in (incoming, stored)
    )

    def build_variants(names: DataFrame, id_column: str) -> DataFrame:
        variant = F.concat(
            F.substring(name, 1, position - 1), F.substr(name, position + 1)
        )
        exploded = names.withColumn(
            "place", F.explode(F.sequence(F.lit(1), F.length(name) + 1))
        )
        return exploded.select(
            F.xxhash64(variant).alias("variant"), F.col("id").alias(id_column)
        ).distinct()

    # Force a sort-merge join to prevent a broadcast: Spark's size estimates miss the 30x fan-out of the variants.
    pairs = (
        build_variants(incoming, "id")
        .join(build_variants(stored, "stored_id").hint("merge"), "variant")
        .drop("variant")
    )
    name_pairs = (
        pairs.distinct()
        .join(incoming, "id")
        .join(stored.toDF("handle", "stored_id"), "stored_id")
    )
    return name_pairs.select("name", "handle").filter(
        F.levenshtein("name", "handle", 2) >= 0
    )


def _comparison_level(field: str) -> Column:
    incoming = F.col("given")[field]
    stored = F.col("stored")[field]
    level = F.when(incoming.isNull() | stored.isNull(), "unknown").when(
        incoming == stored, "same"
    )
    if "similar" in COMPARISONS[field]:
        is_short = F.least(F.length(incoming), F.length(stored)) < SHORT_NAME_LETTERS
        level = level.when(
            F.col("names_similar"),
            F.when(is_short, "similar_but_short").otherwise("similar"),
        )
    return level.otherwise("different")


def _feature_labels() -> Column:
    return F.array(
        F.lit(_PRIOR), *(F.concat(F.lit(f"{field} "), field) for field in COMPARISONS)
    )
