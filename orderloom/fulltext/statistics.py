"""Sketch-based statistics for sizing and monitoring an index. Each task emits a sketch of bounded size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import as_column
from orderloom.functions.dates import epoch_micros
from orderloom.functions.text import words
from orderloom.operators.changes import SEQ
from orderloom.operators.profile import MAX_SKETCHES
from orderloom.runtime import repartition_if_small

# 2 ** 14 HyperLogLog registers give a standard error below 1%.
_SKETCH_BITS = 14
# A frequent-items sketch that tracks k items has an error of at most 3.5 / k of the total count.
_SKETCH_ERROR_FACTOR = 3.5
LAG_PERCENTILES = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}


def estimate_index_size(table: DataFrame, column: str, group_column: str) -> DataFrame:
    """Return exact ``indexed_rows`` and ``occurrences`` counts and a HyperLogLog ``terms_estimate`` per group."""
    tokens = repartition_if_small(table).select(
        as_column(group_column),
        F.posexplode_outer(words(column)).alias("place", "term"),
    )
    return tokens.groupBy(as_column(group_column)).agg(
        F.count_if(F.col("place") == 0).alias("indexed_rows"),
        F.count("term").alias("occurrences"),
        F.hll_sketch_estimate(F.hll_sketch_agg("term", _SKETCH_BITS)).alias(
            "terms_estimate"
        ),
    )


def find_frequent_terms(
    table: DataFrame, column: str, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return every term that makes up at least ``min_share`` of all tokens, and none below ``min_share - tolerance``."""
    if not 0 < tolerance < min_share:
        raise ValueError("The slack must be positive and smaller than the share")
    k = math.ceil(1 / (min_share - tolerance))
    max_items_tracked = max(k, math.ceil(2 * _SKETCH_ERROR_FACTOR / tolerance))
    top_k = F.call_function(
        "approx_top_k", F.col("term"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        repartition_if_small(table.coalesce(MAX_SKETCHES))
        .select(F.explode(words(column)).alias("term"))
        .agg(top_k.alias("top"), F.count("*").alias("total_words"))
        .select(F.inline("top").alias("term", "occurrences_estimate"), "total_words")
        .filter(
            F.col("occurrences_estimate")
            >= (min_share - tolerance / 2) * F.col("total_words")
        )
    )


def compute_change_lag(changes: DataFrame) -> DataFrame:
    """Compute daily statistics on change capture lag, in microseconds. Replayed changes are deduplicated."""
    lag = epoch_micros("captured_at") - epoch_micros("changed_at")
    deduplicated = changes.select(
        SEQ, F.to_date("changed_at").alias("change_date"), lag.alias("lag")
    ).distinct()
    daily = deduplicated.groupBy("change_date").agg(
        F.count("*").alias("edits"),
        F.max("lag").alias("max_lag"),
        F.percentile_approx("lag", list(LAG_PERCENTILES.values())).alias("percentiles"),
    )
    percentiles = {
        name: F.col("percentiles")[i] for i, name in enumerate(LAG_PERCENTILES)
    }
    return daily.withColumns(percentiles).drop("percentiles")
