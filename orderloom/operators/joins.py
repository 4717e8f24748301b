"""Skew-tolerant joins for data where one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, as_column

_UNBOUNDED_PARTITIONS = 2**31 - 1


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Prepare a per-key aggregate for a join with a DataFrame that may have skewed keys.

    AQE splits a skewed partition across tasks only if both sides of the join come directly from a shuffle.
    An aggregate is already partitioned by its key, so Spark would reuse that partitioning and one task would
    get all rows of the hot key. Coalescing without reducing the partition count moves no data, but hides the
    partitioning from the planner: the aggregate is shuffled for the join, or broadcast if it is small enough.
    """
    return agg_df.coalesce(_UNBOUNDED_PARTITIONS)


def can_broadcast(*tables: DataFrame) -> bool:
    """Return whether the estimated size of every stored table is within the auto-broadcast threshold."""
    threshold = tables[0].sparkSession._jconf.autoBroadcastJoinThreshold()
    return all(
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
        for table in tables
    )


def with_join_keys(
    df: DataFrame, on: Sequence[ColumnOrName]
) -> tuple[DataFrame, list[str]]:
    """Add the join keys as temporary columns, and return the DataFrame and the new column names."""
    key_cols = {f"_key_{index}": as_column(key) for index, key in enumerate(on)}
    if not key_cols:
        raise ValueError("At least one key is needed")
    return df.withColumns(key_cols), list(key_cols)


def join_aggregates(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[ColumnOrName],
    *agg_exprs: Column,
    how: str = "left",
) -> DataFrame:
    """Aggregate ``right`` by the join key and join the result to ``left``. The join never fans out.

    Each key is a column name or an expression, evaluated on both sides. Keys containing a null never match.
    """
    left, keys = with_join_keys(left, on)
    right, _ = with_join_keys(right, on)
    agg_df = (
        right.groupBy(*keys).agg(*agg_exprs)
        if agg_exprs
        else right.select(*keys).distinct()
    )
    return left.join(prepare_for_skew_join(agg_df), keys, how).drop(*keys)


def semi_join(
    left: DataFrame, right: DataFrame, on: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the rows of ``left`` whose join key exists in ``right``."""
    return join_aggregates(left, right, on, how="left_semi")


def anti_join(
    left: DataFrame, right: DataFrame, on: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the rows of ``left`` whose join key contains a null or does not exist in ``right``."""
    return join_aggregates(left, right, on, how="left_anti")


def lookup_one(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[ColumnOrName],
    value: ColumnOrName,
    output_col: str,
    fallback: ColumnOrName | None = None,
) -> DataFrame:
    """Add ``output_col`` with the minimum ``value`` among each row's matches, defaulting to ``fallback``.

    Also adds ``candidates``, the number of matches, so that callers can detect ambiguous lookups.
    """
    joined_df = join_aggregates(
        df,
        lookup_df,
        on,
        F.count("*").alias("candidates"),
        F.min(as_column(value)).alias("_lowest"),
    )
    default_value = F.lit(None) if fallback is None else as_column(fallback)
    return joined_df.withColumns(
        {
            "candidates": F.zeroifnull("candidates"),
            output_col: F.coalesce("_lowest", default_value),
        }
    ).drop("_lowest")
