"""Skew-tolerant lag, lead and as-of join operations that avoid processing a key's entire history in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.frames import union_all
from orderloom.operators.joins import prepare_for_skew_join

# A window partition covers at most 2 ** SLICE_BITS time values, and therefore at most that many rows.
SLICE_BITS = 20


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    name: str,
    time_span: int,
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value_col`` among the earlier rows of the same key.

    ``time_col`` must be an integer that is unique per key, and keys must be non-null. ``time_span`` is the
    difference between the latest and earliest time. A long span is split into slices that are windowed
    independently. The value carried into each slice is computed recursively from the last value of each
    preceding slice, which involves far fewer rows.
    """

    def apply_window(rows: DataFrame, *partition_cols: str) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(time_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return rows.withColumn(name, F.last(value_col, ignorenulls=True).over(window))

    if time_span < 2**SLICE_BITS:
        return apply_window(df, *keys)
    slice_col = f"{time_col}_slice"
    carry_col = f"{name}_inherited"
    sliced_df = df.withColumn(slice_col, F.shiftright(time_col, SLICE_BITS))
    last_value = F.max_by(
        value_col, F.when(F.col(value_col).isNotNull(), F.col(time_col))
    )
    last_values_df = sliced_df.groupBy(*keys, slice_col).agg(
        last_value.alias(value_col)
    )
    carry_df = with_previous_value(
        last_values_df, keys, slice_col, value_col, carry_col, time_span >> SLICE_BITS
    ).drop(value_col)
    return (
        apply_window(sliced_df, *keys, slice_col)
        .join(carry_df, [*keys, slice_col])
        .withColumn(name, F.coalesce(name, carry_col))
        .drop(slice_col, carry_col)
    )


def with_next_time(
    df: DataFrame, keys: Sequence[str], time_col: str, name: str, time_span: int
) -> DataFrame:
    """Add column ``name`` with the time of the next row of the same key, or null for the key's last row."""
    reversed_df = df.withColumn("_backwards", F.bitwise_not(time_col))
    return with_previous_value(
        reversed_df, keys, "_backwards", time_col, name, time_span
    ).drop("_backwards")


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    time_span: int,
) -> DataFrame:
    """Join each row to the ``value_col`` of its key's latest event at or before its ``time_col``.

    Rows without such an event are dropped. The lookup is computed once per distinct key and time, so a key
    may be skewed on both sides.
    """
    combined_df = union_all(
        [rows.select(*keys, time_col), events.select(*keys, time_col, value_col)]
    ).dropna(subset=list(keys))
    history_df = combined_df.groupBy(*keys, time_col).agg(
        F.max(value_col).alias(value_col)
    )
    lookup_df = (
        with_previous_value(history_df, keys, time_col, value_col, "_before", time_span)
        .select(*keys, time_col, F.coalesce(value_col, "_before").alias(value_col))
        .filter(F.col(value_col).isNotNull())
    )
    return rows.join(prepare_for_skew_join(lookup_df), [*keys, time_col])
