"""Filters that support predicate pushdown. A disabled filter is a literal true, which Catalyst optimizes away."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, as_column
from orderloom.functions.patterns import contains_pattern, is_blank

MAX_IN_LIST_VALUES = 256


def optional_equals(
    column: ColumnOrName, value: object, wildcard: object = 0
) -> Column:
    """Match rows equal to ``value``. Disabled when the value is ``None`` or the wildcard."""
    return (
        F.lit(True)
        if value is None or value == wildcard
        else as_column(column) == value
    )


def optional_date_range(
    column: ColumnOrName, date_from: date | None, date_to: date | None
) -> Column:
    """Match timestamps whose date is within the inclusive range. Disabled unless both bounds are given."""
    if date_from is None or date_to is None:
        return F.lit(True)
    return (
        as_column(column)
        .cast("date")
        .between(_date_literal(date_from), _date_literal(date_to))
    )


def optional_search(
    text: ColumnOrName, pattern: str | None, is_lower_case: bool = False
) -> Column:
    """Match text that contains a wildcard pattern. Disabled when the pattern is blank."""
    return (
        F.lit(True)
        if is_blank(pattern)
        else contains_pattern(text, pattern, is_lower_case)
    )


def build_pruning_filter(column: str, values: DataFrame) -> Column:
    """Build a file-pruning predicate that matches a superset of the values in a single-column DataFrame.

    Uses an IN list for up to ``MAX_IN_LIST_VALUES`` distinct values, and a min/max range beyond that.
    """
    non_null_df = values.toDF("value").dropna()
    distinct_values = [
        row.value
        for row in non_null_df.distinct().orderBy("value").take(MAX_IN_LIST_VALUES + 1)
    ]
    if len(distinct_values) <= MAX_IN_LIST_VALUES:
        return as_column(column).isin(distinct_values)
    return as_column(column).between(
        distinct_values[0], non_null_df.agg(F.max("value")).first()[0]
    )


def _date_literal(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date")
