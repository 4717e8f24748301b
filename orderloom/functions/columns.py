"""Helpers for column references and range bucket lookups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote ``name`` with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a literal column name to a Column, or return a Column expression unchanged."""
    return F.col(quote_identifier(column)) if isinstance(column, str) else column


def range_bucket_index(
    value: Column, boundaries: Column, num_boundaries: int
) -> Column:
    """Count the ascending ``boundaries`` that are less than or equal to ``value``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(boundaries, index + step) <= value, index + step
        ).otherwise(index)

    step_sizes = [2**power for power in reversed(range(num_boundaries.bit_length()))]
    return (
        F.aggregate(F.lit(step_sizes), F.lit(0), advance)
        if num_boundaries
        else F.lit(0)
    )
