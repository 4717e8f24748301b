"""Schema enforcement for tables with typed columns and optional maximum lengths."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import as_column


@dataclass(frozen=True)
class Field:
    """A schema column. ``width`` is its maximum length in code points; ``source`` is its input name, if different."""

    name: str
    type: str = "string"
    width: int | None = None
    source: str | None = None

    @property
    def source_name(self) -> str:
        return self.source or self.name


def conform_to_schema(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select and cast columns to match ``fields``. Missing columns are null, and values over ``width`` fail the job."""
    columns = []
    for field in fields:
        value = _value(df, field)
        if field.width is not None:
            length_error = F.raise_error(
                F.lit(
                    f"A value of {field.name} is longer than {field.width} characters"
                )
            )
            value = F.when(F.length(value) > field.width, length_error).otherwise(value)
        columns.append(value.alias(field.name))
    return df.select(*columns)


def find_width_violations(df: DataFrame, fields: Sequence[Field]) -> Column:
    """Return an array column with ``(column_name, width, text_length)`` for each value that exceeds its width."""
    violations = []
    for field in fields:
        if field.width is not None:
            length = F.length(_value(df, field))
            violation = F.struct(F.lit(field.name), F.lit(field.width), length)
            violations.append(F.when(length > field.width, violation))
    return F.array_compact(
        F.array(*violations).cast(
            "array<struct<column_name:string,width:int,text_length:int>>"
        )
    )


def _value(df: DataFrame, field: Field) -> Column:
    return (
        as_column(field.source_name) if field.source_name in df.columns else F.lit(None)
    ).cast(field.type)
