"""Dynamic sort keys and gapless global row numbering across partitions."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderloom.functions.columns import ColumnOrName, as_column
from orderloom.functions.dates import parse_date
from orderloom.functions.text import natural_sort_key
from orderloom.operators.frames import create_local_df, union_all
from orderloom.runtime import checkpoint_df

# monotonically_increasing_id() stores the row offset within each partition in its lower 33 bits.
_ROW_OFFSET_BITS = 33

# Up to this row count, sampling and range partitioning are not worth the overhead.
SINGLE_PARTITION_MAX_ROWS = 100_000


@dataclass(frozen=True, eq=False)
class SortKey:
    """A sort expression and its direction. Nulls sort as the lowest value."""

    value: ColumnOrName
    descending: bool = False


@dataclass(frozen=True)
class NumberedRows:
    """Sorted rows with a 1-based ``row_no`` column, and the total row count."""

    rows: DataFrame
    total: int


def is_descending(direction: str | None) -> bool:
    """Parse ``ASC`` or ``DESC`` case-insensitively, raising ``ValueError`` for any other value."""
    if direction is None or direction.lower() not in ("asc", "desc"):
        raise ValueError(f"The sort direction must be ASC or DESC, not {direction!r}")
    return direction.lower() == "desc"


def sort_key(
    df: DataFrame, column: str, direction: str = "ASC", date_texts: Sequence[str] = ()
) -> SortKey:
    """Build the sort key for a user-supplied column name, matched case-insensitively.

    The columns in ``date_texts`` hold day/month/year strings and sort as dates. Other string columns use
    natural sort order, and all other types sort by value.
    """
    field = next(
        (field for field in df.schema if field.name.lower() == column.lower()), None
    )
    if field is None:
        raise ValueError(f"Unknown sort column {column!r}")
    if field.name in date_texts:
        sort_expr = parse_date(field.name)
    elif isinstance(field.dataType, StringType):
        sort_expr = natural_sort_key(field.name)
    else:
        sort_expr = as_column(field.name)
    return SortKey(sort_expr, is_descending(direction))


def with_sort_columns(
    df: DataFrame, sort_keys: Sequence[SortKey]
) -> tuple[DataFrame, list[Column]]:
    """Add computed sort keys as temporary columns, so Spark does not re-evaluate them for every comparison."""
    computed_cols, sort_exprs = {}, []
    for index, key in enumerate(sort_keys):
        name = key.value
        if not isinstance(name, str):
            name = f"_sort_{index}"
            computed_cols[name] = key.value
        sort_exprs.append(
            as_column(name).desc() if key.descending else as_column(name).asc()
        )
    return df.withColumns(computed_cols), sort_exprs


def extract_partition_id(id_col: str) -> Column:
    """Extract the partition ID from a ``monotonically_increasing_id`` column."""
    return F.shiftright(id_col, _ROW_OFFSET_BITS).cast("int")


def extract_row_offset(id_col: str) -> Column:
    """Extract the 0-based row offset within the partition from a ``monotonically_increasing_id`` column."""
    return F.col(id_col).bitwiseAND(2**_ROW_OFFSET_BITS - 1)


def sort_rows(df: DataFrame, sort_keys: Sequence[SortKey]) -> DataFrame:
    """Sort all rows globally with a distributed sort."""
    keyed_df, sort_exprs = with_sort_columns(df, sort_keys)
    return keyed_df.orderBy(*sort_exprs).select(*map(as_column, df.columns))


def number_rows(
    df: DataFrame, sort_keys: Sequence[SortKey], costly: bool = False
) -> NumberedRows:
    """Sort and number all rows without requiring a single partition.

    The rows are range-partitioned, sorted and checkpointed, which keeps their positions stable even if an
    executor is lost. A row's number is its position in its partition plus the sizes of all preceding partitions.
    Rows that tie on every key get consecutive numbers.

    Spark samples the input in a separate pass to choose the range boundaries. With ``costly``, the rows and
    their sort keys are computed once and checkpointed for both passes.
    """
    keyed_df, sort_exprs = with_sort_columns(df, sort_keys)
    if costly:
        observation = Observation()
        keyed_df = checkpoint_df(
            keyed_df.observe(observation, F.count("*").alias("rows"))
        )
        if (total := observation.get["rows"]) <= SINGLE_PARTITION_MAX_ROWS:
            row_no = (F.monotonically_increasing_id() + 1).alias("row_no")
            sorted_df = keyed_df.coalesce(1).sortWithinPartitions(*sort_exprs)
            return NumberedRows(
                sorted_df.select(row_no, *map(as_column, df.columns)), total
            )
    indexed_df = checkpoint_df(
        # Use the input partition ID as the last range key, so that large runs of ties are split up as well.
        keyed_df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_exprs, "_origin")
        .sortWithinPartitions(*sort_exprs)
        .select(
            *map(as_column, df.columns), F.monotonically_increasing_id().alias("_place")
        )
    )
    partition_id = extract_partition_id("_place")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    row_no = partition_offset + extract_row_offset("_place")
    return NumberedRows(
        indexed_df.select(row_no.alias("row_no"), "*").drop("_place"),
        sum(row_counts.values()),
    )


def number_presorted_rows(table: DataFrame) -> DataFrame:
    """Add ``row_no`` to the scan of a Parquet table written in sorted order by a single job, without re-sorting."""
    df = table.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_place"),
    )
    row_counts = dict(df.groupBy("_file").count().collect())
    files = sorted(
        row_counts, key=lambda name: (int(name.split("-")[1]), len(name), name)
    )
    offsets = list(zip(files, accumulate(map(row_counts.get, files), initial=1)))
    return df.join(
        create_local_df(table.sparkSession, offsets, "_file string, _start bigint"),
        "_file",
    ).select(
        (F.col("_start") + F.col("_place")).alias("row_no"),
        *map(as_column, table.columns),
    )


def get_max_id(column: str, *tables: DataFrame) -> int:
    """Return the maximum value of ``column`` across the tables, or 0 if there is none."""
    ids_df = union_all(table.select(as_column(column).alias("id")) for table in tables)
    return ids_df.agg(F.max("id")).collect()[0][0] or 0


def assign_ids(
    df: DataFrame, column: str, max_id: int, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Assign consecutive IDs starting at ``max_id + 1``, independent of input order and partitioning."""
    numbered_df = number_rows(df, [SortKey(key) for key in order_by]).rows
    return numbered_df.withColumn(column, F.col("row_no") + max_id).drop("row_no")
