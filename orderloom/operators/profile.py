"""Data profiling metrics for validating or planning a multi-table copy."""

from collections.abc import Callable, Mapping, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from orderloom.functions.columns import as_column
from orderloom.functions.dates import epoch_micros
from orderloom.operators.frames import create_local_df, union_all

CHECKSUM_MODULUS = 1_000_000_007

# A KLL sketch of this size gives split points with a rank error of about 0.04%.
_SKETCH_SIZE = 8192

# A single task merges the sketches of all partitions, so larger inputs are coalesced to this many partitions.
MAX_SKETCHES = 10_000


def compute_column_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``ordinal``, ``row_count``, ``null_count`` and exact ``distinct_count`` for each table and column.

    All cells go through one aggregation by column and value, with map-side partial aggregation of duplicates.
    Each block of 64 consecutive integers is grouped into one bitmap, so dense IDs shuffle few rows.
    """
    columns = [
        (name, field, ordinal)
        for name, table in tables.items()
        for ordinal, field in enumerate(table.schema, 1)
    ]

    def encode_cell(column_no: int, field: StructField) -> Column:
        value = as_column(field.name)
        int_value = _to_checksum_input(field)
        text = F.lit("")
        if int_value is None:
            int_value = F.lit(0)
            text = F.coalesce(value.cast("string"), text)
        int_value = F.zeroifnull(int_value).cast("bigint")
        bit = F.call_function(
            "shiftleft",
            value.isNotNull().cast("bigint"),
            int_value.bitwiseAND(63).cast("int"),
        )
        block = F.shiftright(int_value, 6)
        return F.struct(
            F.lit(column_no).alias("column_no"),
            block.alias("block"),
            text.alias("text"),
            bit.alias("bit"),
        )

    def unpivot_table(name: str) -> DataFrame:
        cells = (
            encode_cell(column_no, field)
            for column_no, (table_name, field, _) in enumerate(columns)
            if table_name == name
        )
        return tables[name].select(F.inline(F.array(*cells)))

    cells_df = union_all(map(unpivot_table, tables))
    metrics = {
        "row_count": F.sum("cells"),
        "null_count": F.sum("nulls"),
        "distinct_count": F.sum(F.bit_count("bits")),
    }
    counts_df = (
        cells_df.groupBy("column_no", "block", "text")
        .agg(
            F.count("*").alias("cells"),
            F.count_if(F.col("bit") == 0).alias("nulls"),
            F.bit_or("bit").alias("bits"),
        )
        .groupBy("column_no")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    metadata_df = create_local_df(
        cells_df.sparkSession,
        [
            (column_no, name, field.name, ordinal)
            for column_no, (name, field, ordinal) in enumerate(columns)
        ],
        "column_no int, table_name string, column_name string, ordinal int",
    )
    return (
        metadata_df.join(counts_df, "column_no", "left")
        .drop("column_no")
        .fillna(0, list(metrics))
    )


def compute_column_checksums(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``row_count``, ``null_count`` and ``checksum`` for each table and column, in one scan per table.

    The checksum is a sum modulo ``CHECKSUM_MODULUS``. Integers and booleans contribute their value, timestamps
    their epoch microseconds, binary values their byte length, and all other types their length as a string.
    """

    def checksum(field: StructField) -> Column:
        value = as_column(field.name)
        int_value = _to_checksum_input(field)
        if int_value is None:
            int_value = F.length(
                value
                if isinstance(field.dataType, BinaryType)
                else value.cast("string")
            )
        # Sum the high and low 15 bits of the terms separately to avoid overflow on large tables.
        term = F.pmod(int_value, CHECKSUM_MODULUS)
        high = F.sum(F.shiftright(term, 15))
        low = F.sum(term.bitwiseAND(2**15 - 1))
        total = high % CHECKSUM_MODULUS * 2**15 + low
        return F.zeroifnull(total % CHECKSUM_MODULUS).alias("checksum")

    return _profile_columns(tables, checksum).drop("ordinal")


def compute_column_lengths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``ordinal``, ``row_count``, ``null_count`` and ``total_length`` for each table and column.

    ``total_length`` counts code points for string columns and elements for array columns, and is otherwise 0.
    """

    def total_length(field: StructField) -> Column:
        length_fn = {StringType: F.length, ArrayType: F.array_size}.get(
            type(field.dataType), lambda _: F.lit(0)
        )
        return F.zeroifnull(F.sum(length_fn(as_column(field.name)))).alias(
            "total_length"
        )

    return _profile_columns(tables, total_length)


def count_orphaned_keys(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, tuple[str, Sequence[str]]],
) -> DataFrame:
    """Count the total, null-key and orphaned child rows for each foreign key.

    ``foreign_keys`` maps each parent table to its unique key and its child tables. Child rows are aggregated
    by key before the join with the parents, so a skewed key contributes a single row to the join.
    """
    relationships = [
        (child, key, parent)
        for parent, (key, children) in foreign_keys.items()
        for child in children
    ]
    parent_indexes = {parent: index for index, parent in enumerate(foreign_keys)}

    def build_join_keys(parent: str, key: str) -> list[Column]:
        return [
            F.lit(parent_indexes[parent]).alias("parent_no"),
            as_column(key).alias("id"),
        ]

    def unpivot_foreign_keys(table_name: str) -> DataFrame:
        references = (
            F.struct(F.lit(link_no).alias("link_no"), *build_join_keys(parent, key))
            for link_no, (child, key, parent) in enumerate(relationships)
            if child == table_name
        )
        return tables[table_name].select(F.inline(F.array(*references)))

    child_keys = union_all(
        map(unpivot_foreign_keys, dict.fromkeys(child for child, _, _ in relationships))
    )
    parent_keys = union_all(
        tables[parent].select(*build_join_keys(parent, key))
        for parent, (key, _) in foreign_keys.items()
    )
    is_orphan = F.isnotnull("id") & F.isnull("known")
    metrics = {
        "row_count": F.sum("count"),
        "null_rows": F.sum(F.when(F.isnull("id"), F.col("count"))),
        "orphan_rows": F.sum(F.when(is_orphan, F.col("count"))),
        "missing_ids": F.count_if(is_orphan),
    }
    counts_df = (
        child_keys.groupBy("link_no", "parent_no", "id")
        .count()
        .join(parent_keys.withColumn("known", F.lit(True)), ["parent_no", "id"], "left")
        .groupBy("link_no")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    metadata_df = create_local_df(
        child_keys.sparkSession,
        [
            (link_no, child, key)
            for link_no, (child, key, _) in enumerate(relationships)
        ],
        "link_no int, child_table string, child_column string",
    )
    return (
        metadata_df.join(counts_df, "link_no", "left")
        .drop("link_no")
        .fillna(0, list(metrics))
    )


def compute_split_points(table: DataFrame, key: str, num_splits: int) -> DataFrame:
    """Return the ``num_splits - 1`` values of an integer key that evenly split its ``key_rows`` non-null rows.

    A KLL sketch keeps 64-bit keys exact, whereas ``percentile_approx`` would convert them to doubles.
    """
    if num_splits < 2:
        raise ValueError("A split needs at least two parts")
    value = as_column(key).cast("bigint")
    sketch_df = table.coalesce(MAX_SKETCHES).agg(
        F.kll_sketch_agg_bigint(value, _SKETCH_SIZE).alias("sketch"),
        F.count(value).alias("key_rows"),
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([i / num_splits for i in range(1, num_splits)])
    )
    exploded_df = sketch_df.select(
        F.posexplode(F.when(F.col("key_rows") > 0, quantiles)).alias(
            "place", "cut_value"
        ),
        "key_rows",
    )
    return exploded_df.select(
        (F.col("place") + 1).alias("cut_no"), "cut_value", "key_rows"
    )


def _profile_columns(
    tables: Mapping[str, DataFrame], metric_fn: Callable[[StructField], Column]
) -> DataFrame:
    def build_column_stats(ordinal: int, field: StructField) -> Column:
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(as_column(field.name))).alias("null_count"),
            metric_fn(field),
        )

    return union_all(
        table.agg(
            F.array(*starmap(build_column_stats, enumerate(table.schema, 1))).alias(
                "columns"
            )
        ).select(F.lit(name).alias("table_name"), F.inline("columns"))
        for name, table in tables.items()
    )


def _to_checksum_input(field: StructField) -> Column | None:
    """Encode a column losslessly as integers, or return ``None`` if its type has no such encoding."""
    value = as_column(field.name)
    if isinstance(field.dataType, IntegralType):
        return value
    if isinstance(field.dataType, BooleanType):
        return value.cast("int")
    if isinstance(field.dataType, TimestampNTZType):
        return epoch_micros(value)
    if isinstance(field.dataType, TimestampType):
        return F.unix_micros(value)
    return None
