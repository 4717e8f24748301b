"""Read all tables from a directory or JDBC database, discovering them at runtime so that backups are complete."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from orderloom.operators.profile import compute_split_points
from orderloom.sources.jdbc import (
    DEFAULT_PARTITIONS,
    discover_jdbc_tables,
    read_jdbc_table,
    read_jdbc_tables,
)
from orderloom.sources.tables import Tables, load_with_inferred_schema


def read_source(
    spark: SparkSession,
    source: str,
    names: Sequence[str] | None = None,
    properties: Mapping[str, str] | None = None,
    partitions: int = DEFAULT_PARTITIONS,
) -> Tables:
    """Read the named tables (default: all) from a directory or ``jdbc:`` URL. Raises if one is missing or unreadable.

    For JDBC sources, the key columns are scanned first so that partitions are balanced despite key gaps and skew.
    """
    if not source.startswith("jdbc:"):
        return load_with_inferred_schema(spark, source, names)
    discovered = discover_jdbc_tables(spark, source, properties)
    names = list(discovered) if names is None else names
    if not names or not discovered.keys() >= set(names):
        raise LookupError(
            f"The server has no table {', '.join(name for name in names if name not in discovered)}".strip()
        )

    def fetch_split_points(table: str, key: str) -> list[int]:
        keys_df = read_jdbc_table(
            spark,
            source,
            f"(SELECT {key} FROM {table}) split_keys",
            properties,
            key,
            partitions,
        )
        return [
            row.cut_value
            for row in compute_split_points(
                keys_df.toDF("key"), "key", partitions
            ).collect()
        ]

    partition_keys = dict(discovered[name] for name in names)
    split_points = {
        table: fetch_split_points(table, key)
        for table, key in partition_keys.items()
        if key and partitions > 1
    }
    tables = read_jdbc_tables(
        spark, source, partition_keys, properties, partitions, split_points
    )
    return {name: tables[discovered[name][0]] for name in names}
