"""Read tables from a live database over JDBC, for a snapshot or a dump."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

DEFAULT_PARTITIONS = 32

# The java.sql.Types codes for TINYINT, BIGINT, INTEGER and SMALLINT.
_INTEGER_TYPE_CODES = ("-6", "-5", "4", "5")


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    key: str | None = None,
    partitions: int = DEFAULT_PARTITIONS,
    cuts: Sequence[int] = (),
) -> DataFrame:
    """Read a table over parallel connections, range-partitioned on the integer column ``key``.

    ``cuts`` are split points (see ``compute_split_points``) that keep partitions balanced despite gaps and skew.
    Without them, the key range is divided into ``partitions`` equal-width ranges. Without a key, the table is
    read over a single connection. ``table`` and ``key`` must be SQL identifiers in the database's dialect.
    """
    properties = {
        "fetchsize": "10000",
        "preferTimestampNTZ": "true",
        **(properties or {}),
    }
    if key is not None and cuts:
        return spark.read.jdbc(
            url,
            table,
            predicates=build_range_predicates(key, cuts),
            properties=properties,
        )
    if key is not None:
        bounds_query = f"(SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}) key_bounds"
        min_key, max_key = spark.read.jdbc(
            url, bounds_query, properties=properties
        ).collect()[0]
        if min_key is not None:
            return spark.read.jdbc(
                url,
                table,
                key,
                int(min_key),
                int(max_key),
                partitions,
                properties=properties,
            )
    return spark.read.jdbc(url, table, properties=properties)


def read_jdbc_tables(
    spark: SparkSession,
    url: str,
    keys: Mapping[str, str | None],
    properties: Mapping[str, str] | None = None,
    partitions: int = DEFAULT_PARTITIONS,
    cuts: Mapping[str, Sequence[int]] | None = None,
) -> dict[str, DataFrame]:
    """Read each table in ``keys``, partitioned on its mapped column, using its split points in ``cuts`` if any.

    The connections do not share a transaction. For a consistent result, read a paused replica or an idle server.
    """
    return {
        table: read_jdbc_table(
            spark, url, table, properties, key, partitions, (cuts or {}).get(table, ())
        )
        for table, key in keys.items()
    }


def discover_jdbc_tables(
    spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
) -> dict[str, tuple[str, str | None]]:
    """Map each table in the connection's current schema to its quoted identifier and quoted partition column.

    The partition column is the first integer primary key column, else the first integer column, else ``None``.
    """
    jvm, tables = spark._jvm, {}
    options_cls = getattr(
        jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
    )
    dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(url)
    factory = dialect.createConnectionFactory(
        options_cls(url, "any", jvm.PythonUtils.toScalaMap(dict(properties or {})))
    )
    with closing(factory.apply(-1)) as connection:
        metadata = connection.getMetaData()
        namespace = (connection.getCatalog(), connection.getSchema())
        table_types = dict(
            _iter_result_set(
                metadata.getTables(*namespace, "%", None), "TABLE_NAME", "TABLE_TYPE"
            )
        )
        for table in (
            name
            for name, table_type in table_types.items()
            if table_type in ("TABLE", "BASE TABLE")
        ):
            pk_columns = {
                name
                for (name,) in _iter_result_set(
                    metadata.getPrimaryKeys(*namespace, table), "COLUMN_NAME"
                )
            }
            columns = _iter_result_set(
                metadata.getColumns(*namespace, table, "%"),
                "TABLE_NAME",
                "COLUMN_NAME",
                "DATA_TYPE",
            )
            int_columns = [
                name
                for table_name, name, type_code in columns
                if table_name == table and type_code in _INTEGER_TYPE_CODES
            ]
            key = min(
                int_columns, key=lambda name: name not in pk_columns, default=None
            )
            tables[table] = dialect.quoteIdentifier(
                table
            ), key and dialect.quoteIdentifier(key)
    return tables


def build_range_predicates(key: str, cuts: Iterable[int]) -> list[str]:
    """Build WHERE predicates that match every row exactly once, including rows with a null key."""
    bounds = sorted({int(split_point) for split_point in cuts})
    inner_predicates = [
        f"{key} > {lower} AND {key} <= {upper}"
        for lower, upper in zip(bounds, bounds[1:])
    ]
    return [
        f"{key} IS NULL",
        f"{key} <= {bounds[0]}",
        *inner_predicates,
        f"{key} > {bounds[-1]}",
    ]


def _iter_result_set(result_set, *columns: str) -> Iterator[tuple[str, ...]]:
    with closing(result_set):
        while result_set.next():
            yield tuple(map(result_set.getString, columns))
