"""Test JDBC reads against the embedded Derby database bundled with Spark. It runs in memory and opens no port."""

import pytest
from pyspark.sql import functions as F

from orderloom.operators.profile import compute_split_points
from orderloom.sources.jdbc import read_jdbc_table, read_jdbc_tables
from orderloom.sources.snapshot import export_snapshot
from orderloom.sources.whole_source import read_source
from tests.support import collect_multiset, multiset_of, column, make_df

ORDERS = [(key, f"order {key}") for key in [None, -4, *range(60), 7, 7, 10**12]]


@pytest.fixture(scope="module")
def url(spark, tmp_path_factory):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "derby.log")
    )
    jdbc_url = "jdbc:derby:memory:portal;create=true"
    make_df("ID bigint, NOTE string", *ORDERS).coalesce(1).write.jdbc(
        jdbc_url, "orders"
    )
    make_df("ID bigint").write.jdbc(jdbc_url, "nothing")
    make_df("NOTE string", ("no number",)).coalesce(1).write.jdbc(
        jdbc_url, '"Odd name"'
    )
    return jdbc_url


def test_partitioned_read_exports_to_snapshot(spark, url, tmp_path):
    tables = read_jdbc_tables(
        spark, url, {"orders": "ID", "nothing": "ID"}, partitions=4
    )
    assert tables["orders"].rdd.getNumPartitions() == 4
    snapshot = export_snapshot(spark, tables, str(tmp_path / "snapshot"))
    assert (
        collect_multiset(snapshot.read("orders")),
        collect_multiset(snapshot.read("nothing")),
    ) == (multiset_of(*ORDERS), multiset_of())


def test_split_points_balance_partitions_despite_key_gaps(spark, url):
    split_points = column(
        compute_split_points(read_jdbc_table(spark, url, "orders"), "ID", 4),
        "cut_value",
    )
    orders_df = read_jdbc_table(
        spark, url, "orders", key="ID", cuts=[*split_points, *split_points]
    )
    assert collect_multiset(orders_df) == multiset_of(*ORDERS)
    assert max(collect_multiset(orders_df, F.spark_partition_id()).values()) == 16


def test_read_source_discovers_all_tables_and_balances_partitions(spark, url):
    tables = read_source(spark, url, partitions=4)
    assert {name: collect_multiset(df) for name, df in tables.items()} == {
        "ORDERS": multiset_of(*ORDERS),
        "NOTHING": multiset_of(),
        "Odd name": multiset_of(("no number",)),
    }
    assert (
        max(collect_multiset(tables["ORDERS"], F.spark_partition_id()).values()) == 16
    )
    with pytest.raises(LookupError, match="no table absent"):
        read_source(spark, url, ["ORDERS", "absent"])
