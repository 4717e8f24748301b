"""Check that AQE splits skewed partitions when one key holds a third of the rows and broadcast joins are disabled."""

import pytest
from pyspark.sql import functions as F

from orderloom.jobs.order_report import join_dimensions
from orderloom.jobs.sync_assignments import get_offered_warehouses
from orderloom.operators.joins import lookup_one, semi_join, anti_join
from orderloom.operators.merge import merge, reconcile, update_from
from orderloom.runtime import staged
from orderloom.streaming.inbox import backfill, create_store_writer
from tests.support import get_executed_plan, settings


@pytest.fixture(autouse=True)
def as_if_large():
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    ):
        yield


@pytest.fixture
def hot(spark):
    key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id"))
    return spark.range(0, 12_000, 1, 8).select(
        key.alias("key"), F.sha2(F.col("id").cast("string"), 512).alias("value")
    )


def count_skew_joins(df):
    return get_executed_plan(df).count("skew=true")


def test_merge_uses_skew_join_when_both_sides_are_skewed(hot):
    result = merge(
        hot,
        hot.withColumn("key", F.when(F.col("key") != 8, F.col("key"))),
        ["key"],
        ["value"],
        hot.columns,
    )
    assert count_skew_joins(result.rows) == 2
    assert result.rows.count() == 12_001


def test_merge_uses_skew_join_for_quarantined_rows(hot):
    assert (
        count_skew_joins(merge(hot, hot, ["key"], ["value"], hot.columns).set_aside)
        == 1
    )


def test_lookups_updates_and_filters_use_skew_join(hot):
    min_per_key = hot.groupBy("key").agg(F.min("value").alias("value"))
    assert count_skew_joins(lookup_one(hot, hot, ["key"], "value", "lowest")) == 1
    assert (
        count_skew_joins(
            update_from(hot, min_per_key.filter("key <> 8"), ["key"], ["value"])
        )
        == 1
    )
    assert count_skew_joins(semi_join(hot, hot, ["key"])) == 1
    assert count_skew_joins(anti_join(hot, hot.filter("key <> 8"), ["key"])) == 1
    assert (
        count_skew_joins(reconcile(hot.filter("key <> 7"), hot, "key", ["value"])) == 1
    )


def test_streaming_micro_batch_uses_skew_join(hot, store):
    skew_join_counts = []

    def process_batch(batch_df, _):
        skew_join_counts.append(
            count_skew_joins(lookup_one(batch_df, hot, ["key"], "value", "lowest"))
        )

    backfill(
        hot,
        "key",
        lambda stream: create_store_writer(stream, store, process_batch),
        batches=1,
    )
    assert skew_join_counts == [1]


def test_every_dimension_join_handles_orders_skewed_by_account(spark, hot):
    def make_dimension(key_column, *columns):
        return spark.range(12_000).select(
            F.col("id").alias(key_column),
            *(F.col("id").alias(name) for name in columns),
        )

    tables = {
        "client_accounts": make_dimension(
            "client_id", "card_code", "card_name"
        ).withColumn("company_id", F.col("client_id") + 1),
        "companies": make_dimension("company_id", "prefix"),
        "portal_users": make_dimension("user_id", "name"),
        "client_addresses": make_dimension("address_id", "address", "project"),
    }
    foreign_keys = {
        name: F.col("key") + offset
        for offset, name in enumerate(["client_id", "user_id", "address_id"])
    }
    assert count_skew_joins(
        join_dimensions(hot.withColumns(foreign_keys), tables)
    ) == len(tables)


def test_get_offered_warehouses_handles_users_skewed_by_account(spark, hot):
    users = hot.selectExpr(
        "xxhash64(value) AS user_id", "key AS client_id", "1L AS company_id"
    )
    accounts = spark.range(12_000).selectExpr(
        "id AS client_id", "1L AS company_id", "string(id) AS card_code"
    )
    warehouses = spark.range(3).selectExpr(
        "id AS warehouse_id", "1L AS company_id", "string(id) AS warehouse_code"
    )
    records = accounts.selectExpr(
        "company_id", "card_code AS card_key", "string(client_id % 3) AS warehouse_key"
    )
    with settings({"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}):
        plan = get_executed_plan(
            get_offered_warehouses(*map(staged, (users, accounts, warehouses, records)))
        )
    assert (
        "SortMergeJoin(skew=true) [client_id" in plan
        and "SortMergeJoin(skew=true) [company_id" in plan
    )
