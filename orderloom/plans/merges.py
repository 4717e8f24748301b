"""Plans that merge the ERP extract into the accounts table and apply other set-based table changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import match_key
from orderloom.jobs import table_changes as changes
from orderloom.jobs.duplicates import (
    MOVED_COUNT_COLUMNS,
    cluster_accounts,
    deduplicate_accounts,
)
from orderloom.jobs.order_report import CANCELLED
from orderloom.jobs.table_changes import publish_merge
from orderloom.operators.joins import lookup_one
from orderloom.operators.merge import (
    find_conflicting_keys,
    source_col,
    target_col,
    merge,
    merge_per_group,
    merge_unique,
    reconcile,
    update_from,
)
from orderloom.operators.ordering import assign_ids, get_max_id
from orderloom.plans.common import (
    RUN_TIME,
    build_account_index,
    format_postings,
    create_linked_store,
)
from orderloom.sources.store import Version
from orderloom.sources.tables import load_table

ACCOUNTS = "client_accounts"
_DESCRIPTION = ["company_id", "card_code", "card_name", "price_list"]


def merge_full_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync accounts with the extract: update price lists, insert new rows and delete rows missing from it."""
    return (
        run_full_sync(spark, data_dir)
        .read(ACCOUNTS)
        .select("client_id", "price_list", "card_name")
    )


def merge_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log of the full sync, with one action per affected row."""
    return run_full_sync(spark, data_dir).read(changes.CHANGE_LOG)


def merge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the full sync in one row: a has_changes flag and insert, update and delete counts."""
    merged_version = run_full_sync(spark, data_dir)
    actions = {"inserted": "INSERT", "updated": "UPDATE", "deleted": "DELETE"}
    counts = (
        F.count_if(F.col("merge_action") == action).alias(name)
        for name, action in actions.items()
    )
    return merged_version.read(changes.CHANGE_LOG).agg(
        F.lit(changes.has_changes(merged_version)).alias("has_changes"), *counts
    )


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert accounts on company and card code, and return each row with its merge outcome."""
    accounts, extract = _load_target_and_source(spark, data_dir)
    result = merge(
        accounts, extract, _natural_key(), ["card_name", "price_list"], _DESCRIPTION
    )
    store = create_linked_store(spark, data_dir, ACCOUNTS)
    merged_version = publish_merge(
        result, store, ACCOUNTS, ["client_id"], _DESCRIPTION, with_outcome=True
    )
    return merged_version.read(ACCOUNTS).select("client_id", *_DESCRIPTION, "outcome")


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the natural keys for which multiple extract rows match an existing account."""
    join_keys = dict(zip(["company_id", "card_key"], _natural_key()))
    first_client_id = F.min("client_id").alias("first_client_id")
    conflicts = find_conflicting_keys(
        *_load_target_and_source(spark, data_dir),
        join_keys,
        ["card_name", "price_list"],
        first_client_id
    )
    return conflicts.select(
        *join_keys, "source_rows", "target_rows", "variants", "first_client_id"
    )


def merge_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full sync that is atomic per company and report each company's result."""
    accounts, extract = _load_target_and_source(spark, data_dir)
    result, failed_groups = merge_per_group(
        accounts,
        extract,
        "company_id",
        ["client_id"],
        ["price_list"],
        extract.columns,
        delete_missing=True,
    )
    store = create_linked_store(spark, data_dir, ACCOUNTS)
    errors = changes.build_group_error_entries(failed_groups, "company_id", RUN_TIME)
    merged_version = publish_merge(
        result,
        store,
        ACCOUNTS,
        ["company_id", "client_id"],
        ["price_list"],
        errors=errors,
    )
    return changes.build_group_report(
        merged_version, ACCOUNTS, failed_groups, "company_id"
    )


def merge_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the extract with the accounts by ID, classifying rows as identical, different or unmatched."""
    return reconcile(
        *_load_target_and_source(spark, data_dir),
        "client_id",
        ["price_list", "card_name"]
    )


def merge_assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract rows that lack an ID, with deterministic, consecutive IDs assigned."""
    accounts, extract = _load_target_and_source(spark, data_dir)
    max_id = get_max_id("client_id", accounts, extract)
    return assign_ids(
        extract.filter(F.isnull("client_id")), "client_id", max_id, _DESCRIPTION
    )


def merge_lookup_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each extract row's account by natural key, falling back to the row's own client ID."""
    accounts, extract = _load_target_and_source(spark, data_dir)
    resolved_df = lookup_one(
        extract,
        accounts,
        _natural_key(),
        "client_id",
        "resolved_client_id",
        fallback="client_id",
    )
    given_client_id = F.col("client_id").alias("given_client_id")
    return resolved_df.select(
        "company_id", "card_code", given_client_id, "candidates", "resolved_client_id"
    )


def merge_then_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full sync, update the account name index from its change log alone, and return the postings."""
    index = build_account_index(spark, data_dir, "card_name")
    result = merge_unique(
        *_load_target_and_source(spark, data_dir),
        "client_id",
        ["card_name"],
        delete_missing=True
    )
    merged_version = publish_merge(
        result,
        create_linked_store(spark, data_dir, ACCOUNTS),
        ACCOUNTS,
        ["client_id"],
        ["card_name"],
    )
    index.apply_changes(changes.change_feed(merged_version))
    return format_postings(index).drop("field")


def update_order_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign each order to its creator's warehouse and record the previous warehouse."""
    store = create_linked_store(spark, data_dir, "sales_orders")
    orders = (
        store.latest()
        .read("sales_orders")
        .withColumn("previous_warehouse_id", F.lit(None).cast("bigint"))
    )
    assignments = load_table(spark, data_dir, "user_warehouses")
    warehouse_by_user = assignments.groupBy("user_id").agg(
        F.min("warehouse_id").alias("lowest")
    )
    update_exprs = {
        "warehouse_id": source_col("lowest"),
        "previous_warehouse_id": target_col("warehouse_id"),
    }
    updated_version = store.publish(
        {
            "sales_orders": update_from(
                orders, warehouse_by_user, ["user_id"], update_exprs, flag="updated"
            )
        }
    )
    return updated_version.read("sales_orders").select(
        "order_id", "warehouse_id", "previous_warehouse_id", "updated"
    )


def delete_cancelled_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete cancelled deliveries and return the remaining rows. Rows with a null state are kept."""
    store = create_linked_store(spark, data_dir, "deliveries")
    changes.delete_rows(store, "deliveries", F.col("state") == CANCELLED)
    return store.latest().read("deliveries")


def duplicate_account_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate accounts by natural key and return the duplicates with their reassigned user and order counts."""
    store = create_linked_store(spark, data_dir, ACCOUNTS, *MOVED_COUNT_COLUMNS)
    return deduplicate_accounts(store.latest().read_all(), store)


def duplicate_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into connected components linked by shared natural keys or email addresses."""
    return cluster_accounts(load_table(spark, data_dir, ACCOUNTS))


def run_full_sync(spark: SparkSession, data_dir: str) -> Version:
    """Run a full sync of the extract into the accounts on client ID and publish the result."""
    accounts, extract = _load_target_and_source(spark, data_dir)
    result = merge(
        accounts,
        extract,
        ["client_id"],
        ["price_list"],
        extract.columns,
        delete_missing=True,
    )
    return publish_merge(
        result,
        create_linked_store(spark, data_dir, ACCOUNTS),
        ACCOUNTS,
        ["client_id"],
        ["price_list"],
    )


def _load_target_and_source(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, ACCOUNTS), load_table(
        spark, data_dir, "erp_extract"
    )


def _natural_key() -> list[Column]:
    return [F.col("company_id"), match_key("card_code")]
