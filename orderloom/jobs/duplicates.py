"""Find and deduplicate accounts that represent the same client."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.jobs.payloads import account_key
from orderloom.operators.components import (
    connected_components,
    build_shared_value_edges,
)
from orderloom.operators.frames import union_all
from orderloom.operators.joins import join_aggregates
from orderloom.operators.merge import source_col, update_from
from orderloom.runtime import create_scratch_folder, staged
from orderloom.sources.store import TableStore
from orderloom.sources.tables import Tables

# Maps each table with a foreign key to accounts to the report column that counts its reassigned rows.
MOVED_COUNT_COLUMNS = {"portal_users": "users_moved", "sales_orders": "orders_moved"}


def find_duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Return ``(client_id, survivor_id)`` for each account that shares its natural key with a lower-id account."""
    survivor_id = F.min("client_id").alias("survivor_id")
    with_survivor = join_aggregates(
        accounts, accounts, [account_key()], survivor_id, how="inner"
    )
    return with_survivor.filter(F.col("client_id") != F.col("survivor_id")).select(
        "client_id", "survivor_id"
    )


def deduplicate_accounts(tables: Tables, store: TableStore) -> DataFrame:
    """Remove duplicate accounts and reassign their users and orders, publishing the three tables atomically.

    Returns each removed account with its survivor and the number of users and orders reassigned.
    """
    accounts = tables["client_accounts"]
    updates = {"client_id": source_col("survivor_id")}
    with create_scratch_folder(store.spark) as scratch:
        report = duplicates = staged(find_duplicate_accounts(accounts), scratch)
        reassigned = {
            name: update_from(tables[name], duplicates, ["client_id"], updates)
            for name in MOVED_COUNT_COLUMNS
        }
        store.publish(
            {
                "client_accounts": accounts.join(duplicates, "client_id", "left_anti"),
                **reassigned,
            }
        )
        for name, column in MOVED_COUNT_COLUMNS.items():
            report = report.join(
                tables[name].groupBy("client_id").agg(F.count("*").alias(column)),
                "client_id",
                "left",
            )
        return staged(report.fillna(0, list(MOVED_COUNT_COLUMNS.values())))


def cluster_accounts(accounts: DataFrame) -> DataFrame:
    """Cluster accounts by shared natural key or email address, returning each one's ``group_id`` and ``group_size``."""
    node = F.col("client_id").alias("node")
    # The uppercase prefix prevents natural keys from colliding with email addresses, which are lowercased.
    keys = accounts.select(node, F.concat(F.lit("KEY "), account_key()).alias("value"))
    emails = (
        accounts.select(node, F.explode(F.split(F.lower("email"), ",")).alias("piece"))
        .filter(F.col("piece").contains("@"))
        .select("node", F.trim("piece").alias("value"))
    )
    components = connected_components(
        build_shared_value_edges(union_all([keys, emails]))
    )
    groups = join_aggregates(
        components,
        components,
        ["component"],
        F.min("node").alias("lowest"),
        F.count("*").alias("size"),
    )
    return accounts.join(
        groups.withColumnRenamed("node", "client_id"), "client_id", "left"
    ).select(
        "client_id",
        F.coalesce("lowest", "client_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
