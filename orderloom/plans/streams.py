"""Plans for the streaming jobs. Each replays a stored table in three batches, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs.client_sync import ACCOUNTS
from orderloom.plans.common import (
    RUN_TIME,
    build_account_index,
    format_postings,
    create_store,
)
from orderloom.plans.orders import load_report_tables
from orderloom.plans.sync import create_client_sync, with_old_id
from orderloom.sources.tables import ACCOUNT_TEXT_COLUMNS, load_table, table_path
from orderloom.streaming.accounts import (
    ALERTS_TABLE,
    mirror_table,
    open_replica,
    emit_search_alerts,
    maintain_index,
)
from orderloom.streaming.inbox import backfill
from orderloom.streaming.open_orders import open_orders, track_open_orders
from orderloom.streaming.payloads import (
    HOURLY_COUNTS,
    sync_continuously,
    sync_on_arrival,
    ingest_payloads,
)

_SYNCED = (
    "old_client_id",
    "company_id",
    "card_code",
    "card_name",
    "price_list",
    "seller_id",
    "last_payload_id",
)


def stream_fulltext_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edit stream to the full-text index of the accounts' search text and return its postings."""
    index = build_account_index(spark, data_dir, "search_text")
    backfill(
        load_table(spark, data_dir, "account_edits"),
        "captured_at",
        lambda edits: maintain_index(edits, index),
    )
    return format_postings(index).drop("field")


def stream_account_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edit stream to a replica of the accounts' text columns and return the replica."""
    schema = (
        load_table(spark, data_dir, ACCOUNTS)
        .select("client_id", *ACCOUNT_TEXT_COLUMNS)
        .schema
    )
    store = open_replica(
        create_store(spark, "account-copy"),
        ACCOUNTS,
        table_path(data_dir, ACCOUNTS),
        schema,
    )
    edits = load_table(spark, data_dir, "account_edits")
    backfill(
        edits,
        "captured_at",
        lambda stream: mirror_table(stream, store, ACCOUNTS, "client_id"),
    )
    return store.latest().read(ACCOUNTS)


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the saved text searches against the edit stream and return the resulting alerts."""
    store = create_store(spark, "alerts")
    requests = load_table(spark, data_dir, "portal_requests")
    edits = load_table(spark, data_dir, "account_edits")
    backfill(
        edits, "captured_at", lambda stream: emit_search_alerts(stream, requests, store)
    )
    return store.latest().read(ALERTS_TABLE)


def stream_client_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the continuous client sync and return each account with the last payload ID applied to it."""
    sync = create_client_sync(spark, data_dir)
    payloads = load_table(spark, data_dir, "sync_payloads")
    backfill(
        payloads,
        "payload_id",
        lambda stream: sync_continuously(stream, sync, lambda: RUN_TIME),
    )
    return with_old_id(sync.store.latest(), ACCOUNTS, "client_id").select(*_SYNCED)


def client_sync_late_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync payloads in arrival order and return each account with the last and highest payload IDs applied to it."""
    sync = create_client_sync(spark, data_dir)
    payloads = load_table(spark, data_dir, "sync_payloads")
    arrivals = load_table(spark, data_dir, "payload_arrivals")
    backfill(
        arrivals,
        "arrived_at",
        lambda stream: sync_on_arrival(stream, payloads, sync, lambda: RUN_TIME),
    )
    return with_old_id(sync.store.latest(), ACCOUNTS, "client_id").select(
        *_SYNCED, "highest_payload_id"
    )


def stream_payload_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion stream and return its hourly counts of payloads, malformed payloads and records."""
    store = create_store(spark, "intake")
    backfill(
        load_table(spark, data_dir, "sync_payloads"),
        "sent_at",
        lambda stream: ingest_payloads(stream, store),
    )
    return store.latest().read(HOURLY_COUNTS)


def stream_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the delivery stream and return the open orders with their delivery counts."""
    store = create_store(spark, "open-orders")
    tables = load_report_tables(spark, data_dir)
    backfill(
        tables["deliveries"],
        "delivery_id",
        lambda stream: track_open_orders(stream, tables, store),
    )
    return open_orders(store, RUN_TIME)
