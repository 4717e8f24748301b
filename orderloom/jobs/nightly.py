"""The nightly refresh: back up, sync, update the account index, export the order report.

Each step publishes atomically and checks the published state to see whether it has already completed, so
rerunning an interrupted job resumes where it stopped. Output layout::

    <folder>/backups/<run_date>    <folder>/synced    <folder>/catalog    <folder>/reports/<run_date>
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.fulltext.index import Catalog, FullTextIndex
from orderloom.functions.dates import local_now
from orderloom.jobs.client_sync import (
    ACCOUNTS,
    SYNCED_TABLES,
    ClientSync,
    open_sync_store,
)
from orderloom.jobs.order_report import EXPORT, ReportRequest, export_orders
from orderloom.jobs.table_changes import to_change_feed
from orderloom.operators.changes import CHANGE_TYPE
from orderloom.operators.frames import union_all
from orderloom.runtime import run_concurrently, repartition_if_small
from orderloom.sources.snapshot import export_snapshot, is_complete, open_snapshot
from orderloom.sources.store import TableStore, Version
from orderloom.sources.tables import (
    ACCOUNT_TEXT_COLUMNS,
    STORED_TABLES,
    Tables,
    load_with_inferred_schema,
)


def run_nightly(
    spark: SparkSession,
    tables_dir: str,
    payloads: DataFrame,
    folder: str,
    now: datetime,
) -> DataFrame:
    """Run the nightly refresh for ``now`` (UTC) and return the ``row_count`` per ``step`` and ``output``.

    ``tables_dir`` holds the portal's tables. From the first run onward, the synced tables are stored in ``folder``.
    """
    run_date = local_now(now).date().isoformat()
    store = open_sync_store(TableStore(spark, f"{folder}/synced"), tables_dir)
    other_tables = load_with_inferred_schema(
        spark, tables_dir, (name for name in STORED_TABLES if name not in SYNCED_TABLES)
    )
    pre_sync_tables = {**other_tables, **store.latest().read_all(SYNCED_TABLES)}

    backup, index = run_concurrently(
        spark,
        [
            lambda: _ensure_snapshot(
                spark, pre_sync_tables, f"{folder}/backups/{run_date}"
            ),
            lambda: _get_or_create_account_index(
                Catalog(spark, f"{folder}/catalog"), pre_sync_tables[ACCOUNTS]
            ),
        ],
    )
    synced = (
        ClientSync(store, other_tables["warehouses"], [other_tables["sales_orders"]])
        .run(payloads, now)
        .or_raise()
    )
    _, report = run_concurrently(
        spark,
        [
            lambda: _update_account_index(index, synced),
            lambda: _export_report(
                other_tables,
                synced,
                now,
                TableStore(spark, f"{folder}/reports/{run_date}"),
            ),
        ],
    )
    outputs = {
        "backup": backup.read_all(),
        "sync": synced.read_all(),
        "index": {column: index.postings(column) for column in index.columns},
        "report": {EXPORT: report.read(EXPORT)},
    }
    return union_all(
        table.agg(F.count("*").alias("row_count")).select(
            F.lit(step_no).alias("step_no"),
            F.lit(step).alias("step"),
            F.lit(name).alias("output"),
            "row_count",
        )
        for step_no, (step, tables) in enumerate(outputs.items(), 1)
        for name, table in tables.items()
    )


def _ensure_snapshot(spark: SparkSession, tables: Tables, path: str) -> Version:
    return (
        open_snapshot(spark, path)
        if is_complete(spark, path)
        else export_snapshot(spark, tables, path)
    )


def _get_or_create_account_index(
    catalog: Catalog, accounts: DataFrame
) -> FullTextIndex:
    if ACCOUNTS in catalog:
        return catalog.index(ACCOUNTS)
    return catalog.create_index(ACCOUNTS, accounts, "client_id", ACCOUNT_TEXT_COLUMNS)


def _update_account_index(index: FullTextIndex, synced: Version) -> None:
    """Incrementally index the accounts upserted by sync runs since the last index update."""
    accounts = synced.read(ACCOUNTS)
    last_indexed_run = index.store.latest().state.get("sync_run", 0)
    if last_indexed_run < synced.number:
        updated_accounts = accounts.filter(F.col("sync_run") > last_indexed_run)
        change_feed = to_change_feed(
            synced, updated_accounts.withColumn(CHANGE_TYPE, F.lit("UPDATE"))
        )
        index.apply_changes(repartition_if_small(change_feed, "client_id"))
        index.store.publish(sync_run=synced.number)


def _export_report(
    other_tables: Tables, synced: Version, now: datetime, store: TableStore
) -> Version:
    latest_export = store.latest()
    if latest_export.state.get("sync_run") == synced.number:
        return latest_export
    export_orders(
        {**other_tables, **synced.read_all(SYNCED_TABLES)}, now, ReportRequest(), store
    )
    return store.publish(sync_run=synced.number)
