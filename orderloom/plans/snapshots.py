"""Plans that back up, restore, dump and validate the portal's tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp_literal
from orderloom.operators.changes import SEQ, apply_changes, diff_rows
from orderloom.operators.frames import union_all
from orderloom.operators.profile import (
    compute_column_checksums,
    compute_column_counts,
    compute_column_lengths,
    count_orphaned_keys,
    compute_split_points,
)
from orderloom.runtime import run_concurrently, new_unique_path
from orderloom.sources.snapshot import export_snapshot, restore_snapshot
from orderloom.sources.sql_dump import SqlDump, write_dump
from orderloom.sources.store import Version
from orderloom.sources.tables import (
    ACCOUNT_TEXT_COLUMNS,
    FOREIGN_KEYS,
    STORED_TABLES,
    load_with_inferred_schema,
    load_table,
    load_tables,
)
from orderloom.sources.whole_source import read_source

ACCOUNTS = "client_accounts"


def snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up all stored tables and return the row, null and distinct counts of each exported column."""
    return compute_column_counts(_export_stored_tables(spark, data_dir).read_all())


def snapshot_whole_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up every table in ``data_dir`` and return the row count, null count and lengths of each exported column."""
    snapshot = export_snapshot(
        spark, read_source(spark, str(data_dir)), new_unique_path(spark, "snapshot")
    )
    return compute_column_lengths(snapshot.read_all())


def snapshot_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a backup to a new path and compute a checksum for each restored column."""
    backup_path = _export_stored_tables(spark, data_dir).store.folder.path
    return compute_column_checksums(
        restore_snapshot(
            spark, backup_path, new_unique_path(spark, "restored")
        ).read_all()
    )


def snapshot_sql_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all stored tables to a SQL dump and read back each row's INSERT statement."""
    path = new_unique_path(spark, "dump")
    write_dump(spark, load_with_inferred_schema(spark, data_dir, STORED_TABLES), path)
    dump = SqlDump(spark, path)
    return union_all(
        dump.statements(name).select(F.lit(name).alias("table_name"), "*")
        for name in dump.outline.tables
    )


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of the accounts as of 2025-07-08 00:00."""
    cutoff = datetime(2025, 7, 8)
    edits = load_table(spark, data_dir, "account_edits").filter(
        F.col("changed_at") <= timestamp_literal(cutoff)
    )
    accounts = apply_changes(
        load_table(spark, data_dir, ACCOUNTS), edits, "client_id", ACCOUNT_TEXT_COLUMNS
    )
    snapshot = export_snapshot(
        spark, {ACCOUNTS: accounts}, new_unique_path(spark, "snapshot"), as_of=cutoff
    )
    return snapshot.read(ACCOUNTS).select("client_id", *ACCOUNT_TEXT_COLUMNS, SEQ)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the account snapshots taken before and after applying the edits."""
    before_df = load_table(spark, data_dir, ACCOUNTS)
    after_df = apply_changes(
        before_df,
        load_table(spark, data_dir, "account_edits"),
        "client_id",
        ACCOUNT_TEXT_COLUMNS,
    )

    def export_and_read(accounts: DataFrame) -> DataFrame:
        return export_snapshot(
            spark, {ACCOUNTS: accounts}, new_unique_path(spark, "snapshot")
        ).read(ACCOUNTS)

    old_snapshot, new_snapshot = run_concurrently(
        spark, [lambda: export_and_read(before_df), lambda: export_and_read(after_df)]
    )
    return diff_rows(old_snapshot, new_snapshot, "client_id", ACCOUNT_TEXT_COLUMNS)


def snapshot_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by counting the null and orphaned references of each foreign key."""
    return count_orphaned_keys(
        load_tables(spark, data_dir, STORED_TABLES), FOREIGN_KEYS
    )


def approx_export_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``order_id`` split points that divide orders and deliveries into 32 even ranges for a parallel dump."""
    return union_all(
        compute_split_points(load_table(spark, data_dir, name), "order_id", 32).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("sales_orders", "deliveries")
    )


def _export_stored_tables(spark: SparkSession, data_dir: str) -> Version:
    return export_snapshot(
        spark,
        load_with_inferred_schema(spark, data_dir, STORED_TABLES),
        new_unique_path(spark, "snapshot"),
    )
