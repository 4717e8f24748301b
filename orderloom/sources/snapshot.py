"""Immutable multi-table snapshots, with a manifest of schemas and row counts."""

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from orderloom.runtime import run_concurrently
from orderloom.sources.store import Draft, TableStore, Version
from orderloom.sources.tables import Tables


class SnapshotError(RuntimeError):
    """Raised when a snapshot is incomplete or corrupt."""


def is_complete(spark: SparkSession, path: str) -> bool:
    return TableStore(spark, path).latest().number > 0


def export_snapshot(
    spark: SparkSession, tables: Tables, path: str, as_of: datetime | None = None
) -> Version:
    """Write the tables concurrently, then commit the snapshot by writing its manifest.

    A retry after an interruption rewrites all tables and ignores any partial output. Fails if ``path`` holds a
    complete snapshot or unrelated files. ``as_of`` records the point in time that the tables represent.
    """
    return (
        _create_draft(spark, path)
        .write(tables)
        .publish(as_of=as_of and as_of.isoformat(sep=" "))
    )


def open_snapshot(spark: SparkSession, path: str) -> Version:
    """Open a complete snapshot. Its tables are read with the schemas recorded in the manifest."""
    snapshot = TableStore(spark, path).latest()
    if snapshot.number == 0:
        raise SnapshotError(f"{path} has no manifest, so it is not a complete snapshot")
    return snapshot


def verify_snapshot(snapshot: Version) -> Version:
    """Return the snapshot if its row counts match the manifest, otherwise raise ``SnapshotError``."""
    tables = _read_tables(snapshot)
    row_counts = run_concurrently(
        snapshot.store.spark, (df.count for df in tables.values())
    )
    _validate_row_counts(snapshot, dict(zip(tables, row_counts)))
    return snapshot


def restore_snapshot(spark: SparkSession, path: str, destination: str) -> Version:
    """Copy a snapshot's tables to a new store, publishing them only if all row counts match the manifest."""
    snapshot = open_snapshot(spark, path)
    draft = _create_draft(spark, destination).write(_read_tables(snapshot))
    _validate_row_counts(
        snapshot, {name: table.rows for name, table in draft.tables.items()}
    )
    return draft.publish(**snapshot.state)


def _create_draft(spark: SparkSession, path: str) -> Draft:
    store = TableStore(spark, path)
    if not store.is_vacant():
        raise FileExistsError(f"{path} holds published tables or other files already")
    return store.latest().draft()


def _read_tables(snapshot: Version) -> Tables:
    try:
        return snapshot.read_all()
    except AnalysisException as error:
        raise SnapshotError(
            f"A table of the snapshot cannot be read: {error}"
        ) from error


def _validate_row_counts(snapshot: Version, row_counts: dict[str, int]) -> None:
    for name, table in snapshot.tables.items():
        if row_counts[name] != table.rows:
            raise SnapshotError(
                f"Table {name} has {row_counts[name]} rows, but the manifest records {table.rows}"
            )
