"""Publish merges and deletes atomically, so an interrupted run leaves the previous table version readable."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import label
from orderloom.operators.changes import CHANGE_TYPE, FEED, SEQ
from orderloom.operators.frames import union_all
from orderloom.operators.merge import MergeResult, delete_where
from orderloom.runtime import run_concurrently
from orderloom.sources.error_log import ERROR_LOG, build_error_entries
from orderloom.sources.store import TableStore, Version

CHANGE_LOG = "change_log"
QUARANTINE = "quarantine"


def publish_merge(
    result: MergeResult,
    store: TableStore,
    table_name: str,
    keys: Sequence[str],
    logged_columns: Sequence[str],
    with_outcome: bool = False,
    errors: DataFrame | None = None,
    strict: bool = False,
) -> Version:
    """Atomically publish the merged table, the run's change log and the quarantined source rows.

    The change log holds the ``keys`` and the new ``logged_columns`` values of each affected row. It is computed
    from those columns alone, which is cheaper than materializing the wide join. With ``strict``, the entire merge
    is rejected if any source row would be quarantined.
    """
    change_log = result.changes(keys, logged_columns)
    tables = {
        table_name: result.table(with_outcome),
        CHANGE_LOG: change_log,
        QUARANTINE: result.set_aside,
    }
    draft = (
        store.latest()
        .draft()
        .write(tables, append=None if errors is None else {ERROR_LOG: errors})
    )
    if strict and (quarantined_count := draft.tables[QUARANTINE].rows):
        raise ValueError(
            f"{quarantined_count} source rows cannot be merged, so nothing was"
        )
    return draft.publish(has_changes=draft.tables[CHANGE_LOG].rows > 0)


def has_changes(version: Version) -> bool:
    """Return whether a published merge affected any row, including no-op updates."""
    return version.state["has_changes"]


def change_feed(version: Version) -> DataFrame:
    """Return a published merge's change log as a change feed, named by store path and sequenced by version."""
    change_log = version.read(CHANGE_LOG).withColumnRenamed("merge_action", CHANGE_TYPE)
    return to_change_feed(version, change_log)


def to_change_feed(version: Version, changes: DataFrame) -> DataFrame:
    """Add the feed name (store path) and sequence number (version number) to a version's changes."""
    return changes.withColumns(
        {
            FEED: F.lit(version.store.folder.path),
            SEQ: F.lit(version.number).cast("bigint"),
        }
    )


def build_group_error_entries(
    failed_groups: DataFrame, group_col: str, now: datetime
) -> DataFrame:
    """Build an error log entry for each group that failed in ``merge_per_group``."""
    message = label(
        F.col("conflicting_rows"),
        " source rows compete for the same stored rows; nothing was merged.",
    )
    return build_error_entries(
        failed_groups, group_col, F.lit("merge_conflict"), message, now
    )


def build_group_report(
    version: Version, table_name: str, failed_groups: DataFrame, group_col: str
) -> DataFrame:
    """Compute per-group metrics for a published ``merge_per_group`` from the tables it wrote."""
    facts = union_all(
        [
            version.read(table_name).select(group_col, F.lit("ROW").alias("fact")),
            version.read(CHANGE_LOG).select(
                group_col, F.col("merge_action").alias("fact")
            ),
            failed_groups.select(group_col, F.lit("FAILURE").alias("fact")),
        ]
    )

    def count_facts(*fact_types: str) -> Column:
        return F.count_if(F.col("fact").isin(*fact_types))

    return facts.groupBy(group_col).agg(
        (count_facts("FAILURE") > 0).alias("failed"),
        count_facts("INSERT").alias("inserted"),
        count_facts("UPDATE").alias("updated"),
        count_facts("DELETE").alias("deleted"),
        (count_facts("INSERT", "UPDATE", "DELETE") > 0).alias("has_changes"),
        count_facts("ROW").alias("rows_after"),
    )


def delete_rows(store: TableStore, table_name: str, condition: Column) -> int:
    """Delete the rows matching ``condition`` from a stored table and return the number deleted."""
    draft = store.latest().draft()
    table = draft.read(table_name)
    write_remaining = partial(draft.write, {table_name: delete_where(table, condition)})
    deleted_count, _ = run_concurrently(
        store.spark, [table.filter(condition).count, write_remaining]
    )
    if deleted_count:
        draft.publish(deleted_rows=deleted_count)
    return deleted_count
