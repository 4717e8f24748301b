"""Incremental updates to stored tables from a change data capture (CDC) feed, at a cost proportional to the changes.

The store also keeps a log per feed with the highest ``change_seq`` applied to each key. Deleted keys stay in the log
permanently as tombstones, so a late update cannot restore them. Changes from different feeds apply in arrival order.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import as_column
from orderloom.operators.changes import FEED, SEQ, is_delete, get_latest_changes
from orderloom.operators.joins import semi_join
from orderloom.runtime import checkpoint_df, run_concurrently
from orderloom.sources.store import PATCHES_PER_REWRITE, Draft, TableStore, Version
from orderloom.sources.tables import Tables

APPLIED_CHANGES_TABLE = "applied_changes"


def apply_new_changes(
    store: TableStore,
    key: str,
    changes: DataFrame,
    transform: Callable[[DataFrame], Tables],
) -> Version:
    """Publish changes newer than the last one applied to their key. Replayed and stale changes are ignored.

    ``transform`` maps the latest change per key, excluding deletes, to the rows to upsert into each table.
    """
    version = store.latest()
    log = _get_log_table_name(changes)
    pending_df = get_latest_changes(changes, key)
    if log in version:
        applied_df = _max_seq_per_key(
            semi_join(version.read(log), changes, [key]), key
        ).withColumnRenamed(SEQ, "_applied")
        pending_df = pending_df.join(applied_df, key, "left").filter(
            F.isnull("_applied") | (F.col(SEQ) > F.col("_applied"))
        )
    pending_df = checkpoint_df(pending_df)
    if pending_df.isEmpty():
        return version
    draft = version.draft()
    upserts = transform(pending_df.filter(~is_delete()))
    patch_tasks = [
        partial(draft.patch, name, key, df, keys=pending_df)
        for name, df in upserts.items()
    ]
    run_concurrently(
        store.spark,
        [
            *patch_tasks,
            partial(
                _append_to_log, draft, log, pending_df.select(as_column(key), SEQ), key
            ),
        ],
    )
    return draft.publish()


def mark_changes_applied(draft: Draft, key: str, changes: DataFrame) -> None:
    """Log ``changes`` as applied, for a draft whose tables were written from a snapshot that already includes them."""
    _append_to_log(
        draft, _get_log_table_name(changes), _max_seq_per_key(changes, key), key
    )


def _get_log_table_name(changes: DataFrame) -> str:
    feed_names = (
        [name for (name,) in changes.select(FEED).distinct().take(2)]
        if FEED in changes.columns
        else []
    )
    if len(feed_names) > 1:
        raise ValueError(
            f"The changes of the feeds {feed_names} have no common order; apply one feed at a time"
        )
    return ":".join([APPLIED_CHANGES_TABLE, *filter(None, feed_names)])


def _max_seq_per_key(log: DataFrame, key: str) -> DataFrame:
    return log.groupBy(as_column(key)).agg(F.max(SEQ).alias(SEQ))


def _append_to_log(draft: Draft, log: str, entries: DataFrame, key: str) -> None:
    draft.write(append={log: entries})
    if len(draft.tables[log].folders) > PATCHES_PER_REWRITE:
        draft.write({log: _max_seq_per_key(draft.read(log), key)})
