"""Compaction of the text change log that feeds an index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import as_column
from orderloom.functions.text import words
from orderloom.operators.changes import SEQ, is_delete, get_latest_changes
from orderloom.operators.frames import union_all
from orderloom.sources.store import TableStore

COMPACTED_LOG = "compacted_log"


def compact_changes(
    changes: DataFrame, key: str, column: str, store: TableStore
) -> DataFrame:
    """Merge changes into the store's compacted log, which has one entry per key, and return the log.

    Each entry has the key's highest ``change_seq``, a ``deleted`` flag, the ``words`` of its text and a count
    of ``superseded`` changes. Deletes are kept as tombstones so that a late update cannot restore a key.
    Retrying a run with the same changes is a no-op. The log does not track which changes were superseded,
    though, so a change replayed as part of a different batch is counted again.
    """
    version = store.latest()
    hashes = F.xxhash64(as_column(key), SEQ).cast("decimal(38,0)")
    fingerprint = str(changes.agg(F.sum(hashes)).first()[0])
    if version.state.get("last_changes") == fingerprint:
        return version.read(COMPACTED_LOG)
    entries = changes.select(
        as_column(key),
        SEQ,
        is_delete().alias("deleted"),
        F.when(~is_delete(), as_column(column)).alias("text"),
        F.lit(None).cast("array<string>").alias("words"),
        F.lit(0).cast("bigint").alias("superseded"),
    )
    if COMPACTED_LOG in version:
        entries = union_all([entries, version.read(COMPACTED_LOG)])
    superseded_counts = (
        entries.groupBy(as_column(key), SEQ)
        .agg(F.max("superseded").alias("superseded"))
        .groupBy(as_column(key))
        .agg((F.sum("superseded") + F.count("*") - 1).alias("superseded"))
    )
    log = (
        get_latest_changes(entries.drop("superseded"), key)
        .join(superseded_counts, key)
        .select(
            as_column(key),
            SEQ,
            "deleted",
            "superseded",
            F.coalesce("words", words("text")).alias("words"),
        )
    )
    return (
        version.draft()
        .write({COMPACTED_LOG: log})
        .publish(last_changes=fingerprint)
        .read(COMPACTED_LOG)
    )
