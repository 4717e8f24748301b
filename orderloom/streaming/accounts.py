"""Streaming jobs for account edits, which may be late, out of order or duplicated.

These jobs use no watermark, so late edits are never dropped. Each is idempotent on ``change_seq``, so Spark can
safely replay a micro-batch after a restart.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from orderloom.fulltext.bulk import PhraseSet, parse_saved_searches
from orderloom.fulltext.index import FullTextIndex
from orderloom.operators.changes import CHANGE_TYPE, SEQ, is_delete
from orderloom.operators.joins import anti_join
from orderloom.runtime import checkpoint_df
from orderloom.sources.store import TableStore
from orderloom.sources.tables import ACCOUNT_TEXT_COLUMNS
from orderloom.sources.tracked import apply_new_changes
from orderloom.streaming.inbox import create_store_writer

ALERTS_TABLE = "search_alerts"


def maintain_index(edits: DataFrame, index: FullTextIndex) -> DataStreamWriter:
    """Apply edits to a full-text index incrementally. The index is searchable after every micro-batch."""
    return create_store_writer(
        edits, index.store, lambda batch_df, _: index.apply_changes(batch_df)
    )


def open_replica(
    store: TableStore, name: str, path: str, schema: StructType
) -> TableStore:
    """Initialize a replica by linking the table's Parquet files in place, unless the store already has the table."""
    version = store.latest()
    if name not in version:
        version.draft().link(
            name, path, StructType(list(schema)).add(SEQ, "long")
        ).publish()
    return store


def mirror_table(
    edits: DataFrame, store: TableStore, name: str, key: str
) -> DataStreamWriter:
    """Merge edits into a replica table, publishing after each micro-batch. Edits must include all of its columns."""
    columns = store.latest().read(name).columns

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        apply_new_changes(
            store,
            key,
            batch_df.select(*columns, CHANGE_TYPE),
            lambda df: {name: df.select(*columns)},
        )

    return create_store_writer(edits, store, merge_batch)


def emit_search_alerts(
    edits: DataFrame, requests: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Append one alert for each pair of a saved search and an edit whose text matches it."""
    searches_df = parse_saved_searches(requests).filter(
        F.col("field").isin(*ACCOUNT_TEXT_COLUMNS)
    )
    phrases = PhraseSet(searches_df)
    edit_cols = [SEQ, "client_id", "changed_at"]

    def append_alerts(batch_df: DataFrame, _: int) -> None:
        version = store.latest()
        new_edits_df = batch_df.filter(~is_delete()).select(
            *edit_cols, *ACCOUNT_TEXT_COLUMNS
        )
        if ALERTS_TABLE in version:
            # Sequence numbers increase over time, so this lower bound lets the scan skip nearly all older alerts.
            min_seq = new_edits_df.agg(F.min(SEQ)).collect()[0][0]
            new_edits_df = anti_join(
                new_edits_df,
                version.read(ALERTS_TABLE).filter(F.col(SEQ) >= min_seq),
                [SEQ],
            )
        matches_df = phrases.find_in_table(
            checkpoint_df(new_edits_df.distinct()), edit_cols, ACCOUNT_TEXT_COLUMNS
        )
        alerts_df = matches_df.join(searches_df, ["field", "phrase"]).select(
            "request_id", *edit_cols
        )
        version.draft().write(append={ALERTS_TABLE: alerts_df}).publish()

    return create_store_writer(edits, store, append_alerts)
