"""Streaming jobs for sync payloads."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderloom.jobs.client_sync import ClientSync
from orderloom.jobs.payloads import (
    SEQUENCE_COLUMN,
    build_intake_tables,
    parse_and_checkpoint,
)
from orderloom.operators.filters import build_pruning_filter
from orderloom.operators.frames import union_all
from orderloom.operators.ordering import assign_ids
from orderloom.sources.store import Draft, TableStore
from orderloom.streaming.inbox import create_exactly_once_writer, create_store_writer

HOURLY_COUNTS = "hourly_counts"


def sync_continuously(
    payloads: DataFrame, sync: ClientSync, clock: Callable[[], datetime]
) -> DataStreamWriter:
    """Run the client sync on every micro-batch. The store's ledger of processed payloads makes replays idempotent.

    A failure is logged and then stops the stream, so that the batch is retried on restart.
    """
    sync = replace(sync, small_batches=True)
    return create_store_writer(
        payloads, sync.store, lambda batch_df, _: sync.run(batch_df, clock()).or_raise()
    )


def sync_on_arrival(
    arrivals: DataFrame,
    payloads: DataFrame,
    sync: ClientSync,
    clock: Callable[[], datetime],
) -> DataStreamWriter:
    """Sync stored payloads in order of first arrival, driven by a stream of ``(payload_id, arrived_at)`` events.

    A late payload therefore overwrites newer ones, both within and across micro-batches. Duplicate arrivals and
    unknown IDs are ignored.
    """
    sync = replace(sync, small_batches=True)

    def sync_batch(batch_df: DataFrame, _: int) -> None:
        first_arrivals_df = batch_df.groupBy("payload_id").agg(
            F.min("arrived_at").alias("arrived_at")
        )
        sequenced_df = assign_ids(
            first_arrivals_df, SEQUENCE_COLUMN, 0, ["arrived_at", "payload_id"]
        )
        arrived_df = payloads.filter(
            build_pruning_filter("payload_id", sequenced_df.select("payload_id"))
        ).join(sequenced_df, "payload_id")
        sync.run(arrived_df, clock()).or_raise()

    return create_store_writer(arrivals, sync.store, sync_batch)


def ingest_payloads(payloads: DataFrame, store: TableStore) -> DataStreamWriter:
    """Stage records, quarantine malformed payloads and update hourly counts in one atomic commit per micro-batch."""

    def ingest_batch(batch_df: DataFrame, draft: Draft) -> None:
        parsed_df = parse_and_checkpoint(batch_df)
        previous_counts = [draft.read(HOURLY_COUNTS)] if HOURLY_COUNTS in draft else []
        sum_exprs = (
            F.sum(name).alias(name) for name in ("payloads", "malformed", "records")
        )
        hourly_df = (
            union_all([_build_payload_counts(parsed_df), *previous_counts])
            .groupBy("hour_start")
            .agg(*sum_exprs)
        )
        draft.write({HOURLY_COUNTS: hourly_df}, append=build_intake_tables(parsed_df))

    return create_exactly_once_writer(payloads, store, ingest_batch)


def _build_payload_counts(parsed_df: DataFrame) -> DataFrame:
    day_start = F.col("sent_at").cast("date").cast("timestamp_ntz")
    return parsed_df.select(
        # Avoid date_trunc, which would convert a timestamp_ntz through the session time zone.
        F.timestamp_add("HOUR", F.hour("sent_at"), day_start).alias("hour_start"),
        F.lit(1).alias("payloads"),
        F.isnotnull("fault").cast("int").alias("malformed"),
        F.zeroifnull(F.array_size("records")).alias("records"),
    )
