"""Streaming helpers for an inbox: a landing directory with one subdirectory of Parquet files per incoming batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from orderloom.runtime import create_scratch_folder, repartition_if_small
from orderloom.sources.store import Draft, TableStore


def read_inbox(
    spark: SparkSession,
    inbox_dir: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Read the inbox as a stream with an explicit schema, processing at most ``max_files`` files per trigger."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{inbox_dir}/*")


def create_store_writer(
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Create a writer that passes each micro-batch to ``process_batch``, which must be idempotent.

    The caller sets the trigger and starts the query. The checkpoint is kept inside the store, so the two are
    always copied and restored together.
    """
    checkpoint_dir = store.folder.child("stream_progress")
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(process_batch)


def create_exactly_once_writer(
    stream_df: DataFrame,
    store: TableStore,
    write_batch: Callable[[DataFrame, Draft], None],
) -> DataStreamWriter:
    """Create a writer for non-idempotent work. Each batch ID is committed with its output, so replays are skipped."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.latest().draft()
        last_committed_id = draft.state.get("batch_no", -1)
        # Spark only ever replays the last batch. Skipping an earlier batch ID would silently drop new rows.
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"The stream's progress in {store.folder.path} is older than the store's tables"
            )
        if batch_id > last_committed_id:
            write_batch(batch_df, draft)
            draft.publish(batch_no=batch_id)

    return create_store_writer(stream_df, store, process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill(
    df: DataFrame,
    arrival_col: str,
    job: Callable[[DataFrame], DataStreamWriter],
    batches: int = 3,
) -> None:
    """Run a streaming job over a static table, in roughly equal batches in ascending ``arrival_col`` order.

    The job stops after each batch and resumes from its checkpoint once the next batch is in the inbox.
    """
    spark = df.sparkSession
    split_points = df.agg(
        F.percentile_approx(arrival_col, [i / batches for i in range(batches)])
    ).scalar()
    splits_below = F.filter(
        "_cuts", lambda split, i: (i > 0) & (split < F.col(arrival_col))
    )
    batched_df = (
        repartition_if_small(df, arrival_col)
        .withColumn("_cuts", split_points)
        .withColumn("_batch", F.zeroifnull(F.array_size(splits_below)))
    )
    with create_scratch_folder(spark) as scratch:
        batched_df.drop("_cuts").write.partitionBy("_batch").parquet(
            scratch.child("waiting")
        )
        pending_dirs = [
            batch_dir
            for i in range(batches)
            if scratch.exists(batch_dir := f"waiting/_batch={i}")
        ]
        if not pending_dirs:
            # Run one batch even for an empty table, so that the job publishes its outputs.
            pending_dirs = ["waiting/empty"]
            df.write.parquet(scratch.child(pending_dirs[0]))
        scratch.create("inbox/start")
        writer = job(read_inbox(spark, scratch.child("inbox"), df.schema))
        for i, batch_dir in enumerate(pending_dirs):
            scratch.move(batch_dir, f"inbox/arrival-{i}")
            run_available_now(writer)
