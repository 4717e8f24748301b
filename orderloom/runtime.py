"""Runtime helpers for all jobs: a shared working directory, lineage truncation and concurrent Spark actions."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from orderloom.functions.columns import as_column
from orderloom.sources.files import Folder, ScratchFolder

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
BYTES_PER_TASK = 128 * 2**20
BYTES_PER_RANGE = 128 * 2**20

# Fixed memory overhead of a sort, per row and per value, excluding variable-length data.
_ROW_BYTES, _VALUE_BYTES = 48, 8

_folder_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not shared_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            shared_dir = tempfile.mkdtemp(prefix="orderloom-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create a scratch folder under the shared directory for temporary tables scoped to a ``with`` block."""
    return ScratchFolder(spark, get_shared_dir(spark))


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving its partitions and their row order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame, within: Folder | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory, or in the scratch folder ``within`` if given.

    Unlike a checkpoint, the result supports column pruning and gives Spark accurate size statistics
    for deciding whether to broadcast it.
    """
    path = (
        within.child(uuid.uuid4().hex)
        if within
        else new_unique_path(df.sparkSession, "staged")
    )
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    An input with enough files or bytes to saturate the cluster is returned unchanged, so the shuffle stays small.
    """
    # Keep the file list in the JVM. DataFrame.inputFiles would fetch a large table's file names one by one.
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    file_sizes = (Folder(spark, unquote(file)).size() for file in files)
    is_small = (
        0 < len(files) < num_cores and sum(file_sizes) < num_cores * BYTES_PER_TASK
    )
    return df.repartition(num_cores, *map(as_column, keys)) if is_small else df


def range_partition_by_size(df: DataFrame, *columns: Column) -> DataFrame:
    """Range-partition ``df`` by ``columns`` so that sorting a partition takes at most about ``BYTES_PER_RANGE``.

    By default, Spark caps the ranges at the shuffle partition count and coalesces them by compressed size, which for
    narrow rows is a tenth of their in-memory size. That only suits a table small enough to sort in a single task.
    """
    observation = Observation()
    # Sampling the range bounds takes an extra pass, so checkpoint to avoid recomputing the rows.
    checkpointed_df = checkpoint_df(
        df.observe(
            observation, F.sum(_estimate_row_sort_bytes(df.schema)).alias("bytes")
        )
    )
    num_partitions = math.ceil((observation.get["bytes"] or 0) / BYTES_PER_RANGE)
    if num_partitions <= 1:
        return checkpointed_df.repartitionByRange(*columns)
    return checkpointed_df.repartitionByRange(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *columns
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first failure."""
    actions = list(actions)
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _estimate_row_sort_bytes(schema: StructType) -> Column:
    """Estimate a row's memory usage during a sort, in bytes."""
    total_bytes = F.lit(_ROW_BYTES + _VALUE_BYTES * len(schema)).cast("bigint")
    for field in schema:
        column = as_column(field.name)
        data_type = field.dataType
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            total_bytes += F.zeroifnull((F.array_size(column) + 2) * _VALUE_BYTES)
        elif isinstance(
            data_type, StringType | BinaryType | ArrayType | MapType | StructType
        ):
            total_bytes += F.zeroifnull(F.octet_length(column.cast("string")))
    return total_bytes
