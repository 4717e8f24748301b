"""Helpers for wrapping batched NumPy text functions as Arrow UDFs and broadcasting their lookup data."""

import pickle
from collections.abc import Callable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.arrays import run_start_mask

# Keep chunks small, because intermediate arrays are many times the size of the input text.
CHUNK_BYTES = 2**20

# Spark's default Arrow batch limit is 64 MB, and both the JVM and Python hold several off-heap copies of a batch.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2**22

MAX_BROADCAST_IDS = 1_000_000


def iter_chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices whose total size, excluding the first row, is under ``limit``. No row is split."""
    starts = np.flatnonzero(
        run_start_mask(np.cumsum(sizes, dtype=np.int64) // limit)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable:
    """Create an Arrow UDF that takes a text column and any number of additional columns.

    ``func`` receives about ``chunk_bytes`` of whole texts per call, as a list of UTF-8 bytes with nulls replaced by
    empty values, plus the matching rows of the additional columns as Arrow arrays. It returns one value per text.
    """
    limit_arrow_batches(SparkSession.active())

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_columns = batch if isinstance(batch, tuple) else (batch,)
            texts = texts.cast(pa.large_binary()).fill_null(b"")
            for chunk in iter_chunks(pc.binary_length(texts).to_numpy(), chunk_bytes):
                yield func(
                    texts[chunk].to_pylist(),
                    *(column[chunk] for column in extra_columns),
                )
        # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, return_type)


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and expand its fields into top-level columns."""
    tmp_col = unique_column_name(df, "fields")
    df = df.withColumn(tmp_col, struct)
    return df.withColumns(
        {name: F.col(tmp_col)[name] for name in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Count the materialized ``ids`` and add a broadcast hint if small enough, so joins avoid shuffling the texts."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


class BroadcastValue:
    """A broadcast variable of bounded size, serialized with cloudpickle to include its class definitions."""

    def __init__(self, spark: SparkSession, value: object):
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value = None

    @property
    def value(self):
        if self._value is None:
            self._value = pickle.loads(self._broadcast.value)
        return self._value
