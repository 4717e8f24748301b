"""Incremental exact deduplication across batches, backed by a persistent index of text digests."""

import json
import re
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.columns import unique_column_name
from orderloom.operators.joins import prepare_for_skew_join
from orderloom.runtime import create_scratch_folder, staged
from orderloom.sources.files import Folder

# Every batch adds a file to each bucket. After this many batches, the index is compacted to one file per bucket.
BATCHES_PER_COMPACTION = 32

_LAYOUT_FILE = "layout.json"
_MERGED_FILE = "_merged.json"
_BATCH_NAME = re.compile(r"[A-Za-z0-9][\w.-]*")
_GENERATION = re.compile(r"batches(?:-[0-9]{10})?")


def text_digest() -> Column:
    """Return the binary SHA-256 digest of ``text`` after lowercasing ASCII letters. Null is treated as empty."""
    text = F.coalesce("text", F.lit(""))
    # lower() is much faster than translate(), but also changes non-ASCII letters, so use it only for ASCII text.
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.unhex(F.sha2(lowercased, 256))


def compute_text_digests(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, digest)`` for every row."""
    return docs.select(F.col("doc_id").cast("bigint"), text_digest().alias("digest"))


class DigestIndex:
    """A Parquet index of the texts seen so far, bucketed and sorted by digest.

    Each batch is deduplicated by digest and partitioned into the same buckets. A sort-merge anti join finds its new
    texts without shuffling the index, and they are appended as a folder committed by an atomic rename. For each
    text, the index keeps the largest ``doc_id`` from the first batch that contained it. Null ids rank lowest.
    Identical rows are kept or dropped together, and an empty batch adds nothing. Concurrent writers are unsupported.

    The number of ``buckets`` is fixed when the index is created and defaults to the number of shuffle partitions.
    Each compaction starts a new generation, and only the latest is read::

        <index>/batches/<batch>/part-*.parquet
        <index>/batches-0000000001/+merged/part-*.parquet
        <index>/batches-0000000001/<later batch>/part-*.parquet
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self._spark = spark
        self._folder = Folder(spark, folder)
        if not self._folder.exists(_LAYOUT_FILE):
            self._folder.create("batches")
            layout = {
                "buckets": buckets
                or int(spark.conf.get("spark.sql.shuffle.partitions"))
            }
            self._folder.write_text(_LAYOUT_FILE, json.dumps(layout))
        self.buckets: int = json.loads(self._folder.read_text(_LAYOUT_FILE))["buckets"]
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"The index in {folder} has {self.buckets} buckets, not {buckets}"
            )

    def entries(self) -> DataFrame:
        """Return ``(digest, keep_id, batch)`` for every indexed text."""
        with self._table_name() as name:
            location = (
                self._folder.child(self._generation())
                .replace("\\", "\\\\")
                .replace("'", "\\'")
            )
            self._spark.sql(
                f"CREATE TABLE {name} (digest binary, keep_id bigint, batch string) USING parquet "
                f"OPTIONS (recursiveFileLookup true) LOCATION '{location}' "
                f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
            )
            return self._spark.table(name)

    def unseen(self, digests: DataFrame, scratch: Folder | None = None) -> DataFrame:
        """Return ``(digest, keep_id)`` for the digests from ``compute_text_digests`` that are not yet indexed."""
        # Materialize the deduplicated batch, or Spark may join first and send all duplicates of a text to one task.
        deduplicated = staged(
            digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id")), scratch
        )
        return deduplicated.join(self.entries().hint("merge"), "digest", "left_anti")

    def append(self, digests: DataFrame, batch: str) -> None:
        """Append the unseen digests. Idempotent: an existing batch name is treated as a retry and skipped."""
        if not _BATCH_NAME.fullmatch(batch):
            raise ValueError(
                f"{batch!r} cannot name a batch; use letters, digits, dots and dashes"
            )
        if batch in self.batches():
            return
        staging_dir = f"pending/{uuid.uuid4().hex}"
        with create_scratch_folder(self._spark) as scratch:
            self._write(
                self.unseen(digests, scratch).withColumn("batch", F.lit(batch)),
                staging_dir,
            )
        self._folder.move(staging_dir, f"{self._generation()}/{batch}")
        if len(self._loose_batches()) >= BATCHES_PER_COMPACTION:
            self.compact()

    def batches(self) -> list[str]:
        """Return the sorted names of all appended batches, including those that added no entries."""
        manifest_path = f"{self._generation()}/{_MERGED_FILE}"
        compacted = (
            json.loads(self._folder.read_text(manifest_path))
            if self._folder.exists(manifest_path)
            else []
        )
        return sorted(compacted + self._loose_batches())

    def compact(self) -> None:
        """Atomically compact all batches into one sorted file per bucket. Deduplication results are unchanged."""
        if not self._loose_batches():
            return
        staging_dir = f"pending/{uuid.uuid4().hex}"
        generation = int(self._generation().partition("-")[2] or 0)
        # Digests are already unique, but Spark only reads each bucket's files in one task if the plan groups by digest.
        self._write(self.entries().dropDuplicates(["digest"]), f"{staging_dir}/+merged")
        self._folder.write_text(
            f"{staging_dir}/{_MERGED_FILE}", json.dumps(self.batches())
        )
        self._folder.move(staging_dir, f"batches-{generation + 1:010d}")

    def unused_folders(self) -> list[str]:
        """List old generations and orphaned staging folders for a retention job. Do not call during a write."""
        orphaned = (f"pending/{name}" for name in self._folder.names("pending"))
        return [
            self._folder.child(name) for name in (*self._generations()[:-1], *orphaned)
        ]

    def verdicts(self, digests: DataFrame) -> DataFrame:
        """Add ``keep_id``, ``batch`` and ``group_size`` (input rows per digest) to already appended digests."""
        sizes = self._bucketed(
            digests.groupBy("digest").agg(F.count("*").alias("group_size"))
        )
        return digests.join(
            prepare_for_skew_join(sizes.join(self.entries().hint("merge"), "digest")),
            "digest",
        )

    def new_documents(self, docs: DataFrame, batch: str) -> DataFrame:
        """Append a batch of documents and return those retained after deduplication, with all their columns."""
        self.append(compute_text_digests(docs), batch)
        key_col = unique_column_name(docs, "kept")
        new_keys = (
            self.entries()
            .filter(F.col("batch") == batch)
            .select(F.struct("keep_id", "digest").alias(key_col))
        )
        join_key = F.struct(
            F.col("doc_id").cast("bigint").alias("keep_id"),
            text_digest().alias("digest"),
        )
        return docs.join(new_keys, join_key == F.col(key_col), "left_semi")

    def _generations(self) -> list[str]:
        return list(filter(_GENERATION.fullmatch, self._folder.names()))

    def _generation(self) -> str:
        return self._generations()[-1]

    def _loose_batches(self) -> list[str]:
        return list(
            filter(_BATCH_NAME.fullmatch, self._folder.names(self._generation()))
        )

    def _write(self, entries: DataFrame, subfolder: str) -> None:
        with self._table_name() as name:
            writer = (
                self._bucketed(entries)
                .write.format("parquet")
                .bucketBy(self.buckets, "digest")
                .sortBy("digest")
            )
            writer.option("path", self._folder.child(subfolder)).saveAsTable(name)

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self.buckets, "digest")

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only tracks bucketing in its catalog. The table is external, so dropping it preserves the files.
        """
        name = f"digests_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
