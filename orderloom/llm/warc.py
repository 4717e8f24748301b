"""Write web pages to sharded WARC archives and read them back.

Output is deterministic: the same pages give byte-identical files regardless of input order, partitioning or cluster
size. Tasks access the folder through PyArrow, so it can be on a shared mount, HDFS, S3, GCS or Azure.
"""

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import count, groupby
from math import ceil
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.functions.columns import range_bucket_index
from orderloom.llm.columns import limit_arrow_batches
from orderloom.llm.warc_records import (
    DEFAULT_TARGET_URI,
    PAGE_ID_FIELD,
    CorruptArchiveError,
    extract_http_payload,
    build_warcinfo_record,
    build_page_record,
    read_records,
    record_id,
)
from orderloom.operators.joins import prepare_for_skew_join
from orderloom.runtime import create_scratch_folder, staged
from orderloom.sources.files import Folder

MAX_SHARDS = 2**15

_SAMPLES_PER_SHARD = 16
_HEADER_BYTES = 500
_READ_BATCH_BYTES = 2**22
_MANIFEST = "manifest"
_SORT_KEY_TYPE = "struct<page: bigint, content: bigint>"
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "part": pa.int32(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "declared_digest": pa.string(),
        "original_id": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WarcLayout:
    """Sharding, file size, deduplication and compression settings for an archive.

    Each task writes one shard: an id range with about ``shard_bytes`` of pages, or more if needed to stay within
    ``MAX_SHARDS``. It rolls over to a new file before the compressed size would exceed ``max_file_bytes``; only a
    single-page file can be larger. Identical payloads of at least ``min_revisit_bytes`` are deduplicated.
    """

    shard_bytes: int = 2**24
    max_file_bytes: int = 10**9
    min_revisit_bytes: int = 1000
    compression_level: int = 6


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    layout: WarcLayout = WarcLayout(),
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row, sorted by id, and return the manifest.

    The payload is the UTF-8 encoded HTML, with no size limit; null HTML gives an empty payload. Among identical
    payloads large enough to deduplicate, the page with the largest id becomes the response record and the others
    become revisit records. Null ids sort first. Duplicate rows each get a record, and other columns are ignored. An
    empty input gives an archive with no files. A naive ``fetched_at`` is treated as UTC.

    Each file is moved to its final name, which includes its digest, only once it is complete. The manifest is
    committed last, and only the files it lists belong to the archive, so failed or retried tasks are harmless and an
    interrupted run can be rerun. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    if target.exists(_MANIFEST):
        raise FileExistsError(f"{target.path} already holds an archive")
    target.create()
    limit_arrow_batches(spark)
    date = f"{fetched_at.astimezone(timezone.utc) if fetched_at.tzinfo else fetched_at:%Y-%m-%dT%H:%M:%SZ}"
    writer = _WarcWriter(target.path, date, layout)

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    content_hash = F.xxhash64(
        F.isnull("page_id"), F.coalesce("url", F.lit("")), "payload"
    )
    rows = rows.withColumn(
        "place",
        F.struct(F.coalesce("page_id", F.lit(-(2**63))), content_hash).cast(
            _SORT_KEY_TYPE
        ),
    )
    with create_scratch_folder(spark) as scratch:
        metadata_cols = F.length("payload").alias("bytes"), F.unhex(
            F.sha2("payload", 256)
        ).alias("digest")
        page_metadata = staged(rows.select("place", "url", *metadata_cols), scratch)
        shard, shard_count = _compute_range_partitions(
            page_metadata, layout.shard_bytes
        )
        # Sort each revisit marker row just before its page. A join would shuffle every payload a second time.
        combined_df = rows.unionByName(
            _find_revisits(page_metadata, layout.min_revisit_bytes),
            allowMissingColumns=True,
        )
        partitioned_df = combined_df.withColumn("shard", shard).repartitionById(
            shard_count, "shard"
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "place.page", "place.content", F.isnull("original")
        )
        temp_manifest = f"_{_MANIFEST}-{uuid.uuid4().hex}.pending"
        sorted_df.mapInArrow(
            writer.write, from_arrow_schema(_MANIFEST_SCHEMA)
        ).write.json(target.child(temp_manifest))
    target.move(temp_manifest, _MANIFEST)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archive file, with its size, digest, page count and id range."""
    source = Folder(spark, folder)
    if not source.exists(_MANIFEST):
        raise FileNotFoundError(f"{source.path} holds no finished archive")
    return spark.read.json(
        source.child(_MANIFEST), from_arrow_schema(_MANIFEST_SCHEMA), mode="FAILFAST"
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's response and revisit records. Files are streamed, and a corrupt file fails the read.

    A revisit has a null ``payload``; its ``original_id`` is the ``record_id`` of the response that holds the payload.
    """
    manifest = read_manifest(spark, folder)
    path = Folder(spark, folder).path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, batch_bytes = [], 0
        for record in (
            record
            for entry in _iter_rows(batches)
            for record in _read_file(path, entry)
        ):
            records.append(record)
            batch_bytes += _HEADER_BYTES + len(record["payload"] or b"")
            if batch_bytes >= _READ_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    return manifest.repartitionByRange(max(1, manifest.count()), "file").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns``, such as ``payload``, from its response, and add that page's id as ``refers_to``."""
    responses = records.where("record_type = 'response'")
    originals = responses.select(
        F.col("record_id").alias("original_id"),
        "declared_digest",
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    revisits = records.where("record_type = 'revisit'").drop(*columns)
    resolved = revisits.join(
        originals.hint("merge"), ["original_id", "declared_digest"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _find_revisits(page_metadata: DataFrame, min_bytes: int) -> DataFrame:
    large_pages = page_metadata.where(F.col("bytes") >= min_bytes)
    digest_groups = large_pages.groupBy("digest").agg(
        F.max(F.struct("place", "url")).alias("original"), F.count("*").alias("pages")
    )
    duplicates = large_pages.join(
        prepare_for_skew_join(digest_groups.where("pages > 1")), "digest"
    )
    return duplicates.where("place <> original.place").select("place", "original")


def _compute_range_partitions(
    page_metadata: DataFrame, shard_bytes: int
) -> tuple[Column, int]:
    """Return the range partition index of the sort key ``place``, and the number of partitions.

    Spark's built-in range partitioning resamples on every run. Here a page's hash and size determine whether it is
    sampled, so the boundaries depend only on the data. About ``_SAMPLES_PER_SHARD`` keys are sampled per partition.
    """
    record_bytes = F.col("bytes").cast("bigint") + _HEADER_BYTES
    total_bytes = page_metadata.agg(F.sum(record_bytes)).first()[0] or 1
    target_shards = min(ceil(total_bytes / shard_bytes), MAX_SHARDS)
    bytes_per_sample = ceil(total_bytes / (target_shards * _SAMPLES_PER_SHARD))
    sampled_df = (
        page_metadata.where(
            F.pmod(F.xxhash64("place"), F.lit(bytes_per_sample)) < record_bytes
        )
        .select("place.*")
        .distinct()
    )
    sample = sorted(map(tuple, sampled_df.collect()))
    boundaries = sorted(
        {sample[len(sample) * i // target_shards] for i in range(1, target_shards)}
        if sample
        else ()
    )
    boundaries_sql = ", ".join(
        f"struct({page_id}L, {content_hash}L)" for page_id, content_hash in boundaries
    )
    range_starts = F.expr(f"array({boundaries_sql})").cast(f"array<{_SORT_KEY_TYPE}>")
    return (
        range_bucket_index(F.col("place"), range_starts, len(boundaries)),
        len(boundaries) + 1,
    )


@dataclass(frozen=True)
class _WarcWriter:
    folder: str
    date: str
    layout: WarcLayout

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_iter_rows(batches), itemgetter("shard")):
            yield pa.RecordBatch.from_pylist(
                list(self._files(shard, self._members(rows))), _MANIFEST_SCHEMA
            )

    def _members(self, rows: Iterable[dict]) -> Iterator[tuple[int | None, bytes]]:
        """Yield each page's id and its record as a separate gzip member, so that readers can seek to any record."""
        for sort_key, group in groupby(rows, itemgetter("place")):
            original, duplicate_counter = None, count()
            for row in group:
                if revisit_marker := row["original"]:
                    original = (
                        record_id(self.date, *revisit_marker["place"].values(), 0),
                        revisit_marker["url"],
                    )
                    continue
                identifier = record_id(
                    self.date, *sort_key.values(), next(duplicate_counter)
                )
                record = build_page_record(
                    identifier,
                    self.date,
                    row["page_id"],
                    row["url"],
                    row["payload"],
                    original,
                )
                yield row["page_id"], self._compressed(record)
                if (
                    not original
                    and len(row["payload"]) >= self.layout.min_revisit_bytes
                ):
                    original = identifier, row["url"]

    def _files(
        self, shard: int, members: Iterator[tuple[int | None, bytes]]
    ) -> Iterator[dict]:
        fs, folder = _resolve_file_system(self.folder)
        part_counter, (page_id, member) = count(), next(members)
        while member:
            entry = {
                "shard": shard,
                "part": next(part_counter),
                "records": 0,
                "first_page_id": page_id,
            }
            warcinfo = self._compressed(
                build_warcinfo_record(
                    record_id(hashlib.sha256(member).hexdigest()), self.date
                )
            )
            temp_path = f"{folder}/_{uuid.uuid4().hex}.pending"
            size = len(warcinfo)
            digest = hashlib.sha256(warcinfo)
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=2**20
            ) as stream:
                stream.write(warcinfo)
                while member and (
                    not entry["records"]
                    or size + len(member) <= self.layout.max_file_bytes
                ):
                    size += stream.write(member)
                    digest.update(member)
                    entry |= {"records": entry["records"] + 1, "last_page_id": page_id}
                    page_id, member = next(members, (None, None))
            file_name = f"pages-{shard:05d}-{entry['part']:05d}-{digest.hexdigest()[:16]}.warc.gz"
            fs.move(temp_path, f"{folder}/{file_name}")
            yield entry | {
                "file": file_name,
                "bytes": size,
                "sha256": digest.hexdigest(),
            }

    def _compressed(self, record: bytes) -> bytes:
        # This wbits value makes zlib emit a gzip member with no timestamp.
        return zlib.compress(
            record, self.layout.compression_level, wbits=16 + zlib.MAX_WBITS
        )


def _read_file(folder: str, entry: dict) -> Iterator[dict]:
    (fs, path), page_count = _resolve_file_system(folder), 0
    with fs.open_input_stream(
        f"{path}/{entry['file']}", compression=None
    ) as raw, gzip.open(raw) as stream:
        for fields, block in read_records(stream):
            if (record_type := fields["WARC-Type"]) != "warcinfo":
                page_count += 1
                yield {
                    "file": entry["file"],
                    "record_id": fields["WARC-Record-ID"],
                    "record_type": record_type,
                    "page_id": (
                        int(fields[PAGE_ID_FIELD]) if PAGE_ID_FIELD in fields else None
                    ),
                    "url": (
                        None
                        if fields["WARC-Target-URI"] == DEFAULT_TARGET_URI
                        else fields["WARC-Target-URI"]
                    ),
                    "date": fields["WARC-Date"],
                    "declared_digest": fields["WARC-Payload-Digest"],
                    "original_id": fields.get("WARC-Refers-To"),
                    "payload": (
                        extract_http_payload(block)
                        if record_type == "response"
                        else None
                    ),
                }
    if page_count != entry["records"]:
        raise CorruptArchiveError(
            f"{entry['file']} holds {page_count} pages, but its manifest lists {entry['records']}"
        )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _resolve_file_system(qualified_path: str) -> tuple[FileSystem, str]:
    scheme, _, rest = qualified_path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
