"""Deduplicate boilerplate lines that recur across documents, such as menus, footers and cookie notices.

Only 128-bit line hashes are shuffled. The hashes of repeated lines are partitioned into shards, each stored as a
minimal perfect hash over arrays of fingerprints, document counts and owner ids. Documents then probe this index.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_run_ids,
    run_start_mask,
)
from orderloom.llm.columns import (
    BroadcastValue,
    unique_column_name,
    make_text_udf,
    with_struct_fields,
)
from orderloom.llm.perfect_hash import PerfectHash
from orderloom.llm.words import WHITESPACE
from orderloom.runtime import create_scratch_folder, repartition_if_small, staged
from orderloom.sources.files import Folder

KEYS_PER_SHARD = 2**16
PROBES_PER_TASK = 2**20

# Each key takes about 21 bytes, which caps the broadcast index at about 42 MB.
MAX_BROADCAST_KEYS = 2_000_000

_ARRAY_TYPES = {
    "level_sizes": "<i8",
    "bits": "<u8",
    "fingerprints": "<i8",
    "counts": "<u4",
    "owners": "<i8",
}
_SHARD_SCHEMA = "shard int, hits bigint, " + ", ".join(
    f"{name} binary" for name in _ARRAY_TYPES
)
_CLEANED = "struct<text: string, n_lines: bigint, n_dropped: bigint>"


def drop_repeated_lines(
    docs: DataFrame, min_characters: int = 20, min_documents: int = 3
) -> DataFrame:
    """Remove repeated lines from ``text``, and add ``n_lines`` (the original line count) and ``n_dropped``.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lower-cased. If a
    key has at least ``min_characters`` code points and appears in at least ``min_documents`` rows, its lines are
    removed from every document except its owner, the largest ``doc_id`` that contains it.

    Null and empty texts count as one empty line and are returned as empty strings. Null ids sort lowest. Duplicate
    rows each count towards ``min_documents`` and get the same result. Texts are never truncated, and empty input
    produces empty output.

    A small index is broadcast to avoid shuffling text. Otherwise the probes are shuffled to the index shards. Both
    strategies give the same result.
    """
    docs = repartition_if_small(docs)
    with create_scratch_folder(docs.sparkSession) as scratch:
        index = _build_index(docs, min_characters, min_documents, scratch)
        return (
            index.probe_in_place(docs)
            if index.size <= MAX_BROADCAST_KEYS
            else index.probe_at_shards(docs, scratch)
        )


class _LineBatch:
    """A batch of texts split into lines.

    For each line of at least ``min_characters``, ``places`` holds its index in the batch, ``rows`` the index of its
    text and ``keys`` its hash.
    """

    def __init__(self, texts: list[bytes], min_characters: int):
        split = pc.split_pattern(pa.array(texts, pa.binary()), b"\n")
        self._lines = split.flatten().view(pa.string())
        self._counts = np.diff(split.offsets).astype(np.int64)
        keys = pc.ascii_lower(pc.ascii_trim(self._lines, WHITESPACE))
        self.places = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_characters)
        self.rows = lengths_to_run_ids(self._counts)[self.places]
        digests = map(
            xxhash.xxh3_128_digest, keys.take(self.places).view(pa.binary()).to_pylist()
        )
        self.keys = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)

    def distinct_keys(self) -> pa.Array:
        order = np.lexsort((*self.keys.T, self.rows))
        order = order[run_start_mask(*self.keys[order].T, self.rows[order])]
        keys = to_struct_array(
            hash=self.keys[order, 0], fingerprint=self.keys[order, 1]
        )
        return to_list_array(
            keys, np.bincount(self.rows[order], minlength=len(self._counts))
        )

    def without(self, drop_mask: np.ndarray) -> pa.Array:
        keep_mask = np.ones(len(self._lines), bool)
        keep_mask[self.places[drop_mask]] = False
        n_dropped = np.bincount(self.rows[drop_mask], minlength=len(self._counts))
        text = pc.binary_join(
            to_list_array(self._lines.filter(keep_mask), self._counts - n_dropped), "\n"
        )
        return to_struct_array(text=text, n_lines=self._counts, n_dropped=n_dropped)


class _IndexShard:
    """An index shard deserialized from one row. The second 64 bits of each key serve as its fingerprint."""

    def __init__(self, row: dict):
        arrays = (
            np.frombuffer(row[name], dtype) for name, dtype in _ARRAY_TYPES.items()
        )
        level_sizes, bits, self.fingerprints, self.counts, self.owners = arrays
        self.function = PerfectHash(level_sizes, bits)

    @staticmethod
    def pack(lines: pa.Table) -> pa.Table:
        keys = _to_key_matrix(lines)
        doc_counts = lines["holders"].to_numpy()
        perfect_hash = PerfectHash.build(keys)
        order = np.argsort(perfect_hash.numbers(keys))
        counts = doc_counts.clip(max=2**32 - 1)[order]
        owners = lines["owner"].to_numpy()[order]
        arrays = (
            perfect_hash.level_sizes,
            perfect_hash.bits,
            keys[order, 1],
            counts,
            owners,
        )
        packed = {
            name: [array.astype(dtype).tobytes()]
            for (name, dtype), array in zip(_ARRAY_TYPES.items(), arrays)
        }
        return pa.table(
            {"shard": lines["shard"][:1], "hits": [doc_counts.sum()], **packed}
        )

    def drops(
        self, keys: np.ndarray, ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of the (line key, document id) pairs whose line should be dropped."""
        slots = self.function.numbers(keys)
        in_index = (slots >= 0) & (self.fingerprints[slots] == keys[:, 1])
        return (
            in_index
            & (self.counts[slots] >= min_documents)
            & (self.owners[slots] != ids)
        )


@dataclass(frozen=True)
class _RepeatedLineIndex:
    shards: DataFrame
    shard_count: int
    size: int
    min_characters: int
    min_documents: int

    def probe_in_place(self, docs: DataFrame) -> DataFrame:
        shard_count = self.shard_count
        min_documents = self.min_documents
        shards = BroadcastValue(
            docs.sparkSession,
            {
                row["shard"]: _IndexShard(row)
                for row in self.shards.toArrow().to_pylist()
            },
        )

        def compute_drop_mask(lines: _LineBatch, ids: pa.Array) -> np.ndarray:
            drop_mask = np.zeros(len(lines.keys), bool)
            shard_ids = lines.keys[:, 0] % shard_count
            ids = ids.to_numpy()[lines.rows]
            for shard_id, shard in shards.value.items():
                indices = np.flatnonzero(shard_ids == shard_id)
                drop_mask[indices] = shard.drops(
                    lines.keys[indices], ids[indices], min_documents
                )
            return drop_mask

        return self._cleaned(docs, compute_drop_mask, _non_null_doc_id())

    def probe_at_shards(self, docs: DataFrame, scratch: Folder) -> DataFrame:
        min_documents = self.min_documents
        key_col = unique_column_name(docs, "row")
        drops_col = unique_column_name(docs, "lost")

        def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
            drop_mask = _IndexShard(shard.to_pylist()[0]).drops(
                _to_key_matrix(probes), probes["id"].to_numpy(), min_documents
            )
            return probes.filter(drop_mask).select(["id", "text_hash", "fingerprint"])

        def compute_drop_mask(lines: _LineBatch, fingerprints: pa.Array) -> np.ndarray:
            drop_sets = [
                set(row_fingerprints or ())
                for row_fingerprints in fingerprints.to_pylist()
            ]
            return np.array(
                [
                    key in drop_sets[row]
                    for row, key in zip(lines.rows, lines.keys[:, 1].tolist())
                ],
                bool,
            )

        # Include the text hash in the join key to distinguish rows that share an id.
        join_key = _non_null_doc_id().alias("id"), F.xxhash64("text").alias("text_hash")
        probes = staged(
            docs.select(*join_key, _explode_line_keys(self.min_characters)), scratch
        )

        # Handle skew from very frequent lines: replicate each shard by its expected probe count and salt the probes.
        expected_probes = F.col("hits") + probes.count() / self.shard_count
        shards = self.shards.withColumn(
            "copies", F.ceil(expected_probes / PROBES_PER_TASK)
        )
        replicas = shards.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
        )
        replica_counts = staged(shards.select("shard", "copies"), scratch)
        salted_probes = probes.withColumn("shard", _shard_id(self.shard_count)).join(
            replica_counts, "shard"
        )
        salted_probes = salted_probes.withColumn(
            "copy", F.pmod(F.xxhash64("id", "text_hash"), "copies")
        )
        cogrouped = salted_probes.groupBy("shard", "copy").cogroup(
            replicas.groupBy("shard", "copy")
        )
        drops = cogrouped.applyInArrow(
            probe_shard, "id bigint, text_hash bigint, fingerprint bigint"
        )
        drops_by_row = staged(
            drops.groupBy(F.struct("id", "text_hash").alias(key_col)).agg(
                F.collect_set("fingerprint").alias(drops_col)
            )
        )
        docs_with_drops = docs.join(
            drops_by_row, F.struct(*join_key) == F.col(key_col), "left"
        )
        return self._cleaned(docs_with_drops, compute_drop_mask, F.col(drops_col)).drop(
            key_col, drops_col
        )

    def _cleaned(
        self, docs: DataFrame, drop_mask_fn: Callable, mask_input: Column
    ) -> DataFrame:
        min_characters = self.min_characters

        def clean(texts: list[bytes], values: pa.Array) -> pa.Array:
            lines = _LineBatch(texts, min_characters)
            return lines.without(drop_mask_fn(lines, values))

        return with_struct_fields(
            docs, make_text_udf(clean, _CLEANED)("text", mask_input)
        )


def _build_index(
    docs: DataFrame, min_characters: int, min_documents: int, scratch: Folder
) -> _RepeatedLineIndex:
    line_keys = docs.select(
        _non_null_doc_id().alias("id"), _explode_line_keys(min_characters)
    )
    key_counts = line_keys.groupBy("hash", "fingerprint").agg(
        F.count("*").alias("holders"), F.max("id").alias("owner")
    )
    # A line that appears in only one document is never dropped, so it does not need to be indexed.
    repeated_keys = staged(key_counts.filter(F.col("holders") > 1), scratch)
    key_count = repeated_keys.count()
    shard_count = max(1, ceil(key_count / KEYS_PER_SHARD))
    keys_by_shard = repeated_keys.withColumn("shard", _shard_id(shard_count)).groupBy(
        "shard"
    )
    shards = staged(
        keys_by_shard.applyInArrow(_IndexShard.pack, _SHARD_SCHEMA), scratch
    )
    return _RepeatedLineIndex(
        shards, shard_count, key_count, min_characters, min_documents
    )


def _explode_line_keys(min_characters: int) -> Column:
    keys_udf = make_text_udf(
        lambda texts: _LineBatch(texts, min_characters).distinct_keys(),
        "array<struct<hash: bigint, fingerprint: bigint>>",
    )
    return F.inline(keys_udf("text"))


def _non_null_doc_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63)))


def _shard_id(shard_count: int) -> Column:
    return F.pmod("hash", F.lit(shard_count)).cast("int")


def _to_key_matrix(table: pa.Table) -> np.ndarray:
    return np.column_stack([table["hash"].to_numpy(), table["fingerprint"].to_numpy()])
