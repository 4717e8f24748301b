"""Exact top-k inner product search using term-at-a-time scoring.

Queries are partitioned into blocks and candidates into shards. Each task takes one (block, shard) tile, builds an
inverted index of the shard, and accumulates each query's weighted postings into a dense score array. It emits k
results per query, which are then merged into the global top k. Nothing is broadcast or collected.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from orderloom.llm.arrays import lengths_to_offsets, lengths_to_run_ids
from orderloom.runtime import create_scratch_folder, staged

POSTINGS_PER_BLOCK = 2**20
MAX_TASKS = 100_000


def dense_to_sparse(df: DataFrame, key: str, dense: Column) -> DataFrame:
    """Convert dense arrays to sparse ``(id, terms, weights)`` rows, where ``terms`` holds the nonzero indices."""
    dense_df = df.select(F.col(key).alias("id"), dense.alias("dense"))
    indices = F.transform(
        "dense", lambda weight, index: F.when(~weight.eqNullSafe(0), index)
    )
    weights = F.filter("dense", lambda weight: ~weight.eqNullSafe(0))
    return dense_df.select(
        "id", F.array_compact(indices).alias("terms"), weights.alias("weights")
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 10, exclude_self: bool = True
) -> DataFrame:
    """Return ``(query_id, rank, id, score)`` for each query's top ``k`` candidates, or all if there are fewer.

    Both inputs need ``id``, integer ``terms`` and their ``weights``; other columns are ignored. A missing term has
    weight 0, so a candidate with no shared terms scores 0. Ties are broken by ascending id. With ``exclude_self``,
    the candidate with the same id as the query is skipped. Integer weights give exact integer scores, which
    saturate on 64-bit overflow.

    Rows with null or non-finite values, or with arrays of different lengths, are dropped. Rows are deduplicated by
    id, keeping the one with the smallest ``(terms, weights)``. An empty input gives an empty result.
    """
    spark = queries.sparkSession
    is_integral = all(
        isinstance(df.schema["weights"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    weight_type = "bigint" if is_integral else "double"
    with create_scratch_folder(spark) as scratch:
        queries, candidates = (
            staged(_clean_vectors(df, weight_type), scratch)
            for df in (queries, candidates)
        )
        num_blocks = _block_count(queries)
        num_shards = max(
            _block_count(candidates),
            ceil(spark.sparkContext.defaultParallelism / num_blocks),
        )
        num_tasks = min(num_blocks * num_shards, MAX_TASKS)
        tiles = _assign_tiles(
            queries, "block", num_blocks, "shard", num_shards, num_tasks
        ).cogroup(
            _assign_tiles(
                candidates, "shard", num_shards, "block", num_blocks, num_tasks
            )
        )
        tile_results = tiles.applyInArrow(
            lambda block, shard: _search_tile(block, shard, k, exclude_self),
            f"query_id bigint, id bigint, score {weight_type}",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        )
        return staged(
            tile_results.select("query_id", rank.alias("rank"), "id", "score").filter(
                F.col("rank") <= k
            )
        )


def _clean_vectors(vectors: DataFrame, weight_type: str) -> DataFrame:
    valid_df = vectors.select(
        F.col("id").cast("bigint"),
        F.col("terms").cast("array<bigint>"),
        F.col("weights").cast(f"array<{weight_type}>"),
    ).filter(
        F.col("id").isNotNull()
        & (F.array_size("terms") == F.array_size("weights"))
        & F.forall("terms", lambda term: term.isNotNull())
        & F.forall(
            "weights", lambda weight: F.abs(weight.cast("double")) < float("inf")
        )
    )
    return (
        valid_df.groupBy("id")
        .agg(F.min(F.struct("terms", "weights")).alias("vector"))
        .select("id", "vector.*")
    )


def _block_count(vectors: DataFrame) -> int:
    num_postings = vectors.agg(F.sum(F.array_size("terms") + 1)).first()[0] or 1
    return ceil(num_postings / POSTINGS_PER_BLOCK)


def _assign_tiles(
    vectors: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
    num_tasks: int,
):
    """Group rows into tiles by id hash, so that frequent terms or vectors do not cause skew."""
    replicated_df = vectors.select(
        "*",
        F.pmod(F.xxhash64("id"), F.lit(num_buckets)).cast("int").alias(bucket_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
    )
    return replicated_df.repartition(num_tasks, "block", "shard").groupBy(
        "block", "shard"
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    query_ids, query_sizes, query_terms, query_weights = _flatten_vectors(block)
    ids, sizes, terms, weights = _flatten_vectors(shard.sort_by("id"))
    may_overflow = (
        weights.dtype.kind == "i"
        and _max_l2_norm(query_weights, query_sizes) * _max_l2_norm(weights, sizes)
        > 2**62
    )

    term_order = np.argsort(terms, kind="stable")
    terms, candidate_indices, weights = (
        terms[term_order],
        lengths_to_run_ids(sizes)[term_order],
        weights[term_order],
    )
    posting_starts = np.searchsorted(terms, query_terms)
    posting_ends = np.searchsorted(terms, query_terms, "right")
    offsets = lengths_to_offsets(query_sizes)

    def accumulate_scores(query_slice: slice, dtype: np.dtype) -> np.ndarray:
        scores = np.zeros(len(ids), dtype)
        for start, end, weight in zip(
            posting_starts[query_slice],
            posting_ends[query_slice],
            query_weights[query_slice].astype(dtype),
        ):
            np.add.at(scores, candidate_indices[start:end], weight * weights[start:end])
        return scores

    result_ids, result_scores = [], []
    for query_id, query_slice in zip(query_ids, map(slice, offsets, offsets[1:])):
        scores = accumulate_scores(query_slice, weights.dtype)
        if may_overflow:
            approx_scores = accumulate_scores(query_slice, np.dtype(float))
            scores = np.select(
                [approx_scores >= 2.0**63, approx_scores <= -(2.0**63)],
                [2**63 - 1, 1 - 2**63],
                scores,
            )
        top_indices = _top_k_indices(scores, k + exclude_self)
        top_indices = (
            top_indices[ids[top_indices] != query_id][:k]
            if exclude_self
            else top_indices
        )
        result_ids.append(ids[top_indices])
        result_scores.append(scores[top_indices])
    return pa.table(
        {
            "query_id": np.repeat(
                query_ids, np.fromiter(map(len, result_ids), np.int64)
            ),
            "id": np.concatenate([ids[:0], *result_ids]),
            "score": np.concatenate([weights[:0], *result_scores]),
        }
    )


def _flatten_vectors(vectors: pa.Table) -> list[np.ndarray]:
    terms = vectors["terms"]
    weights = vectors["weights"]
    columns = (
        vectors["id"],
        pc.list_value_length(terms),
        pc.list_flatten(terms),
        pc.list_flatten(weights),
    )
    return [column.to_numpy() for column in columns]


def _max_l2_norm(weights: np.ndarray, sizes: np.ndarray) -> float:
    return np.sqrt(
        np.bincount(lengths_to_run_ids(sizes), weights.astype(float) ** 2).max(
            initial=0
        )
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, highest first, using ``np.partition`` to avoid a full sort."""
    indices = np.arange(len(scores))
    if len(scores) > k:
        threshold = np.partition(scores, -k)[-k]
        indices = np.concatenate(
            [indices[scores > threshold], indices[scores == threshold]]
        )[:k]
    return indices[np.lexsort((indices, -scores[indices]))]
