"""Exact similarity join for near-duplicates across connected components, without listing all pairs in a cluster.

Prefix and size filtering require near-duplicates to share one of their rarest shingles and to be within each other's
size bound. This prunes sets that share only boilerplate or merely resemble a large cluster. The remaining sets form
candidate pools, compared block by block with matrix multiplication. Each task emits only a spanning forest of edges.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.arrays import to_list_array, lengths_to_run_ids, run_start_mask
from orderloom.llm.columns import make_text_udf
from orderloom.llm.similarity import Similarity
from orderloom.operators.joins import prepare_for_skew_join
from orderloom.runtime import staged
from orderloom.sources.files import Folder

SHINGLES_PER_BLOCK = 2**20

# Per-set overhead, in shingles, counted against block capacity. This also bounds the number of sets per block.
_ROOM_PER_SET = 512
_LEAST_FILLING = 1 / 32
_CELLS_PER_PRODUCT = 2**22


def find_connecting_edges(
    texts: DataFrame, similarity: Similarity, scratch: Folder
) -> DataFrame:
    """Return near-duplicate edges ``(a, b)`` among ``(node, component, text)`` rows.

    The result is a subset of all near-duplicate pairs that yields the same connected components.
    """
    shingle_udf = make_text_udf(
        lambda batch: to_list_array(*similarity.hashed_sets(batch)), "array<bigint>"
    )
    sets = texts.select(
        "node",
        "component",
        F.xxhash64("text").alias("version"),
        shingle_udf("text").alias("shingles"),
    )
    sets = staged(
        sets.withColumn("size", F.array_size("shingles").cast("bigint")), scratch
    )
    members = staged(
        _build_candidate_pools(
            staged(_build_prefix_index(sets, similarity), scratch), scratch
        ),
        scratch,
    )

    candidates = staged(
        members.drop("size").join(
            prepare_for_skew_join(_compute_tile_grids(members)), "pool"
        ),
        scratch,
    )
    candidates = candidates.join(sets.hint("merge"), "node")

    def group_by_tile(df: DataFrame, block_axis: str, replica_axis: str):
        block = F.pmod(F.xxhash64("node"), f"{block_axis}s").alias(block_axis)
        replicas = F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1)).alias(
            replica_axis
        )
        # Both sides of the cogroup come from the same DataFrame, so alias the columns to avoid ambiguous references.
        aliased_cols = (
            F.col(name).alias(name)
            for name in ("pool", "node", "component", "shingles")
        )
        return df.select(block, replicas, *aliased_cols).groupBy(
            "pool", "row", "column"
        )

    tiles = group_by_tile(candidates.filter("seeks"), "row", "column").cogroup(
        group_by_tile(candidates, "column", "row")
    )
    return tiles.applyInArrow(
        lambda probes, targets: _find_similar_pairs(probes, targets, similarity),
        "a bigint, b bigint",
    )


def _build_prefix_index(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(shingle, node, component, size, reach)`` for each shingle in a set's prefix.

    The prefix holds the shingles that could be the rarest one shared with a near-duplicate. The overlap of two sets
    is bounded by the suffix starting at their rarest shared shingle. ``reach`` is the largest set size for which
    that overlap still meets the threshold. Shingles that occur in only one component rank as the rarest.
    """
    numerator, denominator = similarity.ratio
    postings = sets.select(
        "node", "component", "version", "size", F.explode("shingles").alias("shingle")
    )
    spans_components = (F.min("component") < F.max("component")).alias("crosses")
    counts = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), spans_components)
        .filter("crosses")
    )
    frequency_window = Window.partitionBy("node", "version").orderBy(
        F.desc("holders"), "shingle"
    )
    suffix_length = F.row_number().over(frequency_window).cast("bigint")
    ranked = postings.join(
        prepare_for_skew_join(counts).hint("merge"), "shingle"
    ).withColumn("onwards", suffix_length)
    return ranked.filter(f"onwards * {denominator} >= size * {numerator}").selectExpr(
        "shingle",
        "node",
        "component",
        "size",
        f"onwards * {denominator + numerator} div {numerator} - size AS reach",
    )


def _build_candidate_pools(prefix_index: DataFrame, scratch: Folder) -> DataFrame:
    """Return ``(pool, node, size, seeks)``. Every near-duplicate pair shares a pool in which at least one is a probe.

    For each shingle, the sets outside its largest component are probes (``seeks``), and each side is filtered by the
    other's minimum size and maximum reach. The pool id is the shingle's smallest probe node, so most shingles of a
    cluster map to the same pool.
    """
    bounds = F.min("size").alias("other_size"), F.max("reach").alias("other_reach")
    size_filter = "size <= other_reach AND other_size <= reach"
    component_stats = prefix_index.groupBy("shingle", "component").agg(
        F.count("*").alias("sets"), *bounds
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(F.struct("sets", "component"))["component"].alias("largest"),
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    candidates = prefix_index.join(
        prepare_for_skew_join(shingle_stats), "shingle"
    ).filter(size_filter)
    candidates = staged(
        candidates.selectExpr(*prefix_index.columns, "component <> largest AS seeks"),
        scratch,
    )
    probe_stats = (
        candidates.filter("seeks")
        .groupBy("shingle")
        .agg(F.min("node").alias("pool"), *bounds)
    )
    pooled = candidates.join(prepare_for_skew_join(probe_stats), "shingle").filter(
        f"seeks OR {size_filter}"
    )
    return pooled.groupBy("pool", "node").agg(
        F.max("size").alias("size"), F.bool_or("seeks").alias("seeks")
    )


def _compute_tile_grids(members: DataFrame) -> DataFrame:
    """Compute each pool's number of blocks for its probes (``rows``) and for all of its sets (``columns``).

    Blocks are shrunk if full-size blocks would produce fewer tiles than there are shuffle partitions.
    """
    load = (F.col("size") + _ROOM_PER_SET) / SHINGLES_PER_BLOCK
    pools = members.groupBy("pool").agg(
        F.sum(F.when(F.col("seeks"), load)).alias("rows"), F.sum(load).alias("columns")
    )
    num_full_tiles = pools.agg(F.sum(F.col("rows") * F.col("columns"))).first()[0] or 0
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fill_factor = float(
        np.clip(np.sqrt(num_full_tiles / num_partitions), _LEAST_FILLING, 1)
    )
    return pools.withColumns(
        {name: F.ceil(F.col(name) / fill_factor) for name in ("rows", "columns")}
    )


def _find_similar_pairs(
    probes: pa.Table, targets: pa.Table, similarity: Similarity
) -> pa.Table:
    tile = pa.concat_tables([probes, targets], promote_options="default")
    num_probes = len(probes)
    nodes = tile["node"].to_numpy()
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    labels = np.unique(tile["component"].to_numpy(), return_inverse=True)[1]
    overlaps = _count_intersections(
        pc.list_flatten(tile["shingles"]).to_numpy(), sizes, labels, num_probes
    )
    is_similar = similarity.is_met(
        overlaps, sizes[:num_probes, None] + sizes[num_probes:]
    )
    edges = []
    for probe in np.flatnonzero(is_similar.any(axis=1)):
        matches = num_probes + np.flatnonzero(
            is_similar[probe] & (labels[num_probes:] != labels[probe])
        )
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        labels[np.isin(labels, matched_labels)] = labels[probe]
        edges += [(probe, target) for target in matches[first_indices]]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"a": nodes[endpoints[:, 0]], "b": nodes[endpoints[:, 1]]})


def _count_intersections(
    shingles: np.ndarray, sizes: np.ndarray, labels: np.ndarray, num_probes: int
) -> np.ndarray:
    """Count the shingles shared by each of the first ``num_probes`` sets and each remaining set.

    Counts are only valid for pairs with different labels.
    """
    order = np.argsort(shingles)
    set_ids = lengths_to_run_ids(sizes)[order]
    columns = np.cumsum(run_start_mask(shingles[order]))
    spans_components = (
        np.bincount(columns[run_start_mask(columns, labels[set_ids])])[columns] > 1
    )
    set_ids = set_ids[spans_components]
    columns = np.cumsum(run_start_mask(columns[spans_components])) - 1

    overlaps = np.zeros((num_probes, len(sizes) - num_probes), np.int64)
    width = max(1, _CELLS_PER_PRODUCT // len(sizes))
    chunk_starts = np.flatnonzero(run_start_mask(columns // width))[1:]
    for row_indices, col_indices in zip(
        np.split(set_ids, chunk_starts), np.split(columns % width, chunk_starts)
    ):
        incidence = np.zeros((len(sizes), col_indices.max(initial=0) + 1), np.float32)
        incidence[row_indices, col_indices] = 1
        overlaps += (incidence[:num_probes] @ incidence[num_probes:].T).astype(np.int64)
    return overlaps
