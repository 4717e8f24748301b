"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

Identical sets are deduplicated first. Each remaining set is sketched, and sets whose sketches agree on a band share
an LSH bucket. Buckets are never expanded into all their pairs:

1. Each member is compared only with the bucket's hub, which connects n near duplicates in about n comparisons.
2. If the members still span several components, ``find_connecting_edges`` runs an exact search for further edges.

Every edge is verified against the words of both full texts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.bridges import find_connecting_edges
from orderloom.llm.columns import broadcast_if_small, unique_column_name, make_text_udf
from orderloom.llm.similarity import Similarity
from orderloom.operators.components import connected_components
from orderloom.operators.joins import prepare_for_skew_join
from orderloom.runtime import create_scratch_folder, repartition_if_small, staged
from orderloom.sources.files import Folder


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every input row.

    ``component_id`` is the smallest id in the row's connected component of near duplicates, and that document is
    marked ``kept``. Texts that are null or have no words match nothing. Rows with a null id also match nothing; they
    are kept and have a null component. Rows with the same id share a component. Texts are never truncated, other
    columns are ignored, and empty input produces empty output.
    """
    docs = repartition_if_small(docs.select(F.col("doc_id").cast("bigint"), "text"))
    sketch_udf = make_text_udf(
        similarity.sketches,
        "struct<n_shingles: bigint, digest: binary, bands: array<bigint>>",
    )
    with create_scratch_folder(docs.sparkSession) as scratch:
        sketches = staged(
            docs.select("doc_id", sketch_udf("text").alias("sketch")).select(
                "doc_id", "sketch.*"
            ),
            scratch,
        )
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        aggregations = (
            F.min("doc_id").alias("node"),
            F.count("*").alias("rows"),
            F.first("bands").alias("bands"),
        )
        shingle_sets = staged(
            valid_sketches.groupBy("digest").agg(*aggregations), scratch
        )
        exact_edges = valid_sketches.join(
            shingle_sets.filter("rows > 1"), "digest"
        ).selectExpr("node AS a", "doc_id AS b")

        buckets = _build_lsh_buckets(shingle_sets, scratch)
        nodes = staged(
            buckets.select(
                F.explode(F.array("node", "hub")).alias("doc_id")
            ).distinct(),
            scratch,
        )
        texts = staged(
            docs.join(broadcast_if_small(nodes), "doc_id", "left_semi").distinct(),
            scratch,
        )
        hub_pairs = buckets.selectExpr("hub AS a", "node AS b").distinct()
        hub_components = connected_components(
            _confirmed(hub_pairs, texts, similarity), scratch
        )
        unresolved = _find_unresolved_nodes(buckets, hub_components, scratch).join(
            texts.toDF("node", "text"), "node"
        )
        connecting_edges = _confirmed(
            find_connecting_edges(unresolved, similarity, scratch), texts, similarity
        )

        components = connected_components(
            exact_edges.union(hub_components.toDF("a", "b")).union(connecting_edges),
            scratch,
        )
        min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
        labels = components.join(
            prepare_for_skew_join(min_ids), "component"
        ).selectExpr("node AS doc_id", "smallest")
        groups = sketches.join(labels, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("smallest", "doc_id").alias("component_id"),
        )
        return staged(groups).withColumn(
            "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with all their columns."""
    id_col = unique_column_name(docs, "copy")
    duplicates = (
        find_near_duplicate_groups(docs, similarity)
        .filter("NOT kept")
        .select(F.col("doc_id").alias(id_col))
    )
    return docs.join(
        broadcast_if_small(duplicates), F.col("doc_id") == F.col(id_col), "left_anti"
    )


def _build_lsh_buckets(shingle_sets: DataFrame, scratch: Folder) -> DataFrame:
    """Return ``(band, hub, node)`` for every non-hub member of each bucket.

    The hub is the member with the most collisions across all its buckets. In a cluster of edited copies, this is
    the one closest to the original, so most of the cluster's buckets share the same hub.
    """
    members = shingle_sets.select("node", F.explode("bands").alias("band"))
    band_collisions = (
        members.groupBy("band")
        .agg((F.count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    candidates = staged(
        members.join(prepare_for_skew_join(band_collisions), "band"), scratch
    )
    node_collisions = candidates.groupBy("node").agg(F.sum("others").alias("met"))
    hubs = (
        candidates.join(node_collisions, "node")
        .groupBy("band")
        .agg(F.max(F.struct("met", "node"))["node"].alias("hub"))
    )
    return staged(
        candidates.join(prepare_for_skew_join(hubs), "band")
        .filter("node <> hub")
        .select("band", "hub", "node"),
        scratch,
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Filter candidate pairs ``(a, b)`` to verified near duplicates."""
    # Join the hub side last, when the rows are wide enough for Spark to detect and split a skewed partition.
    for side in ("b", "a"):
        pairs = prepare_for_skew_join(pairs).join(
            texts.toDF(side, f"text_{side}").hint("merge"), side
        )
    return pairs.filter(
        make_text_udf(similarity.confirms, "boolean")("text_a", "text_b")
    ).select("a", "b")


def _find_unresolved_nodes(
    buckets: DataFrame, components: DataFrame, scratch: Folder
) -> DataFrame:
    """Return ``(node, component)`` for nodes that share a bucket with a non-hub member of another component."""
    labeled = buckets.join(components, "node", "left")
    members = staged(
        labeled.select(
            "band", "node", F.coalesce("component", "node").alias("component")
        ),
        scratch,
    )
    mixed_buckets = (
        members.groupBy("band")
        .agg((F.min("component") < F.max("component")).alias("divided"))
        .filter("divided")
    )
    return (
        members.join(prepare_for_skew_join(mixed_buckets), "band", "left_semi")
        .select("node", "component")
        .distinct()
    )
