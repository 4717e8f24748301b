"""Connected components for rows that are transitively linked by shared values."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import prepare_for_skew_join
from orderloom.runtime import create_scratch_folder, staged
from orderloom.sources.files import Folder

# Once the contracted graph has at most this many edges (16 bytes each), a single task finishes labelling it.
EDGES_PER_TASK = 1_000_000


def build_shared_value_edges(values: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` that connect ``(node, value)`` rows with the same value.

    Each node is linked to the smallest node with that value, so a value shared by n nodes needs only O(n) edges.
    """
    hubs = values.groupBy("value").agg(
        F.min("node").alias("a"), F.count("*").alias("nodes")
    )
    # Use a sort-merge join: neither side has a known size bound, and Spark underestimates the output of an explode.
    joined_df = values.join(
        prepare_for_skew_join(hubs.where(F.col("nodes") > 1)).hint("merge"), "value"
    )
    return (
        joined_df.where(F.col("a") != F.col("node"))
        .select("a", F.col("node").alias("b"))
        .distinct()
    )


def connected_components(
    edges: DataFrame, output_folder: Folder | None = None
) -> DataFrame:
    """Return ``(node, component)`` for the integer nodes of the edges ``(a, b)``.

    ``component`` is the id of one node in the component. In each pass, every node picks the lowest-ranked of itself
    and its neighbours as its leader, and the graph is contracted. The first pass ranks by id, which collapses the star
    graphs from ``build_shared_value_edges``. Later passes rank by hash, which shrinks any graph by a constant
    factor, so even a long chain takes a logarithmic number of passes (Bögeholz, Brand and Todor, 2020).
    The result is staged in ``output_folder``, and the intermediate tables are deleted.
    """
    with create_scratch_folder(edges.sparkSession) as scratch:
        # A checkpoint would propagate Spark's size estimate, which every join multiplies until planning stalls.
        edges = staged(edges, scratch)
        leader_dfs = []
        while not leader_dfs or edges.count() > EDGES_PER_TASK:
            leader_dfs.append(
                staged(_select_leaders(edges, pass_no=len(leader_dfs)), scratch)
            )
            edges = staged(_contract_edges(edges, leader_dfs[-1]), scratch)
        components = _label_components_locally(edges)
        while leader_dfs:
            joined_df = leader_dfs.pop().join(
                prepare_for_skew_join(components.withColumnRenamed("node", "leader")),
                "leader",
                "left",
            )
            labelled_df = joined_df.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
            components = staged(labelled_df, scratch if leader_dfs else output_folder)
    return components


def _select_leaders(edges: DataFrame, pass_no: int) -> DataFrame:
    def rank_node(node_col: str) -> Column:
        rank = F.xxhash64(F.lit(pass_no), node_col) if pass_no else F.col(node_col)
        return F.struct(rank.alias("rank"), F.col(node_col).alias("leader"))

    leader_candidate = F.least(rank_node("a"), rank_node("b")).alias("best")
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), leader_candidate
    )
    return endpoints.groupBy("node").agg(
        F.min_by("best.leader", "best.rank").alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint)
    leader_cols = ("leader_a", "leader_b")
    return (
        edges.select(
            F.least(*leader_cols).alias("a"), F.greatest(*leader_cols).alias("b")
        )
        .where("a <> b")
        .distinct()
    )


def _label_components_locally(edges: DataFrame) -> DataFrame:
    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edge_array = np.concatenate(
            [np.empty((0, 2), np.int64), *(batch.to_numpy() for batch in batches)]
        )
        nodes, endpoints = np.unique(edge_array.ravel(), return_inverse=True)
        endpoints = endpoints.reshape(-1, 2)
        root = np.arange(len(nodes))
        while len(endpoints):
            np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
        yield pd.DataFrame({"node": nodes, "component": nodes[root]})

    return (
        edges.select("a", "b")
        .coalesce(1)
        .mapInPandas(label_partition, "node bigint, component bigint")
    )
