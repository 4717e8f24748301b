"""Mix sources to target weights by allocating token budgets down a hierarchy such as domain, language, source."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from math import floor, isfinite
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, as_column
from orderloom.llm.columns import unique_column_name
from orderloom.runtime import create_scratch_folder, staged
from orderloom.sources.files import Folder

WILDCARD = "*"


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and size of a data mixture.

    ``weights`` maps a node's path from the root to its weight relative to its siblings, e.g. ``("web",): 3`` or
    ``(WILDCARD, "en"): 2``. The matching path with the fewest wildcards applies, and unmatched nodes default to 1.
    The total budget is ``tokens`` if set, otherwise the corpus token count times ``share``. No leaf is sampled for
    more than ``max_epochs`` epochs.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        values = (*self.weights.values(), self.tokens or 0, self.share, self.max_epochs)
        if not all(isfinite(value) and value >= 0 for value in values):
            raise ValueError(
                "Weights, tokens, share and epochs must be finite and not negative"
            )


@dataclass(frozen=True)
class Mixture:
    """The sampled documents and per-leaf statistics of a mixture.

    ``documents`` has one row for each time a document is sampled, with a zero-based ``epoch``. ``leaves`` has each
    leaf's ``path``, its ``documents`` and ``tokens`` counts in the corpus, and its ``budget``.
    """

    documents: DataFrame
    leaves: DataFrame


def mix_sources(
    docs: DataFrame,
    levels: Sequence[ColumnOrName],
    tokens: ColumnOrName,
    config: MixtureConfig,
) -> Mixture:
    """Sample a mixture from ``docs``, using ``levels`` as the hierarchy and ``tokens`` as each document's size.

    A node's budget is split among its children by weight. Budget beyond a child's capacity is redistributed to its
    siblings, and moves up the tree only when they are all exhausted. Each leaf is treated as an unbounded sequence
    of epochs, each a seeded shuffle of its documents, and the mixture takes the shortest prefix that meets the
    budget. Documents are never truncated, so a leaf can exceed its budget by less than the size of its last document.

    A null level value is a regular node. Null or negative token counts are treated as 0, and a leaf with no tokens
    contributes nothing. Rows in a leaf that share a ``doc_id``, including null, are sampled together. Empty input
    produces an empty mixture.
    """
    path = F.array(*(as_column(level).cast("string") for level in levels))
    size = F.greatest(as_column(tokens).cast("bigint"), F.lit(0))
    with create_scratch_folder(docs.sparkSession) as scratch:
        doc_sizes = staged(
            docs.select(path.alias("path"), "doc_id", size.alias("size")), scratch
        )
        aggregations = F.count("*").alias("documents"), F.sum("size").alias("tokens")
        leaf_totals = staged(doc_sizes.groupBy("path").agg(*aggregations), scratch)
        leaf_budgets = leaf_totals.join(
            _allocate_budgets(leaf_totals, len(levels), config), "path"
        ).withColumns(
            {
                "epochs": F.expr("budget div greatest(tokens, 1)"),
                "rest": F.expr("budget % greatest(tokens, 1)"),
            }
        )
        leaf_budgets = staged(leaf_budgets, scratch)
        leaves = staged(
            leaf_budgets.join(
                _find_epoch_cutoffs(doc_sizes, leaf_budgets, config.seed, scratch),
                "path",
                "left",
            )
        )

    # The leaves are materialized, so Spark knows their size: it broadcasts them if small, or else splits skewed keys.
    path_col = unique_column_name(docs, "path")
    rule_col = unique_column_name(docs, "leaf")
    rules = leaves.select(
        F.col("path").alias(path_col), F.struct("epochs", "last_draw").alias(rule_col)
    )
    epochs = F.col(rule_col)["epochs"]
    repeats = (
        epochs
        + F.when(
            _shuffle_key(config.seed, epochs) <= F.col(rule_col)["last_draw"], 1
        ).otherwise(0)
    ).cast("int")
    sampled = docs.join(rules, path == F.col(path_col)).filter(repeats > 0)
    documents = sampled.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), repeats - 1))
    ).drop(path_col, rule_col)
    return Mixture(documents, leaves.select("path", "documents", "tokens", "budget"))


def _allocate_budgets(
    leaf_totals: DataFrame, depth: int, config: MixtureConfig
) -> DataFrame:
    """Return ``(path, budget)`` per leaf by summing capacities bottom-up and allocating budgets top-down."""
    nodes = leaf_totals.select(
        "path", F.floor(F.col("tokens") * config.max_epochs).alias("capacity")
    )
    level_dfs = []
    for level in range(depth, 0, -1):
        parent = F.slice("path", 1, level - 1)
        weight = _node_weight(config.weights, level)
        capacity = F.when(weight > 0, F.col("capacity")).otherwise(0)
        level_dfs.append(
            nodes.withColumns(
                {"parent": parent, "weight": weight, "capacity": capacity}
            )
        )
        nodes = (
            level_dfs[-1]
            .groupBy(F.col("parent").alias("path"))
            .agg(F.sum("capacity").alias("capacity"))
        )

    total_budget = config.tokens
    if total_budget is None:
        total_budget = floor(
            (leaf_totals.agg(F.sum("tokens")).first()[0] or 0) * config.share
        )
    budgets = _water_fill_budgets(
        level_dfs.pop().withColumn("available", F.lit(total_budget).cast("bigint"))
    )
    while level_dfs:
        budgets = _water_fill_budgets(
            level_dfs.pop().join(budgets.toDF("parent", "available"), "parent")
        )
    return budgets


def _node_weight(weights: Mapping[tuple, float], level: int) -> Column:
    weight = F.lit(1.0)
    for path in sorted(
        (path for path in weights if len(path) == level),
        key=lambda path: -path.count(WILDCARD),
    ):
        conditions = (
            F.col("path")[index].eqNullSafe(name)
            for index, name in enumerate(path)
            if name != WILDCARD
        )
        weight = F.when(
            reduce(and_, conditions, F.lit(True)), float(weights[path])
        ).otherwise(weight)
    return weight


def _water_fill_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by weighted water-filling, in order of capacity per weight.

    Rounding is applied to cumulative totals rather than individual shares, so no tokens are lost.
    """
    parent_window = Window.partitionBy("parent")
    ordered_window = parent_window.orderBy(F.try_divide("capacity", "weight"), "path")
    capacity = F.col("capacity")
    weight = F.col("weight")
    available = F.col("available")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    remaining_budget = available - F.sum(capacity).over(running_window)
    remaining_weight = F.sum(weight).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    remaining_weight -= F.sum(weight).over(running_window)
    flagged = children.withColumn(
        "exhausted", capacity * remaining_weight <= remaining_budget * weight
    )

    cumulative_weight = F.sum(F.when(~F.col("exhausted"), weight).otherwise(0.0)).over(
        running_window
    )
    unallocated = available - F.sum(
        F.when(F.col("exhausted"), capacity).otherwise(0)
    ).over(parent_window)
    cumulative_budget = F.zeroifnull(
        F.floor(
            unallocated
            * F.try_divide("open_weight", F.max("open_weight").over(parent_window))
        )
    )
    with_totals = flagged.withColumn("open_weight", cumulative_weight).withColumn(
        "reach", cumulative_budget
    )
    share = F.least(
        F.col("reach") - F.lag("reach", 1, 0).over(ordered_window), capacity
    )
    return with_totals.select(
        "path", F.when(F.col("exhausted"), capacity).otherwise(share).alias("budget")
    )


def _shuffle_key(seed: int, epoch: Column) -> Column:
    """Return a document's pseudorandom sort key for an epoch, in the range [0, 2^62)."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("bigint"), epoch, F.col("doc_id").cast("bigint")), 2
    )


def _find_epoch_cutoffs(
    doc_sizes: DataFrame, leaves: DataFrame, seed: int, scratch: Folder
) -> DataFrame:
    """Return ``(path, last_draw)``, the last shuffle key included in each leaf's partial epoch.

    To avoid fully sorting a leaf of n documents, its shuffle keys are split into sqrt(n) range buckets. The bucket
    totals identify the bucket in which the budget is met, and only that bucket is sorted.
    """
    bucket_width = (F.lit(2**62) / F.ceil(F.sqrt("documents"))).cast("bigint")
    partial_epochs = leaves.filter("rest > 0").select(
        "path", "epochs", "rest", bucket_width.alias("width")
    )
    keyed_docs = doc_sizes.join(partial_epochs, "path").withColumn(
        "draw", _shuffle_key(seed, F.col("epochs"))
    )
    keyed_docs = keyed_docs.withColumn("slice", F.expr("draw div width"))
    cutoff_buckets = staged(_find_cumulative_cutoff(keyed_docs, "slice"), scratch)
    cutoff_keys = _find_cumulative_cutoff(
        keyed_docs.drop("rest").join(cutoff_buckets, ["path", "slice"]), "draw"
    )
    return cutoff_keys.select("path", F.col("draw").alias("last_draw"))


def _find_cumulative_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Return, per path, the ``order_col`` value where cumulative size reaches ``rest``, and the remainder before it."""
    totals = df.groupBy("path", "rest", order_col).agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - F.col("size")
    return (
        totals.withColumn("rest", F.col("rest") - preceding_size)
        .filter("rest BETWEEN 1 AND size")
        .drop("size")
    )
