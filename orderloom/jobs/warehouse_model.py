"""Train and apply a model that suggests a warehouse for orders that have none.

This is a hierarchical backoff model over increasingly specific contexts: all orders, the selling company, the
account's city, the account. At each level, a warehouse's historical order count is smoothed with its share in the
parent context, so a few orders cannot override a city with plenty of data. Each level is stored as a table, and
both training and scoring use only aggregations and joins, so the model scales to any number of accounts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import prepare_for_skew_join
from orderloom.runtime import checkpoint_df
from orderloom.sources.store import TableStore, Version

# From least to most specific: the column that each level adds to the context, and the weight of the parent
# level's prior, as a pseudo-count of orders.
BACKOFF_LEVELS = {"company_id": 1.0, "city": 1.0, "client_id": 10.0}
OVERALL = "overall"


def train_warehouse_model(
    orders: DataFrame, accounts: DataFrame, store: TableStore
) -> Version:
    """Train on the orders that have a warehouse, and publish the top-scoring warehouse for each context."""
    labelled = orders.filter(F.isnotnull("warehouse_id"))
    counts = checkpoint_df(
        _with_city(
            labelled.groupBy("company_id", "client_id", "warehouse_id").count(),
            accounts,
        )
    )
    top_warehouse = F.min_by(
        "warehouse_id", F.struct(-F.col("score"), "warehouse_id")
    ).alias("warehouse_id")
    overall = counts.groupBy("warehouse_id").agg(F.sum("count").alias("score"))
    tables = {OVERALL: overall.agg(top_warehouse)}
    parent_cols = []
    for column, prior_weight in BACKOFF_LEVELS.items():
        context_cols = [*parent_cols, column]
        scored = _count_orders_by(counts, context_cols).withColumn(
            "score", F.col("orders")
        )
        if parent_cols:
            scored = (
                scored.withColumn("wider", F.struct(*parent_cols))
                .join(
                    prepare_for_skew_join(
                        _compute_warehouse_shares(counts, parent_cols)
                    ),
                    ["wider", "warehouse_id"],
                )
                .withColumn("score", F.col("orders") + prior_weight * F.col("share"))
                # Below this threshold, the parent context's top warehouse wins even with no orders in this context.
                .filter(F.col("score") > prior_weight * F.col("top_share"))
            )
        tables[f"by_{column}"] = scored.groupBy(
            F.struct(*context_cols).alias("context")
        ).agg(top_warehouse)
        parent_cols = context_cols
    return store.publish(tables, rungs=parent_cols)


def suggest_warehouses(
    orders: DataFrame, accounts: DataFrame, model: Version
) -> DataFrame:
    """Return ``order_id`` and ``suggested_warehouse_id``, using the most specific context found in the model."""
    levels = model.state["rungs"]
    scored = _with_city(orders.select("order_id", "company_id", "client_id"), accounts)
    for depth, column in enumerate(levels, 1):
        # A struct join key is null-safe in its fields, so a null company or city matches like any other value.
        lookup = model.read(f"by_{column}").withColumnRenamed(
            "warehouse_id", f"by_{column}"
        )
        scored = scored.withColumn("context", F.struct(*levels[:depth])).join(
            lookup, "context", "left"
        )
    fallback = model.read(OVERALL).scalar()
    suggestion = F.coalesce(*(f"by_{column}" for column in reversed(levels)), fallback)
    return scored.select("order_id", suggestion.alias("suggested_warehouse_id"))


def _with_city(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    return orders.join(accounts.select("client_id", "city"), "client_id", "left")


def _count_orders_by(counts: DataFrame, context_cols: Sequence[str]) -> DataFrame:
    return counts.groupBy(*context_cols, "warehouse_id").agg(
        F.sum("count").alias("orders")
    )


def _compute_warehouse_shares(
    counts: DataFrame, context_cols: Sequence[str]
) -> DataFrame:
    """Compute each warehouse's share of orders per context. Window partitions hold only one row per warehouse."""
    window = Window.partitionBy(*context_cols)
    total = F.sum("orders").over(window)
    return _count_orders_by(counts, context_cols).select(
        F.struct(*context_cols).alias("wider"),
        "warehouse_id",
        (F.col("orders") / total).alias("share"),
        (F.max("orders").over(window) / total).alias("top_share"),
    )
