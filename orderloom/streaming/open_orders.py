"""Incrementally maintain the list of open orders from a stream of deliveries."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderloom.jobs.order_report import count_live_deliveries, is_open, join_dimensions
from orderloom.operators.filters import build_pruning_filter
from orderloom.runtime import create_scratch_folder, staged
from orderloom.sources.store import Draft, TableStore
from orderloom.sources.tables import Tables
from orderloom.streaming.inbox import create_exactly_once_writer

LIVE_ORDERS = "live_orders"
KNOWN_ORDERS = "known_orders"
_OUTPUT_COLUMNS = ("order_id", "card_code", "created_by", "delivery_count")


def track_open_orders(
    deliveries: DataFrame, tables: Tables, store: TableStore
) -> DataStreamWriter:
    """Maintain a running delivery count per reportable order. Each micro-batch upserts only the affected orders.

    Deliveries can be arbitrarily late, so counts could never be evicted from streaming state and are kept in a
    stored table instead. Orders are joined to their dimension tables once, when the stream is set up. Both stored
    tables are clustered by order ID, so a micro-batch reads only the files that may contain its orders.
    """
    known_orders_df = join_dimensions(tables["sales_orders"], tables).select(
        "order_id", "card_code", "created_by", "order_ts"
    )
    setup_draft = store.latest().draft()
    setup_draft.state["clustered_by"] = ["order_id"]
    setup_draft.write({KNOWN_ORDERS: known_orders_df}).publish()

    def upsert_counts(batch_df: DataFrame, draft: Draft) -> None:
        with create_scratch_folder(store.spark) as scratch:
            counts_df = staged(count_live_deliveries(batch_df), scratch)
            pruning_filter = build_pruning_filter(
                "order_id", counts_df.select("order_id")
            )
            orders_df = (
                draft.read(KNOWN_ORDERS)
                .filter(pruning_filter)
                .join(counts_df, "order_id")
            )
            if LIVE_ORDERS in draft:
                orders_df = _add_stored_counts(
                    orders_df, draft.read(LIVE_ORDERS).filter(pruning_filter)
                )
            draft.patch(
                LIVE_ORDERS,
                "order_id",
                orders_df.select(*_OUTPUT_COLUMNS, "order_ts", "under_way"),
            )

    return create_exactly_once_writer(deliveries, store, upsert_counts)


def open_orders(store: TableStore, now: datetime) -> DataFrame:
    """Return the orders that are open at ``now`` (UTC). Fully shipped orders drop out when the date rolls over."""
    return (
        store.latest().read(LIVE_ORDERS).filter(is_open(now)).select(*_OUTPUT_COLUMNS)
    )


def _add_stored_counts(orders_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    previous_df = stored_df.select(
        "order_id", F.struct("delivery_count", "under_way").alias("before")
    )
    totals = {
        "delivery_count": F.col("delivery_count")
        + F.zeroifnull("before.delivery_count"),
        "under_way": F.col("under_way") | F.col("before.under_way").eqNullSafe(True),
    }
    return orders_df.join(previous_df, "order_id", "left").withColumns(totals)
