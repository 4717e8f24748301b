"""Process all saved order report requests in a single run.

The report's joins run once. Equivalent requests are deduplicated, each distinct filter becomes a predicate with
a precompiled pattern, and a single scan of the orders evaluates many predicates. Filters are fetched in batches
and each batch's result is materialized, so query plan size does not grow with the number of filters.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.jobs.order_report import (
    FILTER_COLUMNS,
    REPORT_COLUMNS,
    SORTABLE_COLUMNS,
    TOTAL_HEADERS,
    OrderFilter,
    ReportRequest,
    labelled_orders,
)
from orderloom.operators.frames import union_all
from orderloom.operators.joins import join_aggregates
from orderloom.operators.ordering import (
    SortKey,
    is_descending,
    number_rows,
    sort_key,
    with_sort_columns,
)
from orderloom.operators.paging import TOP_K_ROWS, page_count
from orderloom.runtime import create_scratch_folder, staged
from orderloom.sources.files import Folder
from orderloom.sources.tables import Tables

REPORT_TARGET = "orders"
FILTERS_PER_SCAN = 48

# Bucket the range join by 2 ** _STRETCH_BITS rows, so a row joins only to requests that overlap its bucket.
_STRETCH_BITS = 7

# All result lists share one set of sort columns: each list populates the one that matches its sort type and
# direction, and leaves the others null.
_COMMON_KEYS = {"text_up": "string", "text_down": "string", "number_up": "bigint"}
_COMMON_ORDER = (
    SortKey("text_up"),
    SortKey("text_down", descending=True),
    SortKey("number_up"),
    SortKey("order_id", descending=True),
)
_LOWEST_NUMBER = -(2**63)
_PLACES = "list_id bigint, row_no bigint, order_id bigint"


def compute_request_totals(
    tables: Tables, requests: DataFrame, now: datetime
) -> DataFrame:
    """Return each request's ``refused`` flag and, for valid requests, ``total_items`` and ``total_pages``."""
    with create_scratch_folder(requests.sparkSession) as scratch:
        orders = staged(labelled_orders(tables).select(*FILTER_COLUMNS), scratch)
        totals = _with_totals(
            _prepare_requests(requests, _has_valid_paging(), scratch),
            orders,
            now,
            scratch,
        )
        return staged(
            totals.select("request_id", "refused", "total_items", "total_pages")
        )


def compute_request_pages(
    tables: Tables, requests: DataFrame, now: datetime
) -> DataFrame:
    """Return the rows of each request's page, with ``status`` set to ``listed``.

    An invalid request or an empty page yields a single row with status ``refused`` or ``empty`` and no order.
    """
    has_valid_sort_column = F.isnull("order_by") | F.lower("order_by").isin(
        list(SORTABLE_COLUMNS)
    )
    skip_pagination = F.col("skip_pagination")
    page_size = F.col("items_per_page")
    bounds = {
        "first": F.when(skip_pagination, 1).otherwise(
            (F.col("page") - 1) * page_size + 1
        ),
        "last": F.least(
            "total_items",
            F.when(skip_pagination, None).otherwise(F.col("page") * page_size),
        ),
    }
    status = (
        F.when(F.col("refused"), "refused")
        .when(F.col("first") > F.col("last"), "empty")
        .otherwise("listed")
    )
    has_rows = F.col("status") == "listed"
    buckets = F.sequence(
        F.shiftright("first", _STRETCH_BITS), F.shiftright("last", _STRETCH_BITS)
    )
    with create_scratch_folder(requests.sparkSession) as scratch:
        orders = staged(labelled_orders(tables), scratch)
        prepared = _with_totals(
            _prepare_requests(
                requests, _has_valid_paging() & has_valid_sort_column, scratch
            ),
            orders,
            now,
            scratch,
        )
        prepared = staged(
            prepared.withColumns(bounds).withColumn("status", status), scratch
        )
        ranked_batches = _iter_ranked_lists(orders, prepared.filter(has_rows), now)
        rows = (
            _materialize_batches(
                requests.sparkSession, ranked_batches, _PLACES, scratch.child("places")
            )
            .withColumn("stretch", F.shiftright("row_no", _STRETCH_BITS))
            .join(
                prepared.filter(has_rows).withColumn("stretch", F.explode(buckets)),
                ["list_id", "stretch"],
            )
            .filter(F.col("row_no").between(F.col("first"), F.col("last")))
            .join(orders.select("order_id", *REPORT_COLUMNS), "order_id")
        )
        responses = union_all([rows, prepared.filter(~has_rows)])
        return staged(
            responses.select(
                "request_id", "status", "row_no", *REPORT_COLUMNS, *TOTAL_HEADERS
            )
        )


def _has_valid_paging() -> Column:
    return (
        F.lower("direction").isin("asc", "desc")
        & (F.col("page") >= 1)
        & (F.col("items_per_page") >= 1)
    )


def _prepare_requests(
    requests: DataFrame, is_valid: Column, scratch: Folder
) -> DataFrame:
    """Normalize order report requests, adding a ``filter_id`` per filter and a ``list_id`` per filter and sort."""
    has_range = F.isnotnull("date_from") & F.isnotnull("date_to")
    filter_struct = F.struct(
        F.zeroifnull("company_id").alias("company_id"),
        *(
            F.when(has_range, F.col(name)).alias(name)
            for name in ("date_from", "date_to")
        ),
        F.when(F.trim("search") != "", F.col("search")).alias("search"),
    )
    direction = F.when(F.isnotnull("order_by"), F.lower("direction")).otherwise("asc")
    sort_struct = F.struct(
        F.lower("order_by").alias("order_by"), direction.alias("direction")
    )
    prepared = requests.filter(F.col("target") == REPORT_TARGET).select(
        "request_id",
        (~is_valid.eqNullSafe(True)).alias("refused"),
        *(F.col(name).cast("bigint") for name in ("page", "items_per_page")),
        "skip_pagination",
        filter_struct.alias("filter"),
        sort_struct.alias("sort"),
    )
    for name, keys in (("filter_id", ["filter"]), ("list_id", ["filter", "sort"])):
        prepared = join_aggregates(
            prepared, prepared, keys, F.min("request_id").alias(name)
        )
    return staged(prepared, scratch)


def _iter_batches(parameters: DataFrame) -> Iterator[tuple[Row, ...]]:
    return batched(parameters.toLocalIterator(), FILTERS_PER_SCAN)


def _materialize_batches(
    spark: SparkSession, results: Iterable[DataFrame], shape: str, path: str
) -> DataFrame:
    """Write each batch's result before fetching the next, then read them all back as one DataFrame."""
    Folder(spark, path).create()
    for result in results:
        result.write.mode("append").parquet(path)
    return spark.read.schema(shape).parquet(path)


def _with_totals(
    requests: DataFrame, orders: DataFrame, now: datetime, scratch: Folder
) -> DataFrame:
    def count_matches(batch: Sequence[Row]) -> DataFrame:
        counts = F.array(
            *(
                F.count_if(OrderFilter(**row.filter.asDict()).condition(now))
                for row in batch
            )
        )
        counts_by_id = F.map_from_arrays(
            _long_array_literal(row.filter_id for row in batch), counts
        )
        return orders.agg(counts_by_id.alias("counts")).select(
            F.explode("counts").alias("filter_id", "total_items")
        )

    batches = _iter_batches(
        requests.filter(~F.col("refused")).select("filter_id", "filter").distinct()
    )
    schema = "filter_id bigint, total_items bigint"
    totals = _materialize_batches(
        requests.sparkSession,
        map(count_matches, batches),
        schema,
        scratch.child("totals"),
    )
    total_items = F.when(~F.col("refused"), F.col("total_items"))
    total_pages = F.when(~F.col("refused"), page_count("total_items", "items_per_page"))
    return requests.join(totals, "filter_id", "left").withColumns(
        {"total_items": total_items, "total_pages": total_pages}
    )


def _iter_ranked_lists(
    orders: DataFrame, requests: DataFrame, now: datetime
) -> Iterator[DataFrame]:
    """Yield the ranked rows for each batch of result lists, limited to the row range spanned by their requests."""
    result_lists = requests.groupBy("list_id", "filter", "sort").agg(
        F.min("first").alias("top"), F.max("last").alias("depth")
    )
    for exceeds_top_k in (False, True):
        for batch in _iter_batches(
            result_lists.filter((F.col("depth") > TOP_K_ROWS) == exceeds_top_k)
        ):
            batch_requests = [
                ReportRequest(**row.filter.asDict(), **row.sort.asDict())
                for row in batch
            ]
            matches = _members(orders, batch_requests, now)
            ranked = (
                _rank_all(matches)
                if exceeds_top_k
                else _rank_top_n(matches, max(row.depth for row in batch))
            )
            list_columns = {
                name: _long_array_literal(row[name] for row in batch)[F.col("list_no")]
                for name in ("list_id", "top", "depth")
            }
            rows_in_range = ranked.withColumns(list_columns).filter(
                "row_no BETWEEN top AND depth"
            )
            yield rows_in_range.select(
                "list_id", F.col("row_no").cast("bigint"), "order_id"
            )


def _long_array_literal(numbers: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(f'{number}L' for number in numbers)})")


def _members(
    orders: DataFrame, requests: Sequence[ReportRequest], now: datetime
) -> DataFrame:
    """Return one narrow row per result list and matching order, with the ``_COMMON_ORDER`` sort columns."""
    sort_columns = {
        name: F.lit(None).cast(data_type) for name, data_type in _COMMON_KEYS.items()
    }
    for list_no, request in enumerate(requests):
        if request.sort_column is not None:
            name, value = _generic_sort_key(orders, request)
            sort_columns[name] = F.when(F.col("list_no") == list_no, value).otherwise(
                sort_columns[name]
            )
    matching_lists = F.array(
        *(
            F.when(request.condition(now), list_no)
            for list_no, request in enumerate(requests)
        )
    )
    return (
        orders.withColumn("list_no", F.explode(matching_lists))
        .filter(F.isnotnull("list_no"))
        .select(
            "list_no",
            "order_id",
            *(value.alias(name) for name, value in sort_columns.items()),
        )
    )


def _generic_sort_key(orders: DataFrame, request: ReportRequest) -> tuple[str, Column]:
    descending = is_descending(request.direction)
    numeric_keys = {
        "order_day": F.unix_date("order_day"),
        "delivery_count": F.col("delivery_count"),
    }
    if request.sort_column in numeric_keys:
        # Null dates sort as the lowest value, and bitwise NOT reverses the sort order of integers.
        value = F.coalesce(numeric_keys[request.sort_column], F.lit(_LOWEST_NUMBER))
        return "number_up", F.bitwise_not(value) if descending else value
    return "text_down" if descending else "text_up", sort_key(
        orders, request.sort_column
    ).value


def _rank_top_n(matches: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows of each list. Spark applies the limit within each task, before the shuffle."""
    keyed, ordering = with_sort_columns(matches, _COMMON_ORDER)
    row_no = F.row_number().over(Window.partitionBy("list_no").orderBy(*ordering))
    return keyed.withColumn("row_no", row_no).filter(F.col("row_no") <= limit)


def _rank_all(matches: DataFrame) -> DataFrame:
    """Rank all rows of each list using a single distributed sort with ``list_no`` as the leading key."""
    numbered = number_rows(matches, [SortKey("list_no"), *_COMMON_ORDER]).rows
    # One row per list in the batch, so at most FILTERS_PER_SCAN rows are broadcast.
    offsets = F.broadcast(
        numbered.groupBy("list_no").agg(F.min("row_no").alias("start"))
    )
    return numbered.join(offsets, "list_no").withColumn(
        "row_no", F.col("row_no") - F.col("start") + 1
    )
