"""The portal's order report: one labelled row per order, with search, sorting and pagination."""

from collections.abc import Container, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import format_date, local_now
from orderloom.functions.text import label, search_text, format_tagged_id
from orderloom.operators.conform import Field, conform_to_schema, find_width_violations
from orderloom.operators.filters import (
    optional_date_range,
    optional_equals,
    optional_search,
)
from orderloom.operators.frames import create_local_df, union_all
from orderloom.operators.joins import can_broadcast
from orderloom.operators.ordering import (
    SortKey,
    is_descending,
    number_presorted_rows,
    sort_key,
    sort_rows,
)
from orderloom.operators.paging import (
    DEFAULT_PAGE_SIZE,
    TOP_K_ROWS,
    validate_page,
    collect_top_rows_and_count,
    paginate,
    with_page_totals,
)
from orderloom.runtime import checkpoint_df, create_scratch_folder, staged
from orderloom.sources.store import TableStore, Version
from orderloom.sources.tables import Tables

REPORT_TABLES = (
    "sales_orders",
    "deliveries",
    "client_accounts",
    "client_addresses",
    "portal_users",
    "companies",
    "warehouses",
)

# Delivery states that the report treats specially.
SHIPPED, CANCELLED = 2, 3

# Report columns and pagination totals, mapped to their display headers in the portal.
COLUMN_HEADERS = {
    "id": "id",
    "order_label": "N° Pedido",
    "warehouse_label": "Almacén",
    "order_date": "Fecha",
    "order_number": "Número de orden",
    "client_label": "Cliente",
    "delivery_count": "N° Entregas",
    "created_by": "Creado por",
}
TOTAL_HEADERS = {
    "total_pages": "totalPages",
    "page": "page",
    "items_per_page": "itemsPerPage",
    "total_items": "totalItems",
}
REPORT_COLUMNS = tuple(COLUMN_HEADERS)

# Schema of the portal's staging table for the report.
STAGING_FIELDS = (
    Field("id", width=50),
    Field("order_label", width=20),
    Field("warehouse_label", width=20),
    Field("order_date", width=10),
    Field("order_number", width=100),
    Field("client_label", width=255),
    Field("delivery_count", "int"),
    Field("created_by", width=255),
    Field("search_index"),
)

EXPORT = "order_report"
PREPARED = "labelled_orders"
STAGING = "order_report_staging"
QUARANTINE = "order_report_quarantine"

# Columns referenced by the filter predicate.
FILTER_COLUMNS = ("company_id", "order_ts", "under_way", "search_text")

# Date ranges up to this length are selective enough that it pays to semi-join deliveries before aggregating them.
SHORT_RANGE = timedelta(days=31)

# Lookup tables used for labels: table -> (primary key, foreign key on the order, {alias: source column}).
_LABEL_LOOKUPS = {
    "client_accounts": (
        "client_id",
        "client_id",
        {"card_code": "card_code", "card_name": "card_name"},
    ),
    "companies": ("company_id", "account_company", {"prefix": "prefix"}),
    "portal_users": ("user_id", "user_id", {"created_by": "name"}),
    "client_addresses": (
        "address_id",
        "address_id",
        {"address": "address", "project": "project"},
    ),
    "warehouses": (
        "warehouse_id",
        "warehouse_id",
        {"warehouse_code": "warehouse_code"},
    ),
}
_LOOKUP_JOIN_KEYS = tuple(foreign_key for _, foreign_key, _ in _LABEL_LOOKUPS.values())
_LOOKUP_COLUMNS = tuple(
    name for _, _, column_map in _LABEL_LOOKUPS.values() for name in column_map
)

# Order-level fact columns, followed by the report columns that depend on a lookup table.
_FACT_COLUMN_TYPES = {
    "order_id": "bigint",
    "order_number": "string",
    "order_ts": "timestamp_ntz",
    "company_id": "bigint",
    "client_id": "bigint",
    "delivery_count": "bigint",
    "under_way": "boolean",
}
_LOOKUP_DERIVED_COLUMNS = {
    "card_name",
    "warehouse_label",
    "client_label",
    "created_by",
    "search_text",
}

SORTABLE_COLUMNS = {
    alias.lower(): name
    for name, header in COLUMN_HEADERS.items()
    for alias in (name, header)
}


@dataclass(frozen=True)
class OrderFilter:
    """Filter criteria for the order report.

    A ``company_id`` of 0 or ``None`` matches all companies. Unless both dates are set, the report shows only
    open orders: those with a delivery in progress, plus today's orders even if fully shipped.
    """

    company_id: int | None = 0
    date_from: date | None = None
    date_to: date | None = None
    search: str | None = None

    def condition(self, now: datetime) -> Column:
        """Return the filter as a predicate over ``labelled_orders``, as of the UTC time ``now``."""
        has_range = self.date_from is not None and self.date_to is not None
        date_filter = (
            optional_date_range("order_ts", self.date_from, self.date_to)
            if has_range
            else is_open(now)
        )
        company_filter = optional_equals("company_id", self.company_id)
        return (
            company_filter
            & date_filter
            & optional_search("search_text", self.search, is_lower_case=True)
        )


@dataclass(frozen=True)
class ReportRequest(OrderFilter):
    """Filter, sort and pagination parameters for a report request, validated on construction.

    ``order_by`` is a report column name or header (case-insensitive). If omitted, orders are sorted newest first
    regardless of ``direction``.
    """

    page_size: int = DEFAULT_PAGE_SIZE
    page: int = 1
    order_by: str | None = None
    direction: str = "ASC"
    skip_pagination: bool = False

    def __post_init__(self) -> None:
        is_descending(self.direction)
        validate_page(self.page, self.page_size)
        if self.order_by is not None and self.order_by.lower() not in SORTABLE_COLUMNS:
            raise ValueError(f"Unknown sort column {self.order_by!r}")

    @property
    def sort_column(self) -> str | None:
        """The ``labelled_orders`` column to sort by. Dates are sorted at day granularity."""
        name = (
            None if self.order_by is None else SORTABLE_COLUMNS[self.order_by.lower()]
        )
        return "order_day" if name == "order_date" else name


def count_live_deliveries(deliveries: DataFrame) -> DataFrame:
    """Aggregate live deliveries per order into ``delivery_count`` and ``under_way`` (true if any is unshipped).

    A delivery is live if its state is neither null nor cancelled. Orders with no live delivery are omitted.
    """
    state = F.col("state")
    return (
        deliveries.filter(F.col("order_id").isNotNull() & (state != CANCELLED))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("delivery_count"),
            F.bool_or(state != SHIPPED).alias("under_way"),
        )
    )


def is_open(now: datetime) -> Column:
    """Return whether an order with live deliveries is shown when no date range is requested."""
    today = local_now(now).date()
    return F.col("under_way") | optional_date_range("order_ts", today, today)


def join_dimensions(orders: DataFrame, tables: Tables) -> DataFrame:
    """Inner-join orders to their account, the account's company, their user and their address.

    Each dimension is joined on its unique key, so Spark can split the skewed partitions of a very large account.
    """
    account_company = "company_id AS account_company"
    accounts = tables["client_accounts"].selectExpr(
        "client_id", "card_code", "card_name", account_company
    )
    return (
        orders.join(accounts, "client_id")
        .join(
            tables["companies"].selectExpr(account_company, "prefix"), "account_company"
        )
        .join(
            tables["portal_users"].selectExpr("user_id", "name AS created_by"),
            "user_id",
        )
        .join(
            tables["client_addresses"].select("address_id", "address", "project"),
            "address_id",
        )
    )


def labelled_orders(tables: Tables) -> DataFrame:
    """Return all orders eligible for the report, with the report columns and ``search_text``."""
    return _build_report_rows(_get_eligible_orders(tables, OrderFilter()), tables)


def get_filtered_orders(
    tables: Tables, now: datetime, order_filter: OrderFilter = OrderFilter()
) -> DataFrame:
    """Return the labelled orders that match the filter, unsorted."""
    return _build_report_rows(
        _get_eligible_orders(tables, order_filter), tables
    ).filter(order_filter.condition(now))


def build_sort_keys(orders: DataFrame, request: ReportRequest) -> list[SortKey]:
    """Build the request's sort keys, breaking ties by newest order so that pages never overlap."""
    newest_first = SortKey("order_id", descending=True)
    if request.sort_column is None:
        return [newest_first]
    return [sort_key(orders, request.sort_column, request.direction), newest_first]


def list_orders(
    tables: Tables,
    now: datetime,
    request: ReportRequest = ReportRequest(),
    columns: Sequence[str] = REPORT_COLUMNS,
) -> DataFrame:
    """Run a report request as of the UTC time ``now``, returning ``row_no``, ``columns`` and the page totals.

    Pages within ``TOP_K_ROWS`` are ranked and counted in one pass, and labels are built only for the page's rows.
    Shuffle joins carry only the text columns needed to search or sort; the rest are then looked up by id.
    """
    page_end = request.page * request.page_size
    if request.skip_pagination or page_end > TOP_K_ROWS:
        return _paginate(
            _needed(get_filtered_orders(tables, now, request), request, columns),
            request,
            columns,
            costly=True,
        )

    ranking_columns = {request.sort_column, request.search and "search_text"}
    needs_lookups = not _LOOKUP_DERIVED_COLUMNS.isdisjoint(columns)
    defer_lookups = needs_lookups and not can_broadcast(
        *(tables[name] for name in _LABEL_LOOKUPS)
    )
    orders = _get_eligible_orders(tables, request)
    if ranking_columns & _LOOKUP_DERIVED_COLUMNS or (
        needs_lookups and not defer_lookups
    ):
        orders = _with_warehouse(orders, tables)
    orders = _with_labels(orders, ranking_columns).filter(request.condition(now))
    orders = _needed(
        orders,
        request,
        [
            *_FACT_COLUMN_TYPES,
            *(
                _LOOKUP_JOIN_KEYS
                if defer_lookups
                else _LOOKUP_COLUMNS if needs_lookups else ()
            ),
        ],
    )
    rows, total = collect_top_rows_and_count(
        orders, build_sort_keys(orders, request), page_end
    )

    rows = [{**row.asDict(), "row_no": row_no} for row_no, row in enumerate(rows, 1)][
        page_end - request.page_size :
    ]
    rows = _enrich_page(rows, tables) if defer_lookups else rows
    column_types = {
        "row_no": "bigint",
        **_FACT_COLUMN_TYPES,
        **dict.fromkeys(_LOOKUP_COLUMNS, "string"),
    }
    schema = ", ".join(map(" ".join, column_types.items()))
    page = create_local_df(
        orders.sparkSession, [tuple(map(row.get, column_types)) for row in rows], schema
    )
    page = _with_labels(page, columns).select("row_no", *columns)
    return with_page_totals(
        page, F.lit(total), request.page, request.page_size
    ).coalesce(1)


def prepare_report(tables: Tables, store: TableStore) -> DataFrame:
    """Materialize the labelled orders so that ``query_prepared_report`` can serve requests without joins.

    Each file is sorted by timestamp, which lets date range queries skip most Parquet pages.
    """
    return store.publish(
        {PREPARED: labelled_orders(tables).sortWithinPartitions("order_ts")}
    ).read(PREPARED)


def query_prepared_report(
    prepared: DataFrame,
    now: datetime,
    request: ReportRequest,
    columns: Sequence[str] = REPORT_COLUMNS,
) -> DataFrame:
    """Run a request like ``list_orders``, but against the table materialized by ``prepare_report``."""
    return _paginate(
        _needed(prepared.filter(request.condition(now)), request, columns),
        request,
        columns,
        costly=False,
    )


def export_orders(
    tables: Tables, now: datetime, request: ReportRequest, store: TableStore
) -> Version:
    """Publish all pages of the report as sorted Parquet files, using the portal's headers as column names."""
    orders = checkpoint_df(
        _needed(get_filtered_orders(tables, now, request), request, REPORT_COLUMNS)
    )
    rows = sort_rows(orders, build_sort_keys(orders, request)).select(*REPORT_COLUMNS)
    report = with_page_totals(
        rows, F.lit(orders.count()), request.page, request.page_size
    )
    return store.publish(
        {EXPORT: report.withColumnsRenamed(COLUMN_HEADERS | TOTAL_HEADERS)}
    )


def read_export(version: Version) -> DataFrame:
    """Read an exported report, restoring the internal column names and adding the row number as ``row_no``."""
    header_to_name = {
        header: name for name, header in (COLUMN_HEADERS | TOTAL_HEADERS).items()
    }
    return number_presorted_rows(version.read(EXPORT)).withColumnsRenamed(
        header_to_name
    )


def stage_orders(
    tables: Tables, now: datetime, order_filter: OrderFilter, store: TableStore
) -> Version:
    """Load the report into its staging table. Rows that exceed a column width are quarantined, not truncated."""
    report = get_filtered_orders(tables, now, order_filter).select(
        "order_id", *REPORT_COLUMNS
    )
    validated = report.withColumn(
        "violations", find_width_violations(report, STAGING_FIELDS)
    )
    with create_scratch_folder(store.spark) as scratch:
        validated = staged(
            validated.withColumn("fits", F.size("violations") == 0), scratch
        )
        valid_rows = validated.filter("fits")
        invalid_rows = validated.filter("NOT fits").drop("fits")
        return store.publish(
            {
                STAGING: conform_to_schema(valid_rows, STAGING_FIELDS),
                QUARANTINE: invalid_rows,
            }
        )


def explain_exclusions(tables: Tables, now: datetime) -> DataFrame:
    """Return every order with its ``delivery_rows`` and a ``reason``: ``listed`` or the first matching exclusion."""

    def flag_existing_keys(table: str, key: str) -> DataFrame:
        return tables[table].select(key, F.lit(True).alias(f"in_{table}"))

    state = F.col("state")
    deliveries = (
        tables["deliveries"]
        .groupBy("order_id")
        .agg(
            F.count("*").alias("delivery_rows"),
            (F.count_if(state != CANCELLED) > 0).alias("live"),
            (F.count_if(~state.isin(SHIPPED, CANCELLED)) > 0).alias("under_way"),
        )
    )
    accounts = (
        tables["client_accounts"]
        .join(flag_existing_keys("companies", "company_id"), "company_id", "left")
        .select("client_id", "in_companies", F.lit(True).alias("in_client_accounts"))
    )
    reason = (
        F.when(F.isnull("in_client_accounts"), "no_account")
        .when(F.isnull("in_client_addresses"), "no_address")
        .when(F.isnull("in_portal_users"), "no_user")
        .when(F.isnull("in_companies"), "no_company")
        .when(F.isnull("delivery_rows"), "no_delivery")
        .when(~F.col("live"), "no_live_delivery")
        .when(is_open(now), "listed")
        .otherwise("shipped")
    )
    return (
        tables["sales_orders"]
        .join(deliveries, "order_id", "left")
        .join(accounts, "client_id", "left")
        .join(
            flag_existing_keys("client_addresses", "address_id"), "address_id", "left"
        )
        .join(flag_existing_keys("portal_users", "user_id"), "user_id", "left")
        .select(
            "order_id",
            "company_id",
            reason.alias("reason"),
            F.zeroifnull("delivery_rows").alias("delivery_rows"),
        )
    )


def _get_eligible_orders(tables: Tables, order_filter: OrderFilter) -> DataFrame:
    """Return orders with a live delivery and all required dimensions, a superset of those ``order_filter`` matches.

    Deliveries are aggregated before the join, so multiple deliveries do not duplicate an order.
    """
    orders = tables["sales_orders"]
    deliveries = tables["deliveries"]
    if (
        order_filter.date_from
        and order_filter.date_to
        and order_filter.date_to - order_filter.date_from <= SHORT_RANGE
    ):
        orders = orders.filter(
            optional_date_range(
                "order_ts", order_filter.date_from, order_filter.date_to
            )
        )
        counts = count_live_deliveries(deliveries.join(orders, "order_id", "left_semi"))
    else:
        # Use a sort-merge join: both sides scale with order volume and the counts are already partitioned by order.
        counts = count_live_deliveries(deliveries).hint("merge")
    return join_dimensions(orders.join(counts, "order_id"), tables)


def _with_warehouse(orders: DataFrame, tables: Tables) -> DataFrame:
    return orders.join(
        tables["warehouses"].select("warehouse_id", "warehouse_code"),
        "warehouse_id",
        "left",
    )


@cache
def _labels() -> dict[str, Column]:
    base_labels = {
        "id": format_tagged_id("order_id", "order"),
        "order_label": label("# ", F.col("order_id")),
        "order_day": F.col("order_ts").cast("date"),
        "order_date": format_date("order_ts"),
    }
    warehouse = label(F.col("prefix"), " - ", F.col("warehouse_code"))
    client = label(
        F.col("card_code"),
        " - ",
        F.col("address"),
        " (",
        F.coalesce("project", F.lit("Default")),
        ")",
    )
    # Saved searches depend on this exact layout, including the repeated label and the empty sixth field.
    search_fields = (
        *[base_labels["order_label"]] * 2,
        warehouse,
        base_labels["order_date"],
        "order_number",
        F.lit(""),
        "created_by",
    )
    return {
        **base_labels,
        "warehouse_label": warehouse,
        "client_label": client,
        "search_text": F.lower(search_text(*search_fields)),
    }


def _with_labels(orders: DataFrame, label_names: Container[str]) -> DataFrame:
    return orders.withColumns(
        {name: expr for name, expr in _labels().items() if name in label_names}
    )


def _build_report_rows(eligible_orders: DataFrame, tables: Tables) -> DataFrame:
    labelled = _with_warehouse(eligible_orders, tables).withColumns(_labels())
    return labelled.select(
        "order_id",
        "order_day",
        "client_id",
        "card_name",
        *FILTER_COLUMNS,
        *REPORT_COLUMNS,
    )


def _enrich_page(page: list[dict], tables: Tables) -> list[dict]:
    """Add lookup columns to a page's rows in one Spark job. ``IN`` filters let the scans skip most of each table."""

    def query_lookup(
        table: str, primary_key: str, foreign_key: str, column_map: dict[str, str]
    ) -> DataFrame:
        ids = (
            ", ".join(
                {str(row[foreign_key]) for row in page if row[foreign_key] is not None}
            )
            or "NULL"
        )
        map_args = ", ".join(
            f"'{name}', {column}" for name, column in column_map.items()
        )
        return (
            tables[table]
            .filter(f"{primary_key} IN ({ids})")
            .selectExpr(
                f"'{foreign_key}' link", f"{primary_key} id", f"map({map_args}) texts"
            )
        )

    lookup_rows = union_all(
        query_lookup(table, *spec) for table, spec in _LABEL_LOOKUPS.items()
    ).collect()
    values_by_key = {(row.link, row.id): row.texts for row in lookup_rows}
    return [
        row
        | {
            name: value
            for key in row.items()
            for name, value in values_by_key.get(key, {}).items()
        }
        for row in page
    ]


def _needed(
    orders: DataFrame, request: ReportRequest, columns: Sequence[str]
) -> DataFrame:
    return orders.select(
        *dict.fromkeys([*columns, "order_id", request.sort_column or "order_id"])
    )


def _paginate(
    orders: DataFrame, request: ReportRequest, columns: Sequence[str], costly: bool
) -> DataFrame:
    sort_keys = build_sort_keys(orders, request)
    page = paginate(
        orders,
        sort_keys,
        request.page,
        request.page_size,
        request.skip_pagination,
        costly,
    )
    return page.select("row_no", *columns, *TOTAL_HEADERS)
