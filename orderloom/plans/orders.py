"""Plans for the order report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.jobs import order_report as report
from orderloom.jobs.order_report import (
    REPORT_TABLES,
    OrderFilter,
    ReportRequest,
    list_orders,
)
from orderloom.jobs.report_requests import compute_request_pages, compute_request_totals
from orderloom.operators.ordering import number_rows
from orderloom.operators.paging import get_page
from orderloom.plans.common import RUN_TIME, create_store
from orderloom.sources.tables import Tables, load_table, load_tables


def load_report_tables(spark: SparkSession, data_dir: str) -> Tables:
    return load_tables(spark, data_dir, REPORT_TABLES)


def order_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portal's default view: the first page of open orders, newest first."""
    return list_orders(load_report_tables(spark, data_dir), RUN_TIME)


def order_listing_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page 3 (50 rows per page) of one company's orders over eleven months, sorted by date ascending."""
    request = ReportRequest(
        1, date(2024, 3, 15), date(2025, 2, 14), page_size=50, page=3, order_by="Fecha"
    )
    page = list_orders(
        load_report_tables(spark, data_dir),
        RUN_TIME,
        request,
        ["order_id", "order_date", "delivery_count"],
    )
    return page.select(
        "row_no",
        "order_id",
        "order_date",
        "delivery_count",
        "total_items",
        "total_pages",
    )


def order_listing_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all open orders whose warehouse, date and order number match a wildcard pattern."""
    request = ReportRequest(search="zvl - n_v%/0[1-6]/202[^4] oc", skip_pagination=True)
    matched_orders = list_orders(
        load_report_tables(spark, data_dir),
        RUN_TIME,
        request,
        ["order_id", "order_number", "created_by"],
    )
    return matched_orders.select(
        "row_no", "order_id", "order_number", "created_by", "total_items"
    )


def order_listing_natural_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eighteen months of orders, naturally sorted by order number."""
    request = ReportRequest(
        0,
        date(2024, 1, 1),
        date(2025, 6, 30),
        order_by="order_number",
        skip_pagination=True,
    )
    orders = list_orders(
        load_report_tables(spark, data_dir),
        RUN_TIME,
        request,
        ["order_id", "order_number"],
    )
    return orders.select("row_no", "order_id", "order_number")


def order_listing_deep_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the middle page (100 rows per page) of open orders, sorted by client descending."""
    request = ReportRequest(page_size=100, order_by="Cliente", direction="DESC")
    orders = report.get_filtered_orders(
        load_report_tables(spark, data_dir), RUN_TIME
    ).select("order_id", "client_label")
    numbered_orders = number_rows(
        orders, report.build_sort_keys(orders, request), costly=True
    )
    middle_page_number = (
        max(numbered_orders.total - 1, 0) // (2 * request.page_size) + 1
    )
    page = get_page(numbered_orders, middle_page_number, request.page_size)
    return page.select(
        "row_no", "order_id", "client_label", "page", "total_pages", "total_items"
    )


def order_listing_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export fifteen months of the report with the portal's column headers and read it back."""
    request = ReportRequest(0, date(2024, 1, 1), date(2025, 3, 31))
    exported = report.export_orders(
        load_report_tables(spark, data_dir),
        RUN_TIME,
        request,
        create_store(spark, "export"),
    )
    return report.read_export(exported)


def order_listing_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a precomputed report for the first page of June's orders, sorted by delivery count descending."""
    prepared_report = report.prepare_report(
        load_report_tables(spark, data_dir), create_store(spark, "prepared")
    )
    request = ReportRequest(
        0, date(2025, 6, 1), date(2025, 6, 30), order_by="N° Entregas", direction="DESC"
    )
    return report.query_prepared_report(prepared_report, RUN_TIME, request)


def order_listing_request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved report request and return its order and page counts."""
    return compute_request_totals(
        load_report_tables(spark, data_dir),
        load_table(spark, data_dir, "portal_requests"),
        RUN_TIME,
    )


def order_listing_request_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted page for each saved report request, or a status row if it is invalid or empty."""
    return compute_request_pages(
        load_report_tables(spark, data_dir),
        load_table(spark, data_dir, "portal_requests"),
        RUN_TIME,
    )


def order_listing_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column width violations found when loading open orders into the report's staging table."""
    staging = report.stage_orders(
        load_report_tables(spark, data_dir),
        RUN_TIME,
        OrderFilter(),
        create_store(spark, "staging"),
    )
    return staging.read(report.QUARANTINE).select("order_id", F.inline("violations"))


def order_listing_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's orders that are listed in the open-order report or excluded from it, by reason."""
    reasons = report.explain_exclusions(load_report_tables(spark, data_dir), RUN_TIME)
    return reasons.groupBy("company_id", "reason").agg(
        F.count("*").alias("order_count"), F.sum("delivery_rows").alias("delivery_rows")
    )
