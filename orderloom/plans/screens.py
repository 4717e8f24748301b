"""Smaller views: individual steps of the order report, and the listing operators applied to other tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import format_date, local_now, timestamp_literal, to_utc
from orderloom.functions.text import (
    parse_tagged_id,
    label,
    match_key,
    natural_sort_key,
    search_text,
)
from orderloom.jobs import order_report as report
from orderloom.operators.filters import optional_search
from orderloom.operators.ordering import SortKey, sort_key
from orderloom.operators.paging import paginate, row_count_subquery
from orderloom.plans.common import RUN_TIME, create_store
from orderloom.plans.orders import load_report_tables
from orderloom.sources.tables import load_table


def stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders table with its declared schema."""
    return load_table(spark, data_dir, "sales_orders")


def live_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-cancelled deliveries per order and flag whether any is still in progress."""
    return report.count_live_deliveries(load_table(spark, data_dir, "deliveries"))


def open_orders_as_shown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all open orders with columns renamed to the portal's display headers."""
    orders = report.get_filtered_orders(load_report_tables(spark, data_dir), RUN_TIME)
    return orders.select(*report.REPORT_COLUMNS).withColumnsRenamed(
        report.COLUMN_HEADERS
    )


def order_search_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search text of each open order, for debugging why a search does or does not match it."""
    return report.get_filtered_orders(
        load_report_tables(spark, data_dir), RUN_TIME
    ).select("order_id", "search_text")


def staged_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the open orders that fit the staging table's column widths and return them in its declared schema."""
    tables = load_report_tables(spark, data_dir)
    store = create_store(spark, "staging")
    return report.stage_orders(tables, RUN_TIME, report.OrderFilter(), store).read(
        report.STAGING
    )


def staged_report_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page of the staging table, sorted descending by the number parsed from ``id``."""
    page = paginate(
        staged_report(spark, data_dir),
        [SortKey(parse_tagged_id("id"), descending=True)],
        page=2,
    )
    return page.select("row_no", "id", "order_date", *report.TOTAL_HEADERS)


def staged_report_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the full staging table chronologically, even though its dates are day/month/year strings."""
    staged_df = staged_report(spark, data_dir).select("id", "order_date")
    sort_keys = [
        sort_key(staged_df, "order_date", date_texts=["order_date"]),
        SortKey(parse_tagged_id("id"), descending=True),
    ]
    return paginate(staged_df, sort_keys, skip=True).select(
        "row_no", "id", "order_date"
    )


def accounts_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all accounts by address in descending natural order, so house numbers compare numerically."""
    accounts = load_table(spark, data_dir, "client_accounts").select(
        "client_id", "address"
    )
    return paginate(
        accounts,
        [sort_key(accounts, "Address", "desc"), SortKey("client_id")],
        skip=True,
    )


def account_wildcard_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotels on an avenue with a house number of three or more digits, and add the total match count."""
    accounts = load_table(spark, data_dir, "client_accounts").select(
        "client_id", "card_name", "address"
    )
    matched_df = accounts.filter(
        optional_search(
            search_text("card_name", "address"), "hotel% av%[1-9][0-9][0-9]"
        )
    )
    return matched_df.withColumn("total_items", row_count_subquery(matched_df))


def account_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's label, first email domain, and the match and sort keys of its card code."""
    first_email = F.substring_index("email", ",", 1)
    at_position = F.instr(first_email, "@")
    return load_table(spark, data_dir, "client_accounts").select(
        "client_id",
        label(F.col("card_code"), " - ", F.coalesce("alias", "card_name")).alias(
            "account_label"
        ),
        F.when(at_position > 0, F.substr(first_email, at_position + 1)).alias(
            "mail_domain"
        ),
        match_key("card_code").alias("match_key"),
        natural_sort_key("card_code").alias("sort_key"),
    )


def password_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each user's password took effect, in display format and in UTC, and its age in days."""
    today = timestamp_literal(local_now(RUN_TIME)).cast("date")
    return load_table(spark, data_dir, "portal_users").select(
        "user_id",
        format_date("password_validity").alias("valid_since"),
        to_utc("password_validity").alias("valid_since_utc"),
        F.datediff(today, F.col("password_validity").cast("date")).alias("age_days"),
    )
