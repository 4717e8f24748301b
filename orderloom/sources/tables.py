"""Schemas and loaders for the portal's tables."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.runtime import run_concurrently
from orderloom.sources.files import Folder

Tables = Mapping[str, DataFrame]

SCHEMAS = {
    "companies": "company_id bigint, prefix string",
    "warehouses": "warehouse_id bigint, warehouse_code string, company_id bigint",
    "client_accounts": (
        "client_id bigint, company_id bigint, card_code string, card_name string, email string, "
        "alias string, address string, zip_code string, city string, country string, price_list int, "
        "seller_id bigint, search_text string"
    ),
    "client_addresses": "address_id bigint, address string, project string",
    "portal_users": (
        "user_id bigint, name string, username string, password string, password_validity timestamp_ntz, "
        "active int, profile_id bigint, user_type_id bigint, company_id bigint, client_id bigint"
    ),
    "user_warehouses": "user_id bigint, warehouse_id bigint",
    "sales_orders": (
        "order_id bigint, order_number string, order_ts timestamp_ntz, company_id bigint, "
        "client_id bigint, address_id bigint, user_id bigint, warehouse_id bigint"
    ),
    "deliveries": "delivery_id bigint, order_id bigint, state int",
    "sync_payloads": "payload_id bigint, sent_at timestamp_ntz, body string",
    "payload_arrivals": "payload_id bigint, arrived_at timestamp_ntz",
    "erp_extract": "client_id bigint, company_id bigint, card_code string, card_name string, price_list int",
    "account_edits": (
        "change_seq bigint, client_id bigint, change_type string, changed_at timestamp_ntz, "
        "captured_at timestamp_ntz, card_name string, address string, search_text string"
    ),
    "portal_requests": (
        "request_id bigint, target string, search string, company_id bigint, date_from date, date_to date, "
        "items_per_page int, page int, order_by string, direction string, skip_pagination boolean"
    ),
}

# Tables that hold the portal's own state. The remaining tables are inputs to the portal.
STORED_TABLES = (
    "companies",
    "warehouses",
    "client_accounts",
    "client_addresses",
    "portal_users",
    "user_warehouses",
    "sales_orders",
    "deliveries",
)

# Account columns updated by an edit.
ACCOUNT_TEXT_COLUMNS = ("card_name", "address", "search_text")

# Maps each parent table to its primary key and the child tables with a foreign key of the same name.
FOREIGN_KEYS = {
    "companies": (
        "company_id",
        ("warehouses", "client_accounts", "portal_users", "sales_orders"),
    ),
    "client_accounts": ("client_id", ("portal_users", "sales_orders")),
    "portal_users": ("user_id", ("user_warehouses", "sales_orders")),
    "warehouses": ("warehouse_id", ("user_warehouses", "sales_orders")),
    "client_addresses": ("address_id", ("sales_orders",)),
    "sales_orders": ("order_id", ("deliveries",)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table, using its declared schema if it has one to skip schema inference."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def load_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Load several tables, listing their files concurrently."""
    names = list(names)
    return dict(
        zip(
            names,
            run_concurrently(
                spark, (partial(load_table, spark, data_dir, name) for name in names)
            ),
        )
    )


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """List the tables in a directory. Like Spark, ignore names that start with a dot or an underscore."""
    entries = (
        entry
        for entry in Folder(spark, data_dir).names()
        if not entry.startswith((".", "_"))
    )
    if names := [
        entry.removesuffix(".parquet")
        for entry in entries
        if entry.endswith(".parquet")
    ]:
        return names
    raise LookupError(f"There is no table in {data_dir}")


def load_with_inferred_schema(
    spark: SparkSession, data_dir: str, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Load the named tables (default: all) with inferred schemas, so that backups preserve undeclared columns."""
    names = list_tables(spark, data_dir) if names is None else list(names)
    read_tasks = (
        partial(spark.read.parquet, table_path(data_dir, name)) for name in names
    )
    return dict(zip(names, run_concurrently(spark, read_tasks)))
