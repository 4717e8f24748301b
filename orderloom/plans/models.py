"""Plans that train models on the stored tables to predict missing values."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp_literal
from orderloom.jobs.account_match import match_accounts
from orderloom.jobs.warehouse_model import suggest_warehouses, train_warehouse_model
from orderloom.plans.common import create_store
from orderloom.sources.tables import load_table


def learn_order_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on orders before April 2025 that have a warehouse, and predict a warehouse for all other orders."""
    orders = load_table(spark, data_dir, "sales_orders")
    accounts = load_table(spark, data_dir, "client_accounts")
    is_training_row = (
        F.col("order_ts") < timestamp_literal(datetime(2025, 4, 1))
    ) & F.isnotnull("warehouse_id")
    model = train_warehouse_model(
        orders.filter(is_training_row), accounts, create_store(spark, "warehouse-model")
    )
    return suggest_warehouses(
        orders.filter(~is_training_row.eqNullSafe(True)), accounts, model
    )


def learn_account_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the matching account, if any, for each extract row without an ID."""
    extract = load_table(spark, data_dir, "erp_extract")
    accounts = load_table(spark, data_dir, "client_accounts")
    return match_accounts(extract, accounts, create_store(spark, "match-model"))
