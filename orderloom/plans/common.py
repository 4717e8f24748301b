"""Shared helpers for the plans: a fixed run time and factories for new stores, catalogs and indexes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.fulltext.index import Catalog, FullTextIndex
from orderloom.fulltext.postings import format_positions
from orderloom.runtime import new_unique_path
from orderloom.sources.store import TableStore
from orderloom.sources.tables import load_table, table_path

# The plans' run time in UTC, fixed for reproducible results. The local date is still 30 June.
RUN_TIME = datetime(2025, 7, 1, 2, 0)


def create_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_unique_path(spark, label))


def create_linked_store(
    spark: SparkSession, data_dir: str, *table_names: str
) -> TableStore:
    """Create a store whose first version references the given tables in place, without copying them."""
    store = create_store(spark, table_names[0])
    draft = store.latest().draft()
    for name in table_names:
        draft.link(
            name, table_path(data_dir, name), load_table(spark, data_dir, name).schema
        )
    draft.publish()
    return store


def create_catalog(spark: SparkSession) -> Catalog:
    return Catalog(spark, new_unique_path(spark, "catalog"))


def build_account_index(
    spark: SparkSession, data_dir: str, *columns: str
) -> FullTextIndex:
    """Build and store a full-text index on the given text columns of ``client_accounts``."""
    accounts = load_table(spark, data_dir, "client_accounts")
    return create_catalog(spark).create_index(
        "client_accounts", accounts, "client_id", columns
    )


def format_postings(index: FullTextIndex) -> DataFrame:
    """Return the index's postings with the positions formatted as strings."""
    return index.postings().select(index.key, "field", "term", format_positions())
