"""Plans that build, update, audit and search full-text indexes."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.fulltext import statistics
from orderloom.fulltext.bulk import PhraseSet, run_saved_searches, normalize_phrase
from orderloom.fulltext.change_log import compact_changes
from orderloom.fulltext.index import FullTextIndex
from orderloom.fulltext.postings import dictionary, format_positions
from orderloom.fulltext.search import Search, contains, find_matching_keys, occurrences
from orderloom.functions.dates import timestamp_literal
from orderloom.jobs.order_report import labelled_orders, get_filtered_orders
from orderloom.jobs.report_requests import REPORT_TARGET
from orderloom.jobs.table_changes import change_feed, publish_merge
from orderloom.operators.changes import apply_changes
from orderloom.operators.merge import merge_unique
from orderloom.operators.ordering import SortKey
from orderloom.operators.paging import paginate, row_count_subquery
from orderloom.plans.common import (
    RUN_TIME,
    build_account_index,
    format_postings,
    create_catalog,
    create_store,
)
from orderloom.plans.orders import load_report_tables
from orderloom.runtime import checkpoint_df, run_concurrently, repartition_if_small
from orderloom.sources.tables import ACCOUNT_TEXT_COLUMNS, load_table
from orderloom.sources.tracked import apply_new_changes

ACCOUNTS = "client_accounts"


def fulltext_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the accounts' search text and return each term's frequency and positions per account."""
    postings = build_account_index(spark, data_dir, "search_text").postings()
    return postings.select(
        "client_id",
        "term",
        F.size("positions").alias("occurrences"),
        format_positions(),
    )


def fulltext_build_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single index on account name, address and search text, and return its postings."""
    return format_postings(build_account_index(spark, data_dir, *ACCOUNT_TEXT_COLUMNS))


def fulltext_add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the search text column to an index of account names and return the term dictionary."""
    index = build_account_index(spark, data_dir, "card_name")
    index.add_column(load_table(spark, data_dir, ACCOUNTS), "search_text")
    return _build_account_dictionary(index)


def fulltext_drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the search text column from a three-column index and return the term dictionary."""
    index = build_account_index(spark, data_dir, *ACCOUNT_TEXT_COLUMNS)
    index.drop_column("search_text")
    return _build_account_dictionary(index)


def fulltext_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a stale index from the edited accounts and return the term dictionary."""
    index = build_account_index(spark, data_dir, "search_text")
    index.rebuild(_load_edited_search_texts(spark, data_dir))
    return _build_account_dictionary(index).drop("field")


def fulltext_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply account edits incrementally to a two-column index and return its postings."""
    index = build_account_index(spark, data_dir, "card_name", "search_text")
    index.apply_changes(load_table(spark, data_dir, "account_edits"))
    return format_postings(index)


def fulltext_index_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings after a rebuild as of 8 July 2025, newer and late-arriving edits, a merge and a replay."""
    columns = ["card_name", "search_text"]
    cutoff_ts = timestamp_literal(datetime(2025, 7, 8))
    index = build_account_index(spark, data_dir, *columns)
    store = create_store(spark, "account-texts")
    store.publish(
        {ACCOUNTS: load_table(spark, data_dir, ACCOUNTS).select("client_id", *columns)}
    )
    edits = load_table(spark, data_dir, "account_edits")

    def apply_account_edits(changes: DataFrame) -> DataFrame:
        return apply_new_changes(
            store, "client_id", changes, lambda df: {ACCOUNTS: df}
        ).read(ACCOUNTS)

    committed_edits = edits.filter(F.col("changed_at") <= cutoff_ts)
    index.rebuild(apply_account_edits(committed_edits), covered=[committed_edits])

    incremental_edits = edits.filter(
        F.greatest("changed_at", "captured_at") > cutoff_ts
    )
    accounts, _ = run_concurrently(
        spark,
        [
            partial(apply_account_edits, incremental_edits),
            partial(index.apply_changes, incremental_edits),
        ],
    )

    merge_result = merge_unique(
        accounts, load_table(spark, data_dir, "erp_extract"), "client_id", ["card_name"]
    )
    index.apply_changes(
        change_feed(
            publish_merge(merge_result, store, ACCOUNTS, ["client_id"], columns)
        )
    )

    index.apply_changes(edits)
    return format_postings(index)


def fulltext_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog of three indexes and return size statistics for each indexed column."""
    catalog = create_catalog(spark)
    index_definitions = {
        ACCOUNTS: ("client_id", ["card_name", "search_text"]),
        "client_addresses": ("address_id", ["address", "project"]),
        "portal_users": ("user_id", ["name"]),
    }
    run_concurrently(
        spark,
        (
            partial(
                catalog.create_index,
                name,
                load_table(spark, data_dir, name),
                key,
                columns,
            )
            for name, (key, columns) in index_definitions.items()
        ),
    )
    return catalog.describe()


def fulltext_stale_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stale entries of an index that has not been updated with the account edits."""
    index = build_account_index(spark, data_dir, "search_text")
    return index.stale_entries(
        _load_edited_search_texts(spark, data_dir), "search_text"
    )


def fulltext_compact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the change log to one entry per account."""
    edits = load_table(spark, data_dir, "account_edits")
    compacted_log = compact_changes(
        edits, "client_id", "search_text", create_store(spark, "change-log")
    )
    return compacted_log.withColumn("word_count", F.size("words")).drop("words")


def fulltext_word_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose search text contains the word "almacén"."""
    return _search_accounts(spark, data_dir, "Almacén")


def fulltext_phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose search text contains the phrase "entrega en muelle"."""
    return _search_accounts(spark, data_dir, "entrega en muelle")


def fulltext_long_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count and first position per document for four searches over long documents."""
    documents = load_table(spark, data_dir, "documents")
    index = create_catalog(spark).create_index(
        "documents", documents, "doc_id", ["text"]
    )
    searches = [
        Search("text", text) for text in ("thin", "eriner thanea", "of the", "de de")
    ]
    return occurrences(index, searches).drop("field")


def fulltext_request_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts matching each saved text search, or a status explaining why none match."""
    requests = load_table(spark, data_dir, "portal_requests").filter(
        F.col("target") != REPORT_TARGET
    )
    return run_saved_searches(
        build_account_index(spark, data_dir, *ACCOUNT_TEXT_COLUMNS), requests
    )


def fulltext_combined_search_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page, by name, of hotels, inns and restaurants that mention deliveries but not credit."""
    matching_keys = find_matching_keys(
        build_account_index(spark, data_dir, "card_name", "search_text"),
        any_of=[
            Search("card_name", word) for word in ("hotel", "posada", "restaurante")
        ],
        all_of=[Search("search_text", "entrega")],
        none_of=[Search("search_text", "pago a crédito")],
    )
    output_columns = ["client_id", "card_code", "card_name"]
    matched_accounts = (
        load_table(spark, data_dir, ACCOUNTS)
        .join(matching_keys, "client_id", "left_semi")
        .select(*output_columns)
    )
    page = paginate(
        matched_accounts,
        [SortKey(F.lower("card_name")), SortKey("client_id", descending=True)],
        costly=True,
    )
    return page.select("row_no", *output_columns, "total_items", "total_pages")


def fulltext_project_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each shipping project name, count the addresses that use it and the accounts that mention it."""
    projects = checkpoint_df(
        load_table(spark, data_dir, "client_addresses")
        .groupBy(normalize_phrase("project").alias("phrase"))
        .agg(F.count("*").alias("addresses"))
    ).filter(F.col("phrase") != "")
    accounts = repartition_if_small(load_table(spark, data_dir, ACCOUNTS), "client_id")
    phrases = PhraseSet(projects.withColumn("field", F.lit("search_text")))
    matches = phrases.find_in_table(accounts, ["client_id"], ["search_text"])
    mentions = matches.groupBy("phrase").agg(
        F.count("*").alias("accounts"), F.min("client_id").alias("first_client_id")
    )
    return projects.join(mentions, "phrase", "left").fillna(0, ["accounts"])


def fulltext_client_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open orders for accounts whose search text mentions payment on credit."""
    tables = {
        **load_report_tables(spark, data_dir),
        ACCOUNTS: _search_accounts(spark, data_dir, "pago a crédito"),
    }
    output_columns = [
        "order_id",
        "client_id",
        "card_name",
        "order_ts",
        "delivery_count",
    ]
    orders = checkpoint_df(
        get_filtered_orders(tables, RUN_TIME).select(*output_columns)
    )
    return orders.withColumn("total_items", row_count_subquery(orders))


def fulltext_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the order report's search text and return the orders matching each of three searches."""
    tables = load_report_tables(spark, data_dir)
    orders = labelled_orders(tables)
    index = create_catalog(spark).create_index(
        "orders", orders, "order_id", ["search_text"], check_key=False
    )
    matches = occurrences(
        index,
        [
            Search("search_text", text)
            for text in ("tña d10", "06/2025 OC", "zurvorlum")
        ],
    )
    return matches.join(tables["sales_orders"], "order_id").select(
        "search", "order_id", "order_number"
    )


def approx_index_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of a search text index for each company."""
    return statistics.estimate_index_size(
        load_table(spark, data_dir, ACCOUNTS), "search_text", "company_id"
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stop word candidates: terms that make up at least 0.5% of all search text tokens."""
    return statistics.find_frequent_terms(
        load_table(spark, data_dir, ACCOUNTS), "search_text"
    )


def approx_change_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of the lag between an edit and its capture by change tracking."""
    return statistics.compute_change_lag(load_table(spark, data_dir, "account_edits"))


def _search_accounts(spark: SparkSession, data_dir: str, text: str) -> DataFrame:
    index = build_account_index(spark, data_dir, "search_text")
    return contains(load_table(spark, data_dir, ACCOUNTS), index, "search_text", text)


def _build_account_dictionary(index: FullTextIndex) -> DataFrame:
    return dictionary(index.postings()).withColumnRenamed("rows", "accounts")


def _load_edited_search_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts = load_table(spark, data_dir, ACCOUNTS).select("client_id", "search_text")
    return apply_changes(
        accounts,
        load_table(spark, data_dir, "account_edits"),
        "client_id",
        ["search_text"],
    )
