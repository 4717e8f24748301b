"""The account step of the client sync.

Payloads apply sequentially, but a key's final state depends only on its first and last record, so a backlog of
any size needs one aggregation and two joins. ``records`` must come from accepted payloads, each of which contains
a key at most once, and include the columns added by ``with_record_keys``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.jobs.payloads import SEQUENCE_COLUMN, account_key
from orderloom.operators.joins import join_aggregates, prepare_for_skew_join
from orderloom.operators.merge import (
    TOUCHED,
    source_col,
    target_col,
    build_insert_rows,
    update_from,
)
from orderloom.operators.ordering import assign_ids
from orderloom.runtime import checkpoint_df

# The account columns that a record overwrites.
ACCOUNT_VALUE_COLUMNS = (
    "card_name",
    "email",
    "alias",
    "address",
    "zip_code",
    "city",
    "country",
    "price_list",
    "seller_id",
)

# Minimum valid seller ids. Lower values mean "no seller" and are stored as null.
LOWEST_SELLER_ON_UPDATE = 0
LOWEST_SELLER_ON_INSERT = 1

_PAYLOAD_ID_COLUMNS = ("last_payload_id", "highest_payload_id")


def resolve_accounts(accounts: DataFrame, records: DataFrame, max_id: int) -> DataFrame:
    """Return one row per incoming account key, with its final values, ``is_new`` and ``client_id``.

    An existing key resolves to the lowest id among its stored accounts. New keys are assigned ids from
    ``max_id + 1`` in order of first appearance.
    """
    min_client_id = F.min("client_id").alias("client_id")
    incoming = join_aggregates(
        _aggregate_incoming_accounts(records),
        _with_account_key(accounts),
        ["account_key"],
        min_client_id,
    )
    incoming = checkpoint_df(incoming.withColumn("is_new", F.isnull("client_id")))
    never_updated = F.col("payload_id") == F.col("last_payload_id")
    seller_id = _valid_seller_id(
        F.when(never_updated, LOWEST_SELLER_ON_INSERT).otherwise(
            LOWEST_SELLER_ON_UPDATE
        )
    )
    new_accounts = assign_ids(
        incoming.filter("is_new"), "client_id", max_id, [SEQUENCE_COLUMN, "record_no"]
    )
    return incoming.filter(~F.col("is_new")).unionByName(
        new_accounts.withColumn("seller_id", seller_id)
    )


def upsert_accounts(
    accounts: DataFrame, resolved: DataFrame, sync_run: int
) -> DataFrame:
    """Upsert the resolved accounts and return the full table, flagging rows inserted or updated by ``sync_run``."""
    accounts = with_audit_columns(accounts)
    values = {
        name: source_col(name)
        for name in (*ACCOUNT_VALUE_COLUMNS, *_PAYLOAD_ID_COLUMNS)
    } | {"sync_run": F.lit(sync_run)}
    high_water_mark = {
        "highest_payload_id": F.greatest(
            source_col("highest_payload_id"), target_col("highest_payload_id")
        )
    }
    key_values = {
        name: source_col(name) for name in ("client_id", "company_id", "card_code")
    }
    existing = update_from(
        _with_account_key(accounts),
        resolved.filter("NOT is_new"),
        ["account_key"],
        values | high_water_mark,
        TOUCHED,
    )
    inserted = build_insert_rows(
        accounts, resolved.filter("is_new"), values | key_values
    ).withColumn(TOUCHED, F.lit(True))
    return existing.drop("account_key").unionByName(inserted)


def preview_account_changes(accounts: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per existing account and column that would change, with the old and new values as strings."""
    existing = _with_account_key(accounts).select(
        "client_id", "account_key", F.struct(*ACCOUNT_VALUE_COLUMNS).alias("old")
    )
    comparisons = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("old")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in ACCOUNT_VALUE_COLUMNS
    )
    return (
        existing.join(
            prepare_for_skew_join(_aggregate_incoming_accounts(records)), "account_key"
        )
        .select(
            "client_id",
            F.inline(F.array(*comparisons)),
            F.col("last_payload_id").alias("payload_id"),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def with_audit_columns(accounts: DataFrame) -> DataFrame:
    """Add the audit columns ``last_payload_id``, ``highest_payload_id`` and ``sync_run`` if they are missing.

    ``last_payload_id < highest_payload_id`` means that a late-arriving payload overwrote a newer one.
    """
    missing_columns = [
        name
        for name in (*_PAYLOAD_ID_COLUMNS, "sync_run")
        if name not in accounts.columns
    ]
    return accounts.withColumns(
        {name: F.lit(None).cast("bigint") for name in missing_columns}
    )


def _aggregate_incoming_accounts(records: DataFrame) -> DataFrame:
    """Return one row per key, with values from its last record and position and raw key columns from its first."""
    aggregated = records.groupBy("account_key").agg(
        F.min(
            F.struct(
                SEQUENCE_COLUMN, "payload_id", "record_no", "company_id", "card_code"
            )
        ).alias("first"),
        F.max_by(
            F.struct(
                *ACCOUNT_VALUE_COLUMNS, F.col("payload_id").alias("last_payload_id")
            ),
            SEQUENCE_COLUMN,
        ).alias("last"),
        F.max("payload_id").alias("highest_payload_id"),
    )
    flattened = aggregated.select(
        "account_key", "first.*", "last.*", "highest_payload_id"
    )
    return flattened.withColumn(
        "seller_id", _valid_seller_id(F.lit(LOWEST_SELLER_ON_UPDATE))
    )


def _with_account_key(accounts: DataFrame) -> DataFrame:
    return accounts.withColumn("account_key", account_key())


def _valid_seller_id(min_seller_id: Column) -> Column:
    return F.when(F.col("seller_id") >= min_seller_id, F.col("seller_id"))
