"""User step of the client sync. Like the account step, it deduplicates the records to one row per key."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import local_now, timestamp_literal
from orderloom.jobs.payloads import SEQUENCE_COLUMN, has_complete_account_key, user_key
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

# Default column values for newly inserted users.
NEW_USER_DEFAULTS = {"active": 1, "profile_id": 1, "user_type_id": 1}


def resolve_users(users: DataFrame, records: DataFrame, max_id: int) -> DataFrame:
    """Return one row per incoming username, with ``is_new`` and ``user_id``.

    ``name`` comes from the user's latest record, ``account_key`` is the latest one with no null fields, and all
    other values come from the first record. New users get ids from ``max_id + 1``, ordered by their first record.
    """
    incoming = (
        records.groupBy("user_key")
        .agg(
            F.min(
                F.struct(
                    SEQUENCE_COLUMN, "record_no", "username", "password", "company_id"
                )
            ).alias("first"),
            F.max_by("name", SEQUENCE_COLUMN).alias("name"),
            F.max_by(
                "account_key",
                F.when(has_complete_account_key(), F.col(SEQUENCE_COLUMN)),
            ).alias("account_key"),
        )
        .select("user_key", "first.*", "name", "account_key")
    )
    incoming = join_aggregates(
        incoming, with_user_key(users), ["user_key"], F.min("user_id").alias("user_id")
    )
    incoming = checkpoint_df(incoming.withColumn("is_new", F.isnull("user_id")))
    new_users = assign_ids(
        incoming.filter("is_new"), "user_id", max_id, [SEQUENCE_COLUMN, "record_no"]
    )
    return incoming.filter(~F.col("is_new")).unionByName(new_users)


def upsert_users(
    users: DataFrame,
    resolved_users: DataFrame,
    resolved_accounts: DataFrame,
    now: datetime,
) -> DataFrame:
    """Upsert the resolved users at UTC time ``now`` and return all users, flagging inserted and updated rows.

    For existing users, only ``name`` and ``client_id`` are updated. In particular, passwords are never overwritten.
    """
    account_lookup = prepare_for_skew_join(
        resolved_accounts.select("account_key", "client_id")
    )
    source = resolved_users.join(account_lookup, "account_key", "left")
    updates = {
        "name": source_col("name"),
        "client_id": F.coalesce(source_col("client_id"), target_col("client_id")),
    }
    insert_values = {
        **{
            name: source_col(name)
            for name in (
                "user_id",
                "name",
                "username",
                "password",
                "company_id",
                "client_id",
            )
        },
        **{name: F.lit(value) for name, value in NEW_USER_DEFAULTS.items()},
        "password_validity": timestamp_literal(local_now(now)),
    }
    existing_users = update_from(
        with_user_key(users),
        source.filter(~F.col("is_new")),
        ["user_key"],
        updates,
        TOUCHED,
    )
    new_users = build_insert_rows(
        users, source.filter("is_new"), insert_values
    ).withColumn(TOUCHED, F.lit(True))
    return existing_users.drop("user_key").unionByName(new_users)


def with_user_key(users: DataFrame) -> DataFrame:
    return users.withColumn("user_key", user_key())
