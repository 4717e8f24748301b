"""The warehouse assignment step of the client sync.

A record's warehouse code is a candidate assignment (an *offer*) for every user in its company whose account has
its card code, even users the record does not name. The code is resolved in the account's company, which may differ
from the user's. The composite join key of user company, card code and account company is the user's *route*.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import match_key
from orderloom.jobs.payloads import SEQUENCE_COLUMN, has_complete_account_key
from orderloom.jobs.sync_users import with_user_key
from orderloom.operators.frames import union_all
from orderloom.operators.joins import join_aggregates, prepare_for_skew_join
from orderloom.operators.merge import TOUCHED, MergeResult, merge
from orderloom.operators.timeline import as_of_join, with_next_time
from orderloom.runtime import checkpoint_df

_ROUTE_KEYS = ["company_id", "card_key", "account_company"]
_WAREHOUSE_JOIN_KEYS = ["account_company", "warehouse_key"]
_MAX_SEQUENCE = 2**63 - 1


def get_latest_offers(
    users: DataFrame,
    accounts: DataFrame,
    warehouses: DataFrame,
    records: DataFrame,
    sequence_span: int,
) -> DataFrame:
    """Return the latest ``offer`` per ``user_id`` before any account change, and per username and company after one.

    Records can move users between accounts, so a user's route changes over the backlog. Each user's history is
    split into validity intervals, and an as-of join finds the route's latest offer within each interval. ``users``
    and ``accounts`` are the pre-sync tables, and ``sequence_span`` is the maximum sequence number minus the minimum.
    """
    intervals = checkpoint_df(
        _build_route_intervals(with_user_key(users), accounts, records, sequence_span)
    )
    deduped_warehouses = (
        _with_warehouse_keys(warehouses)
        .groupBy(*_WAREHOUSE_JOIN_KEYS)
        .agg(F.min("warehouse_id").alias("warehouse_id"))
    )
    offers = _build_offers(
        records, intervals, prepare_for_skew_join(deduped_warehouses)
    ).select(
        *_ROUTE_KEYS,
        F.col(SEQUENCE_COLUMN).alias("until"),
        F.struct(SEQUENCE_COLUMN, "warehouse_id").alias("offer"),
    )
    return checkpoint_df(
        as_of_join(intervals, offers, _ROUTE_KEYS, "until", "offer", sequence_span)
        .filter(
            F.isnull("since") | (F.col(f"offer.{SEQUENCE_COLUMN}") >= F.col("since"))
        )
        .groupBy("user_id", "user_key", "company_id")
        .agg(F.max("offer").alias("offer"))
    )


def upsert_assignments(
    assignments: DataFrame,
    users: DataFrame,
    resolved_users: DataFrame,
    offers: DataFrame,
) -> DataFrame:
    """Replace each user's assignments with their latest offer, if any. Return the full table with new rows flagged."""
    all_users = union_all([with_user_key(users), resolved_users.filter("is_new")])
    offers_after_change = all_users.join(
        prepare_for_skew_join(offers.drop("user_id")), ["user_key", "company_id"]
    )
    new_assignments = (
        union_all(
            df.select("user_id", "offer")
            for df in (offers.filter(F.isnotnull("user_id")), offers_after_change)
        )
        .groupBy("user_id")
        .agg(
            F.max_by("offer.warehouse_id", f"offer.{SEQUENCE_COLUMN}").alias(
                "warehouse_id"
            )
        )
    )
    unchanged = assignments.join(
        prepare_for_skew_join(new_assignments), "user_id", "left_anti"
    )
    return union_all(
        [
            unchanged.withColumn(TOUCHED, F.lit(False)),
            new_assignments.withColumn(TOUCHED, F.lit(True)),
        ]
    )


def get_offered_warehouses(
    users: DataFrame, accounts: DataFrame, warehouses: DataFrame, records: DataFrame
) -> DataFrame:
    """Return distinct ``(user_id, warehouse_id)`` offers, treating the records as one batch with no account changes."""
    user_routes = _with_route(users, accounts).select("user_id", *_ROUTE_KEYS)
    record_keys = records.select("company_id", "card_key", "warehouse_key").distinct()
    # No deduplication is needed: each user has one route, and each route matches a warehouse at most once.
    return user_routes.join(
        _build_offers(record_keys, user_routes, _with_warehouse_keys(warehouses)),
        _ROUTE_KEYS,
    ).select("user_id", "warehouse_id")


def merge_assignments(assignments: DataFrame, offers: DataFrame) -> MergeResult:
    """Merge offers into the assignments. A user's existing assignments are left unchanged if several offers match."""
    return merge(
        assignments,
        checkpoint_df(offers),
        ["user_id"],
        ["warehouse_id"],
        ["user_id", "warehouse_id"],
    )


def _build_route_intervals(
    users: DataFrame, accounts: DataFrame, records: DataFrame, sequence_span: int
) -> DataFrame:
    """Return each user's routes, valid from sequence number ``since`` (null for the pre-sync route) to ``until``."""
    route_changes = records.filter(has_complete_account_key()).select(
        "user_key",
        "card_key",
        F.col("company_id").alias("account_company"),
        F.col(SEQUENCE_COLUMN).alias("since"),
    )
    initial_intervals = join_aggregates(
        _with_route(users, accounts),
        route_changes,
        ["user_key"],
        F.min("since").alias("next_move"),
    )
    # Users that share a username change accounts together, so their later intervals are computed once per company.
    first_seen_companies = records.groupBy("user_key").agg(
        F.min_by("company_id", SEQUENCE_COLUMN).alias("company_id")
    )
    user_companies = union_all(
        [users.select("user_key", "company_id"), first_seen_companies]
    ).distinct()
    later_intervals = with_next_time(
        route_changes, ["user_key"], "since", "next_move", sequence_span
    ).join(user_companies, "user_key")
    intervals = union_all(
        [
            initial_intervals.select("user_id", *_ROUTE_KEYS, "next_move"),
            later_intervals,
        ]
    )
    return intervals.withColumn(
        "until", F.coalesce(F.col("next_move") - 1, F.lit(_MAX_SEQUENCE))
    ).drop("next_move")


def _build_offers(
    records: DataFrame, user_routes: DataFrame, keyed_warehouses: DataFrame
) -> DataFrame:
    routes = prepare_for_skew_join(user_routes.select(*_ROUTE_KEYS).distinct())
    return records.join(routes, ["company_id", "card_key"]).join(
        keyed_warehouses, _WAREHOUSE_JOIN_KEYS
    )


def _with_route(users: DataFrame, accounts: DataFrame) -> DataFrame:
    card_key = match_key("card_code").alias("card_key")
    account_company = F.col("company_id").alias("account_company")
    return users.join(
        accounts.select("client_id", card_key, account_company), "client_id"
    )


def _with_warehouse_keys(warehouses: DataFrame) -> DataFrame:
    warehouse_key = match_key("warehouse_code").alias("warehouse_key")
    account_company = F.col("company_id").alias("account_company")
    return warehouses.select("warehouse_id", account_company, warehouse_key)
