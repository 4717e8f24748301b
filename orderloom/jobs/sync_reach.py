"""Find the stored rows that a small sync batch can affect, without full table scans.

Records identify rows by card code and username, but the tables are sorted by id. A lookup table sorted by ``handle``
acts as a secondary index from those keys to ids. It is append-only: a stale entry only costs an extra read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import match_key
from orderloom.jobs.payloads import user_key
from orderloom.operators.filters import build_pruning_filter
from orderloom.operators.frames import union_all
from orderloom.operators.joins import join_aggregates, semi_join
from orderloom.runtime import staged
from orderloom.sources.files import Folder

LOOKUP_KEY = "handle"


def build_lookup_entries(accounts: DataFrame, users: DataFrame | None) -> DataFrame:
    """Build ``(handle, id)`` entries that index accounts by card code, and users by both username and account."""
    entries = [accounts.select(_card_lookup_key(), F.col("client_id").alias("id"))]
    if users is not None:
        entries += [
            users.select(lookup_key, F.col("user_id").alias("id"))
            for lookup_key in (_username_lookup_key(), _account_lookup_key())
        ]
    return union_all(entries).dropna()


def filter_affected_accounts(
    accounts: DataFrame, lookup: DataFrame, records: DataFrame, scratch: Folder
) -> DataFrame:
    """Return the accounts whose card code appears in ``records``."""
    candidates = _filter_by_lookup(
        accounts, "client_id", lookup, records.select(_card_lookup_key())
    )
    return staged(
        semi_join(candidates, records, [match_key("card_code")]).hint("rebalance"),
        scratch,
    )


def filter_affected_users(
    users: DataFrame,
    lookup: DataFrame,
    records: DataFrame,
    affected_accounts: DataFrame,
    scratch: Folder,
) -> DataFrame:
    """Return the users who appear in ``records`` or belong to an affected account."""
    lookup_keys = records.select(_username_lookup_key()).union(
        affected_accounts.select(_account_lookup_key())
    )
    users = _filter_by_lookup(users, "user_id", lookup, lookup_keys)
    users = join_aggregates(users, records, [user_key()], F.count("*").alias("_sent"))
    users = join_aggregates(
        users, affected_accounts, ["client_id"], F.count("*").alias("_accounts")
    )
    affected_users = users.filter(F.isnotnull("_sent") | F.isnotnull("_accounts")).drop(
        "_sent", "_accounts"
    )
    return staged(affected_users.hint("rebalance"), scratch)


def _filter_by_lookup(
    table: DataFrame, id_column: str, lookup: DataFrame, lookup_keys: DataFrame
) -> DataFrame:
    return table.filter(
        build_pruning_filter(
            id_column,
            lookup.filter(build_pruning_filter(LOOKUP_KEY, lookup_keys)).select("id"),
        )
    )


def _card_lookup_key() -> Column:
    return F.concat(F.lit("card "), match_key("card_code")).alias(LOOKUP_KEY)


def _username_lookup_key() -> Column:
    return F.concat(F.lit("user "), user_key()).alias(LOOKUP_KEY)


def _account_lookup_key() -> Column:
    return F.concat(F.lit("users of "), F.col("client_id").cast("string")).alias(
        LOOKUP_KEY
    )
