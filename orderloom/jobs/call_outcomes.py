"""Replay sync calls under strict merge rules.

A call fails if it contains duplicates of a key that already exists when it runs, and a failed call inserts no
keys. One call's outcome can therefore depend on another's, in dependency chains of any length. Nearly all calls
have no duplicate keys and always commit; joins resolve those and every call that depends only on them. The
remaining interdependent calls form connected components (chains) that share no keys. Chains are replayed in
parallel, each in call order and one bounded block at a time.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.jobs.payloads import (
    account_key,
    has_duplicates,
    parse_payloads,
    user_key,
    with_key_lists,
)
from orderloom.operators.components import (
    connected_components,
    build_shared_value_edges,
)
from orderloom.operators.frames import union_all
from orderloom.operators.joins import join_aggregates, semi_join, anti_join
from orderloom.operators.ordering import SortKey, number_rows
from orderloom.runtime import checkpoint_df, create_scratch_folder

# Maximum keys replayed at a time per chain. Calls are not split, so a block can exceed this by one call's keys.
BLOCK_KEYS = 500_000

_KEY = ["is_account", "key"]


def compute_call_outcomes(
    payloads: DataFrame, accounts: DataFrame, users: DataFrame
) -> DataFrame:
    """Return each payload's ``outcome``, with ``accounts_inserted`` and ``users_inserted`` if it committed.

    The outcome is ``malformed``, ``account_conflict``, ``user_conflict`` or ``committed``.
    """
    parsed = with_key_lists(parse_payloads(payloads))
    calls = checkpoint_df(
        parsed.select("payload_id", "fault", "account_keys", "user_keys")
    )
    key_usage = checkpoint_df(_build_key_usage(calls, accounts, users))
    key_usage = _with_exists_flag(
        key_usage, anti_join(key_usage, _find_failed_calls(key_usage), ["payload_id"])
    )
    is_conflict = F.col("exists") & (F.col("copies") > 1)
    insert_count = F.when(~F.col("exists"), F.col("copies"))
    is_account = F.col("is_account")
    call_stats = key_usage.groupBy("payload_id").agg(
        F.bool_or(is_conflict & is_account).alias("account_conflict"),
        F.bool_or(is_conflict & ~is_account).alias("user_conflict"),
        F.sum(F.when(is_account, insert_count)).alias("accounts_inserted"),
        F.sum(F.when(~is_account, insert_count)).alias("users_inserted"),
    )
    outcome = (
        F.when(F.isnotnull("fault"), "malformed")
        .when(F.col("account_conflict"), "account_conflict")
        .when(F.col("user_conflict"), "user_conflict")
        .otherwise("committed")
    )
    count_columns = ("accounts_inserted", "users_inserted")
    return calls.join(call_stats, "payload_id", "left").select(
        "payload_id",
        outcome.alias("outcome"),
        *(
            F.zeroifnull(F.when(outcome == "committed", F.col(name))).alias(name)
            for name in count_columns
        ),
    )


def _build_key_usage(
    calls: DataFrame, accounts: DataFrame, users: DataFrame
) -> DataFrame:
    """Return one row per call and key, with ``copies``, ``stored`` and ``risky`` (the call has duplicate keys)."""

    def select_keys(
        df: DataFrame, is_account: bool, key: Column, *extra_columns: str
    ) -> DataFrame:
        return df.select(
            *extra_columns, F.lit(is_account).alias("is_account"), key.alias("key")
        )

    calls = calls.withColumn(
        "risky", has_duplicates("account_keys") | has_duplicates("user_keys")
    )
    incoming_keys = union_all(
        select_keys(calls, is_account, F.explode(keys_column), "payload_id", "risky")
        for is_account, keys_column in ((True, "account_keys"), (False, "user_keys"))
    )
    stored_keys = union_all(
        [
            select_keys(accounts, True, account_key()),
            select_keys(users, False, user_key()),
        ]
    )
    key_usage = incoming_keys.groupBy("payload_id", "risky", *_KEY).agg(
        F.count("*").alias("copies")
    )
    return join_aggregates(
        key_usage, stored_keys, _KEY, F.count("*").alias("stored")
    ).withColumn("stored", F.isnotnull("stored"))


def _with_exists_flag(key_usage: DataFrame, committed: DataFrame) -> DataFrame:
    """Add ``exists``: whether the key is already stored or appears in an earlier ``committed`` call."""
    with_creator = join_aggregates(
        key_usage, committed, _KEY, F.min("payload_id").alias("created_by")
    )
    created_earlier = (F.col("created_by") < F.col("payload_id")).eqNullSafe(True)
    return with_creator.withColumn("exists", F.col("stored") | created_earlier).drop(
        "created_by"
    )


def _find_conflicting_calls(key_usage: DataFrame, committed: DataFrame) -> DataFrame:
    return (
        _with_exists_flag(key_usage.where(F.col("copies") > 1), committed)
        .where("exists")
        .select("payload_id")
    )


def _find_failed_calls(key_usage: DataFrame) -> DataFrame:
    """Return the ids of the failed calls. Each iteration resolves at least the first block of every chain."""
    pending = key_usage.where(F.col("risky") & F.isnotnull("key"))
    committed = key_usage.where(~F.col("risky"))
    failed_dfs = []
    while True:
        failed_dfs.append(checkpoint_df(_find_conflicting_calls(pending, committed)))
        pending = checkpoint_df(
            anti_join(pending.where(~F.col("stored")), failed_dfs[-1], ["payload_id"])
        )
        # A call is guaranteed to commit if it has no conflict even when all pending calls commit.
        possible_conflicts = checkpoint_df(_find_conflicting_calls(pending, pending))
        if possible_conflicts.isEmpty():
            return union_all(failed_dfs)
        chains = _with_components(pending)
        exceeds_block = F.col("chain_keys") > BLOCK_KEYS
        failed_dfs.append(checkpoint_df(_replay(chains.where(~exceeds_block))))
        if chains.where(exceeds_block).isEmpty():
            return union_all(failed_dfs)
        long_chains = _with_first_block_flag(chains.where(exceeds_block))
        failed_dfs.append(checkpoint_df(_replay(long_chains.where("in_block"))))
        unresolved = semi_join(
            possible_conflicts, long_chains.where("NOT in_block"), ["payload_id"]
        )
        committed = anti_join(
            long_chains, union_all([failed_dfs[-1], unresolved]), ["payload_id"]
        )
        pending = pending.join(unresolved, "payload_id", "left_semi")


def _key_string() -> Column:
    return F.concat_ws(" ", *_KEY)


def _with_components(pending: DataFrame) -> DataFrame:
    """Filter to keys duplicated within some call, adding the component id ``chain`` and its size ``chain_keys``."""
    duplicated = semi_join(pending, pending.where(F.col("copies") > 1), _KEY)
    edges = build_shared_value_edges(
        duplicated.select(
            F.col("payload_id").alias("node"), _key_string().alias("value")
        )
    )
    with create_scratch_folder(pending.sparkSession) as scratch:
        chains = duplicated.join(
            connected_components(edges, scratch).toDF("payload_id", "chain"),
            "payload_id",
        )
        return checkpoint_df(
            join_aggregates(chains, chains, ["chain"], F.count("*").alias("chain_keys"))
        )


def _with_first_block_flag(chains: DataFrame) -> DataFrame:
    """Add ``in_block``: whether a call begins within the first ``BLOCK_KEYS`` keys of its chain."""
    numbered = number_rows(
        chains.select("chain", "payload_id"), [SortKey("chain"), SortKey("payload_id")]
    ).rows
    first_block = join_aggregates(
        numbered, numbered, ["chain"], F.min("row_no").alias("start")
    )
    first_block = first_block.where(F.col("row_no") < F.col("start") + BLOCK_KEYS)
    with_block_end = join_aggregates(
        chains, first_block, ["chain"], F.max("payload_id").alias("block_end")
    )
    return checkpoint_df(
        with_block_end.withColumn("in_block", F.col("payload_id") <= F.col("block_end"))
    )


def _replay(blocks: DataFrame) -> DataFrame:
    """Replay the first block of each chain, which depends on no call outside it, and return the failed calls."""

    def find_failures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_chain, created_keys = None, set()
        for batch in batches:
            failed_mask = []
            for chain, keys, duplicate_keys in zip(
                batch["chain"], batch["keys"], batch["repeated"]
            ):
                if chain != current_chain:
                    current_chain, created_keys = chain, set()
                failed_mask.append(not created_keys.isdisjoint(duplicate_keys))
                if not failed_mask[-1]:
                    created_keys.update(keys)
            yield batch.loc[failed_mask, ["payload_id"]]

    key = _key_string()
    calls = (
        blocks.repartition("chain")
        .groupBy("chain", "payload_id")
        .agg(
            F.collect_list(key).alias("keys"),
            F.collect_list(F.when(F.col("copies") > 1, key)).alias("repeated"),
        )
    )
    return calls.sortWithinPartitions("chain", "payload_id").mapInPandas(
        find_failures, "payload_id bigint"
    )
