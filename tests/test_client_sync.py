"""All names and passwords in this module are synthetic test data."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderloom.jobs import call_outcomes as replay
from orderloom.jobs.call_outcomes import compute_call_outcomes
from orderloom.jobs.client_sync import (
    ACCOUNTS,
    ASSIGNMENTS,
    LEDGER,
    SYNCED_TABLES,
    USERS,
    ClientSync,
    log_rejections,
    open_sync_store,
)
from orderloom.jobs.payloads import extract_accepted_records
from orderloom.jobs.sync_accounts import preview_account_changes
from orderloom.runtime import get_shared_dir
from orderloom.sources.error_log import ERROR_LOG
from tests.support import (
    NOW,
    collect_multiset,
    multiset_of,
    make_df,
    payload,
    settings,
    table,
    write_tables,
)
from tests.sync_model import (
    generate_random_tables,
    expected_strict_outcomes,
    sync_sequentially,
)

LOCAL_NOW = datetime(2025, 6, 30, 21)
COMPARED_COLUMNS = {
    ACCOUNTS: ["client_id", "company_id", "card_code", "card_name", "seller_id"],
    USERS: ["user_id", "username", "name", "password", "company_id", "client_id"],
    ASSIGNMENTS: ["user_id", "warehouse_id"],
}
SMALL_TABLES = dict(
    client_accounts=[
        dict(client_id=1, company_id=1, card_code="C1", seller_id=9, search_text="kept")
    ],
    portal_users=[
        dict(user_id=n, username=f"u{n}", password="made-up", company_id=1, client_id=1)
        for n in (1, 2)
    ],
    user_warehouses=[dict(user_id=1, warehouse_id=1)],
    warehouses=[
        dict(warehouse_id=n, warehouse_code=f"W{n}", company_id=1) for n in (1, 2)
    ],
)


def record(card_code, username, seller=5, warehouse_code="W2", company=1):
    return dict(
        cardcode=card_code,
        companyId=company,
        username=username,
        sellerId=seller,
        warehouseCode=warehouse_code,
    )


@pytest.fixture
def sync(store, tmp_path):
    def run_sync(payloads, tables=SMALL_TABLES, **options):
        open_sync_store(store, write_tables(tmp_path / "tables", **tables))
        job = ClientSync(store, table("warehouses", tables["warehouses"]), **options)
        return job.run(table("sync_payloads", payloads), NOW)

    return run_sync


def assert_matches_sequential_sync(version, tables):
    for name, rows in sync_sequentially(tables).items():
        expected = Counter(
            tuple(row[column] for column in COMPARED_COLUMNS[name]) for row in rows
        )
        assert (
            collect_multiset(version.read(name), *COMPARED_COLUMNS[name]) == expected
        ), name


@pytest.mark.parametrize("seed, id_step", [(1, 1), (2, 300_000), (3, 2**45)])
def test_backlog_sync_matches_sequential_sync(sync, seed, id_step):
    tables = generate_random_tables(seed, id_step=id_step)
    assert_matches_sequential_sync(
        sync(tables["sync_payloads"], tables).or_raise(), tables
    )


@pytest.mark.parametrize("small_batches", [False, True])
def test_incremental_runs_match_sequential_sync(sync, small_batches):
    tables = generate_random_tables(4)
    first_batch = [row for row in tables["sync_payloads"] if row["payload_id"] < 70]
    sync(first_batch, tables, small_batches=small_batches).or_raise()
    version = sync(
        tables["sync_payloads"], tables, small_batches=small_batches
    ).or_raise()
    assert_matches_sequential_sync(version, tables)
    assert version.tables[LEDGER].rows == len(tables["sync_payloads"])
    assert max(collect_multiset(version.read(ERROR_LOG), "payload_id").values()) == 1


def test_small_batches_update_all_affected_rows(sync):
    tables = generate_random_tables(6, payloads=12, codes=8)
    for last_id in (-2, 2, 6):
        received_payloads = [
            row for row in tables["sync_payloads"] if row["payload_id"] <= last_id
        ]
        version = sync(received_payloads, tables, small_batches=True).or_raise()
        assert_matches_sequential_sync(
            version, dict(tables, sync_payloads=received_payloads)
        )


def test_inserts_get_defaults_and_unreferenced_ids(sync):
    orders_df = make_df("client_id bigint, user_id bigint", (40, 50))
    version = sync(
        [payload(7, record("C2", "u3", seller=0))], referring_tables=[orders_df]
    ).or_raise()
    assert collect_multiset(
        version.read(ACCOUNTS),
        "client_id",
        "seller_id",
        "search_text",
        "last_payload_id",
    ) == multiset_of((1, 9, "kept", None), (41, None, None, 7))
    assert collect_multiset(version.read(USERS).filter("user_id > 2")) == multiset_of(
        (51, None, "u3", None, LOCAL_NOW, 1, 1, 1, 1, 41)
    )
    assert collect_multiset(version.read(ASSIGNMENTS)) == multiset_of((1, 1), (51, 2))


@pytest.mark.parametrize("last_step", SYNCED_TABLES)
def test_failure_after_any_step_is_logged_and_leaves_tables_unchanged(
    sync, store, last_step
):
    def inject_failure(step):
        if step == last_step:
            raise OSError("disk full " * 1000)

    result = sync([payload(1, record("C2", "u3"))], on_step=inject_failure)
    assert isinstance(result.error, OSError)
    assert store.latest().tables == {
        **store.version(1).tables,
        ERROR_LOG: result.version.tables[ERROR_LOG],
    }
    [entry] = result.version.read(ERROR_LOG).collect()
    assert (entry.reason, entry.logged_at, len(entry.message)) == (
        "run_failed",
        LOCAL_NOW,
        4000,
    )
    assert entry.message.startswith("OSError: disk full")


def test_sync_is_idempotent_and_cleans_up_scratch_tables(spark, sync):
    payloads = [payload(1, record(None, None))]
    assert sync(payloads).or_raise().number == sync(payloads).or_raise().number
    assert list(Path(get_shared_dir(spark)).glob("scratch-*")) == []


def test_rejections_are_appended_with_first_failure_reason(store):
    duplicate = record("C1", "u1")
    payloads = [
        dict(payload(1), body="[{"),
        payload(2, duplicate, duplicate, record("C2", "u2", seller="x")),
        payload(3, duplicate, duplicate),
        payload(4, record("C1", "u" * 120 + "a"), record("C2", "U" * 120 + "b")),
        payload(5, record("C1", None, company=None), record("C1", None, company=None)),
    ]
    log_rejections(table("sync_payloads", payloads[:1]), store, NOW)
    log_df = log_rejections(table("sync_payloads", payloads[1:]), store, NOW)
    assert collect_multiset(log_df, "payload_id", "reason") == multiset_of(
        (1, "bad_json"),
        (2, "bad_number"),
        (3, "repeated_account"),
        (4, "repeated_user"),
    )


def test_preview_uses_latest_accepted_record():
    rejected = payload(3, record("C1", "a", seller=7), record("c1", "b", seller=7))
    superseded = payload(1, record("C1", "u1"), record("C9", "u9"))
    payloads = [payload(2, record("c1 ", "u1", seller=-1)), superseded, rejected]
    changes_df = preview_account_changes(
        table(ACCOUNTS, SMALL_TABLES[ACCOUNTS]),
        extract_accepted_records(table("sync_payloads", payloads)),
    )
    assert collect_multiset(changes_df) == multiset_of((1, "seller_id", "9", None, 2))


def assert_strict_outcomes(tables):
    outcomes_df = compute_call_outcomes(
        *(table(name, tables[name]) for name in ("sync_payloads", ACCOUNTS, USERS))
    )
    assert collect_multiset(outcomes_df) == Counter(expected_strict_outcomes(tables))


def test_strict_outcomes_match_sequential_replay():
    assert_strict_outcomes(
        generate_random_tables(
            5, payloads=150, codes=150, usernames=400, most_records=40
        )
    )


@pytest.mark.parametrize("block_keys", [250, replay.BLOCK_KEYS])
def test_strict_outcomes_handle_long_dependency_chain(block_keys, monkeypatch):
    monkeypatch.setattr(replay, "BLOCK_KEYS", block_keys)
    chained_payloads = [
        payload(n, *[record(f"K{n}", None)] * 2, record(f"K{n + 1}", None))
        for n in range(300)
    ]
    assert_strict_outcomes({**SMALL_TABLES, "sync_payloads": chained_payloads})


def test_independent_chains_are_replayed_across_partitions(monkeypatch):
    partition_ids = set()
    original_replay = replay._replay

    def replay_spy(blocks):
        partition_ids.update(
            collect_multiset(original_replay(blocks), F.spark_partition_id())
        )
        return original_replay(blocks)

    monkeypatch.setattr(replay, "_replay", replay_spy)
    payloads = [
        payload(n, *[record(f"K{n}", None)] * 2, record(f"K{n + 20}", "shared"))
        for n in range(200)
    ]
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_strict_outcomes({**SMALL_TABLES, "sync_payloads": payloads})
    assert len(partition_ids) >= 4
