"""Tests for streaming jobs. Each query restarts between input batches, and some tests force a batch replay."""

from datetime import datetime
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom.fulltext.index import FullTextIndex
from orderloom.fulltext.search import Search, find_matching_keys
from orderloom.jobs.client_sync import (
    ACCOUNTS,
    ASSIGNMENTS,
    USERS,
    ClientSync,
    open_sync_store,
)
from orderloom.jobs.payloads import QUARANTINE, RECORDS
from orderloom.sources.error_log import ERROR_LOG
from orderloom.sources.tables import SCHEMAS
from orderloom.streaming.accounts import (
    ALERTS_TABLE,
    mirror_table,
    open_replica,
    emit_search_alerts,
    maintain_index,
)
from orderloom.streaming.inbox import (
    backfill,
    run_available_now,
    create_store_writer,
    read_inbox,
)
from orderloom.streaming.open_orders import open_orders, track_open_orders
from orderloom.streaming.payloads import (
    HOURLY_COUNTS,
    sync_continuously,
    sync_on_arrival,
    ingest_payloads,
)
from tests.support import (
    NOW,
    collect_multiset,
    multiset_of,
    column,
    make_edit,
    payload,
    settings,
    corrupt_parquet_data,
    table,
    write_tables,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory for functions that write records to the inbox and run a streaming job on them."""

    def make_batch_runner(table_name, job):
        batch_ids = count()

        def run_batch(*records):
            if records:
                write_tables(
                    tmp_path / "inbox" / f"arrival-{next(batch_ids)}",
                    **{table_name: records},
                )
            run_available_now(
                job(read_inbox(spark, str(tmp_path / "inbox"), SCHEMAS[table_name]))
            )

        return run_batch

    return make_batch_runner


def delete_last_checkpoint_commit(store):
    """Simulate a crash after a batch is published but before it is committed to the checkpoint."""
    commits_dir = Path(urlparse(store.folder.path).path) / "stream_progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


def test_index_is_searchable_after_every_batch(feed, tmp_path):
    accounts_df = table(
        ACCOUNTS, [dict(client_id=n, search_text="playa") for n in (1, 2)]
    )
    index = FullTextIndex.build(
        accounts_df, "client_id", ["search_text"], str(tmp_path / "index")
    )
    run_batch = feed("account_edits", lambda edits: maintain_index(edits, index))

    def get_matching_client_ids():
        return sorted(
            column(
                find_matching_keys(index, [Search("search_text", "playa")]), "client_id"
            )
        )

    run_batch(make_edit(10, 1, "DELETE"), make_edit(11, 3, search_text="la playa"))
    assert get_matching_client_ids() == [2, 3]
    delete_last_checkpoint_commit(index.store)
    run_batch(
        make_edit(9, 1, search_text="playa"),
        make_edit(11, 3, search_text="la playa"),
        make_edit(12, 2, search_text=None),
    )
    assert get_matching_client_ids() == [3]


def test_replica_handles_late_and_replayed_edits(feed, store, tmp_path):
    initial_rows = [dict(client_id=n, card_name="stored") for n in (1, 2, 3)]
    path = f"{write_tables(tmp_path / 'tables', client_accounts=initial_rows)}/{ACCOUNTS}.parquet"
    open_replica(
        store,
        ACCOUNTS,
        path,
        table(ACCOUNTS, []).select("client_id", "card_name").schema,
    )
    run_batch = feed(
        "account_edits", lambda edits: mirror_table(edits, store, ACCOUNTS, "client_id")
    )
    run_batch(
        make_edit(5, 1, "DELETE"),
        make_edit(6, 2, card_name="new"),
        make_edit(7, 9, "DELETE"),
    )
    delete_last_checkpoint_commit(store)
    run_batch(
        make_edit(1, 1, card_name="late"),
        make_edit(2, 2, card_name="late"),
        make_edit(3, 9, "INSERT"),
        make_edit(4, 4, "INSERT"),
    )
    assert collect_multiset(store.latest().read(ACCOUNTS)) == multiset_of(
        (2, "new", 6), (3, "stored", None), (4, None, 4)
    )


def test_emits_one_alert_per_match(feed, store):
    searches = [
        ("card_name", "Hotel Sol"),
        ("address", "sol"),
        ("city", "sol"),
        ("card_name", "?"),
    ]
    requests_df = table(
        "portal_requests",
        [dict(request_id=n, target=t, search=s) for n, (t, s) in enumerate(searches)],
    )
    run_batch = feed(
        "account_edits", lambda edits: emit_search_alerts(edits, requests_df, store)
    )
    matching_edit = make_edit(5, 1, card_name="hotel sol, HOTEL SOL")
    run_batch(
        matching_edit, matching_edit, make_edit(6, 1, "DELETE", card_name="hotel sol")
    )
    delete_last_checkpoint_commit(store)
    run_batch(matching_edit, make_edit(2, 1, card_name="hotel", address="sol"))
    run_batch(make_edit(9, 1, "DELETE"))
    assert collect_multiset(store.latest().read(ALERTS_TABLE)) == multiset_of(
        (0, 5, 1, NOW), (1, 2, 1, NOW)
    )


def test_continuous_sync_applies_and_logs_each_payload_exactly_once(
    feed, store, tmp_path
):
    open_sync_store(
        store,
        write_tables(
            tmp_path / "tables", client_accounts=[], portal_users=[], user_warehouses=[]
        ),
    )
    warehouses_df = table(
        "warehouses", [dict(warehouse_id=8, warehouse_code="W", company_id=1)]
    )
    sync = ClientSync(store, warehouses_df)
    run_batch = feed(
        "sync_payloads", lambda payloads: sync_continuously(payloads, sync, lambda: NOW)
    )
    record = dict(cardcode="C", companyId=1, sellerId=0, username="sam")
    run_batch(payload(1, record, {}), payload(2, record, record))
    delete_last_checkpoint_commit(store)
    resent_payload = payload(3, dict(record, cardcode="c", warehouseCode="w"))
    run_batch(resent_payload)
    version = store.latest()
    accounts = collect_multiset(
        version.read(ACCOUNTS), "card_code", "seller_id", "last_payload_id"
    )
    assert accounts == multiset_of(("C", 0, 3), (None, None, 1))
    assert collect_multiset(version.read(USERS), "user_id", "client_id") == multiset_of(
        (1, 1), (2, None)
    )
    assert collect_multiset(version.read(ASSIGNMENTS)) == multiset_of((1, 8))
    assert column(version.read(ERROR_LOG), "payload_id") == [2]


def test_applies_payloads_in_order_of_first_arrival(feed, store, tmp_path):
    open_sync_store(
        store,
        write_tables(
            tmp_path / "tables", client_accounts=[], portal_users=[], user_warehouses=[]
        ),
    )
    warehouses_df = table(
        "warehouses",
        [dict(warehouse_id=n, warehouse_code=str(n), company_id=1) for n in range(9)],
    )
    record = dict(cardcode="C", companyId=1, username="sam")
    valid_payloads = [
        payload(n, dict(record, cardname=str(n), name=str(n), warehouseCode=str(n)))
        for n in (1, 2, 3, 4)
    ]
    payloads_df = table("sync_payloads", [*valid_payloads, payload(5, record, record)])
    sync = ClientSync(store, warehouses_df)
    run_batch = feed(
        "payload_arrivals",
        lambda arrivals: sync_on_arrival(arrivals, payloads_df, sync, lambda: NOW),
    )

    def sync_and_get_state(*arrivals):
        run_batch(
            *(
                dict(payload_id=payload_id, arrived_at=datetime(2025, 7, day))
                for payload_id, day in arrivals
            )
        )
        accounts, users, assignments = (
            store.latest().read(name).collect()
            for name in (ACCOUNTS, USERS, ASSIGNMENTS)
        )
        return (
            accounts[0].card_name,
            accounts[0].highest_payload_id,
            users[0].name,
            assignments[0].warehouse_id,
        )

    assert sync_and_get_state((3, 1), (2, 2), (3, 3), (5, 3), (99, 3)) == (
        "2",
        3,
        "2",
        2,
    )
    delete_last_checkpoint_commit(store)
    assert sync_and_get_state((1, 4), (2, 5), (5, 5)) == ("1", 3, "1", 1)
    assert column(store.latest().read(ERROR_LOG), "payload_id") == [5]


def corrupt_unmatched_files(directory, key_column, *key_values):
    files = [
        path
        for path in directory.rglob("part-*")
        if key_column in pq.read_schema(path).names
    ]
    unmatched_files = [
        path
        for path in files
        if set(key_values).isdisjoint(pq.read_table(path)[key_column].to_pylist())
    ]
    assert len(unmatched_files) >= 5
    for path in unmatched_files:
        corrupt_parquet_data(path)


def test_small_sync_batch_skips_files_without_matching_keys(feed, store, tmp_path):
    records_by_table = {
        ACCOUNTS: [
            dict(client_id=n, company_id=1, card_code=f"C{n * 7 % 80}")
            for n in range(80)
        ],
        USERS: [
            dict(user_id=n, client_id=n, company_id=1, username=f"u{n * 7 % 80}")
            for n in range(80)
        ],
        ASSIGNMENTS: [dict(user_id=n, warehouse_id=1) for n in range(80)],
    }
    for name, records in records_by_table.items():
        table(name, records).repartitionByRange(
            8, next(iter(records[0]))
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    warehouses_df = table(
        "warehouses", [dict(warehouse_id=8, warehouse_code="W", company_id=1)]
    )
    sync = ClientSync(open_sync_store(store, str(tmp_path)), warehouses_df)
    run_batch = feed(
        "sync_payloads", lambda payloads: sync_continuously(payloads, sync, lambda: NOW)
    )
    run_batch(payload(1))
    for name, records in records_by_table.items():
        corrupt_unmatched_files(tmp_path / f"{name}.parquet", next(iter(records[0])), 3)
    run_batch(
        payload(2, dict(cardcode="c21", companyId=1, username="new", warehouseCode="W"))
    )
    assert collect_multiset(
        store.latest().read(ASSIGNMENTS).filter("warehouse_id = 8")
    ) == multiset_of((3, 8), (80, 8))


def test_delivery_batch_skips_files_without_matching_order(store, tmp_path):
    records_by_table = dict(
        sales_orders=[
            dict(order_id=order_id, client_id=1, address_id=1, user_id=1)
            for order_id in range(800)
        ],
        client_accounts=[dict(client_id=1, company_id=1)],
        client_addresses=[dict(address_id=1)],
        portal_users=[dict(user_id=1)],
        companies=[dict(company_id=1)],
    )
    write_tables(
        tmp_path / "inbox" / "first",
        deliveries=[dict(delivery_id=1, order_id=400, state=1)],
    )
    deliveries = read_inbox(store.spark, str(tmp_path / "inbox"), SCHEMAS["deliveries"])
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        writer = track_open_orders(
            deliveries,
            {name: table(name, records) for name, records in records_by_table.items()},
            store,
        )
    corrupt_unmatched_files(tmp_path / "store", "order_id", 400)
    run_available_now(writer)
    assert column(open_orders(store, NOW), "order_id") == [400]


def test_ingestion_counts_each_payload_once_by_event_hour(feed, store):
    run_batch = feed("sync_payloads", lambda payloads: ingest_payloads(payloads, store))
    dst_gap_time = datetime(2025, 3, 9, 2, 59, 59)
    run_batch(payload(5, {}, {}), payload(2, {}, sent_at=dst_gap_time))
    delete_last_checkpoint_commit(store)
    # The truncated JSON body is synthetic test data.
    run_batch(
        dict(payload(1, sent_at=dst_gap_time), body="[{"), dict(payload(6), body=None)
    )
    version = store.latest()
    assert collect_multiset(version.read(HOURLY_COUNTS)) == multiset_of(
        (NOW, 2, 0, 2), (datetime(2025, 3, 9, 2), 2, 1, 1)
    )
    assert collect_multiset(
        version.read(RECORDS), "payload_id", "record_no"
    ) == multiset_of((5, 0), (5, 1), (2, 0))
    assert collect_multiset(
        version.read(QUARANTINE), "payload_id", "body"
    ) == multiset_of((1, "[{"))


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_rows(feed, store):
    store.publish(batch_no=7)
    with pytest.raises(StreamingQueryException, match="older than the store's tables"):
        feed("sync_payloads", lambda payloads: ingest_payloads(payloads, store))(
            payload(1)
        )


def test_shipped_deliveries_are_counted_after_order_opens(feed, store):
    foreign_keys = dict(client_id=1, address_id=1, user_id=1)
    order_times = {1: datetime(2025, 1, 1), 2: datetime(2025, 6, 30, 8)}
    records_by_table = dict(
        sales_orders=[
            dict(foreign_keys, order_id=order_id, order_ts=order_ts)
            for order_id, order_ts in order_times.items()
        ],
        client_accounts=[dict(client_id=1, company_id=1, card_code="C1")],
        client_addresses=[dict(address_id=1)],
        portal_users=[dict(user_id=1, name="Sam")],
        companies=[dict(company_id=1)],
    )
    tables = {name: table(name, records) for name, records in records_by_table.items()}
    delivery_ids = count()
    run_batch = feed(
        "deliveries", lambda deliveries: track_open_orders(deliveries, tables, store)
    )

    def ingest_deliveries(*order_states):
        run_batch(
            *(
                dict(delivery_id=next(delivery_ids), order_id=order_id, state=state)
                for order_id, state in order_states
            )
        )

    ingest_deliveries((1, 2), (1, 3), (2, 2), (None, 1), (9, 1))
    assert collect_multiset(open_orders(store, NOW)) == multiset_of((2, "C1", "Sam", 1))
    delete_last_checkpoint_commit(store)
    ingest_deliveries((1, 1), (1, None))
    assert collect_multiset(open_orders(store, NOW)) == multiset_of(
        (1, "C1", "Sam", 2), (2, "C1", "Sam", 1)
    )
    assert column(open_orders(store, datetime(2025, 7, 2)), "order_id") == [1]


def test_backfill_processes_each_row_once_in_ascending_batches(spark, store):
    batches = []

    def collect_batches(stream):
        return create_store_writer(
            stream,
            store,
            lambda batch_df, _: batches.append(sorted(column(batch_df, "id"))),
        )

    backfill(spark.range(9).repartition(4), "id", collect_batches)
    assert batches == [[0, 1, 2], [3, 4, 5], [6, 7, 8]]
