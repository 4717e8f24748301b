"""Test plans on small tables against hand-computed results. All names are fictional."""

from datetime import datetime
from functools import partial

import pytest

from orderloom.jobs import sync_assignments
from orderloom.plans import fulltext, orders, snapshots, sync
from orderloom.sources.tables import load_table
from tests.support import (
    collect_multiset,
    multiset_of,
    column,
    make_edit,
    payload,
    write_tables,
)

DIMENSION_ROWS = dict(
    companies=[dict(company_id=1, prefix="TÑA")],
    warehouses=[
        dict(warehouse_id=1, warehouse_code="D10"),
        dict(warehouse_id=2, warehouse_code="D100"),
    ],
    client_addresses=[dict(address_id=1)],
    portal_users=[dict(user_id=1)],
)


@pytest.fixture
def tables(tmp_path):
    return partial(write_tables, tmp_path)


def order(order_id, client_id=1, **others):
    return dict(
        order_id=order_id, client_id=client_id, address_id=1, user_id=1, **others
    )


def deliveries(*order_states):
    return [
        dict(delivery_id=delivery_id, order_id=order_id, state=state)
        for delivery_id, (order_id, state) in enumerate(order_states)
    ]


def test_warehouse_merge_covers_all_outcomes_and_quarantines_conflicts(spark, tables):
    code_pairs = [
        ("c1 ", "w1"),
        ("C1", "W1"),
        ("C2", "W1"),
        ("C2", "W2"),
        ("C3", "unknown"),
    ]
    data_dir = tables(
        warehouses=[
            dict(warehouse_id=n, warehouse_code=f"W{n}", company_id=1) for n in (1, 2)
        ],
        client_accounts=[
            dict(client_id=n, company_id=1, card_code=f"C{n}") for n in (1, 2, 3)
        ],
        portal_users=[
            dict(user_id=n, client_id=n // 10, company_id=2 if n == 12 else 1)
            for n in (10, 11, 12, 20, 21, 30)
        ],
        user_warehouses=[
            dict(user_id=user_id, warehouse_id=9) for user_id in (10, 12, 20, 30)
        ],
        sync_payloads=[
            payload(
                n, dict(cardcode=card_code, companyId=1, warehouseCode=warehouse_code)
            )
            for n, (card_code, warehouse_code) in enumerate(code_pairs)
        ],
    )
    assert collect_multiset(
        sync.client_sync_warehouses(spark, data_dir)
    ) == multiset_of(
        (10, 1, "updated"),
        (11, 1, "inserted"),
        (12, 9, "kept"),
        (20, 9, "conflict"),
        (21, 1, "inserted"),
        (21, 2, "inserted"),
        (30, 9, "kept"),
    )
    existing_df = load_table(spark, data_dir, "user_warehouses")
    offered_df = sync.offered_warehouses(spark, data_dir)
    assert collect_multiset(
        sync_assignments.merge_assignments(existing_df, offered_df).set_aside
    ) == multiset_of((20, 1), (20, 2))


@pytest.mark.parametrize(
    "total, page, first_id", [(200, 1, 200), (201, 2, 101), (401, 3, 201)]
)
def test_deep_page_listing_returns_middle_page(spark, tables, total, page, first_id):
    order_ids = range(1, total + 1)
    data_dir = tables(
        **DIMENSION_ROWS,
        client_accounts=[dict(client_id=1, company_id=1)],
        sales_orders=map(order, order_ids),
        deliveries=deliveries(*((order_id, 1) for order_id in order_ids)),
    )
    page_df = orders.order_listing_deep_page(spark, data_dir)
    assert set(column(page_df, "page")) == {page}
    assert column(page_df, "order_id") == list(range(first_id, first_id - 100, -1))


def test_snapshot_includes_edits_at_cutoff_and_excludes_later_edits(spark, tables):
    cutoff = datetime(2025, 7, 8)
    edits = [
        make_edit(1, 1, card_name="at midnight", changed_at=cutoff),
        make_edit(2, 1, card_name="too late", changed_at=cutoff.replace(microsecond=1)),
        make_edit(3, 2, "DELETE", changed_at=cutoff, captured_at=datetime(2025, 7, 12)),
    ]
    data_dir = tables(
        client_accounts=[dict(client_id=n, card_name="stored") for n in (1, 2, 3)],
        account_edits=edits,
    )
    assert collect_multiset(
        snapshots.snapshot_as_of(spark, data_dir),
        "client_id",
        "card_name",
        "change_seq",
    ) == multiset_of((1, "at midnight", 1), (3, "stored", None))


def test_counts_project_mentions_by_tokenized_name(spark, tables):
    projects = ["Torre Sur", "torre, SUR", "Nave", "--", None]
    texts = ["sur torre", "la Torre-Sur", "torre sur torre sur"]
    data_dir = tables(
        client_addresses=[
            dict(address_id=n, project=name) for n, name in enumerate(projects)
        ],
        client_accounts=[
            dict(client_id=n, search_text=text) for n, text in enumerate(texts)
        ],
    )
    mentions_df = fulltext.fulltext_project_mentions(spark, data_dir)
    assert collect_multiset(mentions_df) == multiset_of(
        ("torre sur", 2, 2, 1), ("nave", 1, 0, None)
    )


def test_fulltext_searches_return_matching_orders(spark, tables):
    order_ts = datetime(2025, 6, 2)
    data_dir = tables(
        **DIMENSION_ROWS,
        client_accounts=[
            dict(
                client_id=1,
                company_id=1,
                card_name="Sol",
                search_text="Pago a CRÉDITO.",
            ),
            dict(client_id=2, company_id=1, search_text="pago a credito"),
        ],
        sales_orders=[
            order(1, order_ts=order_ts, order_number="OC-1", warehouse_id=2),
            order(2, order_ts=order_ts, order_number="OCX", warehouse_id=1),
            order(3, client_id=2, order_number="zurvorlum"),
            order(4, order_number="zurvorlum", warehouse_id=1),
        ],
        deliveries=deliveries((1, 1), (1, 2), (2, 2), (3, 1), (4, 3)),
    )
    assert collect_multiset(
        fulltext.fulltext_client_orders(spark, data_dir)
    ) == multiset_of((1, 1, "Sol", order_ts, 2, 1))
    assert collect_multiset(
        fulltext.fulltext_order_search(spark, data_dir)
    ) == multiset_of(
        ("06/2025 OC", 1, "OC-1"), ("tña d10", 2, "OCX"), ("zurvorlum", 3, "zurvorlum")
    )
