import random
from collections import Counter

import pytest

from orderloom.jobs.duplicates import (
    cluster_accounts,
    find_duplicate_accounts,
    deduplicate_accounts,
)
from orderloom.operators import components
from tests.support import collect_multiset, multiset_of, table
from tests.sync_model import make_account_key


def reference_duplicate_groups(accounts):
    groups = []
    for account in accounts:
        email_parts = (account.get("email") or "").lower().split(",")
        match_keys = {part.strip(" ") for part in email_parts if "@" in part}
        match_keys |= {
            make_account_key(account.get("card_code"), account.get("company_id"))
        } - {None}
        members = {account["client_id"]}
        for group in [group for group in groups if group[1] & match_keys]:
            groups.remove(group)
            members, match_keys = members | group[0], match_keys | group[1]
        groups.append((members, match_keys))
    return Counter(
        (member, min(members), len(members))
        for members, _ in groups
        for member in members
    )


@pytest.mark.parametrize("edges_per_task", [40, components.EDGES_PER_TASK])
def test_clustering_handles_long_chains_and_large_star_graphs(
    edges_per_task, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    rng = random.Random(11)
    # The email addresses are synthetic test data.
    attributes = [
        dict(email=f"link{n}@example.com, LINK{n + 1}@example.com ") for n in range(300)
    ]
    attributes += [dict(email="shared@example.com,shared@example.com,none")] * 100
    attributes += [
        dict(email=email)
        for email in (None, "", "none", "none", "1:a@b", "\ta@b", "a@b")
    ]
    attributes += [dict(company_id=1, card_code="a@b")]
    attributes += [
        dict(
            company_id=rng.choice([1, 2, None]),
            card_code=rng.choice(
                [f"c{rng.randrange(40)}", f"C{rng.randrange(40)} ", None]
            ),
            email=f"{rng.randrange(300)}@example.com",
        )
        for _ in range(200)
    ]
    client_ids = rng.sample(range(-(2**40), 2**40), len(attributes))
    accounts = [
        dict(attrs, client_id=client_id)
        for client_id, attrs in zip(client_ids, attributes)
    ]
    assert collect_multiset(
        cluster_accounts(table("client_accounts", accounts))
    ) == reference_duplicate_groups(accounts)


def test_long_chain_converges_to_single_component(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 0)
    edges_df = spark.range(20_000).selectExpr(
        "xxhash64(id) AS a", "xxhash64(id + 1) AS b"
    )
    assert list(
        collect_multiset(
            components.connected_components(edges_df), "component"
        ).values()
    ) == [20_001]


def test_unlinked_account_forms_singleton_cluster():
    assert collect_multiset(
        cluster_accounts(table("client_accounts", [dict(client_id=4)]))
    ) == multiset_of((4, 4, 1))


def test_deduplication_keeps_lowest_id_and_remaps_foreign_keys(store):
    account_keys = {
        5: (1, "A"),
        2: (1, "a "),
        9: (1, "A"),
        3: (2, "A"),
        6: (None, "A"),
        7: (None, "A"),
    }
    tables = dict(
        client_accounts=[
            dict(client_id=n, company_id=company, card_code=code)
            for n, (company, code) in account_keys.items()
        ],
        portal_users=[
            dict(user_id=n, client_id=client_id)
            for n, client_id in enumerate([5, 2, None])
        ],
        sales_orders=[
            dict(order_id=n, client_id=client_id)
            for n, client_id in enumerate([5, 5, 7, 99])
        ],
    )
    report_df = deduplicate_accounts(
        {name: table(name, records) for name, records in tables.items()}, store
    )
    assert collect_multiset(report_df) == multiset_of((5, 2, 1, 2), (9, 2, 0, 0))
    version = store.latest()
    assert collect_multiset(
        version.read("client_accounts"), "client_id"
    ) == multiset_of((2,), (3,), (6,), (7,))
    assert collect_multiset(version.read("portal_users"), "client_id") == multiset_of(
        (2,), (2,), (None,)
    )
    assert collect_multiset(version.read("sales_orders"), "client_id") == multiset_of(
        (2,), (2,), (7,), (99,)
    )
    assert find_duplicate_accounts(version.read("client_accounts")).isEmpty()
