"""Evaluate the models on held-out rows. All company names are fictional."""

from collections import Counter, defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from orderloom.jobs.account_match import build_candidate_pairs, match_accounts
from orderloom.jobs.warehouse_model import suggest_warehouses, train_warehouse_model
from orderloom.plans.models import learn_account_match, learn_order_warehouse
from orderloom.sources.tables import load_table
from tests.support import collect_multiset, multiset_of, table


def test_warehouse_accuracy_is_comparable_to_per_city_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    city_by_client = dict(
        load_table(spark, data_dir, "client_accounts")
        .select("client_id", "city")
        .collect()
    )
    train_counts, holdout = defaultdict(Counter), []
    for order in (
        load_table(spark, data_dir, "sales_orders").orderBy("warehouse_id").collect()
    ):
        group_key = (order.company_id, city_by_client.get(order.client_id))
        if (
            order.warehouse_id is not None
            and order.order_ts is not None
            and order.order_ts < datetime(2025, 4, 1)
        ):
            train_counts[group_key][order.warehouse_id] += 1
        else:
            holdout.append((order, group_key))
    predictions = dict(learn_order_warehouse(spark, data_dir).collect())
    assert predictions.keys() == {order.order_id for order, _ in holdout}
    assert set(predictions.values()) <= set().union(*train_counts.values())
    baseline = {
        group_key: counts.most_common(1)[0][0]
        for group_key, counts in train_counts.items()
    }
    baseline_correct = sum(
        order.warehouse_id == baseline.get(group_key, "none")
        for order, group_key in holdout
    )
    assert (
        sum(order.warehouse_id == predictions[order.order_id] for order, _ in holdout)
        >= 0.98 * baseline_correct
    )


def test_account_history_overrides_city_prior_only_with_enough_orders(store):
    accounts = table(
        "client_accounts", [dict(client_id=n, city="Port") for n in (1, 2, 3)]
    )
    train_rows = (
        [(1, 1, 10)] * 200
        + [(1, 2, 11)] * 2
        + [(1, 3, 12)] * 20
        + [(None, None, 13), (1, 1, None)]
    )
    test_rows = [(1, 2, 10), (1, 3, 12), (None, 99, 13), (1, 99, 10), (7, 1, 10)]

    def make_orders(rows):
        columns = ("order_id", "company_id", "client_id", "warehouse_id")
        return table(
            "sales_orders",
            [dict(zip(columns, (order_id, *row))) for order_id, row in enumerate(rows)],
        )

    train_warehouse_model(make_orders(train_rows), accounts, store)
    predictions = suggest_warehouses(
        make_orders(test_rows).drop("warehouse_id"), accounts, store.latest()
    )
    assert collect_multiset(predictions) == collect_multiset(
        make_orders(test_rows), "order_id", "warehouse_id"
    )


def test_suggestion_is_null_without_training_data(store):
    orders = table("sales_orders", [dict(order_id=1)])
    accounts = table("client_accounts", [])
    model = train_warehouse_model(orders, accounts, store)
    assert collect_multiset(suggest_warehouses(orders, accounts, model)) == multiset_of(
        (1, None)
    )


def test_accounts_are_matched_by_name_when_id_and_card_code_are_masked(
    spark, data_root, store
):
    data_dir = str(data_root / "sf0.01")
    accounts = load_table(spark, data_dir, "client_accounts")
    labeled_df = load_table(spark, data_dir, "erp_extract").filter(
        "client_id IS NOT NULL AND card_name IS NOT NULL"
    )
    is_holdout = F.pmod(F.xxhash64("client_id"), 3) == 0
    existing_ids = {row.client_id for row in accounts.collect()}
    ground_truth = {
        row.card_name: row.client_id if row.client_id in existing_ids else None
        for row in labeled_df.filter(is_holdout).collect()
    }
    extract = labeled_df.withColumns(
        {name: F.when(~is_holdout, F.col(name)) for name in ("client_id", "card_code")}
    )
    matches = match_accounts(extract, accounts, store).filter(
        "matched_client_id IS NOT NULL"
    )
    predictions = dict(matches.select("card_name", "matched_client_id").collect())
    true_positives = sum(
        ground_truth[name] == client_id for name, client_id in predictions.items()
    )
    assert true_positives >= 0.98 * len(predictions)
    assert true_positives >= 0.9 * sum(
        client_id is not None for client_id in ground_truth.values()
    )


def test_account_match_returns_one_result_per_row_without_id(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    unlabeled_df = (
        load_table(spark, data_dir, "erp_extract")
        .filter("client_id IS NULL")
        .drop("client_id")
    )
    assert collect_multiset(
        learn_account_match(spark, data_dir), *unlabeled_df.columns
    ) == collect_multiset(unlabeled_df)


def test_training_data_determines_whether_same_name_matches_across_companies(store):
    names = [f"Posada {letter * 3} del Sur" for letter in "abcdefghijklmnopqrstuvwx"]
    accounts = [
        dict(client_id=n, company_id=1, card_name=name) for n, name in enumerate(names)
    ]
    other_company_rows = [
        dict(account, client_id=100 + account["client_id"], company_id=2)
        for account in accounts[3:]
    ]
    typo_rows = [
        dict(account, card_name=account["card_name"][1:]) for account in accounts[3:12]
    ]
    queries = [
        (1, "POSÁDA AAA, del sur"),
        (1, "Posdaa bbb del Sur"),
        (2, names[2]),
        (1, "Hotel Nuevo"),
        (None, None),
    ]
    extract = [
        *accounts[3:],
        *other_company_rows,
        *typo_rows,
        *(dict(company_id=c, card_name=name) for c, name in queries),
    ]
    matches = match_accounts(
        table("erp_extract", extract), table("client_accounts", accounts), store
    )
    expected = [
        (*query, client_id)
        for query, client_id in zip(queries, [0, 1, None, None, None])
    ]
    assert collect_multiset(
        matches, "company_id", "card_name", "matched_client_id"
    ) == multiset_of(*expected)


def test_typos_match_at_any_name_length_and_attributes_break_name_ties(store):
    names = [f"Posada {letter * 3} del Sur" for letter in "abcdefghijkl"] + [
        letter * 4 for letter in "stuvwx"
    ]
    labeled_rows = [
        dict(client_id=n, company_id=1, card_name=name, price_list=n % 3)
        for n, name in enumerate(names)
    ]
    same_name_accounts = [
        dict(account, client_id=50 + account["client_id"], price_list=9)
        for account in labeled_rows[:6]
    ]
    typo_rows = [
        dict(account, card_name=account["card_name"][:-1] + "z")
        for account in labeled_rows
    ]
    holdout_values = [
        ("Roma", 1),
        ("ab" * 130, 1),
        ("Hotel Central", 1),
        ("Hotel Central", 7),
        ("Hotel Central", None),
    ]
    holdout_values += [("Hotel Central", 1)] * 300
    holdout_accounts = [
        dict(client_id=100 + n, company_id=1, card_name=name, price_list=p)
        for n, (name, p) in enumerate(holdout_values)
    ]
    expected = [
        ("Rona", 1, 100),
        ("ab" * 60 + "x" + "ab" * 70, 1, 101),
        ("Hotel Central", 7, 103),
    ]
    queries = [
        dict(company_id=1, card_name=name, price_list=price_list)
        for name, price_list, _ in expected
    ]
    extract = table("erp_extract", labeled_rows + typo_rows + queries)
    accounts = table(
        "client_accounts", labeled_rows + same_name_accounts + holdout_accounts
    )
    matches = match_accounts(extract, accounts, store)
    assert collect_multiset(
        matches, "card_name", "price_list", "matched_client_id"
    ) == multiset_of(*expected)
    candidate_pairs = build_candidate_pairs(
        extract.filter("card_name = 'Hotel Central'"), accounts
    )
    assert collect_multiset(
        candidate_pairs, "candidate_id", "price_list"
    ) == multiset_of((102, "different"), (103, "same"), (104, "unknown"))
