"""Sequential reference implementation of the client sync, and a random test data generator.

All names and passwords in this module are synthetic test data.
"""

import json
import random
from collections import Counter
from copy import deepcopy
from itertools import count

from tests.support import payload


def fold(text):
    return None if text is None else text.rstrip(" ").lower()


def make_account_key(card_code, company_id):
    return (
        None
        if card_code is None or company_id is None
        else (fold(card_code), company_id)
    )


def extract_record_keys(records):
    account_keys = [
        make_account_key(record.get("cardcode"), record.get("companyId"))
        for record in records
    ]
    return account_keys, [fold(record.get("username")) for record in records]


def repeated(keys):
    return {
        key
        for key, key_count in Counter(keys).items()
        if key is not None and key_count > 1
    }


def parse_payloads_in_order(payloads):
    for entry in sorted(payloads, key=lambda entry: entry["payload_id"]):
        try:
            yield entry["payload_id"], (
                [] if entry["body"] is None else json.loads(entry["body"])
            )
        except ValueError:
            yield entry["payload_id"], None


def sync_sequentially(tables):
    accounts, users, assignments = (
        deepcopy(tables[n])
        for n in ("client_accounts", "portal_users", "user_warehouses")
    )
    client_ids = count(
        max([row["client_id"] or 0 for row in accounts + users], default=0) + 1
    )
    user_ids = count(
        max([row["user_id"] for row in users + assignments], default=0) + 1
    )

    def find_matching_accounts(record):
        key = make_account_key(record["cardcode"], record["companyId"])
        return [
            row
            for row in accounts
            if key and make_account_key(row["card_code"], row["company_id"]) == key
        ]

    def upsert_account(record):
        seller_id = record["sellerId"]
        matches = find_matching_accounts(record)
        if seller_id is not None and seller_id < (0 if matches else 1):
            seller_id = None
        if not matches:
            matches = [
                dict(
                    client_id=next(client_ids),
                    card_code=record["cardcode"],
                    company_id=record["companyId"],
                )
            ]
            accounts.extend(matches)
        for account in matches:
            account.update(card_name=record["cardname"], seller_id=seller_id)

    def upsert_user(record):
        username = record["username"]
        matches = [
            row
            for row in users
            if username is not None and fold(row["username"]) == fold(username)
        ]
        if not matches:
            credentials = dict(username=username, password=record["password"])
            matches = [
                dict(
                    user_id=next(user_ids),
                    company_id=record["companyId"],
                    client_id=None,
                    **credentials,
                )
            ]
            users.extend(matches)
        for user in matches:
            client_id = min(
                (row["client_id"] for row in find_matching_accounts(record)),
                default=user["client_id"],
            )
            user.update(name=record["name"], client_id=client_id)

    def assign_warehouse(record):
        key = make_account_key(record["cardcode"], record["companyId"])
        accounts_by_id = {row["client_id"]: row for row in accounts}
        for user in users:
            account = accounts_by_id.get(user["client_id"])
            if (
                key
                and account
                and make_account_key(account["card_code"], user["company_id"]) == key
            ):
                warehouse_key = make_account_key(
                    record["warehouseCode"], account["company_id"]
                )
                warehouse_ids = [
                    row["warehouse_id"]
                    for row in tables["warehouses"]
                    if warehouse_key
                    and make_account_key(row["warehouse_code"], row["company_id"])
                    == warehouse_key
                ]
                if warehouse_ids:
                    assignments[:] = [
                        row for row in assignments if row["user_id"] != user["user_id"]
                    ]
                    assignments.append(
                        dict(user_id=user["user_id"], warehouse_id=min(warehouse_ids))
                    )

    for _, records in parse_payloads_in_order(tables["sync_payloads"]):
        if records is not None and not any(map(repeated, extract_record_keys(records))):
            for step in (upsert_account, upsert_user, assign_warehouse):
                for record in records:
                    step(record)
    return {
        "client_accounts": accounts,
        "portal_users": users,
        "user_warehouses": assignments,
    }


def expected_strict_outcomes(tables):
    existing_accounts = {
        make_account_key(row["card_code"], row["company_id"])
        for row in tables["client_accounts"]
    }
    existing_users = {fold(row["username"]) for row in tables["portal_users"]}
    for payload_id, records in parse_payloads_in_order(tables["sync_payloads"]):
        account_keys, user_keys = extract_record_keys(records or [])
        if records is None:
            yield payload_id, "malformed", 0, 0
        elif repeated(account_keys) & existing_accounts:
            yield payload_id, "account_conflict", 0, 0
        elif repeated(user_keys) & existing_users:
            yield payload_id, "user_conflict", 0, 0
        else:
            new_account_count = sum(
                key is None or key not in existing_accounts for key in account_keys
            )
            yield payload_id, "committed", new_account_count, sum(
                key is None or key not in existing_users for key in user_keys
            )
            existing_accounts.update(account_keys)
            existing_users.update(user_keys)


def generate_random_tables(
    seed, payloads=120, codes=12, usernames=60, most_records=3, id_step=1
):
    """Generate tables with low-cardinality keys in varied case and whitespace, to exercise all rule combinations."""
    rng = random.Random(seed)

    def random_text(prefix, cardinality):
        text = f"{prefix}{rng.randrange(cardinality)}"
        return rng.choice(
            [
                text,
                text,
                text,
                text.upper(),
                text + " ",
                text.upper() + "  ",
                " " + text,
                None,
            ]
        )

    def random_company_id():
        return rng.choice([1, 1, 1, 2, 2, 2, None])

    def make_record():
        return dict(
            cardcode=random_text("c", codes),
            companyId=random_company_id(),
            cardname=random_text("card ", 999),
            sellerId=rng.choice([-1, 0, 0, 5, None]),
            username=random_text("ñ", usernames),
            name=random_text("name ", 999),
            password=f"made-up-{rng.randrange(999)}",
            warehouseCode=random_text("w", 9),
        )

    def make_account(client_id):
        return dict(
            client_id=client_id,
            company_id=random_company_id(),
            card_code=random_text("c", codes),
            card_name="old",
            seller_id=9,
        )

    def make_user(user_id):
        user_fields = dict(
            username=random_text("ñ", usernames), password="made-up-old", name="old"
        )
        return dict(
            user_id=user_id,
            company_id=random_company_id(),
            client_id=rng.choice([None, *range(1, 25)]),
            **user_fields,
        )

    payload_rows = [
        payload(
            (i - 5) * id_step,
            *(make_record() for _ in range(rng.randint(0, most_records))),
        )
        for i in range(payloads)
    ]
    payload_rows[3]["body"], payload_rows[7]["body"] = (
        None,
        payload_rows[7]["body"][:-1],
    )
    rng.shuffle(payload_rows)
    return dict(
        sync_payloads=payload_rows,
        client_accounts=[make_account(client_id) for client_id in range(1, 21)],
        portal_users=[make_user(user_id) for user_id in range(1, 61)],
        user_warehouses=[
            dict(user_id=rng.randint(1, 66), warehouse_id=rng.randint(1, 3))
            for _ in range(50)
        ],
        warehouses=[
            dict(
                warehouse_id=n,
                warehouse_code=random_text("w", 6),
                company_id=random_company_id(),
            )
            for n in range(10, 28)
        ],
    )
