import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderloom.functions.text import match_key
from orderloom.jobs.table_changes import (
    CHANGE_LOG,
    QUARANTINE,
    delete_rows,
    build_group_error_entries,
    build_group_report,
    has_changes,
    publish_merge,
)
from orderloom.operators.changes import apply_changes, diff_rows
from orderloom.operators.joins import lookup_one
from orderloom.operators.merge import (
    find_conflicting_keys,
    source_col,
    target_col,
    merge,
    merge_per_group,
    merge_unique,
    reconcile,
    update_from,
)
from orderloom.sources.error_log import ERROR_LOG
from tests.support import NOW, collect_multiset, multiset_of, make_df

TARGET = [(1, 10, "a"), (2, 20, "b"), (3, 30, "c"), (None, 40, "d")]
SOURCE = [(2, 21, "x"), (3, 30, "y"), (4, 50, "z"), (None, 60, "n")]
ALL_COLUMNS = ["key", "price", "note"]


def rows(*values):
    return make_df("key int, price int, note string", *values)


def merged(target=TARGET, source=SOURCE, delete_missing=True):
    return merge(
        rows(*target), rows(*source), ["key"], ["price"], ALL_COLUMNS, delete_missing
    )


def test_full_sync_mirrors_source():
    assert collect_multiset(merged().table()) == multiset_of(
        (2, 21, "b"), (3, 30, "c"), (4, 50, "z"), (None, 60, "n")
    )


def test_upsert_keeps_rows_missing_from_source():
    assert collect_multiset(merged(delete_missing=False).table()) == collect_multiset(
        merged().table()
    ) + multiset_of((1, 10, "a"), (None, 40, "d"))


def test_change_log_has_one_action_per_affected_row_including_noop_updates():
    assert collect_multiset(merged().changes(["key"], ["price"])) == multiset_of(
        ("UPDATE", 2, 21),
        ("UPDATE", 3, 30),
        ("INSERT", 4, 50),
        ("INSERT", None, 60),
        ("DELETE", 1, None),
        ("DELETE", None, None),
    )


@pytest.mark.parametrize("seed", range(3))
def test_merge_matches_nested_loop_reference(seed):
    rng = random.Random(seed)
    target, source = (
        [
            (rng.choice([None, *range(25)]), rng.choice([None, 1, 2]), note)
            for _ in range(40)
        ]
        for note in "ts"
    )

    def find_matches(row, candidates):
        return [
            candidate
            for candidate in candidates
            if row[0] is not None and candidate[0] == row[0]
        ]

    expected = Counter(
        (*row, "inserted") for row in source if not find_matches(row, target)
    )
    for key, price, note in target:
        matches = find_matches((key,), source)
        outcome = {0: "deleted", 1: "updated"}.get(len(matches), "conflict")
        expected[
            key, matches[0][1] if outcome == "updated" else price, note, outcome
        ] += 1
    result = merged(target, source)
    assert collect_multiset(result.rows) == expected
    assert collect_multiset(result.set_aside) == Counter(
        r
        for r in source
        if find_matches(r, target) and len(find_matches(r, source)) > 1
    )


def test_merge_accepts_expressions_as_keys_and_assignments():
    result = merge(
        rows((1, 10, "ab"), (2, 20, "AB ")),
        rows((7, 5, "Ab"), (8, 6, "new")),
        [match_key("note")],
        update={"price": target_col("price") + source_col("price")},
        insert={"note": F.upper(source_col("note"))},
    )
    assert collect_multiset(result.table()) == multiset_of(
        (1, 15, "ab"), (2, 25, "AB "), (None, None, "NEW")
    )


def test_merge_supports_same_table_as_source_and_target():
    df = rows(*TARGET)
    assert collect_multiset(
        merge(df, df, ["key"], ["price"], ALL_COLUMNS).table()
    ) == multiset_of(*TARGET, (None, 40, "d"))


def test_merge_supports_arbitrary_column_names():
    ddl = "`N° a.b` int, outcome string, source string, target string"
    target = make_df(ddl, (1, "a", "b", "c"))
    source = make_df(ddl, (1, "x", "y", "z"), (2, "p", "q", "r"))
    result = merge(target, source, ["N° a.b"], ["outcome", "source"], source.columns)
    assert collect_multiset(result.table()) == multiset_of(
        (1, "x", "y", "c"), (2, "p", "q", "r")
    )


def test_merge_rejects_assignment_to_unknown_column():
    with pytest.raises(ValueError, match="no column cost"):
        merge(rows(), rows(), ["key"], ["cost"], ALL_COLUMNS)


def test_table_change_log_and_quarantine_are_published_in_one_version(store):
    version = publish_merge(
        merged(source=[*SOURCE, SOURCE[0]]), store, "prices", ["key"], ["price"]
    )
    assert {name: table.rows for name, table in version.tables.items()} == {
        "prices": 4,
        CHANGE_LOG: 5,
        QUARANTINE: 2,
    }
    assert has_changes(version)


def test_strict_merge_publishes_nothing_on_conflict(store):
    with pytest.raises(ValueError, match="2 source rows"):
        publish_merge(
            merged(source=[*SOURCE, SOURCE[0]]),
            store,
            "prices",
            ["key"],
            ["price"],
            strict=True,
        )
    assert store.latest().number == 0


def test_empty_source_deletes_all_rows_and_empty_merge_has_no_changes(store):
    version = publish_merge(merged(source=[]), store, "prices", ["key"], ["price"])
    assert has_changes(version) and version.read("prices").collect() == []
    assert not has_changes(
        publish_merge(merged([], []), store, "prices", ["key"], ["price"])
    )


def test_failed_merge_leaves_previous_version_readable(store):
    stored_df = store.publish({"prices": rows(*TARGET)}).read("prices")
    result = merge(
        stored_df, rows(*SOURCE), ["key"], {"price": source_col("note")}, ALL_COLUMNS
    )
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        publish_merge(result, store, "prices", ["key"], [])
    assert list(store.latest().tables) == ["prices"]
    assert collect_multiset(store.latest().read("prices")) == multiset_of(*TARGET)


def test_merge_unique_quarantines_null_and_duplicate_keys():
    duplicates = [(2, 22, "w"), (5, 1, "p"), (5, 1, "p")]
    result = merge_unique(
        rows(*TARGET[:3]),
        rows(*SOURCE, *duplicates),
        "key",
        ["price"],
        delete_missing=True,
    )
    assert collect_multiset(result.table()) == multiset_of(
        (2, 20, "b"), (3, 30, "c"), (4, 50, None)
    )
    assert collect_multiset(result.set_aside) == multiset_of(
        (2, 21, "x"), (None, 60, "n"), *duplicates
    )


def test_merge_per_group_skips_and_logs_conflicting_group(store):
    target = rows(
        (1, 1, "bad"), (2, 2, "bad"), (3, 3, None), (4, 4, None), (5, 5, "gone")
    )
    source = rows(
        (1, 9, "bad"), (1, 9, "bad"), (6, 9, "bad"), (3, 9, None), (2, 9, "new")
    )
    result, failed_groups = merge_per_group(
        target, source, "note", ["key"], ["price"], ALL_COLUMNS, delete_missing=True
    )
    version = publish_merge(
        result,
        store,
        "prices",
        ["note", "key"],
        [],
        errors=build_group_error_entries(failed_groups, "note", NOW),
    )
    assert collect_multiset(version.read("prices")) == multiset_of(
        (1, 1, "bad"), (2, 2, "bad"), (3, 9, None), (2, 9, "new")
    )
    assert collect_multiset(version.read(ERROR_LOG), "note", "reason") == multiset_of(
        ("bad", "merge_conflict")
    )
    assert collect_multiset(
        build_group_report(version, "prices", failed_groups, "note")
    ) == multiset_of(
        ("bad", True, 0, 0, 0, False, 2),
        (None, False, 0, 1, 1, True, 1),
        ("gone", False, 0, 0, 1, True, 0),
        ("new", False, 1, 0, 0, True, 1),
    )


def test_duplicate_source_keys_conflict_only_when_present_in_target():
    source = rows(*SOURCE, *SOURCE, (2, None, "x"))
    conflicts = find_conflicting_keys(
        rows(*TARGET, (2, 0, "e")), source, {"key": "key"}, ["price"]
    )
    assert collect_multiset(
        conflicts, "key", "source_rows", "variants", "target_rows"
    ) == multiset_of((2, 3, 2, 2), (3, 2, 1, 1))


def test_reconcile_distinguishes_missing_rows_from_null_values():
    target = rows((1, None, "a"), (2, 5, "b"), (3, None, None))
    source = rows((1, None, "z"), (2, None, "b"), (None,) * 3)
    assert collect_multiset(reconcile(target, source, "key", ["price"])) == multiset_of(
        (1, "same", None, None),
        (2, "different", None, 5),
        (3, "target_only", None, None),
        (None, "source_only", None, None),
    )


def test_lookup_one_returns_minimum_match_or_fallback():
    prices = rows((2, 8, "x"), (2, 7, "y"), (None, 1, "z"))
    result = lookup_one(rows(*TARGET[1:]), prices, ["key"], "price", "found", "price")
    assert collect_multiset(result, "key", "candidates", "found") == multiset_of(
        (2, 2, 7), (3, 0, 30), (None, 0, 40)
    )


def test_update_assignments_read_pre_update_values():
    assignments = {"price": source_col("price"), "note": target_col("price")}
    updated = update_from(
        rows(*TARGET[:2], TARGET[3]),
        rows((2, None, "x"), (None, 1, "y")),
        ["key"],
        assignments,
        flag="hit",
    )
    assert collect_multiset(updated) == multiset_of(
        (1, 10, "a", False), (2, None, "20", True), (None, 40, "d", False)
    )


def test_update_never_duplicates_target_rows():
    duplicate_source = rows((2, 1, "x"), (2, 2, "y"))
    assert collect_multiset(
        update_from(rows(TARGET[0]), duplicate_source, ["key"], ["price"])
    ) == multiset_of(TARGET[0])
    with pytest.raises(PySparkException, match="Several source rows"):
        update_from(rows(*TARGET), duplicate_source, ["key"], ["price"]).count()


def test_delete_keeps_rows_where_predicate_is_null(store):
    store.publish({"prices": rows(*TARGET)})
    assert delete_rows(store, "prices", F.col("key") > 1) == 2
    assert delete_rows(store, "prices", F.col("key") > 1) == 0
    assert store.latest().number == 2
    assert collect_multiset(store.latest().read("prices")) == multiset_of(
        (1, 10, "a"), (None, 40, "d")
    )


def test_apply_changes_uses_latest_change_per_key():
    changes = make_df(
        "key int, change_seq bigint, change_type string, price int",
        (1, 5, "DELETE", None),
        (1, 4, "UPDATE", 11),
        (2, 7, "UPDATE", None),
        (2, 7, "UPDATE", None),
        (2, 6, "DELETE", None),
        (8, 1, "UPDATE", 80),
        (9, 2, "DELETE", None),
    )
    before = rows(*TARGET[:3])
    after = apply_changes(before, changes, "key", ["price"])
    assert collect_multiset(after) == multiset_of(
        (2, None, "b", 7), (3, 30, "c", None), (8, 80, None, 1)
    )
    assert collect_multiset(
        diff_rows(before, after, "key", ["price", "note"])
    ) == multiset_of((1, "removed", None), (2, "changed", "price"), (8, "added", None))
