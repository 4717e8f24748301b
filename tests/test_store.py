from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from orderloom.runtime import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    range_partition_by_size,
    new_unique_path,
    get_shared_dir,
    staged,
)
from orderloom.sources.tracked import APPLIED_CHANGES_TABLE, apply_new_changes
from tests.support import collect_multiset, multiset_of, make_df


def numbers(*values):
    return make_df("n bigint", *zip(values))


def test_draft_is_not_visible_until_published(store):
    draft = store.latest().draft().write({"a": numbers(1), "b": numbers(2)})
    assert collect_multiset(draft.read("a")) == multiset_of((1,))
    with pytest.raises(LookupError):
        store.latest().read("a")
    draft.publish(note="first")
    assert (list(store.latest().tables), store.latest().state) == (
        ["a", "b"],
        {"note": "first"},
    )


def test_old_versions_stay_readable_and_unchanged_tables_are_reused(store):
    v1 = store.publish({"a": numbers(1), "b": numbers(2)}, append={"log": numbers(3)})
    v2 = store.publish({"a": numbers(4)}, append={"log": numbers(5, 5)})
    assert collect_multiset(store.version(1).read("a")) == multiset_of((1,))
    assert v2.tables["b"] == v1.tables["b"]
    assert (collect_multiset(v2.read("log")), v2.tables["log"].rows) == (
        multiset_of((3,), (5,), (5,)),
        3,
    )
    assert store.unused_folders() == [store.folder.child(v1.tables["a"].folders[0])]
    assert store.unused_folders(keep_versions=2) == []


def test_stale_draft_cannot_be_published(store):
    stale_draft = store.latest().draft().write({"a": numbers(1)})
    store.publish({"a": numbers(2)})
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert collect_multiset(store.latest().read("a")) == multiset_of((2,))


def test_patches_upsert_and_delete_by_key_without_rewriting_table(store):
    def make_links_df(*rows):
        return make_df("n bigint, link string", *rows)

    v1 = store.publish(
        {"links": make_links_df((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e"))}
    )
    v2 = v1.draft().patch("links", "n", make_links_df((1, "f"), (4, "g"))).publish()
    v3 = (
        v2.draft()
        .patch("links", "n", make_links_df((4, "h")), keys=numbers(2, 4))
        .publish()
    )
    expected = multiset_of((1, "f"), (3, "d"), (4, "h"), (None, "e"))
    assert collect_multiset(v3.read("links")) == expected
    assert (
        v3.tables["links"].folders[0] == v1.tables["links"].folders[0]
        and store.unused_folders() == []
    )
    compacted = store.compact()
    assert (
        collect_multiset(compacted.read("links")),
        compacted.tables["links"].rows,
    ) == (expected, 4)


def test_tracked_tables_handle_replays_late_changes_and_compaction(store, monkeypatch):
    for module in ("store", "tracked"):
        monkeypatch.setattr(f"orderloom.sources.{module}.PATCHES_PER_REWRITE", 1)

    def apply_changes(*changes):
        changes_df = make_df(
            "key int, change_seq bigint, change_type string, text string", *changes
        )
        return apply_new_changes(
            store,
            "key",
            changes_df,
            lambda df: {"texts": df.select("key", "text", "change_seq")},
        )

    apply_changes((1, 10, "INSERT", "one"), (2, 11, "INSERT", "two"))
    compacted = apply_changes((1, 20, "DELETE", None), (2, 21, "UPDATE", "second"))
    assert (
        compacted.tables["texts"].rows,
        compacted.tables[APPLIED_CHANGES_TABLE].rows,
    ) == (1, 2)
    assert (
        apply_changes((1, 15, "UPDATE", "late"), (2, 21, "UPDATE", "second")).number
        == compacted.number
    )
    assert collect_multiset(store.latest().read("texts")) == multiset_of(
        (2, "second", 21)
    )
    apply_changes((1, 30, "INSERT", "back"))
    assert collect_multiset(store.latest().read("texts")) == multiset_of(
        (1, "back", 30), (2, "second", 21)
    )


@pytest.mark.parametrize(
    "value",
    [
        "text",
        "binary(text)",
        "array(text)",
        "map(1, text)",
        "struct(text)",
        "sequence(id, id + 124)",
    ],
)
def test_range_partitions_are_sized_by_row_bytes(spark, monkeypatch, value):
    monkeypatch.setattr("orderloom.runtime.BYTES_PER_RANGE", 100_000)
    num_rows = 800 * spark.sparkContext.defaultParallelism
    texts_df = spark.range(num_rows).selectExpr("id", "repeat('ñ', 500) AS text")
    wide_df = texts_df.selectExpr(
        "id", f"if(id % 2 = 0, {value}, NULL) AS `a.kilobyte`"
    )
    partition_sizes = [
        size
        for _, size in range_partition_by_size(wide_df, F.col("id"))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == num_rows and 100 < max(partition_sizes) < 300


def test_clustered_table_can_be_empty(store):
    store.publish(clustered_by=["n"])
    version = store.publish(
        {"none": numbers(), "filtered": staged(numbers(1)).distinct().filter("n > 1")}
    )
    assert [collect_multiset(df) for df in version.read_all().values()] == [
        multiset_of(),
        multiset_of(),
    ]


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert new_unique_path(spark, "x").startswith(shared_dir) and new_unique_path(
        spark, "x"
    ) != new_unique_path(spark, "x")
    assert all(
        Path(urlparse(file).path).is_relative_to(shared_dir)
        for file in staged(numbers(1)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(session)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
