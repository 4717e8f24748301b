import hashlib
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderloom.llm import exact_dedup
from orderloom.llm.exact_dedup import DigestIndex, compute_text_digests
from orderloom.sources.files import Folder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_colliding_columns_preserved,
    documents,
    to_multiset,
    with_colliding_columns,
)
from tests.support import collect_multiset, multiset_of, column, get_executed_plan


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "it's an index"


@pytest.fixture
def index(spark, folder):
    return DigestIndex(spark, str(folder), buckets=3)


def test_digests_normalize_only_ascii_case():
    expected = (
        (doc_id, hashlib.sha256(ascii_lower(text).encode()).digest())
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_multiset(
        compute_text_digests(documents(EDGE_CASE_ROWS))
    ) == to_multiset(expected)


def test_dedup_keeps_max_id_from_earliest_batch(spark, folder, index):
    monday_df = documents([(1, "Alpha"), (2, "ALPHA"), (3, "É"), (4, None)])
    tuesday_df = documents(
        [(2, "ALPHA"), (5, "alpha"), (6, "é"), (7, ""), (8, "beta"), (9, "Beta")]
    )
    assert sorted(column(index.new_documents(monday_df, "monday"), "doc_id")) == [
        2,
        3,
        4,
    ]
    for _ in range(2):
        reopened_index = DigestIndex(spark.newSession(), str(folder))
        assert sorted(
            column(reopened_index.new_documents(tuesday_df, "tuesday"), "doc_id")
        ) == [6, 9]
    assert collect_multiset(
        index.verdicts(compute_text_digests(tuesday_df)),
        "doc_id",
        "keep_id",
        "group_size",
    ) == multiset_of((2, 2, 2), (5, 2, 2), (6, 6, 1), (7, 4, 1), (8, 9, 2), (9, 9, 2))
    assert spark.catalog.listTables() == []
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, str(folder), buckets=4)


def test_index_is_sorted_within_buckets_and_joins_without_shuffle(folder, index):
    digests_df = compute_text_digests(
        documents([(doc_id, str(doc_id % 70)) for doc_id in range(200)])
    )
    index.append(digests_df, "first")
    file_digests = [
        pq.read_table(path)["digest"].to_pylist()
        for path in folder.glob("batches/first/part-*")
    ]
    assert (
        len(file_digests) == 3
        and sum(map(len, file_digests)) == 70
        and all(values == sorted(values) for values in file_digests)
    )
    plan = get_executed_plan(index.unseen(digests_df))
    assert re.search(r"SortMergeJoin .*LeftAnti", plan) and "Bucketed: true" in plan
    assert not any(
        "Exchange" in line
        for line in plan.splitlines()
        if not line.lstrip().startswith(":")
    )


def test_failed_batch_leaves_no_entries_and_can_be_retried(index):
    digests_df = compute_text_digests(documents([(1, "a"), (2, "b")]))
    with pytest.raises(PySparkException, match="stopped"):
        index.append(
            digests_df.repartition(2).filter(
                F.assert_true(F.col("doc_id") == 1, "stopped").isNull()
            ),
            "first",
        )
    assert index.entries().count() == 0
    index.append(digests_df, "first")
    assert index.entries().count() == 2
    with pytest.raises(ValueError, match="cannot name"):
        index.append(digests_df, "../elsewhere")


def test_compaction_writes_one_sorted_file_per_bucket_and_preserves_results(
    folder, index, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "BATCHES_PER_COMPACTION", 3)
    batches = {"a": range(40), "empty": [], "b": range(130, 160), "c": range(250, 270)}
    for name, doc_ids in batches.items():
        index.append(
            compute_text_digests(
                documents([(doc_id, str(doc_id % 100)) for doc_id in doc_ids])
            ),
            name,
        )
    file_digests = [
        pq.read_table(path)["digest"].to_pylist()
        for path in folder.glob("batches-*/+merged/part-*")
    ]
    assert (
        len(file_digests) == 3
        and sum(map(len, file_digests)) == 60
        and all(values == sorted(values) for values in file_digests)
    )

    index.compact()
    index.compact()
    index.append(
        compute_text_digests(documents([(999, "sent under a name that is taken")])),
        "empty",
    )
    expected_ids = {"a": range(40), "b": range(140, 160), "c": range(260, 270)}
    assert collect_multiset(index.entries(), "keep_id", "batch") == to_multiset(
        (doc_id, name) for name in expected_ids for doc_id in expected_ids[name]
    )
    assert index.batches() == sorted(batches)
    assert [path.rpartition("/")[2] for path in index.unused_folders()] == [
        "batches",
        "batches-0000000001",
    ]
    assert column(
        index.new_documents(documents([(300, "0"), (369, "69"), (370, "70")]), "d"),
        "doc_id",
    ) == [370]


def test_interrupted_compaction_leaves_index_unchanged(index, monkeypatch):
    def failing_move(*_):
        raise OSError("stopped")

    index.append(compute_text_digests(documents([(1, "a"), (2, "b")])), "first")
    monkeypatch.setattr(Folder, "move", failing_move)
    with pytest.raises(OSError, match="stopped"):
        index.compact()
    assert (index.entries().count(), index.batches(), len(index.unused_folders())) == (
        2,
        ["first"],
        1,
    )


def test_handles_edge_case_rows_and_empty_batches(index):
    assert index.new_documents(documents([]), "nothing").count() == 0
    deduped_df = index.new_documents(
        with_colliding_columns(documents(EDGE_CASE_ROWS), "digest", "keep_id", "batch"),
        "odd",
    )
    assert collect_multiset(deduped_df, "doc_id", "text") == to_multiset(
        EDGE_CASE_ROWS[1:]
    )
    assert_colliding_columns_preserved(deduped_df)
