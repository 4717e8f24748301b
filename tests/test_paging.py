import random

import pytest
from pyspark.sql import functions as F

from orderloom.operators import paging
from orderloom.operators.ordering import (
    SortKey,
    assign_ids,
    get_max_id,
    number_presorted_rows,
    number_rows,
    sort_key,
    sort_rows,
)
from orderloom.operators.paging import paginate
from tests.support import collect_multiset, multiset_of, column, make_df, settings

SORT_KEYS = [SortKey("rank", descending=True), SortKey("id")]


@pytest.fixture(scope="module")
def ranks():
    rng = random.Random(1)
    return [(item_id, rng.choice([None, 1, 2, 3])) for item_id in range(47)]


@pytest.fixture(scope="module")
def items(ranks):
    return make_df("id int, rank int", *ranks)


@pytest.fixture(scope="module")
def sorted_ids(ranks):
    return [
        item_id
        for item_id, _ in sorted(ranks, key=lambda item: (-(item[1] or 0), item[0]))
    ]


@pytest.mark.parametrize("costly", [False, True])
def test_shallow_and_deep_pages_cover_all_rows_in_order(
    items, sorted_ids, costly, monkeypatch
):
    monkeypatch.setattr(paging, "TOP_K_ROWS", 20)
    pages = [
        paginate(items.coalesce(2), SORT_KEYS, page, 10, costly=costly)
        for page in range(1, 7)
    ]
    rows = [row for page in pages for row in page.collect()]
    assert [(row.row_no, row.id) for row in rows] == list(enumerate(sorted_ids, 1))
    assert {(row.total_pages, row.items_per_page, row.total_items) for row in rows} == {
        (5, 10, 47)
    }
    assert all(row.page == (row.row_no + 9) // 10 for row in rows)


def test_rows_are_numbered_in_order_when_optimizer_knows_input_fits_one_page(
    items, sorted_ids
):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = paginate(items, SORT_KEYS, page_size=100).collect()
    assert [(row.row_no, row.id) for row in rows] == list(enumerate(sorted_ids, 1))


def test_skipping_pagination_keeps_order_and_totals(items, sorted_ids):
    rows = paginate(items, SORT_KEYS, page=9, page_size=47, skip=True).collect()
    assert [row.id for row in rows] == sorted_ids
    assert {(row.page, row.total_pages) for row in rows} == {(9, 1)}


@pytest.mark.parametrize("page, page_size", [(4, 16), (2**31 - 1, 2**31 - 1)])
def test_out_of_range_page_is_empty(items, page, page_size):
    assert paginate(items, SORT_KEYS, page, page_size).collect() == []


@pytest.mark.parametrize("skip", [False, True])
@pytest.mark.parametrize("costly", [False, True])
def test_empty_input_returns_no_rows(items, skip, costly):
    assert (
        paginate(items.filter("id < 0"), SORT_KEYS, skip=skip, costly=costly).collect()
        == []
    )


@pytest.mark.parametrize("page, page_size", [(0, 16), (1, 0), (-1, 16), (None, 16)])
def test_paginate_rejects_page_or_page_size_below_one(items, page, page_size):
    with pytest.raises(ValueError, match="at least 1"):
        paginate(items, SORT_KEYS, page, page_size)


def test_sort_key_resolves_column_case_insensitively_and_sorts_by_type():
    df = make_df(
        "`N° a.b` string, day string, n int",
        ("OC-10", "1/02/2024", 9),
        ("oc-9", "31/01/2024", 10),
    )
    for name, direction in [("n° A.B", "asc"), ("DAY", "Asc"), ("N", "desc")]:
        assert column(
            paginate(df, [sort_key(df, name, direction, date_texts=["day"])]), "n"
        ) == [10, 9]
    with pytest.raises(ValueError, match="Unknown sort column"):
        sort_key(df, "other")
    with pytest.raises(ValueError, match="ASC or DESC"):
        sort_key(df, "n", "ASC; --")


def test_number_rows_spreads_skewed_sort_key_across_partitions(spark):
    df = spark.range(0, 9000, 1, 16).select(
        F.when(F.col("id") % 3 > 0, 4500).otherwise(F.col("id")).alias("value")
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = number_rows(df, [SortKey("value")])
    assert numbered.total == 9000
    assert column(numbered.rows, "row_no") == list(range(1, 9001))
    assert column(numbered.rows, "value") == sorted(column(df, "value"))
    assert max(collect_multiset(numbered.rows, F.spark_partition_id()).values()) < 2000


def test_presorted_table_is_numbered_in_file_order(items, sorted_ids, store):
    with settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "4",
        }
    ):
        stored_df = store.publish({"items": sort_rows(items, SORT_KEYS)}).read("items")
    assert len(stored_df.inputFiles()) > 8
    assert collect_multiset(
        number_presorted_rows(stored_df), "row_no", "id"
    ) == multiset_of(*enumerate(sorted_ids, 1))


def test_assigned_ids_are_independent_of_input_order_and_partitioning():
    codes = [("b",), (None,), ("B",), ("b",), ("é",)]
    expected = multiset_of((None, 11), ("B", 12), ("b", 13), ("b", 14), ("é", 15))
    for df in (
        make_df("code string", *codes).coalesce(1),
        make_df("code string", *reversed(codes)).repartition(4),
    ):
        assert collect_multiset(assign_ids(df, "id", 10, ["code"])) == expected


def test_get_max_id_covers_all_tables():
    assert (
        get_max_id(
            "id", make_df("id bigint", (3,)), make_df("id bigint", (2**40,), (None,))
        )
        == 2**40
    )
    assert get_max_id("id", make_df("id bigint")) == 0
