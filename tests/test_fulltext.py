import random
from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom.fulltext import bulk
from orderloom.fulltext.bulk import PhraseSet, run_saved_searches, normalize_phrase
from orderloom.fulltext.change_log import compact_changes
from orderloom.fulltext.index import Catalog, FullTextIndex
from orderloom.fulltext.postings import build_postings, format_positions
from orderloom.fulltext.search import Search, contains, find_matching_keys, occurrences
from orderloom.jobs.table_changes import change_feed, publish_merge
from orderloom.operators.changes import FEED, apply_changes
from orderloom.operators.merge import merge_unique
from tests.support import (
    collect_multiset,
    multiset_of,
    column,
    get_executed_plan,
    make_df,
    reference_phrase_positions,
    reference_tokenize,
    settings,
    table,
)

SCHEMA_DDL = "id bigint, title string, body string"
ROWS = [
    (1, "Playa Azul", "hotel en la playa"),
    (2, "Azul playa", "Almacén central"),
    (3, "Playas", None),
    (4, "playa", "azul"),
]


def changes(*rows):
    return make_df(
        "id bigint, change_seq bigint, change_type string, title string, body string",
        *rows,
    )


def found(index, field, text):
    return sorted(column(find_matching_keys(index, [Search(field, text)]), "id"))


def entries(index):
    return collect_multiset(index.postings(), "id", "field", "term", format_positions())


@pytest.fixture
def catalog(spark, tmp_path):
    return Catalog(spark, str(tmp_path / "catalog"))


@pytest.fixture
def index(catalog):
    return catalog.create_index(
        "places", make_df(SCHEMA_DDL, *ROWS), "id", ["title", "body"]
    )


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Build rows, searches and an index from a vocabulary small enough to yield long, repeated and overlapping phrases."""
    rng = random.Random(7)

    def random_text(word_count):
        return "".join(
            rng.choice(["a", "A", "bé", "c"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(word_count)
        )

    rows = [
        (
            key,
            random_text(rng.randrange(4)),
            random_text(rng.randrange(60)) + "x " + random_text(9),
        )
        for key in range(40)
    ]
    rows += [(40, None, "a " * 5000 + "c"), (41, "", "¿?")]
    searches = [random_text(rng.randrange(1, 9)) for _ in range(60)] + [
        "a " * 300 + "c",
        "zz",
        "a zz",
    ]
    corpus_index = FullTextIndex.build(
        make_df(SCHEMA_DDL, *rows),
        "id",
        ["title", "body"],
        str(tmp_path_factory.mktemp("corpus")),
    )
    return rows, sorted(set(searches)), corpus_index


def test_postings_contain_all_term_positions(corpus):
    rows, _, _ = corpus
    expected = {}
    for key, _, body in rows:
        for position, term in enumerate(reference_tokenize(body)):
            expected.setdefault((key, term), []).append(position)
    postings = build_postings(make_df(SCHEMA_DDL, *rows), "body", "id").collect()
    assert sorted(map(tuple, postings)) == sorted(
        (*entry, positions) for entry, positions in expected.items()
    )


def test_occurrences_match_full_scan(corpus):
    rows, searches, corpus_index = corpus
    scan_results = [
        (search, key, reference_phrase_positions(body, search))
        for search in searches
        for key, _, body in rows
    ]
    assert collect_multiset(
        occurrences(corpus_index, [Search("body", search) for search in searches])
    ) == Counter(
        ("body", search, key, len(positions), positions[0])
        for search, key, positions in scan_results
        if positions
    )


@pytest.mark.parametrize("from_index", [False, True])
@pytest.mark.parametrize("broadcast_characters", [0, bulk.BROADCAST_CHARACTERS])
def test_bulk_search_matches_full_scan(
    corpus, from_index, broadcast_characters, monkeypatch
):
    monkeypatch.setattr(bulk, "BROADCAST_CHARACTERS", broadcast_characters)
    rows, searches, corpus_index = corpus
    queries = [
        (field, search)
        for field in ("title", "body")
        for search in [*searches, "", None]
    ]
    phrases = PhraseSet(
        make_df("field string, search string", *queries).withColumn(
            "phrase", normalize_phrase("search")
        )
    )
    if from_index:
        matches_df = phrases.find_in_index(corpus_index)
    else:
        matches_df = phrases.find_in_table(
            make_df(SCHEMA_DDL, *rows), ["id"], ["title", "body"]
        )
    expected = {
        (key, field, " ".join(reference_tokenize(search)))
        for key, title, body in rows
        for field, search in queries
        if reference_phrase_positions(title if field == "title" else body, search)
    }
    assert collect_multiset(matches_df) == Counter(expected)


def test_search_matches_whole_words_and_ordered_phrases_within_one_column(index):
    assert found(index, "title", "PLAYA") == [1, 2, 4]
    assert found(index, "body", "almacen") == []
    assert collect_multiset(
        contains(make_df(SCHEMA_DDL, *ROWS), index, "title", "playa, azul")
    ) == multiset_of(ROWS[0])


def test_searches_combine_with_and_or_not(index):
    alternatives = [
        Search("body", "hotel"),
        Search("body", "azul"),
        Search("title", "playas"),
    ]
    keys_df = find_matching_keys(
        index,
        [Search("title", "playa")],
        any_of=alternatives,
        none_of=[Search("body", "en la")],
    )
    assert column(keys_df, "id") == [4]


def test_search_pushes_down_term_filter(index):
    assert "In(term, [azul,playa])" in get_executed_plan(
        find_matching_keys(index, [Search("title", "playa azul")])
    )


@pytest.mark.parametrize(
    "field, text", [("title", " ¿? "), ("title", None), ("city", "playa")]
)
def test_search_rejects_empty_query_or_unindexed_column(corpus, field, text):
    with pytest.raises(ValueError):
        found(corpus[2], field, text)


def test_every_saved_search_returns_a_result(index):
    searches = [
        ("title", "azul playa"),
        ("title", "Azul, playa"),
        ("body", "zz"),
        ("body", "?"),
        ("Title", None),
    ]
    saved_searches = [
        dict(request_id=n, target=target, search=search)
        for n, (target, search) in enumerate(searches)
    ]
    assert collect_multiset(
        run_saved_searches(index, table("portal_requests", saved_searches))
    ) == multiset_of(
        (0, 2, "hit"),
        (1, 2, "hit"),
        (2, None, "no_hit"),
        (3, None, "no_words"),
        (4, None, "not_indexed"),
    )


@pytest.mark.parametrize("key", [1, None])
def test_duplicate_or_null_key_leaves_no_usable_index_and_allows_retry(catalog, key):
    with pytest.raises(ValueError, match="unique and never null"):
        catalog.create_index(
            "places", make_df(SCHEMA_DDL, *ROWS, (key, None, None)), "id", ["title"]
        )
    assert catalog.names() == []
    with pytest.raises(LookupError):
        catalog.index("places")
    assert found(
        catalog.create_index("places", make_df(SCHEMA_DDL, *ROWS), "id", ["title"]),
        "title",
        "azul",
    ) == [1, 2]
    with pytest.raises(FileExistsError):
        catalog.create_index("places", make_df(SCHEMA_DDL, *ROWS), "id", ["title"])


def test_drop_and_add_column_do_not_rewrite_other_columns(index):
    original_entries = entries(index)
    title_files = index.postings("title").inputFiles()
    index.drop_column("body")
    assert index.columns == ["title"]
    with pytest.raises(ValueError, match="not indexed"):
        found(index, "body", "azul")
    with pytest.raises(ValueError, match="last column"):
        index.drop_column("title")
    index.add_column(make_df(SCHEMA_DDL, *ROWS), "body")
    with pytest.raises(ValueError, match="indexed already"):
        index.add_column(make_df(SCHEMA_DDL, *ROWS), "body")
    assert (entries(index), index.postings("title").inputFiles()) == (
        original_entries,
        title_files,
    )


def test_updated_index_matches_fresh_build_after_each_maintenance_step(catalog, index):
    feed_df = changes(
        (1, 5, "DELETE", None, None),
        (3, 6, "UPDATE", "playa", "sol"),
        (4, 7, "UPDATE", None, "azul"),
    )
    current_df = apply_changes(
        make_df(SCHEMA_DDL, *ROWS), feed_df, "id", ["title", "body"]
    )
    expected = entries(
        catalog.create_index("fresh", current_df, "id", ["title", "body"])
    )
    late_df = changes((1, 4, "UPDATE", "revived", None))
    for step in (
        lambda: index.apply_changes(feed_df),
        lambda: index.apply_changes(feed_df.union(late_df)),
        lambda: (index.drop_column("body"), index.add_column(current_df, "body")),
        index.store.compact,
        index.optimize,
        lambda: index.rebuild(current_df),
        lambda: index.apply_changes(late_df),
    ):
        step()
        assert entries(index) == expected


def test_replayed_edit_and_merge_feeds_do_not_overwrite_newer_changes(index, store):
    edits_df = changes(
        (1, 500, "UPDATE", "edited", None), (2, 501, "DELETE", None, None)
    )
    index.apply_changes(edits_df)
    edited_df = apply_changes(
        make_df(SCHEMA_DDL, *ROWS), edits_df, "id", ["title", "body"]
    ).drop("change_seq")
    upsert = merge_unique(
        edited_df,
        make_df(SCHEMA_DDL, (1, "merged", None), (2, "back", None)),
        "id",
        ["title"],
    )
    merged_version = publish_merge(upsert, store, "places", ["id"], ["title", "body"])
    for feed_df in (change_feed(merged_version), edits_df):
        index.apply_changes(feed_df)
        assert index.stale_entries(merged_version.read("places"), "title").isEmpty()
    index.apply_changes(changes((1, 502, "UPDATE", "latest", None)))
    index.apply_changes(change_feed(merged_version))
    assert found(index, "title", "latest") == [1]
    with pytest.raises(ValueError, match="one feed at a time"):
        index.apply_changes(edits_df.withColumn(FEED, F.col("id").cast("string")))


def test_late_changes_superseded_by_rebuild_are_ignored(index):
    late_df = changes((1, 5, "UPDATE", "old", None), (2, 6, "UPDATE", "revived", None))
    committed_df = changes((1, 8, "UPDATE", "new", None), (2, 9, "DELETE", None, None))
    current_df = apply_changes(
        make_df(SCHEMA_DDL, *ROWS), committed_df, "id", ["title", "body"]
    )
    index.rebuild(current_df, covered=[committed_df])
    index.apply_changes(late_df)
    assert all(
        index.stale_entries(current_df, name).isEmpty() for name in index.columns
    )


def test_postings_stay_clustered_by_term_after_build_rebuild_and_compaction(
    spark, catalog
):
    documents_df = spark.range(0, 4000, 1, 8).selectExpr(
        "id", "concat('a common w', id * 7 % 4000, ' z') AS title"
    )

    def count_files_spanning(term):
        paths = (
            urlparse(file).path for file in text_index.postings("title").inputFiles()
        )
        terms_per_file = [pq.read_table(path)["term"].to_pylist() for path in paths]
        assert len(terms_per_file) >= 8
        return sum(terms[0] <= term <= terms[-1] for terms in terms_per_file)

    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        text_index = catalog.create_index("many", documents_df, "id", ["title"])
        for maintenance_step in (
            lambda: None,
            lambda: text_index.rebuild(documents_df),
            lambda: (
                text_index.apply_changes(changes((1, 1, "UPDATE", "a z", None))),
                text_index.store.compact(),
            ),
        ):
            maintenance_step()
            assert (
                count_files_spanning("w1234") == 1
                and count_files_spanning("common") > 1
            )


def test_range_partition_size_stays_bounded_as_index_grows(spark, catalog, monkeypatch):
    monkeypatch.setattr("orderloom.runtime.BYTES_PER_RANGE", 100_000)
    parallelism = spark.sparkContext.defaultParallelism
    for row_count in (500 * parallelism, 2000 * parallelism):
        documents_df = spark.range(row_count).selectExpr(
            "id", "concat('a common w', id, ' z') AS title"
        )
        text_index = catalog.create_index(
            f"of-{row_count}", documents_df, "id", ["title"]
        )
        rows_per_file = [
            pq.read_metadata(urlparse(file).path).num_rows
            for file in text_index.postings().inputFiles()
        ]
        # Sorting takes about 100 bytes per posting, so a range partition holds about 1000.
        # The limit allows some slack because partition boundaries are sampled.
        assert sum(rows_per_file) == 4 * row_count and max(rows_per_file) < 1500
        assert found(text_index, "title", "common w123 z") == [123]


def test_stale_entries_reports_missing_obsolete_and_moved_postings(index):
    current_df = make_df(
        SCHEMA_DDL,
        (1, "PLAYA, azul!", None),
        (2, "playa playa", None),
        (3, None, None),
        (5, "sol", None),
    )
    assert collect_multiset(index.stale_entries(current_df, "title")) == multiset_of(
        (2, "azul", "obsolete", 1, 0),
        (2, "playa", "moved", 1, 2),
        (3, "playas", "obsolete", 1, 0),
        (4, "playa", "obsolete", 1, 0),
        (5, "sol", "missing", 0, 1),
    )


def test_catalog_lists_all_columns_including_those_without_terms(catalog, index):
    catalog.create_index(
        "blank",
        make_df(SCHEMA_DDL, *ROWS).withColumn("title", F.lit("-")),
        "id",
        ["title"],
    )
    assert collect_multiset(catalog.describe()) == multiset_of(
        ("places", "title", "id", 4, 3, 6, 6),
        ("places", "body", "id", 3, 7, 7, 7),
        ("blank", "title", "id", 0, 0, 0, 0),
    )


def test_incremental_compaction_keeps_tombstones_and_ignores_late_updates(store):
    first_batch_df = changes(
        (1, 1, "INSERT", "a", None),
        (1, 5, "DELETE", "x", None),
        (2, 2, "INSERT", "b B", None),
    )
    for _ in range(2):
        assert collect_multiset(
            compact_changes(first_batch_df, "id", "title", store), "id", "superseded"
        ) == multiset_of((1, 1), (2, 0))
    log_df = compact_changes(
        changes((1, 3, "UPDATE", "late", None), (2, 2, "INSERT", "b B", None)),
        "id",
        "title",
        store,
    )
    assert log_df.orderBy("id").collect() == [
        (1, 5, True, 2, []),
        (2, 2, False, 0, ["b", "b"]),
    ]
