import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from orderloom.llm import bridges, near_dedup
from orderloom.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from orderloom.llm.similarity import Similarity
from orderloom.llm.sketch import compute_similarity_sketches
from orderloom.runtime import create_scratch_folder
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_colliding_columns_preserved,
    documents,
    random_words,
    to_multiset,
    with_colliding_columns,
)
from tests.support import collect_multiset, column


def brute_force_near_dedup(rows, threshold=Fraction(4, 5), shingle_size=5):
    shingle_sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, len(words[:1])))
            }
        )
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for ((a, _), x), ((b, _), y) in combinations(zip(rows, shingle_sets), 2):
        overlap = len(x & y)
        if (
            None not in (a, b)
            and overlap
            and overlap >= threshold * (len(x) + len(y) - overlap)
            and b not in groups[a]
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return to_multiset(
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    )


def edited(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = [
            f"e{rng.random()}"
        ] * rng.randrange(2)
    return words


def with_random_ids(rng, texts):
    return list(zip(rng.sample(range(100, 10**6), len(texts)), map(" ".join, texts)))


@pytest.fixture
def compared(monkeypatch):
    """Record how many candidate pairs each step verifies with an exact comparison."""
    pair_counts = []
    original_verify = near_dedup._confirmed

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", count_and_verify)
    return pair_counts


@pytest.mark.parametrize("size", [1, 4, 40, 4000])
def test_sketches_fill_all_bins_and_match_independent_hash_accuracy(size):
    starts = np.arange(200)[:, None] * 10**6
    hash_batches = [
        (starts + np.arange(shift, shift + 3 * size)).ravel() for shift in (0, size)
    ]
    left, right = (
        compute_similarity_sketches(hashes, np.full(200, 3 * size), 64)
        for hashes in hash_batches
    )
    jaccard_estimates = (left == right).mean(axis=1)
    assert left.max() < 2**63
    assert (
        abs(jaccard_estimates.mean() - 0.5) < 0.015
        and jaccard_estimates.std() < 1.1 * (0.25 / 64) ** 0.5
    )


def test_sketch_is_independent_of_other_sets_in_batch():
    batch_sketches = compute_similarity_sketches(
        np.arange(901), np.array([1, 0, 900]), 32
    )
    assert (
        batch_sketches[0]
        == compute_similarity_sketches(np.arange(1), np.array([1]), 32)
    ).all()
    assert (
        batch_sketches[2]
        == compute_similarity_sketches(np.arange(1, 901), np.array([900]), 32)
    ).all()


def test_groups_match_brute_force_for_clusters_chains_and_edge_cases():
    rng, texts = random.Random(3), []
    for length in (12, 60, 60, 150, 150):
        original = random_words(rng, length)
        texts += [edited(rng, original, rng.randrange(1, 5)) for _ in range(40)]
    chain = random_words(rng, 500)
    texts += [chain[start : start + 100] for start in range(0, 400, 9)]
    texts += [
        ["Few", "words"],
        ["few\t", "WORDS"],
        ["few", "words", "more"],
        ["É"],
        ["é"],
    ]
    rows = [
        *with_random_ids(rng, texts),
        *EDGE_CASE_ROWS,
        (7, "ending " * 9 + LONG_TEXT),
        (8, EDGE_CASE_ROWS[7][1]),
        (9, EDGE_CASE_ROWS[8][1]),
    ]
    assert collect_multiset(
        find_near_duplicate_groups(
            with_colliding_columns(documents(rows), "node", "kept")
        )
    ) == brute_force_near_dedup(rows)


@pytest.fixture(scope="module")
def borderline():
    """Build unigram sets whose grouping depends on pairs with a Jaccard similarity of exactly 0.85."""
    rng = random.Random(4)
    rows = with_random_ids(
        rng,
        [
            rng.sample([f"w{i}" for i in range(26)], rng.randint(17, 20))
            for _ in range(250)
        ],
    )
    expected = brute_force_near_dedup(rows, Fraction(17, 20), 1)
    assert expected != brute_force_near_dedup(rows, Fraction(851, 1000), 1)
    return rows, Similarity(threshold=0.85, shingle_words=1), expected


def test_similarity_threshold_is_inclusive(borderline):
    rows, similarity, expected = borderline
    assert (
        collect_multiset(find_near_duplicate_groups(documents(rows), similarity))
        == expected
    )


def test_connecting_edges_recover_all_groups_from_singleton_components(
    spark, borderline, monkeypatch
):
    monkeypatch.setattr(bridges, "SHINGLES_PER_BLOCK", 20_000)
    rows, similarity, expected = borderline
    with create_scratch_folder(spark) as scratch:
        singletons_df = documents(rows).selectExpr(
            "doc_id AS node", "doc_id AS component", "text"
        )
        edges = bridges.find_connecting_edges(
            singletons_df, similarity, scratch
        ).collect()
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for a, b in edges:
        groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    assert {doc_id: min(group) for doc_id, group in groups.items()} == {
        doc_id: group_id for doc_id, _, group_id, _ in expected
    }


def test_large_clusters_and_boilerplate_avoid_all_pairs_comparison(compared):
    rng = random.Random(5)
    original = random_words(rng, 200)
    boilerplate = random_words(rng, 150)
    cluster = (
        [original] + [edited(rng, original, 3) for _ in range(700)] + [original] * 300
    )
    rows = list(
        enumerate(
            map(
                " ".join,
                cluster + [boilerplate + random_words(rng, 30) for _ in range(700)],
            )
        )
    )
    deduplicated_df = drop_near_duplicates(with_colliding_columns(documents(rows)))
    assert sorted(column(deduplicated_df, "doc_id")) == [
        0,
        *range(len(cluster), len(rows)),
    ]
    assert sum(compared) < 10 * len(rows)
    assert_colliding_columns_preserved(deduplicated_df)


def test_dense_cluster_near_threshold_uses_blocked_search_instead_of_all_pairs(
    compared, monkeypatch
):
    monkeypatch.setattr(bridges, "SHINGLES_PER_BLOCK", 40_000)
    monkeypatch.setattr(bridges, "_CELLS_PER_PRODUCT", 5000)
    rng = random.Random(6)
    original = random_words(rng, 120)
    rows = with_random_ids(rng, [edited(rng, original, 3) for _ in range(600)])
    expected = brute_force_near_dedup(rows)
    assert collect_multiset(find_near_duplicate_groups(documents(rows))) == expected
    assert 10 < sum(is_kept for *_, is_kept in expected) < 590 and 0 < compared[
        1
    ] < 3 * len(rows)


def test_empty_input_returns_no_groups():
    assert find_near_duplicate_groups(documents([])).count() == 0


@pytest.mark.parametrize(
    "options", [{"threshold": 0}, {"shingle_words": 0}, {"threshold": 0.3, "bins": 8}]
)
def test_rejects_settings_that_would_miss_similar_pairs(options):
    with pytest.raises(ValueError):
        Similarity(**options)
