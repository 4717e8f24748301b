import random

import pytest
from pyspark.sql import functions as F

from orderloom.llm import top_k as search
from orderloom.llm.top_k import dense_to_sparse, top_k
from tests.llm.support import to_multiset
from tests.support import collect_multiset, multiset_of, make_df


def vectors(rows, weight_type="bigint"):
    return make_df(
        f"id bigint, terms array<bigint>, weights array<{weight_type}>", *rows
    )


def brute_force_top_k(queries, candidates, k, exclude_self):
    for query_id, terms, weights in queries:
        query_weights = dict(zip(terms, weights))
        scored = [
            (
                -sum(
                    query_weights.get(term, 0) * weight for term, weight in zip(*vector)
                ),
                candidate_id,
            )
            for candidate_id, *vector in candidates
            if not (exclude_self and candidate_id == query_id)
        ]
        yield from (
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(sorted(scored)[:k], 1)
        )


@pytest.mark.parametrize(
    "k, exclude_own, number",
    [(4, True, "bigint"), (500, True, "bigint"), (3, False, "double")],
)
def test_blocked_search_matches_brute_force_with_ties(
    monkeypatch, k, exclude_own, number
):
    monkeypatch.setattr(search, "POSTINGS_PER_BLOCK", 60)
    rng, rows = random.Random(1), []
    for vector_id in rng.sample(range(-500, 500), 150):
        terms = (
            [0, 1]
            if vector_id % 3 == 0
            else rng.sample([*range(8), 2**40], rng.randrange(5))
        )
        rows.append(
            (
                vector_id,
                terms,
                [1, 1] if vector_id % 3 == 0 else [rng.randint(-2, 2) for _ in terms],
            )
        )
    result_df = top_k(vectors(rows[:40], number), vectors(rows, number), k, exclude_own)
    assert collect_multiset(result_df) == to_multiset(
        brute_force_top_k(rows[:40], rows, k, exclude_own)
    )


def test_skips_invalid_vectors_and_deduplicates_ids():
    dense_vectors = [
        [1.0, 2.0],
        [3.0],
        [3.0],
        [4.0],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [9.0],
    ]
    dense_df = make_df(
        "key bigint, vector array<double>",
        *zip([1, 2, 2, 2, 3, 4, 5, 6, 7, None], dense_vectors),
    )
    sparse_df = dense_to_sparse(
        dense_df.withColumn("id", F.lit(0)), "key", F.col("vector")
    ).withColumn("score", F.lit("mine"))
    assert collect_multiset(
        top_k(sparse_df.filter("id NOT IN (2, 3)"), sparse_df)
    ) == multiset_of((1, 1, 2, 3.0), (1, 2, 3, 0.0))


def test_empty_queries_or_candidates_return_no_results():
    non_empty_df = vectors([(1, [0], [1])])
    empty_df = vectors([])
    assert (
        top_k(non_empty_df, empty_df).count()
        == top_k(empty_df, non_empty_df).count()
        == 0
    )


def test_integer_scores_are_exact_and_saturate_on_overflow():
    large_df = vectors([(1, [0], [2**31 + 1]), (2, [0], [2**31 + 3])])
    assert set(collect_multiset(top_k(large_df, large_df), "score")) == {
        ((2**31 + 1) * (2**31 + 3),)
    }
    overflow_df = vectors(
        [(1, [0], [2**32]), (2, [0], [2**32]), (3, [0], [-(2**40)]), (4, [0], [3])]
    )
    assert collect_multiset(
        top_k(overflow_df.filter("id = 1"), overflow_df), "rank", "id", "score"
    ) == multiset_of((1, 2, 2**63 - 1), (2, 4, 3 * 2**32), (3, 3, 1 - 2**63))
