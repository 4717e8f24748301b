"""Compare sketch estimates with exact results, using inputs that exceed the sketches' capacity."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta

import pytest

from orderloom.fulltext.statistics import (
    LAG_PERCENTILES,
    compute_change_lag,
    estimate_index_size,
    find_frequent_terms,
)
from orderloom.operators.profile import compute_split_points
from tests.support import make_df, reference_tokenize

SCHEMA = "company_id int, text string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)

    def generate_word():
        return (
            f"w{int(rng.paretovariate(0.6))}"
            if rng.random() < 0.6
            else f"rare{rng.randrange(10**6)}"
        )

    random_rows = [
        (
            rng.choice([1, 1, 2, None]),
            " ".join(generate_word() for _ in range(rng.randrange(200))),
        )
        for _ in range(1000)
    ]
    return [*random_rows, (3, None), (3, "¿?"), (4, "One one")]


def is_within_rank_tolerance(sorted_values, value, expected_rank, tolerance):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= expected_rank <= max_rank + tolerance
    )


def test_estimates_vocabulary_size_within_five_percent(texts):
    rows = estimate_index_size(make_df(SCHEMA, *texts), "text", "company_id").collect()
    assert {row.company_id for row in rows} == {1, 2, 3, 4, None}
    for row in rows:
        token_lists = [
            reference_tokenize(text)
            for company_id, text in texts
            if company_id == row.company_id
        ]
        assert (row.indexed_rows, row.occurrences) == (
            sum(map(bool, token_lists)),
            sum(map(len, token_lists)),
        )
        assert row.terms_estimate == pytest.approx(
            len(set().union(*token_lists)), rel=0.05
        )


def test_finds_all_frequent_terms_and_excludes_rare_terms(texts):
    counts = Counter(token for _, text in texts for token in reference_tokenize(text))
    total = counts.total()
    rows = find_frequent_terms(make_df(SCHEMA, *texts), "text").collect()
    assert (
        {row.term for row in rows}
        >= {term for term, count in counts.items() if count >= 0.005 * total}
        != set()
    )
    for row in rows:
        assert row.total_words == total and counts[row.term] >= 0.004 * total
        assert abs(row.occurrences_estimate - counts[row.term]) <= 0.001 * total


def test_returns_no_frequent_terms_when_input_has_no_tokens():
    assert (
        find_frequent_terms(make_df(SCHEMA, (1, None), (1, "-")), "text").collect()
        == []
    )


def test_lag_percentiles_deduplicate_replayed_edits():
    rng = random.Random(6)
    start = datetime(2025, 3, 9, 1, 59)
    lags = sorted(int(rng.expovariate(1e-9)) - 10**6 for _ in range(30_000))
    edits = [
        (seq, start, start + timedelta(microseconds=lag))
        for seq, lag in enumerate(lags)
    ]
    edits += edits[-5000:]
    rng.shuffle(edits)
    schema = "change_seq bigint, changed_at timestamp_ntz, captured_at timestamp_ntz"
    [row] = compute_change_lag(make_df(schema, *edits)).collect()
    assert (row.change_date, row.edits, row.max_lag) == (
        start.date(),
        len(lags),
        lags[-1],
    )
    for name, quantile in LAG_PERCENTILES.items():
        assert is_within_rank_tolerance(
            lags, row[name], quantile * len(lags), 0.005 * len(lags) + 1
        )


@pytest.mark.parametrize("size", [0, 1, 5, 40_000])
def test_split_points_are_balanced_for_sparse_and_skewed_keys(size):
    rng = random.Random(8)
    keys = [
        rng.choice([77, rng.randrange(1000), 2**62 + rng.randrange(10**6)])
        for _ in range(size)
    ]
    rows = (
        compute_split_points(make_df("id bigint", *zip([*keys, None])), "id", 32)
        .orderBy("cut_no")
        .collect()
    )
    keys.sort()
    assert [(row.cut_no, row.key_rows) for row in rows] == [
        (cut_no, size) for cut_no in range(1, 32) if size
    ]
    assert [row.cut_value for row in rows] == sorted(row.cut_value for row in rows)
    assert all(
        is_within_rank_tolerance(
            keys, row.cut_value, row.cut_no * size / 32, 0.002 * size + 1
        )
        for row in rows
    )
