"""Tests for the toxicity classifier. All insults are made-up words."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.arrays import lengths_to_run_ids
from orderloom.llm.segments import find_maximal_segments
from orderloom.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    random_words,
    with_colliding_columns,
)
from tests.support import column, make_df

INSULTS = ["grubnik", "grubniks", "grubling", "zorfhead", "zorfface", "blarg"]


def labels(rows):
    return make_df("doc_id bigint, toxic int", *rows)


def reference_max_segments(scores, start, stop):
    spans = (
        (first, last) for first in range(start, stop) for last in range(first, stop)
    )
    best = max(
        (
            (sum(scores[first : last + 1]), first - last, first, last)
            for first, last in spans
        ),
        default=(0,),
    )
    if best[0] <= 0:
        return []
    total, _, first, last = best
    return [
        *reference_max_segments(scores, start, first),
        (first, last, total),
        *reference_max_segments(scores, last + 1, stop),
    ]


@pytest.fixture(scope="module")
def model():
    rng, texts = random.Random(8), []
    for doc_id in range(500):
        words = random_words(rng, rng.randrange(20, 300)) + ["grub"] * (doc_id % 7 == 0)
        texts.append(
            words + rng.choices(INSULTS, k=2 + len(words) // 50) * (doc_id % 5 == 0)
        )
        rng.shuffle(texts[-1])
    duplicated_words = [
        "quillwort",
        "xebec",
        *random_words(rng, 300),
        "blarg",
        "grubnik",
    ]
    texts += [[*duplicated_words, str(i)] for i in range(60)]
    label_rows = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 500)) for doc_id in range(len(texts))
    ]
    return train_toxicity_model(
        documents(list(enumerate(map(" ".join, texts)))), labels(label_rows)
    )


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.lists(st.integers(-4, 4), max_size=25), max_size=3))
def test_maximal_segments_match_reference_for_each_run(runs):
    scores = [score for run in runs for score in run]
    lengths = np.array(list(map(len, runs)), int)
    ends = np.cumsum(lengths)
    expected = [
        segment
        for start, stop in zip(ends - lengths, ends)
        for segment in reference_max_segments(scores, start, stop)
    ]
    assert (
        list(
            zip(
                *find_maximal_segments(
                    np.array(scores, int), lengths_to_run_ids(lengths)
                )
            )
        )
        == expected
    )


def test_finds_all_toxic_passages_in_long_text_and_none_in_clean_version(model):
    rng = random.Random(9)
    prefix = " ".join(random_words(rng, 100_000))
    middle = " ".join(random_words(rng, 50_000))
    passages = ["Grubnik, súta zorfhead", "BLARG! blarg! grubling"]
    text = f"{prefix} {passages[0]} {middle} {passages[1]}."
    toxic, clean = (
        score_toxicity(documents([(1, text), (2, f"{prefix} {middle}")]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [text[span.start : span.end] for span in toxic.passages] == passages
    assert [(span.first_word, span.last_word) for span in toxic.passages] == [
        (100_000, 100_002),
        (150_003, 150_005),
    ]
    assert toxic.score > 0.7 > 0.1 > clean.score and clean.passages == []


def test_stems_generalize_without_flagging_benign_words_or_overfitting_to_duplicates(
    model,
):
    texts = [
        "kalo zorfbrain mine zorfish",
        "grub kalo grub mine grub",
        "quillwort xebec quillwort",
    ]
    scores = column(
        score_toxicity(documents(list(enumerate(texts))), model).orderBy("doc_id"),
        "score",
    )
    assert [score >= 0.7 for score in scores] == [True, False, False]


def test_edge_case_rows_get_minimum_score(model):
    scored_df = score_toxicity(
        with_colliding_columns(
            documents(EDGE_CASE_ROWS), "score", "passages", "n_words"
        ),
        model,
    )
    scores = column(scored_df, "score")
    assert (
        len(scores) == len(EDGE_CASE_ROWS)
        and len(set(scores)) == 1
        and 0 < scores[0] < 0.1
    )
    assert_colliding_columns_preserved(scored_df)
    assert score_toxicity(documents([]), model).count() == 0


@pytest.mark.parametrize(
    "known, share",
    [([], 0.5), ([(1, 0), (5, 0), (6, 0), (4, None), (None, 1), (99, 1)], 0.2)],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(known, share):
    docs_df = with_colliding_columns(documents(EDGE_CASE_ROWS), "toxic", "fold")
    scores = column(
        score_toxicity(docs_df, train_toxicity_model(docs_df, labels(known))), "score"
    )
    assert scores == pytest.approx([share] * len(EDGE_CASE_ROWS), abs=0.01)
