"""Tests for the quality classifier. All junk texts are synthetic."""

import random

import numpy as np
import pytest

from orderloom.llm.examples import sample_labels
from orderloom.llm.quality import score_quality, train_quality_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    random_words,
    with_colliding_columns,
)
from tests.support import collect_multiset, multiset_of, column, make_df

JUNK_GENERATORS = (
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:4] for _ in range(len(words) // 4)),
    lambda words: " ".join(str(1000 * len(word) + i) for i, word in enumerate(words)),
)


def labels(rows):
    return make_df("doc_id bigint, quality int", *rows)


def generate_examples(seed, count):
    rng = random.Random(seed)
    formatters = [
        rng.choice(JUNK_GENERATORS) if doc_id % 4 == 0 else " ".join
        for doc_id in range(count)
    ]
    return [
        (doc_id, formatter(random_words(rng, rng.randrange(20, 400))))
        for doc_id, formatter in enumerate(formatters)
    ]


@pytest.fixture(scope="module")
def model():
    rows = generate_examples(1, 300)
    rows += [(doc_id, rows[1][1]) for doc_id in range(301, 341, 2)]
    return train_quality_model(
        documents(rows), labels((doc_id, int(doc_id % 4 > 0)) for doc_id, _ in rows)
    )


def test_classifies_unseen_junk_and_prose(model):
    scored_rows = score_quality(documents(generate_examples(2, 700)), model).collect()
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 4 > 0) for row in scored_rows])
        >= 0.99
    )


def test_scores_match_brute_force_knn_including_ties(model):
    rng = random.Random(3)
    mixed_texts = [
        " ".join(random_words(rng, 60))
        + " "
        + rng.choice(JUNK_GENERATORS)(random_words(rng, size))
        for size in range(4, 300)
    ]
    texts = [text.encode() for text in [generate_examples(1, 300)[1][1], *mixed_texts]]
    expected = []
    for text in texts:
        similarities = model.vectors.astype(float) @ model.embed([text])[0]
        is_neighbour = similarities >= sorted(similarities)[-model.neighbours]
        expected.append(
            np.average(model.labels[is_neighbour], weights=similarities[is_neighbour])
        )
    assert model.scores(texts) == pytest.approx(expected, abs=0.002)
    assert any(0.2 < score < 0.8 for score in expected)


def test_scores_long_text_without_truncation(model):
    rng = random.Random(4)
    text = (
        " ".join(random_words(rng, 2000))
        + " "
        + JUNK_GENERATORS[0](random_words(rng, 200_000))
    )
    assert column(score_quality(documents([(1, text)]), model), "score")[0] < 0.5


def test_label_sample_is_bounded_deterministic_and_excludes_invalid_labels():
    edge_case_labels_df = labels(
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (None, 1), (5, 0)]
    )
    assert collect_multiset(
        sample_labels(edge_case_labels_df, "quality", 10)
    ) == multiset_of((1, 1), (5, 0))
    labels_df = labels((doc_id, 1) for doc_id in range(200))
    assert collect_multiset(
        sample_labels(labels_df, "quality", 30)
    ) == collect_multiset(sample_labels(labels_df.repartition(7), "quality", 30))
    assert (
        len(
            train_quality_model(
                documents(generate_examples(5, 200) * 2), labels_df, max_examples=30
            ).labels
        )
        == 30
    )


def test_edge_case_rows_are_scored_and_texts_without_words_score_zero(model):
    scored_df = score_quality(
        with_colliding_columns(documents(EDGE_CASE_ROWS), "score"), model
    )
    assert all(
        0 <= score <= 1 for score in column(scored_df, "score")
    ) and scored_df.count() == len(EDGE_CASE_ROWS)
    assert sorted(column(scored_df.filter("score = 0"), "doc_id")) == [1, 2, 3]
    assert_colliding_columns_preserved(scored_df)
    assert score_quality(documents([]), model).count() == 0


@pytest.mark.parametrize("known", [[], [(1, 1), (2, 1), (99, 0)]])
def test_texts_with_words_get_neutral_score_without_valid_training_examples(known):
    docs_df = with_colliding_columns(documents(EDGE_CASE_ROWS), "quality", "terms")
    assert set(
        column(
            score_quality(docs_df, train_quality_model(docs_df, labels(known))), "score"
        )
    ) == {0, 0.5}
