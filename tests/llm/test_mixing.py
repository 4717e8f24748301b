import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from orderloom.llm import mixing
from orderloom.llm.mixing import WILDCARD, MixtureConfig, mix_sources
from tests.llm.support import (
    assert_colliding_columns_preserved,
    to_multiset,
    with_colliding_columns,
)
from tests.support import collect_multiset, multiset_of, make_df

LEVELS = ["domain", "lang", "source"]


def corpus(*rows):
    return make_df(
        "doc_id bigint, domain string, lang string, source string, tokens bigint", *rows
    )


def compute_budgets(tokens_by_path, config):
    rows = [
        (doc_id, *path.split("/"), tokens)
        for doc_id, (path, tokens) in enumerate(tokens_by_path.items())
    ]
    leaves = mix_sources(corpus(*rows), LEVELS, "tokens", config).leaves.collect()
    budget_by_path = {"/".join(leaf.path): leaf.budget for leaf in leaves}
    return [budget_by_path[path] for path in tokens_by_path]


@pytest.mark.parametrize(
    "blog, forum, presse, expected",
    [
        pytest.param(999, 999, 999, [200, 200, 200, 200, 0], id="no shortage"),
        pytest.param(25, 999, 999, [50, 350, 200, 200, 0], id="a source helps out"),
        pytest.param(25, 50, 999, [50, 100, 450, 200, 0], id="then a language"),
        pytest.param(25, 50, 100, [50, 100, 200, 450, 0], id="then a domain"),
        pytest.param(1, 0, 1, [2, 0, 2, 600, 0], id="all run out"),
    ],
)
def test_token_shortfall_is_reallocated_within_nearest_ancestor(
    blog, forum, presse, expected
):
    tokens_by_path = {
        "web/en/blog": blog,
        "web/en/forum": forum,
        "web/fr/presse": presse,
        "books/en/a": 300,
        "web/en/spam": 99,
    }
    weights = {
        ("web",): 3,
        (WILDCARD, "en"): 2,
        ("web", "en", "spam"): 0,
        (WILDCARD, WILDCARD, "spam"): 5,
    }
    assert (
        compute_budgets(
            tokens_by_path, MixtureConfig(weights, tokens=800, max_epochs=2)
        )
        == expected
    )


def test_rounding_preserves_total_budget():
    budgets = compute_budgets(
        {f"d{i % 3}/en/s{i}": 1000 for i in range(21)}, MixtureConfig(share=0.1001)
    )
    assert sum(budgets) == 2102 and set(budgets) == {100, 101}


def test_each_leaf_samples_shortest_shuffled_prefix_that_meets_budget():
    rng = random.Random(7)
    sources = ["hot"] * 8 + ["a", "b", "c", None]
    rows = [
        (
            doc_id,
            "web",
            rng.choice(["en", "de"]),
            rng.choice(sources),
            rng.randrange(90),
        )
        for doc_id in range(1500)
    ]
    config = MixtureConfig(
        {(WILDCARD, WILDCARD, "a"): 3}, share=0.9, max_epochs=3, seed=5
    )
    mixture = mix_sources(corpus(*rows), LEVELS, "tokens", config)

    epochs_df = corpus(*rows).withColumn(
        "epoch", F.explode(F.lit([0, 1, 2]).cast("array<bigint>"))
    )
    remaining_budget = defaultdict(
        int, {tuple(leaf.path): leaf.budget for leaf in mixture.leaves.collect()}
    )
    expected = []
    for row in epochs_df.orderBy(
        "epoch", mixing._shuffle_key(config.seed, F.col("epoch"))
    ).collect():
        path = row[1:4]
        if remaining_budget[path] > 0 and row.tokens:
            expected.append(row)
            remaining_budget[path] -= row.tokens
    assert collect_multiset(mixture.documents.filter("tokens > 0")) == to_multiset(
        expected
    )
    assert {row.epoch for row in expected} == {0, 1, 2}

    def collect_mixture(docs_df, config):
        return collect_multiset(
            mix_sources(docs_df, LEVELS, "tokens", config).documents
        )

    assert collect_multiset(mixture.documents) == collect_mixture(
        corpus(*reversed(rows)).repartition(5), config
    )
    assert collect_multiset(mixture.documents) != collect_mixture(
        corpus(*rows), replace(config, seed=6)
    )


def test_handles_nulls_duplicates_and_negative_token_counts():
    rows = [
        (None, None, None, None, 5),
        (1, "a", "b", "c", 5),
        (1, "a", "b", "c", 5),
        (2, "x", "y", "z", None),
    ]
    docs_df = with_colliding_columns(
        corpus(*rows, (3, "x", "y", "z", -4)), "epoch", "path", "size", "epochs"
    )
    mixed_df = mix_sources(docs_df, LEVELS, "tokens", MixtureConfig(tokens=4)).documents
    assert collect_multiset(mixed_df, "doc_id", "epoch") == multiset_of(
        (None, 0), (1, 0), (1, 0)
    )
    assert_colliding_columns_preserved(mixed_df)


def test_empty_input_returns_empty_mixture():
    assert (
        mix_sources(corpus(), LEVELS, "tokens", MixtureConfig()).documents.count() == 0
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        MixtureConfig({("web",): -1})
