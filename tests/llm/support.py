"""Small test corpora and helpers. All text, including any offensive terms, is synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.support import make_df

LONG_TEXT = " ".join(f"w{i % 50_021}" for i in range(300_000))

# Null and duplicate IDs, duplicate rows, and null, empty, whitespace-only, non-ASCII and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r"),
    (4, "Ünï ▁ 日本語 📦 \x00   İK"),
    (5, "one row that comes twice over"),
    (5, "one row that comes twice over"),
    (6, "an id with one text"),
    (6, "and the same id with another"),
    (None, "a row that has no id at all"),
    (-(2**63), LONG_TEXT),
    (2**63 - 1, "x"),
]

# Column names that could collide with the operators' internal columns.
COLLIDING_COLUMNS = [
    "_fields_0",
    "_row_0",
    "_lost_0",
    "_copy_0",
    "_kept_0",
    "_path_0",
    "_leaf_0",
    "id",
    "label",
    "a.b",
]


def documents(rows):
    return make_df("doc_id bigint, text string", *rows)


def with_colliding_columns(df, *extra_columns):
    return df.withColumns(
        {name: F.lit("mine") for name in (*COLLIDING_COLUMNS, *extra_columns)}
    )


def assert_colliding_columns_preserved(df):
    assert set(
        df.select(*(F.col(f"`{name}`") for name in COLLIDING_COLUMNS)).collect()
    ) == {("mine",) * len(COLLIDING_COLUMNS)}


def ascii_lower(text):
    return "".join(
        chr(ord(char) + 32) if "A" <= char <= "Z" else char for char in text or ""
    )


def random_words(rng: random.Random, num_words: int) -> list[str]:
    syllables = ["ka", "lo", "mi", "ne", "sú", "ta", "ri", "po", "ve", "du"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def to_multiset(rows):
    return Counter(map(tuple, rows))
