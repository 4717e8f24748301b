import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.arrays import sorted_unique_per_run
from orderloom.llm.columns import iter_chunks
from orderloom.llm.words import (
    ALPHANUMERIC_TOKEN_TABLE,
    WHITESPACE_TOKEN_TABLE,
    TokenizedTexts,
)
from tests.llm.support import ascii_lower

PATTERNS = {
    WHITESPACE_TOKEN_TABLE: r"[^\x20\x09-\x0D]+",
    ALPHANUMERIC_TOKEN_TABLE: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}
TEXTS = st.lists(st.text("aaAZ09 \t\x0b\n\x00\x1c-_É 📦", max_size=60), max_size=6)


@settings(deadline=None, derandomize=True)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_tokens_hashes_and_offsets_match_regex_tokenizer(texts, token_table):
    tokenized = TokenizedTexts([text.encode() for text in texts], token_table)
    matches_per_text = [
        list(re.finditer(PATTERNS[token_table], ascii_lower(text))) for text in texts
    ]
    expected = [match[0].encode() for matches in matches_per_text for match in matches]
    assert (tokenized.spellings().to_pylist(), tokenized.counts.tolist()) == (
        expected,
        list(map(len, matches_per_text)),
    )
    hashes = tokenized.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))
    spans = tokenized.passages(np.arange(len(expected)), np.arange(len(expected)))
    assert list(zip(spans["start"], spans["end"])) == [
        match.span() for matches in matches_per_text for match in matches
    ]


@settings(deadline=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from("ab"), max_size=12), max_size=6))
def test_shingles_do_not_cross_text_boundaries(texts):
    hashes, counts = TokenizedTexts(
        [" ".join(text).encode() for text in texts], WHITESPACE_TOKEN_TABLE
    ).shingles(3)
    shingles_per_text = [
        [tuple(text[i : i + 3]) for i in range(max(len(text) - 2, len(text[:1])))]
        for text in texts
    ]
    all_shingles = [shingle for shingles in shingles_per_text for shingle in shingles]
    assert (
        len(set(hashes.tolist()))
        == len(set(all_shingles))
        == len(set(zip(hashes.tolist(), all_shingles)))
    )
    assert sorted_unique_per_run(hashes, counts)[1].tolist() == [
        len(set(shingles)) for shingles in shingles_per_text
    ]


def test_chunks_cover_all_rows_without_splitting_oversized_row():
    assert list(iter_chunks(np.array([0, 4, 4, 50, 1, 9, 0]), 10)) == [
        slice(0, 3),
        slice(3, 5),
        slice(5, 7),
    ]
    assert list(iter_chunks(np.array([], int), 10)) == []
