import re
from datetime import date, datetime, timedelta, timezone
from fnmatch import fnmatchcase

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.functions.dates import (
    format_date,
    local_now,
    parse_date,
    timestamp_literal,
    to_utc,
)
from orderloom.functions.patterns import contains_pattern, is_blank
from orderloom.functions.text import (
    parse_tagged_id,
    normalize_name,
    label,
    match_key,
    natural_sort_key,
    search_text,
    format_tagged_id,
    words,
)
from tests.support import column, make_df, reference_tokenize

hypothesis_settings = settings(max_examples=40, deadline=None, derandomize=True)


def evaluate(expression, *texts):
    return column(
        make_df("text string", *zip(texts)).select(expression.alias("value")), "value"
    )


def test_tokenizer_splits_on_non_alphanumeric_characters():
    text = "ALMACÉN, m² snake_case e\u0301l\u00a0склад📦倉庫"
    expected = ["almacén", "m²", "snake", "case", "e", "l", "склад", "倉庫"]
    assert evaluate(words("text"), text, "¿?", "", None) == [expected, [], [], []]


@hypothesis_settings
@given(st.lists(st.text("aÑİΣß7²_ \n\u0301📦𝒜", max_size=12), max_size=20))
def test_tokenizer_matches_python_reference(texts):
    assert evaluate(words("text"), *texts) == [
        reference_tokenize(text) for text in texts
    ]


def test_match_key_trims_only_trailing_spaces():
    assert evaluate(match_key("text"), "QÑB  ", " a", "a\t", None) == [
        "qñb",
        " a",
        "a\t",
        None,
    ]


def test_normalize_name_lowercases_and_strips_accents_and_punctuation():
    assert evaluate(normalize_name("text"), "Panadería Ñev, S.A.", None) == [
        "panaderianevsa",
        "",
    ]


@hypothesis_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(["0", "7", "0" * 19, "9" * 20, "Z", "-", "٣", "\n"])
        ).map("".join)
    )
)
def test_natural_sort_key_zero_pads_short_digit_sequences(texts):
    expected = [
        re.sub("[0-9]+", lambda match: match[0].zfill(20), text.lower())
        for text in texts
    ]
    assert evaluate(natural_sort_key("text"), *texts, None) == [*expected, None]


def test_label_and_search_text_treat_nulls_as_empty_strings():
    assert evaluate(label("AA", " - ", F.col("text")), "W1", None) == [
        "AA - W1",
        "AA - ",
    ]
    assert evaluate(search_text(F.lit(7), "text", F.lit("Sam")), None) == ["7  Sam"]


def test_tagged_id_round_trip():
    assert evaluate(format_tagged_id("text", "order"), "123") == ["123?type=order"]
    assert evaluate(
        parse_tagged_id(format_tagged_id("text", "order")), "9000000000"
    ) == [9_000_000_000]


@pytest.mark.parametrize(
    "pattern, found, missed",
    [
        ("oc_1", "x OC-12", "oc1"),
        ("a%c", "a\nb c", "c a"),
        ("A\\1", "a\\12", "a1"),
        ("\\%\\", "\\x\\", "%\\"),
        ("50[%]", "50%", "500"),
        ("[0-1]5/0[^1-3]", "15/04", "15/03"),
        ("[a-]", "-", "b"),
        ("[[]x]", "[x]", "x]"),
        ("[a&&b]", "&", "c"),
        ("(.*_", "(.*x", "(abc"),
        ("a_b", "a📦b", "a📦📦b"),
        ("TÑA", "tña", "tna"),
        ("[^z-a]", "m", ""),
    ],
)
def test_contains_pattern_matches_like_syntax(pattern, found, missed):
    assert evaluate(contains_pattern("text", pattern), found, missed, None) == [
        True,
        False,
        None,
    ]


@pytest.mark.parametrize("pattern", ["7[b", "[", "[]", "7[^]", "[z-a]"])
def test_unclosed_or_empty_character_class_matches_nothing(pattern):
    assert evaluate(contains_pattern("text", pattern), pattern, "7b", "") == [False] * 3


def test_many_wildcards_do_not_cause_catastrophic_backtracking():
    assert evaluate(contains_pattern("text", "a%" * 60 + "b"), "a" * 5000) == [False]


@hypothesis_settings
@given(
    st.lists(
        st.sampled_from(["a", "B", "\\", ".", "%", "_", "[a-c]", "[^a]", "[.%]"]),
        max_size=6,
    ).map("".join),
    st.lists(st.text("aAbc\\.%\n", max_size=8), min_size=15, max_size=30),
)
def test_contains_pattern_matches_fnmatch_reference(pattern, texts):
    glob = (
        re.sub(r"%(?!\])", "*", pattern.lower()).replace("_", "?").replace("[^", "[!")
    )
    assert evaluate(contains_pattern("text", pattern), *texts) == [
        fnmatchcase(t.lower(), f"*{glob}*") for t in texts
    ]


def test_is_blank_only_for_null_empty_or_spaces():
    assert [is_blank(pattern) for pattern in (None, "", "  ", "\t", " a")] == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_local_time_is_five_hours_behind_utc():
    assert local_now(datetime(2025, 7, 1, 2)) == datetime(2025, 6, 30, 21)
    assert local_now(
        datetime(2025, 7, 1, 4, tzinfo=timezone(timedelta(hours=2)))
    ) == datetime(2025, 6, 30, 21)


def test_timestamps_ignore_session_time_zone_dst():
    dst_gap_timestamp = timestamp_literal(datetime(2025, 3, 9, 2, 30))
    assert evaluate(to_utc(dst_gap_timestamp), "") == [datetime(2025, 3, 9, 7, 30)]
    assert evaluate(format_date(dst_gap_timestamp), "") == ["09/03/2025"]


def test_parse_date_uses_day_first_format():
    assert evaluate(parse_date("text"), "1/2/2024", "01/02/2024", None) == [
        date(2024, 2, 1),
        date(2024, 2, 1),
        None,
    ]
