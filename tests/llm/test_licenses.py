import random

import pytest

from orderloom.llm.license_templates import NOTICES, TEMPLATES, Template
from orderloom.llm.licenses import POSITION_TOLERANCE, scan_licenses
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
)
from tests.support import column


def matches(texts, templates=TEMPLATES):
    return column(
        scan_licenses(documents(list(enumerate(texts))), templates).orderBy("doc_id"),
        "licenses",
    )


def brute_force_matches(words, template):
    """Yield each start offset at which the template matches, by checking every possible offset."""
    template_words = template.wording.split()
    tolerance = POSITION_TOLERANCE if template.min_share < 1 else 0

    def occurs_near(tokens, position):
        return any(
            i >= 0 and words[i : i + len(tokens)] == tokens
            for i in range(position - tolerance, position + tolerance + 1)
        )

    for start in range(-len(template_words) - tolerance, len(words) + tolerance):
        matched_count = sum(
            occurs_near([word], start + offset)
            for offset, word in enumerate(template_words)
        )
        phrase_hits = (
            occurs_near(phrase.split(), start + template.wording.index(phrase) // 2)
            for phrase in template.key_phrases
        )
        if matched_count >= template.min_share * len(template_words) and all(
            phrase_hits
        ):
            yield start


def test_indexed_scan_matches_brute_force():
    rng = random.Random(10)
    exact = [Template("x", "a"), Template("x", "a a"), Template("x", "a b a b a")]
    fuzzy = [
        Template("y", "a b c d e f g h", ("c d",), 0.75),
        Template("y", "h g f e d c b a i j", (), 0.7),
    ]
    texts = [
        rng.choices(
            "abcdefghijk", [9, 7, 3, 3, 2, 2, 2, 2, 1, 1, 2], k=rng.randrange(70)
        )
        for _ in range(400)
    ]
    hit_counts = [0] * 5
    for words, doc_matches in zip(texts, matches(map(" ".join, texts), exact + fuzzy)):
        for template_id, template in enumerate(exact + fuzzy):
            starts, actual = list(brute_force_matches(words, template)), [
                match for match in doc_matches if match.template == template_id
            ]
            hit_counts[template_id] += len(actual)
            if template in exact:
                assert [(match.first_word, match.score) for match in actual] == [
                    (start, 1.0) for start in starts
                ]
            else:
                assert len(actual) == sum(
                    curr - prev > POSITION_TOLERANCE
                    for prev, curr in zip([-99, *starts], starts)
                )
    assert min(hit_counts) >= 5


def test_each_template_matches_only_its_own_label():
    for template, doc_matches in zip(
        TEMPLATES, matches(template.wording.upper() for template in TEMPLATES)
    ):
        assert {match.label for match in doc_matches} == {template.label} and max(
            match.score for match in doc_matches
        ) == 1


def test_reworded_notice_matches_unless_key_phrase_changes():
    notice = NOTICES[0].wording
    reworded = notice.replace("any person", "any natural or legal person").replace(
        "documentation", "data"
    )
    (match,), altered_phrase_matches = matches(
        [f"Señor: {reworded}.", notice.replace("free of charge", "for a fee")]
    )
    assert (match.label, match.first_word, match.start, match.end) == (
        "mit",
        1,
        7,
        7 + len(reworded),
    )
    assert 0.9 < match.score < 1 and altered_phrase_matches == []


def test_mention_requires_whole_words_in_one_document_and_matches_at_any_offset():
    texts = [
        "cc by",
        "nc",
        "cc by ncé",
        "écc by nc",
        "cc by x nc",
        f"{LONG_TEXT} CC_BY-\n\nNC",
    ]
    assert [
        [match.first_word for match in doc_matches] for doc_matches in matches(texts)
    ] == [[], [], [], [], [], [300_000]]


def test_edge_case_rows_have_no_license_matches():
    scanned_df = scan_licenses(
        with_colliding_columns(documents(EDGE_CASE_ROWS), "licenses", "n_words", "term")
    )
    assert column(scanned_df, "licenses") == [[]] * len(EDGE_CASE_ROWS)
    assert sorted(column(scanned_df.filter("n_words = 0"), "doc_id")) == [1, 2, 3]
    assert_colliding_columns_preserved(scanned_df)
    assert matches([]) == [] and matches(["cc by nc"], []) == [[]]


@pytest.mark.parametrize(
    "template",
    [Template("x", "..."), Template("x", "a b", ("b a",)), Template("x", "a", (), 0)],
)
def test_rejects_invalid_template(template):
    with pytest.raises(ValueError):
        matches([], [template])
