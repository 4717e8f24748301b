"""Detect licence text in documents using a positional inverted index of rare template words.

Only each template's highest-IDF words are indexed, but enough of them that any match contains several. Each
occurrence of an indexed word votes for the start position it implies for its templates. Positions with enough votes
are verified against the full template and its key phrases. IDF therefore affects only cost and scores, never which
texts match.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    concat_ranges,
    sorted_unique_per_run,
    run_start_mask,
)
from orderloom.llm.columns import BroadcastValue, make_text_udf, with_struct_fields
from orderloom.llm.license_templates import TEMPLATES, Template
from orderloom.llm.words import ALPHANUMERIC_TOKEN_TABLE, PASSAGE_FIELDS, TokenizedTexts
from orderloom.runtime import repartition_if_small

# Maximum distance, in words, between a word's actual and expected position in a fuzzy match.
POSITION_TOLERANCE = 3

_MIN_ALIGNMENT_VOTES = 3
_CELLS_PER_CHECK = 2**18
_MATCH_FIELDS = f"label: string, template: int, {PASSAGE_FIELDS}, score: double"


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all matches in the full text ordered by start position.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Each match has a label,
    a template index, first and last word positions and a code point range, all zero-based. Its score is the
    IDF-weighted fraction of the template's words that matched, with IDF computed over all documents. Exact templates
    report every occurrence, including overlapping ones. For fuzzy templates, nearby matches are deduplicated to the
    one with the most matched words, with ties going to the earliest.

    Null or empty texts have no words and no matches. Ids are ignored, duplicate rows get the same result, and empty
    input produces empty output.
    """
    docs = repartition_if_small(docs)
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.wording)}
    )
    index = BroadcastValue(
        docs.sparkSession,
        TemplateIndex(templates, vocabulary, _compute_idf(docs, vocabulary)),
    )
    return_type = f"struct<n_words: bigint, licenses: array<struct<{_MATCH_FIELDS}>>>"
    return with_struct_fields(
        docs, make_text_udf(lambda texts: index.value.scan(texts), return_type)("text")
    )


class TemplateIndex:
    """Inverted index from rare words to (template, position) postings. Its size depends only on the templates."""

    def __init__(
        self, templates: Sequence[Template], vocabulary: list[bytes], idf: np.ndarray
    ):
        word_to_id = {word: term_id for term_id, word in enumerate(vocabulary)}
        self._vocabulary = vocabulary
        self._labels = [template.label for template in templates]
        self._patterns = [
            _EncodedTemplate(template, word_to_id, idf) for template in templates
        ]
        postings = sorted(
            (pattern.terms[position], template_id, position)
            for template_id, pattern in enumerate(self._patterns)
            for position in pattern.rare_places
        )
        term_ids, self._templates, self._places = (
            np.array(postings, np.int64).reshape(-1, 3).T
        )
        self._posting_counts = np.bincount(term_ids, minlength=len(vocabulary) + 1)
        self._gap = (
            max((len(pattern.terms) for pattern in self._patterns), default=0)
            + 2 * POSITION_TOLERANCE
        )

    def scan(self, texts: list[bytes]) -> pa.Array:
        words = TokenizedTexts(texts, ALPHANUMERIC_TOKEN_TABLE)
        term_ids, text_starts = words.spaced(
            _to_term_ids(words, self._vocabulary), self._gap, len(self._vocabulary)
        )
        hits = np.flatnonzero(self._posting_counts[term_ids])
        counts = self._posting_counts[term_ids[hits]]
        postings = concat_ranges(
            lengths_to_offsets(self._posting_counts)[term_ids[hits]], counts
        )
        template_ids = self._templates[postings]
        votes = np.repeat(hits, counts) - self._places[postings]

        match_rows = sorted(
            (first, template_id, last, score)
            for template_id in np.unique(template_ids)
            for first, last, score in self._patterns[template_id].matches(
                term_ids, votes[template_ids == template_id]
            )
        )
        matches = np.array(
            match_rows,
            [("first", "i8"), ("template", "i4"), ("last", "i8"), ("score", "f8")],
        )
        text_indices = np.searchsorted(text_starts, matches["first"], "right") - 1
        padding = self._gap * (text_indices + 1)
        licenses = to_struct_array(
            label=pa.array(self._labels, pa.string()).take(matches["template"].copy()),
            template=matches["template"].copy(),
            **words.passages(matches["first"] - padding, matches["last"] - padding),
            score=matches["score"].copy(),
        )
        return to_struct_array(
            n_words=words.counts,
            licenses=to_list_array(
                licenses, np.bincount(text_indices, minlength=len(texts))
            ),
        )


class _EncodedTemplate:
    """A template encoded as term ids."""

    def __init__(self, template: Template, numbers: dict[bytes, int], idf: np.ndarray):
        words = _tokenize(template.wording)
        if not words or not 0 < template.min_share <= 1:
            raise ValueError(
                f"A template of {template.label} needs a word, and a share above 0 and at most 1"
            )
        self.terms = np.array([numbers[word] for word in words])
        self._weights = idf[self.terms]
        self._key_phrases = [
            _find_phrase_slice(phrase, words) for phrase in template.key_phrases
        ]
        self._needed = ceil(round(template.min_share * len(words), 9))
        self._slack = POSITION_TOLERANCE if template.min_share < 1 else 0
        self._votes = min(_MIN_ALIGNMENT_VOTES, self._needed)
        # Index enough rare words to reach the vote threshold even if every word a match may omit is among them.
        self.rare_places = np.argsort(-self._weights, kind="stable")[
            : len(words) - self._needed + self._votes
        ]

    def matches(
        self, term_ids: np.ndarray, votes: np.ndarray
    ) -> list[tuple[int, int, float]]:
        """Return ``(first word, last word, score)`` for each match, given votes for candidate start positions."""
        votes, tolerance = np.sort(votes), self._slack
        starts = np.unique(votes[:, None] + np.arange(-tolerance, tolerance + 1))
        support = np.searchsorted(votes, starts + tolerance, "right") - np.searchsorted(
            votes, starts - tolerance
        )
        starts = starts[support >= self._votes]
        if not len(starts):
            return []
        batches = np.array_split(
            starts, ceil(len(starts) * len(self.terms) / _CELLS_PER_CHECK)
        )
        starts, word_counts, *matches = map(
            np.concatenate, zip(*(self._verified(term_ids, batch) for batch in batches))
        )
        cluster_ids = np.cumsum(np.diff(starts, prepend=starts[:1]) > tolerance)
        best = np.lexsort((-word_counts, cluster_ids))[run_start_mask(cluster_ids)]
        return list(zip(*(column[best].tolist() for column in matches)))

    def _verified(
        self, term_ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        # Array axes are (candidate start, shift within the tolerance, template word).
        offsets = sliding_window_view(
            np.arange(-self._slack, len(self.terms) + self._slack), len(self.terms)
        )
        equal = term_ids[starts[:, None, None] + offsets] == self.terms
        is_match = equal.any(axis=1).sum(axis=1) >= self._needed
        for phrase in self._key_phrases:
            is_match &= equal[:, :, phrase].all(axis=2).any(axis=1)
        starts, equal = starts[is_match], equal[is_match]
        found = equal.any(axis=1)
        first = starts + np.where(equal, offsets, offsets.max()).min(axis=(1, 2))
        last = starts + np.where(equal, offsets, offsets.min()).max(axis=(1, 2))
        return (
            starts,
            found.sum(axis=1),
            first,
            last,
            1 - (~found * self._weights).sum(axis=1) / self._weights.sum(),
        )


def _compute_idf(docs: DataFrame, vocabulary: list[bytes]) -> np.ndarray:
    """Compute each vocabulary word's smoothed IDF over all documents. Collects one count per word to the driver."""

    def extract_distinct_terms(texts: list[bytes]) -> pa.Array:
        words = TokenizedTexts(texts, ALPHANUMERIC_TOKEN_TABLE)
        term_ids = _to_term_ids(words, vocabulary)
        in_vocab = term_ids < len(vocabulary)
        return to_list_array(
            *sorted_unique_per_run(
                term_ids[in_vocab],
                np.bincount(words.owners[in_vocab], minlength=len(texts)),
            )
        )

    # Append a sentinel term to every document so that its frequency gives the total document count.
    doc_terms = F.array_append(
        make_text_udf(extract_distinct_terms, "array<int>")("text"), len(vocabulary)
    )
    doc_freqs = dict(
        docs.select(F.explode(doc_terms).alias("term"))
        .groupBy("term")
        .count()
        .collect()
    )
    counts = np.array(
        [doc_freqs.get(term_id, 0) + 1 for term_id in range(len(vocabulary) + 1)]
    )
    return np.log(counts[-1] / counts[:-1]) + 1


def _to_term_ids(words: TokenizedTexts, vocabulary: list[bytes]) -> np.ndarray:
    """Map each word to its vocabulary index, or to ``len(vocabulary)`` if it is out of vocabulary."""
    return (
        pc.index_in(words.spellings(), pa.array(vocabulary, pa.large_binary()))
        .fill_null(len(vocabulary))
        .to_numpy()
    )


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(ALPHANUMERIC_TOKEN_TABLE).split()


def _find_phrase_slice(phrase: str, words: list[bytes]) -> slice:
    phrase_words = _tokenize(phrase)
    for start in range(len(words)):
        if phrase_words and words[start : start + len(phrase_words)] == phrase_words:
            return slice(start, start + len(phrase_words))
    raise ValueError(f"The key phrase {phrase!r} is not part of its template")
