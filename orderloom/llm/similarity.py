"""Jaccard similarity between texts, based on their sets of word shingles."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from numpy.typing import ArrayLike

from orderloom.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    sorted_unique_per_run,
)
from orderloom.llm.sketch import (
    compute_band_keys,
    choose_band_width,
    compute_similarity_sketches,
)
from orderloom.llm.words import WHITESPACE_TOKEN_TABLE, TokenizedTexts


@dataclass(frozen=True)
class Similarity:
    """The similarity threshold and locality-sensitive hashing (LSH) settings for near-duplicate detection.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text's shingle set contains its distinct n-grams of
    ``shingle_words`` words; a shorter text forms a single shingle. LSH banding misses a pair exactly at ``threshold``
    with a probability of at most roughly ``miss_rate``, and misses more similar pairs far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bins: int = 192
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word"
            )
        choose_band_width(self.threshold, self.bins, self.miss_rate)

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that rounding cannot exclude a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def is_met(self, intersection_size: ArrayLike, size_sum: ArrayLike) -> ArrayLike:
        """Return whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        numerator, denominator = self.ratio
        return (intersection_size > 0) & (
            (denominator + numerator) * intersection_size >= numerator * size_sum
        )

    def hashed_sets(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle sets as a flat array of 64-bit hashes, sorted within each set, and the set sizes."""
        shingles, counts = TokenizedTexts(texts, WHITESPACE_TOKEN_TABLE).shingles(
            self.shingle_words
        )
        return sorted_unique_per_run(shingles.view(np.int64), counts)

    def sketches(self, texts: list[bytes]) -> pa.Array:
        """Return each text's shingle count, a digest of its full shingle set, and its LSH band keys."""
        hashes, sizes = self.hashed_sets(texts)
        digests = [
            xxhash.xxh3_128_digest(hash_set)
            for hash_set in np.split(hashes, lengths_to_offsets(sizes)[1:-1])
        ]
        band_width = choose_band_width(self.threshold, self.bins, self.miss_rate)
        keys = compute_band_keys(
            compute_similarity_sketches(hashes, sizes, self.bins), band_width
        )
        bands = to_list_array(keys.ravel(), np.full(len(texts), keys.shape[1]))
        return to_struct_array(
            n_shingles=sizes, digest=pa.array(digests, pa.binary()), bands=bands
        )

    def confirms(self, texts: list[bytes], other_texts: pa.Array) -> pa.Array:
        """Return whether each pair of texts is a near-duplicate, comparing the actual shingles rather than hashes."""
        counts, prev_text, shingles = [], None, set()
        for text, other_text in zip(texts, other_texts.cast(pa.large_binary())):
            if text != prev_text:
                prev_text, shingles = text, self._word_set(text)
            other_shingles = self._word_set(other_text.as_py() or b"")
            counts.append(
                (len(shingles & other_shingles), len(shingles) + len(other_shingles))
            )
        return pa.array(self.is_met(*np.transpose(counts)))

    def _word_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )
