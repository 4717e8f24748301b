"""Vectorized tokenization of UTF-8 text batches, without allocating a Python object per word."""

import string

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import (
    GOLDEN_RATIO_64,
    mix,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)

WHITESPACE = " \t\n\v\f\r"
PASSAGE_FIELDS = "first_word: bigint, last_word: bigint, start: bigint, end: bigint"

_ASCII_LETTERS_AND_DIGITS = (string.ascii_letters + string.digits).encode()
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_lowercase_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators)).lower()


# Two tokenization schemes, as bytes.translate tables that lowercase A-Z and map every separator to a space.
WHITESPACE_TOKEN_TABLE = _build_lowercase_table(WHITESPACE.encode())
ALPHANUMERIC_TOKEN_TABLE = _build_lowercase_table(
    bytes(code for code in range(128) if code not in _ASCII_LETTERS_AND_DIGITS)
)


class TokenizedTexts:
    """The words of a batch of texts, indexed across the batch. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: list[bytes], token_table: bytes):
        self.data = np.frombuffer(
            b" ".join([b"", *texts, b" " * 8]).translate(token_table), np.uint8
        )
        is_word_byte = self.data != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.offsets)
        self.owners = lengths_to_run_ids(self.counts)

    def spellings(self) -> pa.LargeBinaryArray:
        """Return the normalized bytes of each word."""
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.lengths)),
            pa.py_buffer(self.data[self.data != ord(" ")]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        block_counts = (self.lengths + 7) >> 3
        block_offsets = concat_ranges(0, block_counts) << 3
        remaining_bytes = np.repeat(self.lengths, block_counts) - block_offsets
        values = self._numbers_at(
            np.repeat(self.starts, block_counts) + block_offsets,
            remaining_bytes.clip(max=8),
        )
        return np.add.reduceat(
            mix(mix(values) + remaining_bytes.view(np.uint64)),
            lengths_to_offsets(block_counts)[:-1],
        )

    def stems(self, prefix_length: int) -> np.ndarray:
        """Return the first ``prefix_length`` bytes of each word (at most eight), packed into an integer."""
        return self._numbers_at(self.starts, self.lengths.clip(max=prefix_length))

    def spaced(
        self, values: np.ndarray, pad_width: int, fill_value: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-word ``values`` with ``pad_width`` fill values around each text, and each text's start index."""
        padded = np.full(
            len(values) + pad_width * (len(self.counts) + 1), fill_value, values.dtype
        )
        text_starts = self.offsets[:-1] + pad_width * np.arange(1, len(self.counts) + 1)
        padded[concat_ranges(text_starts, self.counts)] = values
        return padded, text_starts

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every ``width``-word shingle, and the shingle count per text.

        A non-empty text with fewer than ``width`` words is a single shingle.
        """
        padded, text_starts = self.spaced(self.hashes(), width, 0)
        rolling_hashes = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return mix(rolling_hashes[concat_ranges(text_starts, counts)]), counts

    def passages(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Convert batch-level word spans to zero-based word indices and code point slices within each text."""
        continuation_offsets = np.flatnonzero((self.data & 0xC0) == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_indices = self.owners[first_words]
        text_char_starts = to_char_offsets(self._text_starts[text_indices])
        return {
            "first_word": first_words - self.offsets[text_indices],
            "last_word": last_words - self.offsets[text_indices],
            "start": to_char_offsets(self.starts[first_words]) - text_char_starts,
            "end": to_char_offsets(self.starts[last_words] + self.lengths[last_words])
            - text_char_starts,
        }

    def _numbers_at(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_windows[starts] & _BYTE_PREFIX_MASKS[sizes]
