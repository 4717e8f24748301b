"""A suffix array for finding all occurrences of a batch of short patterns."""

import numpy as np

from orderloom.llm.arrays import concat_ranges, run_start_mask


class SuffixArray:
    """A suffix array over code points. ``order`` lists the suffixes sorted by their first ``max_depth`` characters.

    Suffixes are sorted a few characters at a time. At each level, a suffix's sort key packs its current rank and its
    next characters into one integer. The sorted keys are stored, so binary search compares integers, not strings.
    """

    def __init__(self, text: np.ndarray, max_depth: int):
        # Symbol ids start at 2: 0 marks the end of the text, and 1 marks any character that does not occur in it.
        is_present = np.append(np.bincount(text) > 0, False)
        self._letters = np.where(is_present, np.cumsum(is_present) + 1, 1)
        self._bits = int(self._letters.max()).bit_length()
        self._step = min(max_depth, (63 - len(text).bit_length()) // self._bits)

        symbols = np.append(
            self._letters[text], np.zeros(max_depth + self._step, np.int64)
        )
        windows = self._packed(
            [
                symbols[shift : shift + len(text) + max_depth]
                for shift in range(self._step)
            ]
        )
        self.order = np.arange(len(text))
        self._levels = []
        ranks = np.zeros(len(text), np.int64)
        for offset in range(0, max_depth, self._step):
            keys = ranks << (self._bits * self._step) | windows[self.order + offset]
            sort_idx = np.argsort(keys, kind="stable")
            self.order = self.order[sort_idx]
            keys = keys[sort_idx]
            ranks = np.maximum.accumulate(np.arange(len(text)) * run_start_mask(keys))
            self._levels.append(keys)

    def occurrences(
        self, patterns: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's pattern index and start. Patterns are padded rows of at most ``max_depth`` characters."""
        lo = np.zeros(len(patterns), np.int64)
        hi = np.full(len(patterns), len(self.order))
        for level, keys in enumerate(self._levels):
            offset = level * self._step
            active = np.flatnonzero((lengths > offset) & (lo < hi))
            symbols = self._letters.take(
                patterns[active, offset : offset + self._step], mode="clip"
            )
            search_key = lo[active] << (self._bits * self._step) | self._packed(
                symbols.T
            )
            padding_mask = (
                1 << self._bits * (offset + self._step - lengths[active]).clip(min=0)
            ) - 1
            lo[active] = np.searchsorted(keys, search_key & ~padding_mask)
            hi[active] = np.searchsorted(keys, search_key | padding_mask, "right")
        return (
            np.repeat(np.arange(len(patterns)), hi - lo),
            self.order[concat_ranges(lo, hi - lo)],
        )

    def _packed(self, columns) -> np.ndarray:
        return sum(
            column << self._bits * (self._step - 1 - i)
            for i, column in enumerate(columns)
        )
