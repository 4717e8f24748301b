"""A minimal perfect hash function over 128-bit keys, using about four bits per key (Limasset et al., 2017)."""

from math import ceil

import numpy as np

from orderloom.llm.arrays import mix, lengths_to_offsets

_BITS_PER_KEY_AND_LEVEL = 2


class PerfectHash:
    """Maps n distinct keys to the indices 0 to n - 1. Each key is a row of two 64-bit integers.

    Keys are hashed into a bit array. A key with no collision sets its bit, and colliding keys are rehashed into a
    smaller array at the next level. A key's index is the rank of its bit, i.e. the number of set bits before it.
    """

    def __init__(self, level_sizes: np.ndarray, bits: np.ndarray):
        self.level_sizes, self.bits = level_sizes, bits
        self._set_before = lengths_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        while len(keys):
            size = 64 * ceil(_BITS_PER_KEY_AND_LEVEL * len(keys) / 64)
            slots = _hash_to_slots(keys, len(levels), size)
            levels.append(np.bincount(slots, minlength=size) == 1)
            keys = keys[~levels[-1][slots]]
            if not levels[-1].any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("The keys of a perfect hash must be distinct")
        bits = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        ).view(np.uint64)
        return cls(np.array([len(level) for level in levels], np.int64), bits)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key. An unknown key returns either -1 or another key's index (a false positive)."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, size) in enumerate(
            zip(lengths_to_offsets(self.level_sizes), self.level_sizes)
        ):
            slots = start + _hash_to_slots(keys[pending], level, size)
            words = self.bits[slots >> 6]
            bit_mask = np.uint64(1) << (slots & 63).astype(np.uint64)
            found = (words & bit_mask) != 0
            indices[pending[found]] = (
                self._set_before[slots >> 6] + np.bitwise_count(words & (bit_mask - 1))
            )[found]
            pending = pending[~found]
        return indices


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix(mix(keys[:, 0], level) ^ keys[:, 1].view(np.uint64)) % np.uint64(size)
    ).astype(np.int64)
