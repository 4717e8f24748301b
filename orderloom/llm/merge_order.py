"""Determine which pieces can be adjacent in a byte-pair encoding (BPE).

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair, encoded in isolation, yields
the same two pieces: the first merge across any boundary would also occur within that pair. So of all pieces ending
at a position, only one can extend the encoding of the preceding text, and left-to-right relaxation of the lattice
gives the same result as applying the merges.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

from orderloom.llm.arrays import GOLDEN_RATIO_64, find_sorted_indices

_CACHE_BITS = 20


class MergeOrder:
    """The merge sequence that builds each piece from its characters. Higher scores merge first, leftmost on ties.

    ``reachable`` lists the pieces that merging can produce. An id that is not in ``ids`` never merges.
    """

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]):
        self._size = len(scores)
        self._steps = max(map(len, ids))
        self.reachable, self._cache = [], None

        # State per (piece, merge step): the score of the next merge and the ids of the current first and last parts.
        self._next_score = np.full(self._size * self._steps, -np.inf, np.float32)
        self._first = np.arange(self._size, dtype=np.int32).repeat(self._steps)
        self._last = self._first.copy()
        piece_scores = {piece: scores[piece_id] for piece, piece_id in ids.items()}
        for piece, piece_id in ids.items():
            parts = list(piece)
            for state in range(piece_id * self._steps, (piece_id + 1) * self._steps):
                merge_scores = [
                    piece_scores.get(left + right, -np.inf)
                    for left, right in pairwise(parts)
                ]
                best_score = max(merge_scores, default=-np.inf)
                self._next_score[state], self._first[state], self._last[state] = (
                    best_score,
                    ids[parts[0]],
                    ids[parts[-1]],
                )
                if best_score == -np.inf:
                    break
                index = merge_scores.index(best_score)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            if len(parts) == 1:
                self.reachable.append(piece)

        merges = sorted(
            (ids[piece[:split]] * self._size + ids[piece[split:]], score)
            for piece, score in piece_scores.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        self._pairs = np.array([pair for pair, _ in merges], np.int64)
        self._pair_scores = np.array(
            [*(score for _, score in merges), -np.inf], np.float32
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair encodes to the same two pieces. Recent results are kept in a fixed-size cache."""
        if self._cache is None:
            self._cache = np.full(2**_CACHE_BITS, -1)
        pairs = left * self._size + right
        slots = (pairs.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - _CACHE_BITS)).view(
            np.int64
        )
        entries = self._cache[slots]
        misses = (entries >> 1 != pairs).nonzero()[0]
        if len(misses):
            unique_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            is_valid = self._replay(*np.divmod(unique_pairs, self._size))
            self._cache[slots[misses]] = entries[misses] = (
                unique_pairs << 1 | is_valid
            )[inverse]
        return (entries & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in priority order and return True where no merge crosses their boundary."""
        is_valid = np.ones(len(left), bool)
        rows = np.arange(len(left))
        left = left * self._steps
        right = right * self._steps
        while len(rows):
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            boundary_pair = (
                self._last[left].astype(np.int64) * self._size + self._first[right]
            )
            boundary_score = self._pair_scores[
                find_sorted_indices(self._pairs, boundary_pair)
            ]
            merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_valid[rows[merged]] = False
            active = ~merged & (np.maximum(left_score, right_score) > -np.inf)
            advance_left = left_score >= right_score
            rows = rows[active]
            left = (left + advance_left)[active]
            right = (right + ~advance_left)[active]
        return is_valid
