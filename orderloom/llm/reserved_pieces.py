"""The user-defined pieces of a BPE model, such as chat markers, which are never split and merge with nothing."""

import re
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import to_list_array, concat_ranges


class ReservedPieces:
    """User-defined pieces, matched with leftmost-longest semantics before any BPE merge is applied."""

    def __init__(self, ids: Mapping[bytes, int]):
        self.ids = np.array(list(ids.values()), np.int32)
        self._spellings = pa.array(list(ids), pa.large_binary())
        self._pattern = re.compile(
            b"|".join(map(re.escape, sorted(ids, key=len, reverse=True)))
        )

    def isolate(
        self, texts: bytes, text_offsets: np.ndarray, is_boundary: np.ndarray
    ) -> None:
        """Update ``is_boundary`` in place so that each reserved piece within a text becomes its own pre-token."""
        matches = (
            match
            for span in pairwise(text_offsets.tolist())
            for match in self._pattern.finditer(texts, *span)
        )
        starts, ends = (
            np.array([match.span() for match in matches], np.int64).reshape(-1, 2).T
        )
        is_boundary[concat_ranges(starts, ends - starts)] = False
        is_boundary[starts] = is_boundary[ends] = True

    def overrule(self, pretokens: pa.Array, encodings: pa.ListArray) -> pa.ListArray:
        """Return ``encodings`` with the entry for each pre-token that is a reserved piece replaced by its single id."""
        piece_idx = pc.index_in(pretokens, self._spellings).fill_null(-1).to_numpy()
        candidates = pa.concat_arrays(
            [encodings, to_list_array(self.ids, np.ones(len(self.ids), np.int64))]
        )
        return candidates.take(
            np.where(
                piece_idx < 0, np.arange(len(pretokens)), len(pretokens) + piece_idx
            )
        )
