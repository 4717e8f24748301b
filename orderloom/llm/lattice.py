"""Tokenize text by selecting a path through the lattice of all matching vocabulary pieces."""

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

import numpy as np

from orderloom.llm.arrays import lengths_to_offsets, lengths_to_run_ids
from orderloom.llm.merge_order import MergeOrder
from orderloom.llm.suffix_array import SuffixArray


class Segmenter:
    """Splits text spans into the pieces in ``ids``, by BPE merge order or by highest total score (Viterbi).

    Score ties are broken in favour of the path with the longer last piece. Out-of-vocabulary characters map to
    ``unknown_id``.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Sequence[float],
        unknown_id: int,
        use_bpe: bool,
    ):
        if missing := set("".join(ids)) - ids.keys():
            raise ValueError(
                f"The characters {sorted(missing)} occur in pieces but are no pieces themselves"
            )
        self._merges = MergeOrder(ids, scores) if use_bpe else None
        pieces = sorted(self._merges.reachable if use_bpe else ids)
        self.ids = np.array([ids[piece] for piece in pieces])
        self.unknown = unknown_id
        self._patterns = np.array(pieces).view(np.uint32).reshape(len(pieces), -1)
        self._scores = np.array(scores)
        self._lengths = np.ones(len(scores), np.int64)
        self._lengths[self.ids] = [len(piece) for piece in pieces]

    def segment(
        self, text: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ordered piece ids and start offsets for the code points ``text``, split into spans by ``offsets``."""
        pieces, starts = self._edges(text)
        char_span_ids = lengths_to_run_ids(np.diff(offsets))
        span_ids = char_span_ids[starts]
        ends = starts + self._lengths[pieces]
        # An edge's position is its end offset within its span, or 0 if it crosses the span boundary.
        positions = (ends - offsets[span_ids]) * (ends <= offsets[span_ids + 1])
        counts = np.bincount(positions)
        order = np.argsort(
            positions.astype(np.min_scalar_type(len(counts))), kind="stable"
        )[counts[0] :]

        # Each span has a node before its first character and one after every character.
        pieces = pieces[order]
        sources = (starts + span_ids)[order]
        targets = sources + self._lengths[pieces]
        first_nodes = offsets + np.arange(len(offsets))
        incoming_pieces = np.full(first_nodes[-1], self.unknown)
        select_edges = (
            self._by_merges(incoming_pieces)
            if self._merges
            else self._by_score(first_nodes)
        )
        for begin, end in pairwise(lengths_to_offsets(counts[1:]).tolist()):
            step_pieces = pieces[begin:end]
            step_targets = targets[begin:end]
            is_selected = select_edges(step_pieces, sources[begin:end], step_targets)
            incoming_pieces[step_targets[is_selected]] = step_pieces[is_selected]

        path_pieces = incoming_pieces[self._path_nodes(incoming_pieces, first_nodes)]
        return path_pieces, lengths_to_offsets(self._lengths[path_pieces])[:-1]

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        index = SuffixArray(text, self._patterns.shape[1])
        patterns, starts = index.occurrences(self._patterns, self._lengths[self.ids])
        unmatched = np.flatnonzero(np.bincount(starts, minlength=len(text)) == 0)
        return np.append(
            self.ids[patterns], np.full(len(unmatched), self.unknown)
        ), np.append(starts, unmatched)

    def _by_merges(self, incoming_pieces: np.ndarray) -> Callable:
        return lambda pieces, sources, targets: self._merges.stay_apart(
            incoming_pieces[sources], pieces
        )

    def _by_score(self, first_nodes: np.ndarray) -> Callable:
        best_scores = np.full(first_nodes[-1], -np.inf)
        best_sources = np.arange(first_nodes[-1])
        best_scores[first_nodes[:-1]] = 0

        def select_edges(
            pieces: np.ndarray, sources: np.ndarray, targets: np.ndarray
        ) -> np.ndarray:
            path_scores = best_scores[sources] + self._scores[pieces]
            np.maximum.at(best_scores, targets, path_scores)
            is_best = path_scores == best_scores[targets]
            np.minimum.at(best_sources, targets[is_best], sources[is_best])
            return sources == best_sources[targets]

        return select_edges

    def _path_nodes(
        self, incoming_pieces: np.ndarray, first_nodes: np.ndarray
    ) -> np.ndarray:
        """Backtrack from the end of each span to its start and return a mask of the nodes on the path."""
        on_path = np.zeros(len(incoming_pieces), bool)
        nodes = first_nodes[1:] - 1
        start_nodes = first_nodes[:-1]
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - self._lengths[incoming_pieces[nodes]]
            is_active = nodes > start_nodes
            nodes = nodes[is_active]
            start_nodes = start_nodes[is_active]
        return on_path
