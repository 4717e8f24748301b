"""Find all maximal scoring segments in a batch of sequences in linear time (Ruzzo and Tompa, 1999)."""

from itertools import groupby
from operator import itemgetter

import numpy as np

from orderloom.llm.arrays import lengths_to_offsets


def find_maximal_segments(
    scores: np.ndarray, sequence_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first index, last index and total score of each maximal segment.

    ``scores`` holds integers, grouped into contiguous sequences by ``sequence_ids``. The maximal segments of a
    sequence are its highest-scoring segment and, recursively, those of the parts to its left and right. Ties go to
    the shortest segment. Only positions with a positive score are visited.
    """
    prefix_sums = lengths_to_offsets(scores)
    indices = np.flatnonzero(scores > 0)
    entries = zip(
        sequence_ids[indices].tolist(),
        indices.tolist(),
        prefix_sums[indices].tolist(),
        prefix_sums[indices + 1].tolist(),
    )
    segments = []
    for _, group in groupby(entries, itemgetter(0)):
        # Each stack entry holds the prefix sums before and after a segment, its first and last index, and a link to
        # the nearest earlier entry with a lower starting sum.
        stack = []
        for _, last, start_sum, end_sum in group:
            first, prev_idx = last, len(stack) - 1
            while prev_idx >= 0:
                prev_start_sum, prev_end_sum, prev_first, _, prev_link = stack[prev_idx]
                if prev_start_sum < start_sum:
                    if prev_end_sum >= end_sum:
                        break
                    first, start_sum = prev_first, prev_start_sum
                    del stack[prev_idx:]
                prev_idx = prev_link
            stack.append((start_sum, end_sum, first, last, prev_idx))
        segments += [
            (first, last, end_sum - start_sum)
            for start_sum, end_sum, first, last, _ in stack
        ]
    first, last, total = np.array(segments, np.int64).reshape(-1, 3).T
    return first, last, total
