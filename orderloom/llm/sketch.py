"""Vectorized fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding."""

import numpy as np

from orderloom.llm.arrays import mix, lengths_to_run_ids

_EMPTY_BIN = np.uint64(2**64 - 1)
_FRACTION_BITS = 40


def compute_similarity_sketches(
    elements: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return a sketch of ``n_bins`` values per set. A bin's collision probability equals the sets' Jaccard similarity.

    Each round hashes every element to a bin and a fraction, and each bin keeps its minimum (round, fraction) pair.
    A set is complete once all its bins are filled, which takes a single round for a large set. From round ``n_bins``
    onward, each round assigns all elements to the next bin in turn, so ``2 * n_bins`` rounds are enough to fill
    every bin of any non-empty set.
    """
    sketches = np.full((len(sizes), n_bins), _EMPTY_BIN)
    active_sets = np.flatnonzero(sizes)
    row_starts = lengths_to_run_ids(sizes) * n_bins
    for round_idx in range(2 * n_bins):
        if not len(active_sets):
            break
        hashes = mix(elements, round_idx)
        if round_idx < n_bins:
            bin_idx = (
                ((hashes >> _FRACTION_BITS) * n_bins) >> (64 - _FRACTION_BITS)
            ).view(np.int64)
        else:
            bin_idx = round_idx - n_bins
        values = (hashes & (2**_FRACTION_BITS - 1)) | (round_idx << _FRACTION_BITS)
        np.minimum.at(sketches.reshape(-1), row_starts + bin_idx, values)

        has_empty_bin = sketches[active_sets].max(axis=1) == _EMPTY_BIN
        if not has_empty_bin.all():
            is_active = np.repeat(has_empty_bin, sizes[active_sets])
            active_sets = active_sets[has_empty_bin]
            elements = elements[is_active]
            row_starts = row_starts[is_active]
    return sketches


def choose_band_width(threshold: float, n_bins: int, miss_rate: float) -> int:
    """Return the largest number of bins per band whose false negative rate at ``threshold`` is within ``miss_rate``."""
    valid_widths = [
        width
        for width in range(1, n_bins + 1)
        if (1 - threshold**width) ** (n_bins // width) <= miss_rate
    ]
    if not valid_widths:
        raise ValueError(
            f"{n_bins} bins are too few to find pairs at a similarity of {threshold}"
        )
    return max(valid_widths)


def compute_band_keys(sketches: np.ndarray, band_width: int) -> np.ndarray:
    """Return one key per band of each sketch by hashing the band's index and values."""
    n_bands = sketches.shape[1] // band_width
    keys = mix(np.arange(n_bands))
    for offset in range(band_width):
        keys = mix(keys ^ sketches[:, offset : n_bands * band_width : band_width])
    return keys.view(np.int64)
