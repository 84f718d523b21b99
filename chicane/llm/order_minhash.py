"""Order MinHash sketches (Marçais et al., 2019) and banded alignment for a batch of texts.

A k-mer is a sequence of k words, ignoring case and ASCII punctuation. Labeling each with its occurrence
number makes a sketch sensitive to repetition, and listing the sampled k-mers in text order makes it
sensitive to reordering. Sketches therefore reflect edit similarity, whereas plain MinHash reflects
only the set of k-mers.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chicane.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    common_prefix,
    flat_bytes,
    hash_words,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    window_hashes,
    window_starts,
)

ROUNDING_TOLERANCE = 1e-9

_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_SELECTED_SENTINEL = np.iinfo(np.uint64).max
_INITIAL_BAND_WIDTH = 64


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and their per-text offsets, ignoring case and ASCII punctuation."""
    data, offsets = flat_bytes(pc.utf8_lower(texts))
    return hash_words(
        binary_array(data.tobytes().translate(_PUNCTUATION_TO_SPACES), offsets)
    )


def hash_kmers(
    word_hashes: np.ndarray, offsets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all k-mer hashes in text order and the number of k-mers per text."""
    starts, sizes = window_starts(offsets, k)
    return mix64(window_hashes(word_hashes, k)[starts]), sizes


def compute_sketches(
    kmers: np.ndarray, sizes: np.ndarray, n_sketches: int, n_minima: int
) -> np.ndarray:
    """Compute `n_sketches` sketches for each text that has k-mers.

    Each sketch hashes the text's `n_minima` lowest-ranked labeled k-mers, in text order.
    """
    sizes = sizes[sizes > 0]
    starts = lengths_to_offsets(sizes)[:-1]
    labels = mix64(kmers + _occurrence_numbers(kmers, sizes) * GOLDEN_GAMMA) << 32
    positions = np.arange(len(kmers), dtype=np.uint64)

    sketches = np.empty((len(sizes), n_sketches), np.uint64)
    for column, multiplier in enumerate(
        mix64(np.arange(1, n_sketches + 1, dtype=np.uint64)) | 1
    ):
        ranks = labels * multiplier | positions
        sampled_positions = []
        for _ in range(n_minima):
            min_ranks = np.minimum.reduceat(ranks, starts)
            # Texts with fewer than `n_minima` k-mers repeat their first k-mer.
            sampled_positions.append(
                np.where(
                    min_ranks == _SELECTED_SENTINEL, starts, min_ranks.astype(np.uint32)
                )
            )
            ranks[sampled_positions[-1]] = _SELECTED_SENTINEL
        sketches[:, column] = multiplier
        for position in np.sort(sampled_positions, axis=0):
            sketches[:, column] = mix64(sketches[:, column] + kmers[position])
    return sketches.view(np.int64)


def _occurrence_numbers(kmers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each k-mer within its text."""
    keys = kmers + np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    order = np.argsort(keys, kind="stable")
    occurrences = np.empty(len(keys), np.uint64)
    occurrences[order] = concat_ranges(
        0, np.diff(run_starts(keys[order]), append=len(keys))
    )
    return occurrences


def are_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Return whether an alignment of two k-mer sequences matches at least `threshold` of the longer one.

    K-mers unique to one side never match, and a common prefix and suffix always do, so only the
    remainder is aligned. The band starts narrow and widens to the maximum that the threshold allows.
    """
    required_matches = math.ceil(
        threshold * max(len(left), len(right)) - ROUNDING_TOLERANCE
    )
    left, right = _filter_shared_values(left, right), _filter_shared_values(right, left)
    for _ in range(2):
        prefix_len = common_prefix(left.tobytes(), right.tobytes()) // left.itemsize
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]
        required_matches = required_matches - prefix_len
    if required_matches <= 0:
        return True
    left, right = sorted((left, right), key=len)
    max_band_width = len(left) - required_matches
    band_width = _INITIAL_BAND_WIDTH
    while band_width < max_band_width:
        if _banded_matches(left, right, band_width) >= required_matches:
            return True
        band_width *= 8
    return (
        max_band_width >= 0
        and _banded_matches(left, right, max_band_width) >= required_matches
    )


def _filter_shared_values(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    sorted_others = np.sort(others)
    return values[
        sorted_others.take(np.searchsorted(sorted_others, values), mode="clip")
        == values
    ]


def _banded_matches(shorter: np.ndarray, longer: np.ndarray, band_width: int) -> int:
    """Return the longest common subsequence length within a diagonal band.

    The result is exact if an optimal alignment leaves at most `band_width` elements of the shorter
    sequence unmatched, and a lower bound otherwise.
    """
    scores = np.zeros(len(longer) + 1, np.int32)
    upper_band_width = len(longer) - len(shorter) + band_width
    for row, kmer in enumerate(shorter):
        start = max(row - band_width, 0)
        end = min(row + upper_band_width + 1, len(longer))
        diagonal = scores[start:end] + (longer[start:end] == kmer)
        scores[start + 1 : end + 1] = np.maximum.accumulate(
            np.maximum(diagonal, scores[start + 1 : end + 1])
        )
    return int(scores[-1])
