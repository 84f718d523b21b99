"""Exact substring deduplication using suffix arrays.

The arrays are sparse and partitioned: they index only the suffixes at the anchors from `segments`,
and each task sorts the suffixes of its own seeds. One array reads the text forwards from the anchors
and the other backwards. A window that starts n bytes before its anchor is identified by two
intervals: the suffixes that match it for n bytes backwards, and those that match the rest forwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chicane.llm.arrays import flat_bytes
from chicane.llm.deep_shallow import sort_suffixes
from chicane.llm.segments import BYTES, MAX_VARIANTS, MatchStrategy, remove_repeats


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 400, max_variants: int = MAX_VARIANTS
) -> DataFrame:
    """Remove every repeated substring of at least `min_bytes` bytes.

    Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, the removed byte `spans` and
    the `kept` bytes.

    A byte of UTF-8 text is removed if it lies in a substring of `min_bytes` that also occurs elsewhere,
    in another row or in the same one (overlaps included). All occurrences are removed, so duplicate
    rows lose their text too. Spans are maximal and end-exclusive, and may split a multi-byte character.
    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Ids do not affect
    matching and may be null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    strategy = MatchStrategy(
        BYTES,
        min_bytes,
        _find_shared_spans,
        keep_first=False,
        max_variants=max_variants,
    )
    return remove_repeats(documents, strategy).withColumnRenamed("length", "n_bytes")


class _SuffixArray:
    def __init__(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        order, self._common_prefixes = sort_suffixes(text, starts, ends)
        self._ranks = np.argsort(order)

    def intervals(self, suffixes: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return an interval id per suffix. Suffixes with the same first `prefix_length` bytes share an id."""
        return np.cumsum(self._common_prefixes < prefix_length)[self._ranks[suffixes]]


def _find_shared_spans(
    variants: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the span of each variant that is covered by shared windows.

    All windows of a variant contain its anchor, so they form a single contiguous span.
    """
    text, offsets = flat_bytes(variants["text"])
    max_lead = variants["lead"].to_numpy()
    min_lead = max_lead - (np.diff(offsets) - window)
    anchors = offsets[:-1] + max_lead
    forward_array = _SuffixArray(text, anchors, offsets[1:])
    backward_array = _SuffixArray(
        text[::-1], len(text) - anchors, len(text) - offsets[:-1]
    )

    starts, ends = np.zeros((2, len(anchors)), np.int64)
    for lead in range(max_lead.max() + 1):
        rows = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
        window_keys = forward_array.intervals(
            rows, window - lead
        ) << 32 | backward_array.intervals(rows, lead)
        _, key_indices, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        rows = rows[counts[key_indices] > 1]
        starts[rows] = max_lead[rows] - lead
        ends[rows] = np.maximum(ends[rows], starts[rows] + window)
    rows = np.flatnonzero(ends)
    return rows, starts[rows], ends[rows]
