"""Deduplicate passages across documents using relative Lempel-Ziv (RLZ) parsing.

A document's reference is the text of all documents with smaller ids. The reference is partitioned into
blocks, one per seed from `segments`, and each document segment is routed to the block that could contain
it. There it is greedily parsed into factors (copies of reference text) and literals (Kuruppu, Puglisi and
Zobel, 2010). Factors at least one window long become duplicate spans.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chicane.llm.arrays import (
    common_prefix,
    mix64,
    split_words,
    window_hashes,
    window_starts,
)
from chicane.llm.segments import MAX_VARIANTS, WORDS, MatchStrategy, remove_repeats


def remove_copied_passages(
    documents: DataFrame, min_words: int = 50, max_variants: int = MAX_VARIANTS
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the removed word `spans`, and the `kept` text.

    Text is split on ASCII whitespace. A word is removed if it falls in a window of `min_words` words that
    also occurs in a document with a smaller id, and the remaining words are joined with single spaces.
    Spans are maximal and end-exclusive. Rows with the same id are not deduplicated against each other, a
    null id is treated as the largest 64-bit integer, and null text has no words. Other columns are
    ignored, and empty input yields empty output.
    """
    strategy = MatchStrategy(
        WORDS, min_words, _find_long_factors, keep_first=True, max_variants=max_variants
    )
    deduplicated = remove_repeats(documents, strategy).withColumnRenamed(
        "length", "n_words"
    )
    return deduplicated.withColumn("kept", col("kept").cast("string"))


class _ReferenceIndex:
    """Index of text blocks by window hash, with each hash's entries sorted earliest document first."""

    def __init__(self, variants: pa.RecordBatch, window: int) -> None:
        words, self.offsets = split_words(variants["text"])
        self.starts, counts = window_starts(self.offsets, window)
        self.rows = np.repeat(np.arange(variants.num_rows), counts)
        self._window = window
        self._words = words.dictionary_encode().indices.to_numpy()
        self._documents = variants["id_rank"].to_numpy()[self.rows]
        hashes = window_hashes(mix64(self._words.astype(np.uint64)), window)[
            self.starts
        ]
        self._index = np.lexsort((self._documents, hashes))
        self._first_entry = np.searchsorted(hashes[self._index], hashes)

    def possible_factors(self) -> np.ndarray:
        """Return the indices of windows whose hash occurs in an earlier document. Only these can start a factor."""
        return np.flatnonzero(
            self._documents[self._index[self._first_entry]] < self._documents
        )

    def factor_length(self, target: int) -> int:
        """Return the length in words of a match at `target` with an earlier document, or 0 if shorter than a window."""
        for source in self._index[self._first_entry[target] :]:
            if self._documents[source] >= self._documents[target]:
                break
            length = (
                common_prefix(self._onward(source), self._onward(target))
                // self._words.itemsize
            )
            if length >= self._window:
                return length
        return 0

    def _onward(self, window: int) -> bytes:
        return self._words[
            self.starts[window] : self.offsets[self.rows[window] + 1]
        ].tobytes()


def _find_long_factors(
    variants: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parse each variant from left to right, extending every factor for as long as it matches its source.

    A standard parse would resume at the end of the factor and miss an overlapping match from another
    source, so parsing resumes at the first window that crosses the factor's end instead.
    """
    reference = _ReferenceIndex(variants, window)
    candidates = reference.possible_factors().tolist()
    factors, cursor = [], 0
    while cursor < len(candidates):
        target = candidates[cursor]
        if length := reference.factor_length(target):
            factors.append((target, length))
        cursor = bisect_left(candidates, target + length - window + 1, cursor + 1)

    targets, lengths = np.array(factors, np.int64).reshape(-1, 2).T
    rows = reference.rows[targets]
    starts = reference.starts[targets] - reference.offsets[rows]
    return rows, starts, starts + lengths
