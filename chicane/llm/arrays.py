"""NumPy and Arrow helpers for work inside tasks.

Many texts are held as one flat array with `offsets`: text i is `flat[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that `column` holds at most `max_bytes` plus one row in each."""
    for batch in batches:
        before = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        for first, last in pairwise([*run_starts(before // max_bytes), batch.num_rows]):
            yield batch.slice(first, last - first)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Move the cuts between batches that are sorted by `key`, so that none runs through a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        last_group = run_starts(batch[key].to_numpy())[-1]
        if last_group:
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield pa.concat_batches(held)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return np.flatnonzero(differs)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """`arange(start, start + length)` for each pair, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and the offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, bounds, data = values.buffers()
    offsets = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The reverse of `flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs between ASCII white space in each text, and their offsets by text."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    parts = lists.flatten()
    blanks = np.flatnonzero(pc.binary_length(parts).to_numpy() == 0)
    data, bounds = flat_bytes(parts)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return binary_array(data, np.delete(bounds, blanks)), offsets - np.searchsorted(
        blanks, offsets
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of `split_words`, and their offsets by text."""
    words, offsets = split_words(texts)
    data, bounds = flat_bytes(words)
    eight_bytes_at = np.ndarray(
        len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
    )
    chunks = (np.diff(bounds) + 7) >> 3
    starts = np.repeat(bounds[:-1], chunks) + 8 * concat_ranges(0, chunks)
    left = (np.repeat(bounds[1:], chunks) - starts).astype(np.uint64)
    own_bytes = eight_bytes_at[starts] << (64 - 8 * np.minimum(left, 8))
    return (
        np.add.reduceat(
            mix64(own_bytes + left * GOLDEN_GAMMA), lengths_to_offsets(chunks)[:-1]
        ),
        offsets,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of `width` unsigned integers, of their own type. The covered width doubles with each pass."""
    if len(values) < width:
        return values[:0]
    modulus, covered = 1 << (8 * values.itemsize), 1
    while covered < width:
        step = min(covered, width - covered)
        values = values[:-step] * pow(GOLDEN_GAMMA, covered, modulus) + values[step:]
        covered += step
    return values


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a window of `width` starts that stays inside one text, and how many each text has."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), counts


def common_prefix(left: bytes, right: bytes) -> int:
    """The number of leading bytes that two strings share."""
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size], "big") ^ int.from_bytes(
        right[:size], "big"
    )
    return size - (difference.bit_length() + 7) // 8
