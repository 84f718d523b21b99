"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) within a single task.

Multikey quicksort orders suffixes by their first few bytes. Remaining ties share a long prefix, which
makes quicksort slow, so a blind trie sorts them with one string comparison per suffix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from chicane.llm.arrays import (
    common_prefix,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)

SHALLOW_DEPTH = 28

_KEY_BYTES = 7


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the suffixes `text[start:end]`, and the longest common prefix (LCP) array."""
    text_bytes = text.tobytes()
    suffixes = [
        text_bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]
    order = np.arange(len(suffixes))
    for offset, size in _multikey_quicksort(order, text, starts, ends, shallow_depth):
        order[offset : offset + size] = list(
            _blind_trie_order(suffixes, order[offset : offset + size].tolist())
        )
    lcp = [
        common_prefix(suffixes[previous], suffixes[current])
        for previous, current in pairwise(order.tolist())
    ]
    return order, np.array([0, *lcp])[: len(order)]


def _multikey_quicksort(
    order: np.ndarray,
    text: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    shallow_depth: int,
) -> list[tuple[int, int]]:
    """Sort `order` in place up to `shallow_depth`, and return the start index and size of each range still tied.

    Each pass applies a three-way partition to all unsorted ranges at once. A key packs up to seven
    bytes of the suffix with their count, so a suffix sorts before its extensions.
    """
    uint64_view = np.ndarray(len(text) + 1, ">u8", np.pad(text, (0, 8)), strides=(1,))
    rng = np.random.default_rng(0)
    offsets, sizes, depths = np.array([0]), np.array([len(order)]), np.array([0])
    tied_ranges: list[tuple[int, int]] = []
    while sizes.sum() > 1:
        indices = concat_ranges(offsets, sizes)
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        key_starts = starts[order[indices]] + depths[range_ids]
        key_lengths = np.minimum(ends[order[indices]] - key_starts, _KEY_BYTES).astype(
            np.uint64
        )
        keys = (
            uint64_view[key_starts] & ~(np.iinfo(np.uint64).max >> 8 * key_lengths)
            | key_lengths
        )
        pivots = keys[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)]
        part_ids = (
            3 * range_ids + (keys >= pivots[range_ids]) + (keys > pivots[range_ids])
        )
        permutation = np.argsort(part_ids, kind="stable")
        order[indices], part_ids = order[indices[permutation]], part_ids[permutation]

        part_starts = run_starts(part_ids)
        range_ids = part_ids[part_starts] // 3
        equals_pivot = part_ids[part_starts] % 3 == 1
        offsets, sizes, depths = (
            indices[part_starts],
            np.diff(part_starts, append=len(part_ids)),
            depths[range_ids] + _KEY_BYTES * equals_pivot,
        )
        is_unsorted = (sizes > 1) & ~(
            equals_pivot & (pivots[range_ids] & 0xFF < _KEY_BYTES)
        )
        is_deep = is_unsorted & (depths >= shallow_depth)
        tied_ranges += zip(offsets[is_deep].tolist(), sizes[is_deep].tolist())
        offsets, sizes, depths = (
            values[is_unsorted & ~is_deep] for values in (offsets, sizes, depths)
        )
    return tied_ranges


class _TrieNode(NamedTuple):
    """A node whose suffixes share `depth` leading bytes. Children are keyed by the next byte; leaves list equal suffixes."""

    depth: int
    children: dict[bytes, _TrieNode | list[int]]


def _blind_trie_order(suffixes: Sequence[bytes], indices: list[int]) -> Iterator[int]:
    """Yield `indices` in sorted suffix order. The suffixes they refer to must all start with the same byte."""
    root = _TrieNode(0, {suffixes[indices[0]][:1]: indices[:1]})
    for index in indices[1:]:
        suffix = suffixes[index]
        # The traversal compares only branching bytes, but still reaches a leaf with the longest common prefix.
        path, node = [], root
        while isinstance(node, _TrieNode):
            path.append(node)
            node = node.children.get(suffix[node.depth : node.depth + 1]) or next(
                iter(node.children.values())
            )
        best_match = suffixes[node[0]]
        if best_match == suffix:
            node.append(index)
            continue
        depth = common_prefix(best_match, suffix)
        parent = next(
            ancestor for ancestor in reversed(path) if ancestor.depth <= depth
        )
        byte = suffix[parent.depth : parent.depth + 1]
        if parent.depth == depth:
            parent.children[byte] = [index]
        else:
            children = {
                best_match[depth : depth + 1]: parent.children[byte],
                suffix[depth : depth + 1]: [index],
            }
            parent.children[byte] = _TrieNode(depth, children)

    stack = [root]
    while stack:
        node = stack.pop()
        if isinstance(node, _TrieNode):
            stack += (
                node.children[byte] for byte in sorted(node.children, reverse=True)
            )
        else:
            yield from node
