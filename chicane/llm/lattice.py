"""Segmentation lattices that represent every SentencePiece tokenization of a batch of texts."""

from __future__ import annotations

from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from chicane.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    flat_bytes,
    mix64,
    lengths_to_offsets,
    run_starts,
)

END_NODE = 0

# Neither 0xFF nor 0xFE occurs in UTF-8, so 0xFF can pad pieces and 0xFE can replace a literal 0xFF.
_PADDING = b"\xff"


class PieceVocabulary:
    """A vocabulary with byte fallback: the bytes and log-probability of each id, and a trie over the pieces.

    A unigram model's scores are log-probabilities. A BPE model only ranks its pieces, so the ranks
    are converted to probabilities using Zipf's law.
    """

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not processor.is_byte(int(self.byte_ids[0])):
            raise ValueError("The SentencePiece model must have byte fallback")
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            piece
            for piece in range(len(processor))
            if not any(check(piece) for check in special_checks)
        ]

        piece_bytes = {
            piece: processor.id_to_piece(piece).replace("▁", " ").encode()
            for piece in normal_ids
        }
        fallback_bytes = {
            piece: bytes([min(byte, 0xFE)])
            for byte, piece in enumerate(self.byte_ids.tolist())
        }
        bytes_by_id = {
            **piece_bytes,
            **fallback_bytes,
            processor.unk_id(): "\ufffd".encode(),
        }
        self.unknown_id = processor.unk_id()
        width = max(map(len, bytes_by_id.values()))
        padded = b"".join(
            bytes_by_id.get(piece, b"").ljust(width, _PADDING)
            for piece in range(len(processor))
        )
        self._surfaces = np.frombuffer(padded, f"V{width}")

        scores = np.array([processor.get_score(piece) for piece in normal_ids])
        if np.array_equal(scores, scores.round()):
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(weights / weights.sum())
        self.log_probs = np.full(len(processor), scores.min())
        self.log_probs[normal_ids] = scores
        self._index(piece_bytes)

    def _index(self, piece_bytes: dict[int, bytes]) -> None:
        prefixes = sorted(
            {
                text[:end]
                for text in piece_bytes.values()
                for end in range(len(text) + 1)
            }
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.next_state = np.zeros(256 * len(states), np.min_scalar_type(len(states)))
        self.joinable = np.zeros(256 * 256, bool)
        for prefix in prefixes[1:]:
            self.next_state[256 * states[prefix[:-1]] + prefix[-1]] = states[prefix]
            if len(prefix) > 1:
                self.joinable[256 * prefix[-2] + prefix[-1]] = True
        self.piece_at = np.full(len(states), -1, np.int32)
        self.piece_at[[states[text] for text in piece_bytes.values()]] = list(
            piece_bytes
        )

    def units(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts between bytes that no piece spans. Return the units and their per-text offsets."""
        data, offsets = flat_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def spell(self, ids: np.ndarray) -> bytes:
        """Decode ids to bytes, stripping the leading space added during encoding."""
        return (
            self._surfaces.take(ids)
            .tobytes()
            .translate(None, _PADDING)
            .removeprefix(b" ")
        )


class Lattice:
    """The lattices of distinct units, stored in shared arrays. A text's lattice concatenates those of its units.

    A node is a position in a unit, and all units end at `END_NODE`. The outgoing edges of node n are
    `first_edge[n]` up to `first_edge[n + 1]`. An edge has a `source`, a `target`, a `piece`, and a
    `log_chance`: the log-probability that a sampled segmentation follows it from its source.
    """

    def __init__(
        self, vocab: PieceVocabulary, units: pa.Array, smoothing: float
    ) -> None:
        data, offsets = flat_bytes(units)
        remaining = (
            np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        ).astype(np.int32)
        # Number nodes by distance from the end, so each depends only on lower-numbered nodes.
        by_distance = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        node_at = np.zeros(len(data) + 1, np.int32)
        node_at[by_distance] = np.arange(1, len(data) + 1)
        self.entries = node_at[offsets[:-1]]

        matches = _match_pieces(vocab, data, remaining)
        degrees = np.zeros(len(data) + 1, np.int32)
        for _, starts, _ in matches:
            degrees[node_at[starts]] += 1
        self.first_edge = lengths_to_offsets(degrees).astype(np.int32)
        self.source = np.repeat(np.arange(len(degrees), dtype=np.int32), degrees)
        self.piece, self.target = np.empty((2, len(self.source)), np.int32)
        next_slot = self.first_edge[node_at]
        node_at[offsets] = END_NODE
        for length, starts, piece_ids in reversed(matches):
            edges = next_slot[starts]
            self.piece[edges], self.target[edges], next_slot[starts] = (
                piece_ids,
                node_at[starts + length],
                edges + 1,
            )

        self._weigh(
            smoothing * vocab.log_probs,
            [*(1 + run_starts(remaining[by_distance])), len(degrees)],
        )

    def _weigh(self, scores: np.ndarray, level_offsets: list[int]) -> None:
        """Compute exact edge probabilities with a backward pass that sums over all paths from each node to the end."""
        log_totals = np.zeros(len(self.first_edge) - 1)
        self.log_chance = scores[self.piece]
        for low, high in pairwise(level_offsets):
            edges = slice(self.first_edge[low], self.first_edge[high])
            self.log_chance[edges] += log_totals[self.target[edges]]
            log_totals[low:high] = np.logaddexp.reduceat(
                self.log_chance[edges], self.first_edge[low:high] - edges.start
            )
        self.log_chance -= log_totals[self.source]

        self._ceiling = np.exp(self.log_chance)
        self._ceiling[self.first_edge[2:] - 1] = np.inf
        edges = self.first_edge[1:-1]
        while len(edges := edges[self._ceiling[edges] < np.inf] + 1):
            self._ceiling[edges] += self._ceiling[edges - 1]

    def choose_one(self, node: int, uniform: float) -> int:
        """Sample an outgoing edge of a single node, weighted by probability."""
        return next(
            edge
            for edge in count(self.first_edge[node])
            if uniform < self._ceiling[edge]
        )

    def choose(self, nodes: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Sample one outgoing edge per node, weighted by probability."""
        edges = self.first_edge[nodes].astype(np.intp)
        pending = np.flatnonzero(uniforms >= self._ceiling[edges])
        while len(pending):
            edges[pending] += 1
            pending = pending[uniforms[pending] >= self._ceiling[edges[pending]]]
        return edges

    def walk(
        self, nodes: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each node to `END_NODE` using its seed. Return the edges and their per-path offsets."""
        path_ids = np.flatnonzero(nodes != END_NODE)
        steps = []
        lengths = np.zeros(len(nodes), np.int64)
        nodes, seeds = nodes[path_ids], seeds[path_ids]
        while len(path_ids):
            seeds = seeds + GOLDEN_GAMMA
            edges = self.choose(nodes, (mix64(seeds) >> 11).view(np.int64) * 2.0**-53)
            steps.append((path_ids, edges))
            lengths[path_ids] = len(steps)
            nodes = self.target[edges]
            active = np.flatnonzero(nodes != END_NODE)
            path_ids = path_ids[active]
            nodes = nodes[active]
            seeds = seeds[active]
        offsets = lengths_to_offsets(lengths)
        paths = np.empty(offsets[-1], np.int32)
        for step, (path_ids, edges) in enumerate(steps):
            paths[offsets[path_ids] + step] = edges
        return paths, offsets


def _match_pieces(
    vocab: PieceVocabulary, data: np.ndarray, remaining: np.ndarray
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return (length, start positions, piece ids) for each match length. Unmatched positions use byte fallback."""
    matches, matched = [], np.zeros(len(data), bool)
    starts = np.arange(len(data))
    states = np.zeros(len(data), np.intp)
    while len(starts):
        length = len(matches) + 1
        states = vocab.next_state[states << 8 | data[starts + (length - 1)]].astype(
            np.intp
        )
        piece_ids = vocab.piece_at[states]
        hits = np.flatnonzero(piece_ids >= 0)
        matches.append((length, starts[hits], piece_ids[hits]))
        matched[starts[hits]] = True
        active = np.flatnonzero((states > 0) & (remaining[starts] > length))
        starts, states = starts[active], states[active]
    unmatched = np.flatnonzero(~matched)
    return [(1, unmatched, vocab.byte_ids[data[unmatched]]), *matches]
