"""SentencePiece encoding and decoding, with multiple distinct segmentations sampled per text.

Sampling without replacement uses the Gumbel top-k trick: add Gumbel noise to the log-probability of
every segmentation and take the top k (Kool, van Hoof and Welling, 2019). The noise is sampled
top-down, so the score of a partial path equals that of its best completion, and A* finds the
top k in k expansions.
"""

from __future__ import annotations

import math
from bisect import insort
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chicane.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges, slice_batches
from chicane.llm.corpus import (
    Batches,
    document_id,
    map_batches,
    ship_library,
    text_or_empty,
)
from chicane.llm.lattice import END_NODE, Lattice, PieceVocabulary
from chicane.llm.vocabulary import ID_BYTES, ID_TYPE, read_vocabulary, load_cached

MODEL = "piece_bpe_32k.model"

# Beyond this difference in log space, the smaller term is negligible in double precision.
_DECISIVE_MARGIN = 37.0
_SAMPLES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "sample": pa.int32(),
        "ids": pa.list_(pa.int32()),
        "log_prob": pa.float64(),
        "log_inclusion": pa.float64(),
        "lossless": pa.bool_(),
    }
)
_PACKED_SAMPLES_SCHEMA = _SAMPLES_SCHEMA.set(
    _SAMPLES_SCHEMA.get_field_index("ids"), pa.field("ids", pa.binary())
)


def sample_segmentations(
    documents: DataFrame,
    samples: int = 3,
    smoothing: float = 1.0,
    seed: int = 0,
    model: str = MODEL,
    tokenizer_dir: str | None = None,
    packed: bool = False,
) -> DataFrame:
    """Sample up to `samples` distinct segmentations per input row.

    Returns one row per segmentation: `doc_id`, `sample`, `ids`, `log_prob`, `log_inclusion` and `lossless`.

    A segmentation's probability is the normalised product of its pieces' probabilities raised to the power
    `smoothing`. `log_inclusion` is its log inclusion probability, so weighting by
    `exp(log_prob - log_inclusion)` is unbiased. `lossless` indicates that the ids decode back to the text,
    which is never normalised. Sampling is deterministic given `seed`, `doc_id` and the text.

    `ids` is an array or, if `packed` is set, a single binary value of little-endian unsigned 32-bit
    integers, which Spark stores without per-element overhead.

    A text with fewer segmentations yields all of them, each with inclusion probability 1; null or empty
    text yields one with no ids. Duplicate rows get identical samples, and a null id is treated like any
    other. Other columns are ignored, and empty input yields empty output.
    """
    prefixed_text = when(text_or_empty() == "", "").otherwise(
        concat(lit(" "), text_or_empty())
    )
    rng_key = xxhash64(lit(seed), document_id())
    input_df = documents.select(
        document_id(), rng_key.alias("key"), prefixed_text.cast("binary").alias("text")
    )
    vocabulary = read_vocabulary(model, tokenizer_dir)
    schema = _PACKED_SAMPLES_SCHEMA if packed else _SAMPLES_SCHEMA
    encode = partial(
        _encode, model=vocabulary, samples=samples, smoothing=smoothing, schema=schema
    )
    return map_batches(input_df, encode, from_arrow_schema(schema).toDDL())


def decode(
    encoded: DataFrame, model: str = MODEL, tokenizer_dir: str | None = None
) -> DataFrame:
    """Decode `ids`, an array or a packed binary value, into the `text` column.

    Control ids, null array elements and a truncated trailing id are skipped, and null `ids` decode to null.
    Out-of-vocabulary ids and invalid UTF-8 bytes become U+FFFD.
    """
    ship_library(encoded.sparkSession)
    vocabulary = read_vocabulary(model, tokenizer_dir)

    @arrow_udf("binary")
    def decode_ids(id_arrays: pa.Array) -> pa.Array:
        piece_vocab = load_cached(PieceVocabulary, vocabulary)

        def decode_row(id_array: pa.Scalar) -> bytes:
            ids = _unpack_ids(id_array)
            return piece_vocab.spell(
                np.where(
                    (ids >= 0) & (ids < len(piece_vocab.log_probs)),
                    ids,
                    piece_vocab.unknown_id,
                )
            )

        return pa.array(
            [
                decode_row(id_array) if id_array.is_valid else None
                for id_array in id_arrays
            ],
            pa.binary(),
        )

    return encoded.withColumn("text", make_valid_utf8(decode_ids("ids").cast("string")))


def _unpack_ids(value: pa.Scalar) -> np.ndarray:
    if isinstance(value, pa.ListScalar):
        return value.values.drop_null().to_numpy()
    packed = value.as_buffer()
    return np.frombuffer(packed, ID_TYPE, packed.size // ID_BYTES)


def _encode(
    batches: Batches, model: bytes, samples: int, smoothing: float, schema: pa.Schema
) -> Batches:
    piece_vocab = load_cached(PieceVocabulary, model)
    for batch in slice_batches(batches, "text"):
        columns = dict(
            zip(
                schema.names, zip(*_sample_rows(batch, piece_vocab, samples, smoothing))
            )
        )
        if schema == _PACKED_SAMPLES_SCHEMA:
            columns["ids"] = [ids.astype(ID_TYPE).tobytes() for ids in columns["ids"]]
        yield pa.record_batch(columns, schema=schema)


def _sample_rows(
    batch: pa.RecordBatch, piece_vocab: PieceVocabulary, samples: int, smoothing: float
) -> Iterator[tuple]:
    units, row_offsets = piece_vocab.units(batch["text"])
    encoded_units = units.dictionary_encode()
    lattice = Lattice(piece_vocab, encoded_units.dictionary, smoothing)

    # Each expansion ends with a random walk through the remaining units. Sample these for the whole batch up front.
    rng_keys = batch["key"].to_numpy().view(np.uint64)
    unit_counts = np.diff(row_offsets)
    unit_keys = mix64(
        np.repeat(rng_keys, unit_counts)
        + concat_ranges(0, unit_counts).view(np.uint64) * GOLDEN_GAMMA
    )
    entry_nodes = lattice.entries[encoded_units.indices.to_numpy()]
    walks = [
        lattice.walk(entry_nodes, mix64(unit_keys + sample_index))
        for sample_index in range(samples)
    ]

    rows = zip(
        batch["doc_id"].to_pylist(),
        batch["text"].to_pylist(),
        rng_keys.tolist(),
        pairwise(row_offsets.tolist()),
    )
    for doc_id, text, rng_key, (start, end) in rows:
        search = _PerturbedAStarSearch(lattice, np.random.default_rng(rng_key), samples)
        paths = [
            search.next_path(edges, offsets[start : end + 1])
            for edges, offsets in walks
            if search.agenda
        ]
        for sample_index, (path, log_prob) in enumerate(paths):
            ids = lattice.piece[path]
            yield doc_id, sample_index, ids, log_prob, search.log_inclusion(
                log_prob
            ), piece_vocab.spell(ids) == text[1:]


class _Hypothesis(NamedTuple):
    """The paths with prefix `edges` whose next edge is not in `excluded`, and their maximum perturbed log-probability."""

    value: float
    edges: np.ndarray
    excluded: tuple[int, ...]


class _PerturbedAStarSearch:
    """Gumbel-perturbed A* search over one text's lattice. The agenda is pruned to the top hypotheses still needed."""

    def __init__(
        self, lattice: Lattice, rng: np.random.Generator, samples: int
    ) -> None:
        self._lattice = lattice
        self._random = rng
        self._needed = samples + 1
        self.agenda = [_Hypothesis(rng.gumbel(), np.empty(0, np.intp), ())]

    def next_path(
        self, walk: np.ndarray, unit_offsets: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Complete the best hypothesis and return the path and its log-probability.

        The child that inherits a node's score is sampled according to its probability, so the completion is a random walk.
        """
        lattice, best = self._lattice, self.agenda.pop(0)
        self._needed -= 1
        prefix = (
            np.concatenate([best.edges, self._finish_unit(best)])
            if best.excluded
            else best.edges
        )
        completed_units = np.count_nonzero(lattice.target[prefix] == END_NODE)
        path = np.concatenate(
            [prefix, walk[unit_offsets[completed_units] : unit_offsets[-1]]]
        )

        # At each subsequent branch point, the alternative edges form a new hypothesis.
        branch_points = np.flatnonzero(log_probs := lattice.log_chance[path])
        log_probs = log_probs[branch_points]
        deviation_log_probs = np.cumsum(log_probs) + np.log(np.expm1(-log_probs))
        perturbed_scores = deviation_log_probs - np.log(
            self._random.standard_exponential(len(branch_points))
        )
        for i in self._best(
            perturbed_scores,
            np.searchsorted(branch_points, len(best.edges) + bool(best.excluded)),
        ):
            self._offer(
                best,
                perturbed_scores[i],
                path[: branch_points[i]],
                (path[branch_points[i]],),
            )
        return path, log_probs.sum()

    def log_inclusion(self, log_prob: float) -> float:
        """Return the log-probability that a path with this `log_prob` outscores the best unsampled path."""
        if not self.agenda:
            return 0.0
        margin = min(log_prob - self.agenda[0].value, _DECISIVE_MARGIN)
        return (
            margin
            if margin < -_DECISIVE_MARGIN
            else math.log(-math.expm1(-math.exp(margin)))
        )

    def _finish_unit(self, hypothesis: _Hypothesis) -> list[int]:
        """Sample a non-excluded edge from the hypothesis's node, then continue the random walk to the end of the unit."""
        lattice = self._lattice
        node = lattice.source[hypothesis.excluded[0]]
        candidate_edges = [
            edge
            for edge in range(*lattice.first_edge[node : node + 2])
            if edge not in hypothesis.excluded
        ]
        edges = [
            max(
                candidate_edges,
                key=lambda edge: lattice.log_chance[edge] + self._random.gumbel(),
            )
        ]
        candidate_edges.remove(edges[0])
        if candidate_edges:
            log_mass = lattice.log_chance[hypothesis.edges].sum() + np.logaddexp.reduce(
                lattice.log_chance[candidate_edges]
            )
            self._offer(
                hypothesis,
                log_mass + self._random.gumbel(),
                hypothesis.edges,
                (*hypothesis.excluded, *edges),
            )
        while (node := lattice.target[edges[-1]]) != END_NODE:
            edges.append(lattice.choose_one(node, self._random.random()))
        return edges

    def _best(self, scores: np.ndarray, start: int) -> Sequence[int]:
        if len(scores) - start <= self._needed:
            return range(start, len(scores))
        return (
            start + scores[start:].argpartition(-self._needed)[-self._needed :]
        ).tolist()

    def _offer(
        self,
        parent: _Hypothesis,
        perturbed_score: float,
        edges: np.ndarray,
        excluded: tuple[int, ...],
    ) -> None:
        """Add a hypothesis to the agenda, truncating its Gumbel-perturbed score at its parent's score."""
        truncated_score = min(parent.value, perturbed_score) - math.log1p(
            math.exp(-abs(parent.value - perturbed_score))
        )
        insort(
            self.agenda,
            _Hypothesis(truncated_score, edges, excluded),
            key=lambda hypothesis: -hypothesis.value,
        )
        del self.agenda[self._needed :]
