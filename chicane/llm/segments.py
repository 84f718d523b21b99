"""Exact detection of repeated windows in a corpus, without generating a row per window.

Each window is anchored at its minimiser: the seed, a shorter substring of it, with the lowest hash
(Roberts et al., 2004). Equal windows have equal seeds at equal offsets. Consecutive windows with the
same anchor form a segment, so only segments with the same seed can share a window, and a text has
about three segments per window length. Candidate segments are then processed in four steps:

1. Seeds that occur only once have no duplicates and are filtered out. This prunes most of the corpus.
2. Identical segments are deduplicated by a 128-bit fingerprint into one variant before the shuffle,
   so even a passage that appears in a third of all documents is shuffled only once per task.
3. The variants of each seed are passed, with their text, to the match strategy in a single task.
4. If a seed has too many variants for one task, they are re-anchored on longer seeds. The recursion
   ends at the latest when a seed spans a whole window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    sequence,
    struct,
    xxhash64,
)

from chicane.llm.arrays import (
    flat_bytes,
    hash_words,
    run_starts,
    slice_batches,
    align_batches_to_groups,
    window_hashes,
)
from chicane.llm.corpus import (
    Batches,
    document_id,
    id_rank,
    map_batches,
    stages,
    text_hash,
    text_or_empty,
)
from chicane.operators.combine import join_groups
from chicane.sources.storage import Workspace, materialize

MAX_VARIANTS = 16384

_TEXT_KEY_COLUMNS = ["id_rank", "text_hash"]
_SEGMENTS_SCHEMA = "id_rank long, text_hash long, start int, length int, lead int, repeats int, seed long, variant binary"
_EXCERPTS_SCHEMA = (
    "id_rank long, text_hash long, seed long, lead int, crowded boolean, text binary"
)
_SPANS_SCHEMA = "id_rank long, text_hash long, start int, end int"
_ANCHOR_BLOCK = 1 << 16


@dataclass(frozen=True)
class Alphabet:
    """Defines how text is encoded, split into symbols and joined back together."""

    codes: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    split: Callable[[bytes], Sequence]
    separator: bytes

    def join(self, symbols: Sequence) -> bytes:
        return self.separator.join(symbols) if self.separator else symbols


BYTES = Alphabet(flat_bytes, bytes, b"")
WORDS = Alphabet(hash_words, bytes.split, b" ")


@dataclass(frozen=True)
class MatchStrategy:
    """Strategy for finding the windows shared by the variants of a seed.

    `match(variants, window)` receives complete seed groups with `id_rank`, `text` and `lead` (the
    seed's offset in the text). It returns the row, start and end of each repeated span. With
    `keep_first`, a window counts as a duplicate only in documents after the first that contains it.
    """

    alphabet: Alphabet
    window: int
    match: Callable[[pa.RecordBatch, int], tuple[np.ndarray, np.ndarray, np.ndarray]]
    keep_first: bool
    max_variants: int = MAX_VARIANTS


def remove_repeats(documents: DataFrame, matching: MatchStrategy) -> DataFrame:
    """Remove repeated windows from each document.

    Returns one row per input row: `doc_id`, `length`, `n_removed`, the maximal removed `spans` and
    the `kept` bytes.
    """
    texts = documents.select(
        document_id(),
        id_rank(),
        text_hash(),
        text_or_empty().cast("binary").alias("text"),
    )
    with stages(documents.sparkSession, "repeats") as workspace:
        spans = _repeated_spans(
            texts.drop("doc_id"), matching, 2 * matching.window // 3, workspace
        )
        spans_by_text = materialize(
            spans.groupBy(*_TEXT_KEY_COLUMNS).agg(
                collect_set(array("start", "end")).alias("spans")
            )
        )
    texts_with_spans = texts.join(spans_by_text, _TEXT_KEY_COLUMNS, "left").select(
        "doc_id", "text", "spans"
    )
    schema = "doc_id long, length long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    return map_batches(
        texts_with_spans, partial(_remove_spans, alphabet=matching.alphabet), schema
    )


def _repeated_spans(
    texts: DataFrame, matching: MatchStrategy, slack: int, workspace: Workspace
) -> DataFrame:
    """Return possibly overlapping spans that cover all repeated windows. Seeds have length `window - slack`."""
    all_segments = workspace.save(
        map_batches(
            texts,
            partial(_segment_texts, matching=matching, slack=slack),
            _SEGMENTS_SCHEMA,
        )
    )
    shared_seeds = (
        all_segments.groupBy("seed")
        .agg(F.sum("repeats").alias("copies"))
        .where("copies > 1")
    )
    segments = workspace.save(
        join_groups(all_segments, shared_seeds, ["seed"], "left_semi")
    )

    first_occurrence = F.min(
        struct(*_TEXT_KEY_COLUMNS, "start", "length", "lead")
    ).alias("first")
    variants = workspace.save(
        segments.groupBy("seed", "variant").agg(
            F.sum("repeats").alias("copies"), first_occurrence
        )
    )

    stride = col("length") - matching.window + 1
    last_start = col("start") + (col("repeats") - 1) * stride
    duplicate_variants = variants.where("copies > 1").select(
        "variant", col("first.id_rank").alias("first_id")
    )
    duplicate_segments = join_groups(segments, duplicate_variants, ["variant"])
    if matching.keep_first:
        duplicate_segments = duplicate_segments.where("id_rank > first_id")
    duplicate_spans = duplicate_segments.select(
        *_TEXT_KEY_COLUMNS, "start", (last_start + col("length")).alias("end")
    )

    # Match each variant once, for its first document. Duplicates in later documents are removed in full.
    matches = _match_variants(texts, variants, matching, slack, workspace).toDF(
        "id_rank", "excerpt", "from", "to"
    )
    occurrences = segments.withColumn("excerpt", xxhash64("variant")).join(
        matches, ["id_rank", "excerpt"]
    )
    occurrences = occurrences.withColumn(
        "at", explode(sequence("start", last_start, stride))
    )
    return duplicate_spans.union(
        occurrences.select(
            *_TEXT_KEY_COLUMNS, col("at") + col("from"), col("at") + col("to")
        )
    )


def _match_variants(
    texts: DataFrame,
    variants: DataFrame,
    matching: MatchStrategy,
    slack: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the spans that each variant shares with another variant.

    Variants are keyed like texts: `id_rank` is that of the first document and `text_hash` is the variant's hash.
    """
    multi_variant_seeds = (
        variants.groupBy("seed").agg(count("*").alias("variants")).where("variants > 1")
    )
    request = struct(
        "first.start",
        "first.length",
        xxhash64("variant").alias("text_hash"),
        "seed",
        "first.lead",
        (col("variants") > matching.max_variants).alias("crowded"),
    )
    requests = join_groups(variants, multi_variant_seeds, ["seed"]).select(
        "first.id_rank", "first.text_hash", request.alias("one")
    )
    requests_by_text = requests.groupBy(*_TEXT_KEY_COLUMNS).agg(
        collect_list("one").alias("requests")
    )
    source_texts = texts.join(requests_by_text, _TEXT_KEY_COLUMNS).dropDuplicates(
        _TEXT_KEY_COLUMNS
    )
    excerpts, metrics = workspace.save_and_measure(
        map_batches(
            source_texts,
            partial(_extract_excerpts, alphabet=matching.alphabet),
            _EXCERPTS_SCHEMA,
        ),
        crowded=count_if("crowded"),
    )

    excerpts_by_seed = (
        excerpts.where("NOT crowded").repartition("seed").sortWithinPartitions("seed")
    )
    spans = map_batches(
        excerpts_by_seed, partial(_match, matching=matching), _SPANS_SCHEMA
    )
    if metrics["crowded"]:
        skewed_excerpts = excerpts.where("crowded").select(*_TEXT_KEY_COLUMNS, "text")
        spans = spans.union(
            _repeated_spans(skewed_excerpts, matching, slack // 8, workspace)
        )
    return spans


def _find_anchors(symbols: np.ndarray, window: int, slack: int) -> np.ndarray:
    """Return the start offset of each window's minimiser, taking the leftmost on ties.

    The input is processed in blocks for CPU cache locality.
    """
    anchors = np.empty(max(len(symbols) - window + 1, 0), np.uint32)
    for block_start in range(0, len(anchors), _ANCHOR_BLOCK):
        block = symbols[block_start : block_start + _ANCHOR_BLOCK + window - 1].astype(
            np.uint32
        )
        hashes = window_hashes(block, window - slack)
        minimisers = hashes.astype(np.uint64) << 32 | np.arange(
            block_start, block_start + len(hashes), dtype=np.uint64
        )
        covered = 1
        while covered <= slack:
            step = min(covered, slack + 1 - covered)
            minimisers = np.minimum(minimisers[:-step], minimisers[step:])
            covered += step
        anchors[block_start : block_start + _ANCHOR_BLOCK] = minimisers
    return anchors


def _segment_texts(batches: Batches, matching: MatchStrategy, slack: int) -> Batches:
    window = matching.window
    for batch in slice_batches(batches, "text"):
        symbols, offsets = matching.alphabet.codes(batch["text"])
        has_full_window = np.diff(offsets) >= window
        if not has_full_window.any():
            continue
        anchors = _find_anchors(symbols, window, slack)
        text_boundaries = (
            offsets[:-1][has_full_window],
            offsets[1:][has_full_window] - window + 1,
        )
        boundaries = np.unique(np.concatenate([run_starts(anchors), *text_boundaries]))
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] + window <= offsets[rows + 1]
        rows, starts, ends = (
            rows[in_bounds],
            boundaries[:-1][in_bounds],
            boundaries[1:][in_bounds] + window - 1,
        )

        view = memoryview(symbols)
        digests = b"".join(
            [
                xxhash.xxh3_128_digest(view[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
        )
        variants = np.frombuffer(digests, "V16")
        # Periodic text produces runs of identical segments, so run-length encode them as one row with a count.
        runs = np.union1d(run_starts(variants), run_starts(rows))
        rows, starts, ends, anchors = (
            rows[runs],
            starts[runs],
            ends[runs],
            anchors[starts[runs]],
        )
        seeds = b"".join(
            [
                xxhash.xxh3_64_digest(view[anchor : anchor + window - slack])
                for anchor in anchors.tolist()
            ]
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in _TEXT_KEY_COLUMNS},
                "start": (starts - offsets[rows]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "lead": (anchors - starts).astype(np.int32),
                "repeats": np.diff(runs, append=len(variants)).astype(np.int32),
                "seed": np.frombuffer(seeds, np.int64),
                "variant": pa.array(variants[runs].tolist(), pa.binary()),
            }
        )


def _extract_excerpts(batches: Batches, alphabet: Alphabet) -> Batches:
    for batch in slice_batches(batches, "text"):
        requests = pa.RecordBatch.from_struct_array(batch["requests"].flatten())
        rows = np.repeat(
            np.arange(batch.num_rows), batch["requests"].value_lengths().to_numpy()
        )
        symbols = [alphabet.split(text) for text in batch["text"].to_pylist()]
        locations = zip(
            rows.tolist(), requests["start"].to_pylist(), requests["length"].to_pylist()
        )
        yield pa.record_batch(
            {
                "id_rank": batch["id_rank"].take(rows),
                **{
                    name: requests[name]
                    for name in ("text_hash", "seed", "lead", "crowded")
                },
                "text": pa.array(
                    [
                        alphabet.join(symbols[row][start : start + length])
                        for row, start, length in locations
                    ],
                    pa.binary(),
                ),
            }
        )


def _match(batches: Batches, matching: MatchStrategy) -> Batches:
    for variants in align_batches_to_groups(slice_batches(batches, "text"), "seed"):
        rows, starts, ends = matching.match(variants, matching.window)
        key_columns = {name: variants[name].take(rows) for name in _TEXT_KEY_COLUMNS}
        yield pa.record_batch(
            {
                **key_columns,
                "start": starts.astype(np.int32),
                "end": ends.astype(np.int32),
            }
        )


def _remove_spans(batches: Batches, alphabet: Alphabet) -> Batches:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    int_fields = dict.fromkeys(("doc_id", "length", "n_removed"), pa.int64())
    schema = pa.schema(
        {**int_fields, "spans": pa.list_(span_type), "kept": pa.binary()}
    )

    def remove_document_spans(
        doc_id: int | None, text: bytes, spans: list[list[int]] | None
    ) -> tuple:
        merged_spans: list[tuple[int, int]] = []
        for start, end in sorted(spans or ()):
            if merged_spans and start <= merged_spans[-1][1]:
                merged_spans[-1] = merged_spans[-1][0], max(merged_spans[-1][1], end)
            else:
                merged_spans.append((start, end))
        symbols = alphabet.split(text)
        boundaries = [
            0,
            *(offset for span in merged_spans for offset in span),
            len(symbols),
        ]
        kept_chunks = [
            alphabet.join(symbols[start:end])
            for start, end in zip(boundaries[::2], boundaries[1::2])
            if start < end
        ]
        return (
            doc_id,
            len(symbols),
            sum(end - start for start, end in merged_spans),
            merged_spans,
            alphabet.separator.join(kept_chunks),
        )

    for batch in slice_batches(batches, "text"):
        results = map(
            remove_document_spans, *(column.to_pylist() for column in batch.columns)
        )
        yield pa.record_batch(list(zip(*results)), schema=schema)
