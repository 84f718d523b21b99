"""Pack tokenised documents into training sequences using best-fit decreasing bin packing.

A document longer than a sequence is first split into full-length chunks and a remainder, and is never
split further (Ding et al., "Fewer Truncations Improve Language Modeling", 2024). Chunks are hashed
into shards of bounded size, and each shard is packed independently as it streams through a task.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from chicane.llm.arrays import slice_batches
from chicane.llm.corpus import Batches, document_id, map_batches, text_or_empty
from chicane.llm.vocabulary import (
    ID_BYTES,
    ID_TYPE,
    WordEncoder,
    read_vocabulary,
    load_cached,
)

CONTEXT_LENGTH = 2048
EOS_ID = 1
SHARD_BYTES = 32 << 20

_LATIN_END = 0x180
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    documents: DataFrame,
    window: int = CONTEXT_LENGTH,
    shard_bytes: int = SHARD_BYTES,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack documents into sequences and return one row per chunk.

    The output has the columns of `tokenize_and_chunk`, plus `sequence_id` and the chunk's `offset` in
    that sequence. Null or empty text yields one chunk containing only the EOS token. All rows are packed,
    including duplicates and null ids. Other columns are ignored, and empty input yields empty output.
    """
    chunks = tokenize_and_chunk(documents, window, tokenizer_dir)
    return best_fit_decreasing(chunks, shard_count(documents, shard_bytes), window)


def tokenize_and_chunk(
    documents: DataFrame, window: int = CONTEXT_LENGTH, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise each text, append the EOS token, and split it into `window`-sized chunks and a remainder.

    Each chunk has `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens, and its
    `ids` as little-endian unsigned 32-bit integers.
    """
    chunk_fn = partial(
        _tokenize_and_chunk,
        vocabulary=read_vocabulary("word_bpe_49k.json", tokenizer_dir),
        window=window,
    )
    return map_batches(
        documents.select(document_id(), text_or_empty().cast("binary").alias("text")),
        chunk_fn,
        _PIECES_SCHEMA,
    )


def shard_count(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> int:
    """Return the shard count for about `shard_bytes` of text per shard, independent of cluster size."""
    total_bytes = documents.agg(F.sum(octet_length(text_or_empty()) + 1)).first()[0]
    return math.ceil((total_bytes or 1) / shard_bytes)


def best_fit_decreasing(
    chunks: DataFrame, num_shards: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`. Its `length` must be between 1 and `window`.

    Longer chunks are placed first, with ties broken by the other columns. Sequence ids are unique
    but not consecutive: the upper 32 bits hold the shard id.
    """
    shard = pmod(xxhash64(*chunks.columns), lit(num_shards)).cast("int")
    num_partitions = min(
        num_shards, int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    sharded = chunks.withColumn("shard", shard).repartitionById(num_partitions, "shard")
    ordered = sharded.sortWithinPartitions("shard", desc("length"), *chunks.columns)
    schema = f"{chunks.schema.toDDL()}, sequence_id long, offset long"
    return map_batches(ordered, partial(_assign_sequences, window=window), schema)


def assemble_sequences(
    packed: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Group `pack_documents` output into one row per sequence: `input_ids` and its chunks' `doc_ids` and `lengths`.

    Each sequence is padded to `window`, unless its length is a power of two.
    """
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    sequences = (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )
    schema = "sequence_id long, doc_ids array<long>, lengths array<long>, input_ids array<int>"
    return map_batches(
        sequences, partial(_pad_sequences, window=window, pad_id=pad_id), schema
    )


class BestFitBins:
    """Track the open bins (sequences) of one shard by remaining capacity.

    Leaf c of a segment tree holds c while some bin has exactly c free slots, and each internal node
    holds the maximum of its children. A single root-to-leaf traversal finds the best-fit bin for a chunk.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk in the best-fit bin, opening one if needed, and return the bin id and the chunk's offset."""
        if self._most_room[1] >= length:
            free_slots = self._tightest(length)
            bin_id = self._by_room[free_slots].pop()
            self._update(free_slots)
        else:
            free_slots, bin_id = self._capacity, self._opened
            self._opened += 1
        if free_slots > length:
            self._by_room[free_slots - length].append(bin_id)
            self._update(free_slots - length)
        return bin_id, self._capacity - free_slots

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _update(self, free_slots: int) -> None:
        node = self._leaves + free_slots
        self._most_room[node] = free_slots if self._by_room[free_slots] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def _encoder(vocabulary: bytes) -> WordEncoder:
    """Build a word encoder with a fast path for Latin-script words with optional trailing punctuation.

    Normalisation and pre-tokenisation dominate the tokenizer's runtime. Both map these letters one at
    a time, so a per-character lookup table is equivalent and the word can go straight to the model.
    """
    tokenizer = Tokenizer.from_buffer(vocabulary)
    model = tokenizer.model
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    pre_tokens = {
        code: pre_tokenize(normalize(chr(code)))
        for code in range(_LATIN_END)
        if chr(code).isalpha()
    }
    char_map = {
        code: splits[0][0] for code, splits in pre_tokens.items() if len(splits) == 1
    }
    match_latin_word = re.compile(
        f"([{''.join(map(chr, char_map))}]+)([.,;:!?]*)"
    ).fullmatch

    def encode(word: str) -> list[int]:
        if match := match_latin_word(word):
            return [
                token.id
                for token in model.tokenize(match[1].translate(char_map))
                + model.tokenize(match[2])
            ]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return WordEncoder(encode)


def _tokenize_and_chunk(batches: Batches, vocabulary: bytes, window: int) -> Batches:
    encoder = load_cached(_encoder, vocabulary)
    eos_bytes = EOS_ID.to_bytes(ID_BYTES, "little")
    schema = pa.schema(
        {
            **dict.fromkeys(("doc_id", "start", "length", "doc_tokens"), pa.int64()),
            "ids": pa.binary(),
        }
    )

    def iter_chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            ids = encoder.ids(text.split()) + eos_bytes
            num_tokens = len(ids) // ID_BYTES
            for start in range(0, num_tokens, window):
                length = min(window, num_tokens - start)
                yield doc_id, start, length, num_tokens, ids[
                    start * ID_BYTES : (start + length) * ID_BYTES
                ]

    for batch in slice_batches(batches, "text"):
        yield pa.record_batch(list(zip(*iter_chunks(batch))), schema=schema)


def _assign_sequences(batches: Batches, window: int) -> Batches:
    current_shard, bins = None, BestFitBins(window)
    for batch in batches:
        sequence_ids, offsets = np.empty((2, batch.num_rows), np.int64)
        for row, (shard, length) in enumerate(
            zip(batch["shard"].to_pylist(), batch["length"].to_pylist())
        ):
            if shard != current_shard:
                current_shard, bins = shard, BestFitBins(window)
            bin_id, offsets[row] = bins.place(length)
            sequence_ids[row] = shard << 32 | bin_id
        assigned = batch.drop_columns("shard").append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        yield assigned.append_column("offset", pa.array(offsets))


def _pad_sequences(batches: Batches, window: int, pad_id: int) -> Batches:
    def unpack_and_pad(packed_ids: bytes) -> np.ndarray:
        ids = np.frombuffer(packed_ids, ID_TYPE).astype(np.int32)
        return (
            ids
            if len(ids).bit_count() == 1
            else np.pad(ids, (0, window - len(ids)), constant_values=pad_id)
        )

    for batch in slice_batches(batches, "ids"):
        input_ids = pa.array(
            [unpack_and_pad(ids) for ids in batch["ids"].to_pylist()],
            pa.list_(pa.int32()),
        )
        yield batch.drop_columns("ids").append_column("input_ids", input_ids)
