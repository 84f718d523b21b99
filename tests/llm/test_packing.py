import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chicane.llm import jobs
from chicane.llm.corpus import read_documents
from chicane.llm.packing import (
    BestFitBins,
    assemble_sequences,
    tokenize_and_chunk,
    pack_documents,
)
from chicane.llm.vocabulary import read_vocabulary
from tests.llm.corpora import make_documents, make_edge_case_rows, to_multiset


def expected_pieces(rows, window):
    tokenizer = Tokenizer.from_buffer(read_vocabulary("word_bpe_49k.json"))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), window):
            yield doc_id, start, len(ids[start : start + window]), len(ids), zlib.crc32(
                ids[start : start + window]
            )


def sequence_lengths(packed_df):
    """Return the length of each packed sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in packed_df.orderBy("offset").collect():
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


def test_packs_sample_corpus_losslessly_with_little_padding(spark, medium_dir):
    packed_df = jobs.packed_pieces(spark, medium_dir)
    rows = read_documents(spark, medium_dir).select("doc_id", "text").collect()
    actual_df = packed_df.select("doc_id", "start", "length", "doc_tokens", "ids_crc32")
    assert to_multiset(actual_df) == to_multiset(expected_pieces(rows, 2048))
    lengths = sequence_lengths(packed_df)
    assert max(lengths) == 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)


def test_sharded_packing_of_edge_case_rows_is_independent_of_partitioning(spark):
    rows = [
        *make_edge_case_rows(),
        (6, "It's ΟΔΟΣ \u0301x <|endoftext|>y 12\x1c3\x85İ"),
    ]
    packed_df, repartitioned_df = (
        pack_documents(make_documents(spark, rows, n), 100, shard_bytes=50_000)
        for n in (1, 5)
    )
    actual_df = packed_df.selectExpr(
        "doc_id", "start", "length", "doc_tokens", "crc32(ids)"
    )
    assert to_multiset(actual_df) == to_multiset(expected_pieces(rows, 100))
    assert max(sequence_lengths(packed_df)) == 100 and to_multiset(
        packed_df
    ) == to_multiset(repartitioned_df)
    assert packed_df.selectExpr("shiftright(sequence_id, 32)").distinct().count() > 4


def test_latin_characters_match_full_text_tokenization(spark):
    rows = [
        (code, f"{chr(code)}s, A{chr(code)}!? {chr(code) * 2} x{chr(code)}'s.")
        for code in range(1, 0x250)
    ]
    actual_df = tokenize_and_chunk(make_documents(spark, rows)).selectExpr(
        "doc_id", "start", "length", "doc_tokens", "crc32(ids)"
    )
    assert to_multiset(actual_df) == to_multiset(expected_pieces(rows, 2048))


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    packed_df = pack_documents(
        make_documents(spark, [(1, "a " * 5), (2, "a " * 4), (3, "a " * 3), (4, "a")]),
        window=8,
    )
    actual = {
        tuple(row.doc_ids): row.input_ids
        for row in assemble_sequences(packed_df, window=8, pad_id=9).collect()
    }
    a = actual[(3,)][0]
    assert actual == {
        (1, 4): [a, a, a, a, a, 1, a, 1],
        (2,): [a, a, a, a, 1, 9, 9, 9],
        (3,): [a, a, a, 1],
    }


def test_handles_empty_input(spark):
    assert assemble_sequences(pack_documents(make_documents(spark, []))).count() == 0


@given(st.lists(st.integers(1, 16)))
def test_each_chunk_is_placed_in_best_fit_bin(lengths):
    bins, free_space = BestFitBins(16), {}
    for length in lengths:
        best_fit_space = min(
            (space for space in free_space.values() if space >= length), default=16
        )
        bin_id, offset = bins.place(length)
        assert free_space.get(bin_id, 16) == best_fit_space == 16 - offset
        free_space[bin_id] = best_fit_space - length
