import math
import struct
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from chicane.llm.lattice import PieceVocabulary
from chicane.llm.sampled_pieces import MODEL, decode, sample_segmentations
from chicane.llm.vocabulary import read_vocabulary
from tests.llm.corpora import PROSE, make_documents, make_edge_case_rows, to_multiset


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_proto=read_vocabulary(MODEL))


def enumerate_segmentations(processor, text, smoothing):
    """Return the probability of every segmentation of a short text, keyed by piece IDs."""

    def iter_segmentations(suffix):
        if not suffix:
            yield ()
        for size in range(1, len(suffix) + 1):
            if (piece_id := processor.piece_to_id(suffix[:size])) != processor.unk_id():
                yield from (
                    (piece_id, *remaining_ids)
                    for remaining_ids in iter_segmentations(suffix[size:])
                )

    log_probs = PieceVocabulary(read_vocabulary(MODEL)).log_probs
    weights = {
        ids: math.exp(smoothing * log_probs[list(ids)].sum())
        for ids in iter_segmentations("▁" + text.replace(" ", "▁"))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_edge_case_samples_are_distinct_and_round_trip(spark):
    rows = [
        *make_edge_case_rows(),
        (6, "a" * 5000),
        (7, "  <s> two  blanks </s> <0x41>"),
    ]
    actual = decode(sample_segmentations(make_documents(spark, rows))).collect()
    assert all(
        row.lossless and row.log_prob <= 0 and -math.inf < row.log_inclusion <= 0
        for row in actual
    )
    first_samples = to_multiset(
        (row.doc_id, row.text) for row in actual if row.sample == 0
    )
    assert first_samples == to_multiset((doc_id, text or "") for doc_id, text in rows)
    assert {(row.doc_id, row.text) for row in actual} == set(first_samples)
    assert [(row.ids, row.log_inclusion) for row in actual if row.doc_id == 2] == [
        ([], 0)
    ]
    assert all(
        len({tuple(row.ids) for row in actual if row.doc_id == doc_id}) == 3
        for doc_id in (6, 7, 2**62)
    )
    assert sample_segmentations(make_documents(spark, [])).count() == 0


def test_sampling_is_deterministic_per_row_key_and_seed(spark, processor):
    rows = [(doc_id, PROSE[doc_id % 2 :]) for doc_id in range(12)]

    def collect_samples(rows, num_partitions, seed=0):
        samples = sample_segmentations(
            make_documents(spark, rows, num_partitions), smoothing=0.2, seed=seed
        ).collect()
        return {
            (row.doc_id, row.sample): (row.ids, row.log_inclusion) for row in samples
        }

    baseline = collect_samples(rows, 1)
    assert collect_samples(rows[3:], 5).items() <= baseline.items()
    assert (
        baseline[0, 0] != baseline[2, 0]
        and baseline[0, 0] != collect_samples(rows, 1, seed=1)[0, 0]
    )
    assert processor.decode(baseline[0, 2][0]) == PROSE


def test_returns_all_segmentations_when_sample_size_exceeds_population(
    spark, processor
):
    probs = enumerate_segmentations(processor, "then it", 1.0)
    actual = sample_segmentations(
        make_documents(spark, [(1, "then it")]), samples=len(probs) + 2
    ).collect()
    assert len(actual) == len(probs) > 30 and {row.log_inclusion for row in actual} == {
        0
    }
    assert {tuple(row.ids): math.exp(row.log_prob) for row in actual} == pytest.approx(
        probs
    )


def test_samples_without_replacement_with_unbiased_inclusion_scores(spark, processor):
    probs = enumerate_segmentations(processor, "an it", 0.1)
    num_trials = 20_000
    documents_df = make_documents(
        spark, [(doc_id, "an it") for doc_id in range(num_trials)]
    )
    actual = sample_segmentations(documents_df, samples=3, smoothing=0.1).collect()
    counts = Counter((row.sample, tuple(row.ids)) for row in actual)
    estimates = defaultdict(float)
    for row in actual:
        estimates[tuple(row.ids)] += (
            math.exp(row.log_prob - row.log_inclusion) / num_trials
        )
    for ids, prob in probs.items():
        second_draw_prob = sum(
            other_prob * prob / (1 - other_prob)
            for other_ids, other_prob in probs.items()
            if other_ids != ids
        )
        assert counts[0, ids] / num_trials == pytest.approx(prob, abs=0.012)
        assert counts[1, ids] / num_trials == pytest.approx(second_draw_prob, abs=0.012)
        assert estimates[ids] == pytest.approx(prob, abs=0.012)


def test_packed_and_array_formats_have_same_ids_and_decoded_text(spark):
    documents_df = make_documents(spark, make_edge_case_rows())
    unpacked_rows = decode(sample_segmentations(documents_df)).collect()
    expected = [
        (*row[:2], struct.pack(f"<{len(row.ids)}I", *row.ids), *row[3:])
        for row in unpacked_rows
    ]
    assert to_multiset(
        decode(sample_segmentations(documents_df, packed=True))
    ) == to_multiset(expected)


def test_decode_handles_packed_id_edge_cases(spark, processor):
    packed_hello = b"".join(
        struct.pack("<I", piece_id) for piece_id in processor.encode("hello")
    )
    values = [None, b"", packed_hello + b"\x01", b"\xff" * 4]
    actual = (
        decode(spark.createDataFrame(list(enumerate(values)), "n int, ids binary"))
        .orderBy("n")
        .collect()
    )
    assert [row.text for row in actual] == [None, "", "hello", "\ufffd"]


def test_decode_handles_id_array_edge_cases(spark, processor):
    hello_ids = processor.encode("hello")
    invalid_byte_id = processor.piece_to_id("<0xFF>")
    arrays = [None, [], [1, None, *hello_ids, 2], [-1, 10**6], [invalid_byte_id]]
    actual = (
        decode(spark.createDataFrame(list(enumerate(arrays)), "n int, ids array<int>"))
        .orderBy("n")
        .collect()
    )
    assert [row.text for row in actual] == [None, "", "hello", "\ufffd\ufffd", "\ufffd"]
