"""Test suffix-array and relative Lempel-Ziv deduplication against a brute-force index of all sliding windows."""

import os
import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chicane.llm import segments
from chicane.llm.corpus import read_documents
from chicane.llm.deep_shallow import sort_suffixes
from chicane.llm.relative_lz import remove_copied_passages
from chicane.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    make_documents,
    id_order,
    make_edge_case_rows,
    to_multiset,
    make_random_words,
)


def remove_repeats_brute_force(rows, window, split, is_repeat, join):
    documents = [(doc_id, split((text or "").encode())) for doc_id, text in rows]
    occurrences = defaultdict(list)
    for doc_id, symbols in documents:
        for start in range(len(symbols) - window + 1):
            occurrences[hash(symbols[start : start + window])].append(id_order(doc_id))
    window_stats = {key: (len(ids), min(ids)) for key, ids in occurrences.items()}
    for doc_id, symbols in documents:
        removed_mask = np.zeros(len(symbols), bool)
        for start in range(len(symbols) - window + 1):
            if is_repeat(
                id_order(doc_id), *window_stats[hash(symbols[start : start + window])]
            ):
                removed_mask[start : start + window] = True
        deduplicated = join(
            symbol
            for symbol, is_removed in zip(symbols, removed_mask)
            if not is_removed
        )
        yield doc_id, len(symbols), removed_mask.sum(), sum(
            is_removed for is_removed, _ in groupby(removed_mask)
        ), deduplicated


def check_bytes(table, rows, window, **options):
    actual_df = remove_repeated_bytes(table, window, **options)
    expected = remove_repeats_brute_force(
        rows, window, bytes, lambda doc_key, count, min_doc_key: count > 1, bytes
    )
    assert to_multiset(
        actual_df.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept")
    ) == to_multiset(expected)


def check_words(table, rows, window, **options):
    actual_df = remove_copied_passages(table, window, **options)
    split = lambda text: tuple(text.split())
    join = lambda words: b" ".join(words).decode()
    expected = remove_repeats_brute_force(
        rows,
        window,
        split,
        lambda doc_key, count, min_doc_key: min_doc_key < doc_key,
        join,
    )
    assert to_multiset(
        actual_df.selectExpr("doc_id", "n_words", "n_removed", "size(spans)", "kept")
    ) == to_multiset(expected)


PARAMETRIZE_BYTES_AND_WORDS = pytest.mark.parametrize(
    "check, window", [(check_bytes, 400), (check_words, 50)]
)


def make_overlapping_texts():
    """Build rows with overlapping excerpts of one source, periodic texts and repeats near the window size."""
    rng = random.Random(3)
    shared_words = make_random_words(rng, 1500)
    texts = []
    for _ in range(40):
        starts = [rng.randrange(1400) for _ in range(3)]
        parts = [
            shared_words[start : start + rng.randrange(40, 110)]
            + make_random_words(rng, rng.randrange(3))
            for start in starts
        ]
        texts.append(" ".join(sum(parts, [])))
    texts += [
        "a" * 400,
        "b" * 401,
        "xyz " * 50_000,
        "xyz " * 70,
        "u v " * 60 + "end " + "u v " * 40,
    ]
    for size in (399, 400):
        passage = " ".join(make_random_words(rng, 100)).replace("é", "")[:size]
        texts += [f"<{passage}>", f"[{passage}]"]
    for size in (49, 50):
        passage = make_random_words(rng, size)
        texts += [" ".join(["first", *passage]), "\n".join([*passage, "second"])]
    return list(zip(rng.sample(range(10, 1000), len(texts)), texts))


@PARAMETRIZE_BYTES_AND_WORDS
def test_deduplicates_overlapping_periodic_and_edge_case_texts(spark, check, window):
    rows = make_overlapping_texts() + make_edge_case_rows()
    rows += [rows[0], (None, rows[1][1]), (rows[2][0], rows[2][1] + " more")]
    check(make_documents(spark, rows), rows, window)


@PARAMETRIZE_BYTES_AND_WORDS
def test_deduplicates_sample_corpus(spark, small_dir, check, window):
    documents_df = read_documents(spark, small_dir)
    check(documents_df, documents_df.select("doc_id", "text").collect(), window)


@PARAMETRIZE_BYTES_AND_WORDS
def test_handles_empty_input(spark, check, window):
    check(make_documents(spark, []), [], window)


@pytest.mark.parametrize("check, window", [(check_bytes, 60), (check_words, 12)])
def test_high_frequency_passage_is_reanchored(spark, monkeypatch, check, window):
    slack_values = []
    original_repeated_spans = segments._repeated_spans
    monkeypatch.setattr(
        segments,
        "_repeated_spans",
        lambda *args: slack_values.append(args[2]) or original_repeated_spans(*args),
    )
    rng = random.Random(5)
    passage = make_random_words(rng, 30)
    rows = [
        (
            n,
            " ".join(
                make_random_words(rng, 9, 3)
                + passage * (n % 3 == 0)
                + make_random_words(rng, 9, 3)
            ),
        )
        for n in range(300)
    ]
    check(make_documents(spark, rows), rows, window, max_variants=4)
    assert len(slack_values) > 1


@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"a" * 9]), max_size=40),
    st.sampled_from([7, 28]),
    st.data(),
)
@settings(deadline=None)
def test_sort_suffixes_returns_suffix_and_lcp_arrays(parts, shallow_depth, data):
    text = b"".join(parts) * 2
    starts = np.arange(len(text) + 1)
    ends = np.minimum(starts + data.draw(st.integers(0, 200)), len(text))
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, ends, shallow_depth
    )
    suffixes = [text[starts[i] : ends[i]] for i in suffix_array]
    assert sorted(suffix_array) == list(starts) and suffixes == sorted(suffixes)
    assert list(lcp[1:]) == [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
