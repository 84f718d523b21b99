import weakref

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chicane.llm.arrays import (
    hash_words,
    slice_batches,
    split_words,
    align_batches_to_groups,
    window_hashes,
)
from chicane.llm.vocabulary import WordEncoder, dropping_unused_resident, load_cached

texts = st.lists(
    st.text("ab é\t\n\x0b\x1c\xa0\x00", max_size=30), min_size=1, max_size=6
)


@given(texts)
@settings(deadline=None)
def test_word_splitting_and_hashing_use_ascii_whitespace(values):
    array = pa.array(["skipped", *values]).slice(1)
    words, offsets = split_words(array)
    actual = words.to_pylist()
    assert [actual[start:end] for start, end in zip(offsets, offsets[1:])] == [
        v.encode().split() for v in values
    ]
    hashes = hash_words(array)[0].tolist()
    assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 13))
def test_window_hashes_match_iff_windows_are_equal(values, width):
    hashes = window_hashes(np.array(values, np.uint64), width).tolist()
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_batches_are_sliced_by_size_and_aligned_to_groups():
    batch = pa.record_batch(
        {
            "key": [1, 1, 1, 2, 3, 3],
            "text": ["aaaa", "b" * 50, "", "cc", "dddd", "eeee"],
        }
    )
    slices = list(slice_batches([batch, batch.slice(0, 0)], "text", max_bytes=4))
    assert pa.concat_batches(slices) == batch and len(slices) > 3
    keys = [
        set(aligned_batch["key"].to_pylist())
        for aligned_batch in align_batches_to_groups(slices, "key")
    ]
    assert sum(map(len, keys)) == 3 and len(keys) > 1


def test_word_cache_stays_bounded_and_encodes_correctly():
    encoder = WordEncoder(lambda word: [len(word)], capacity=8, longest_word=20)
    ids = encoder.ids(b"x" * size for size in [*range(1, 40), 1, 39])
    assert np.frombuffer(ids, "<u4").tolist() == [*range(1, 40), 1, 39]
    assert len(encoder) <= 8 and max(map(len, encoder)) <= 20


def test_word_cache_respects_max_bytes():
    encoder = WordEncoder(lambda word: [len(word)] * 100, max_bytes=10_000)
    words = [b"%d" % number for number in range(1000)]
    assert encoder.ids(words) == b"".join(
        len(word).to_bytes(4, "little") * 100 for word in words
    )
    assert words[0] in encoder and sum(map(len, encoder.values())) < 10_000


def test_worker_evicts_cached_tokenizer_before_loading_another():
    first_ref = weakref.ref(load_cached(set, b"first"))
    assert first_ref() is load_cached(set, b"first")
    assert load_cached(lambda model_bytes: first_ref() is None, b"second")


def test_worker_evicts_unused_tokenizer():
    with dropping_unused_resident():
        tokenizer_ref = weakref.ref(load_cached(set, b"words"))
    with dropping_unused_resident():
        assert tokenizer_ref() is not None
    assert tokenizer_ref() is None
