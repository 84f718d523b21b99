import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chicane.llm import near_dedup
from chicane.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from chicane.llm.order_minhash import are_similar, compute_sketches
from tests.llm.corpora import (
    PROSE,
    make_documents,
    make_edge_case_rows,
    to_multiset,
    make_random_words,
)


def longest_common_subsequence(left, right):
    dp_row = np.zeros(len(right) + 1, int)
    for item in left:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (np.array(right) == item))
        )
    return dp_row[-1]


def apply_random_edits(rng, words, edit_rate):
    edited = list(words)
    for _ in range(round(edit_rate * len(words))):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randrange(2)] = make_random_words(
            rng, rng.randrange(2)
        )
    return edited


def cluster_by_brute_force(texts):
    kmers = [
        [hash(tuple(text[start : start + 5])) for start in range(len(text) - 4)]
        for text in texts
    ]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(kmers), 2):
        if set(left) & set(right) and 5 * longest_common_subsequence(
            left, right
        ) >= 4 * max(len(left), len(right)):
            merged = {labels[i], labels[j]}
            labels = [min(merged) if label in merged else label for label in labels]
    return labels


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(crowded_bucket=3, task_links=5)]
)
def test_clusters_match_brute_force_alignment(spark, similarity):
    rng = random.Random(2)
    base = make_random_words(rng, 120)
    boilerplate = make_random_words(rng, 80)
    texts = [apply_random_edits(rng, base, rng.uniform(0, 0.09)) for _ in range(50)]
    texts += [
        boilerplate + make_random_words(rng, rng.randrange(5, 60)) for _ in range(40)
    ]
    texts += [make_random_words(rng, 100) for _ in range(20)]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 0.03))
    texts += [texts[95][50:] + texts[95][:50], texts[96] * 2, texts[97]]
    rng.shuffle(texts)

    labels = cluster_by_brute_force(texts)
    actual_df = find_near_duplicates(
        make_documents(spark, list(enumerate(map(" ".join, texts)))), similarity
    )
    expected = [
        (doc_id, label, labels.count(label), doc_id == label)
        for doc_id, label in enumerate(labels)
    ]
    assert to_multiset(actual_df.drop("text_hash")) == to_multiset(expected)


def test_large_groups_require_few_alignments(spark, monkeypatch):
    pair_counts = []
    original_aligned = near_dedup._aligned
    monkeypatch.setattr(
        near_dedup,
        "_aligned",
        lambda *args: pair_counts.append(args[0].count()) or original_aligned(*args),
    )
    rng = random.Random(4)
    base = make_random_words(rng, 200)
    boilerplate = make_random_words(rng, 120)
    texts = [apply_random_edits(rng, base, 0.01) for _ in range(1000)] + [
        boilerplate + make_random_words(rng, 60) for _ in range(1000)
    ]
    actual_df = find_near_duplicates(
        make_documents(spark, list(enumerate(map(" ".join, texts))))
    )
    assert to_multiset(actual_df.select("class_size")) == {(1000,): 1000, (1,): 1000}
    assert sum(pair_counts) < 10 * len(texts)


def test_handles_edge_case_rows(spark):
    long_id, long_text = make_edge_case_rows()[-1]
    rows = [
        *make_edge_case_rows(),
        (7, PROSE.upper().replace(",", "")),
        (8, long_text[500:]),
        (9, "No  ID!"),
        (10, "?"),
    ]
    df = make_documents(spark, rows)
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes and to_multiset(deduped_df) <= to_multiset(df)
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        -5,
        1,
        1,
        2,
        4,
        8,
        9,
        10,
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents(spark, [])).count() == 0


def test_sketches_are_sensitive_to_order_and_repetition():
    kmers = np.random.default_rng(0).integers(2**63, size=300).astype(np.uint64)
    texts = [kmers, kmers[:-6], kmers[::-1], np.tile(kmers, 4), kmers[:2]]
    sketches = compute_sketches(
        np.concatenate(texts), np.array([len(text) for text in texts]), 200, 3
    )
    truncated_similarity, reversed_similarity, repeated_similarity, _ = (
        sketches[1:] == sketches[0]
    ).mean(axis=1)
    assert (
        truncated_similarity > 0.85
        and reversed_similarity == 0
        and repeated_similarity < 0.1
    )


sequences = st.lists(st.integers(0, 4), min_size=1, max_size=40)


@given(sequences, sequences, st.sampled_from([1, 12]))
@settings(deadline=None)
def test_banded_alignment_agrees_with_full_alignment(left, right, repeats):
    left = np.array(left * repeats, np.int32)
    right = np.array(right * repeats, np.int32)
    lcs_length = longest_common_subsequence(left, right)
    max_length = max(len(left), len(right))
    assert are_similar(left, right, lcs_length / max_length)
    assert not are_similar(left, right, (lcs_length + 1) / max_length)
