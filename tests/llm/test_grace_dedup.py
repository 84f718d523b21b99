import hashlib
import random
import re
from collections import defaultdict

import pytest

from chicane.llm import grace_dedup, jobs
from chicane.llm.grace_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    first_occurrence_indices,
)
from tests.compare import assert_same_rows, expected_table
from tests.llm.corpora import (
    PROSE,
    make_documents,
    id_order,
    make_edge_case_rows,
    to_multiset,
)


def expected_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=id_order)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).digest()


def test_job_matches_reference_query(spark, medium_dir):
    assert_same_rows(
        jobs.exact_copies(spark, medium_dir), expected_table(medium_dir, "exact_copies")
    )


@pytest.mark.parametrize(
    "rows",
    [[], [*make_edge_case_rows(), (9, "a \n b"), (8, "a b"), (7, "a b "), (6, "A b")]],
    ids=len,
)
def test_handles_edge_case_rows(spark, rows):
    assert to_multiset(
        find_exact_duplicates(make_documents(spark, rows)).drop("text_hash")
    ) == to_multiset(expected_duplicates(rows))


def test_skewed_buckets_are_repartitioned_until_within_size_limit(spark, monkeypatch):
    max_partition_sizes = []
    original_in_parts = grace_dedup._in_parts

    def in_parts_spy(*args):
        records_df = original_in_parts(*args)
        max_partition_sizes.append(
            max(
                row["count"]
                for row in records_df.groupBy("bucket", "part").count().collect()
            )
        )
        return records_df

    monkeypatch.setattr(grace_dedup, "_in_parts", in_parts_spy)
    rng = random.Random(1)
    rows = [
        (n, PROSE if n % 3 == 0 else f"text {rng.randrange(1500)}")
        for n in range(3000, 0, -1)
    ]
    rows += [(n, "larger than a bucket " * 500) for n in range(-6, 0)]
    actual_df = find_exact_duplicates(make_documents(spark, rows), bucket_bytes=4000)
    assert to_multiset(actual_df.drop("text_hash")) == to_multiset(
        expected_duplicates(rows)
    )
    assert len(max_partition_sizes) >= 3 and max(max_partition_sizes) < 40


def test_hash_collisions_are_resolved_by_content():
    assert first_occurrence_indices(
        [b"a", b"b", b"a", b"", b"b", b""], [b"\xff"] * 6
    ).tolist() == [0, 1, 0, 3, 1, 3]


def test_removes_duplicates_and_preserves_columns(spark):
    df = make_documents(spark, make_edge_case_rows())
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.dtypes == df.dtypes and to_multiset(deduped_df) <= to_multiset(df)
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        row[:1] for row in expected_duplicates(make_edge_case_rows()) if row[3]
    )
