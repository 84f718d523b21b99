"""Exact deduplication by Grace hashing.

Records are spilled to shared storage and hash-partitioned into buckets. A bucket that fits in memory
is deduplicated with an open-addressing hash table that compares full content. An oversized bucket is
split into parts that fit; each part is deduplicated locally and spills its remaining records, which
are repartitioned with a new hash. This spreads distinct texts across buckets and shrinks large
duplicate groups geometrically, so no task has to load an oversized bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from chicane.llm.arrays import slice_batches
from chicane.llm.corpus import (
    Batches,
    document_id,
    filter_documents,
    map_batches,
    stages,
    text_hash,
    text_or_empty,
)
from chicane.sources.storage import Workspace, materialize

BUCKET_BYTES = 16 << 20

# Matches any run of whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_RECORD_OVERHEAD = 256
_SPILL_SCHEMA = "row long, doc_id long, text_hash long, digest binary, owner long, keep_id long, copies long, content binary"


def find_exact_duplicates(
    documents: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `text_hash` for each input row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
    space, and `digest` is the SHA-256 of that normalised text. Null text is treated as empty. Exactly
    one row per group is kept: the one with the smallest id (nulls last), even if that row is repeated.
    Texts larger than `bucket_bytes` are still compared in full. Other columns are ignored, and empty
    input produces empty output.
    """
    content = regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE, " ").cast("binary")
    records = documents.select(
        document_id(), text_hash(), content.alias("content")
    ).withColumns(
        {
            "row": monotonically_increasing_id(),
            "digest": unhex(sha2("content", 256)),
            "copies": lit(1).cast("long"),
        }
    )
    record_bytes = octet_length("content") + _RECORD_OVERHEAD
    shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    with stages(documents.sparkSession, "grace") as workspace:
        deduped = map_batches(
            records,
            partial(_deduplicate_batches, bucket_bytes=bucket_bytes),
            _SPILL_SCHEMA,
        )
        levels: list[DataFrame] = []
        while True:
            spill, pending_stats = workspace.save_and_measure(
                deduped, bytes=F.sum(record_bytes)
            )
            levels.append(spill.drop("content"))
            if not pending_stats["bytes"]:
                break
            n_buckets = max(
                math.ceil(2 * pending_stats["bytes"] / bucket_bytes),
                8 * shuffle_partitions,
            )
            bucket = pmod(xxhash64(lit(len(levels)), "digest"), lit(n_buckets))
            pending = spill.where(col("content").isNotNull()).withColumns(
                {"bucket": bucket, "weight": record_bytes}
            )
            deduped = (
                _in_parts(pending, bucket_bytes, workspace)
                .groupBy("bucket", "part")
                .applyInArrow(_deduplicate_partition, _SPILL_SCHEMA)
            )

        return materialize(
            reduce(_resolve_owners, reversed(levels)).select(
                "doc_id",
                "keep_id",
                col("copies").alias("group_size"),
                (col("row") == col("owner")).alias("kept"),
                "digest",
                "text_hash",
            )
        )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all columns unchanged."""
    return filter_documents(documents, find_exact_duplicates(documents).where("kept"))


def first_occurrence_indices(
    contents: Sequence[bytes], digests: Sequence[bytes]
) -> np.ndarray:
    """Return, for each record, the index of the first record with the same content.

    The hash table uses linear probing with a load factor of at most 0.5. The digest only selects the
    initial slot.
    """
    mask = (2 << len(contents).bit_length()) - 1
    slots = [-1] * (mask + 1)
    first_indices = np.empty(len(contents), np.int64)
    for index, (content, digest) in enumerate(zip(contents, digests)):
        slot = int.from_bytes(digest, "big") & mask
        while slots[slot] >= 0 and contents[slots[slot]] != content:
            slot = (slot + 1) & mask
        if slots[slot] < 0:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices


def _in_parts(records: DataFrame, bucket_bytes: int, workspace: Workspace) -> DataFrame:
    """Salt oversized buckets with a `part` column, which is null for buckets that aren't split.

    A bucket has fewer parts than records, so in a bucket of duplicates some always share a part.
    """
    n_parts = least(ceil(F.sum("weight") / bucket_bytes), floor(count("*") / 2))
    oversized, n_oversized = workspace.save_and_count(
        records.groupBy("bucket").agg(n_parts.alias("parts")).where("parts > 1")
    )
    if not n_oversized:
        return records.withColumn("part", lit(None).cast("long"))
    return records.join(oversized, "bucket", "left").withColumn(
        "part", pmod(xxhash64("bucket", "row"), "parts")
    )


def _deduplicate_batches(batches: Batches, bucket_bytes: int) -> Batches:
    for batch in slice_batches(batches, "content", bucket_bytes):
        yield from _deduplicate_records(
            pa.Table.from_batches([batch]), settled=False
        ).to_batches()


def _deduplicate_partition(records: pa.Table) -> pa.Table:
    deduped = _deduplicate_records(records, settled=not records["part"][0].is_valid)
    pa.default_memory_pool().release_unused()
    return deduped


def _deduplicate_records(records: pa.Table, settled: bool) -> pa.Table:
    """Map each record to the canonical record (`owner`) with the same content.

    Unless `settled`, canonical records retain their content because duplicates may exist elsewhere.
    """
    records = records.sort_by(
        [("doc_id", "ascending"), ("text_hash", "ascending"), ("row", "ascending")]
    )
    contents = records["content"].to_pylist()
    owner_indices = first_occurrence_indices(contents, records["digest"].to_pylist())
    group_sizes = np.zeros(len(owner_indices), np.int64)
    np.add.at(group_sizes, owner_indices, records["copies"].to_numpy())
    return pa.table(
        {
            **{
                name: records[name] for name in ("row", "doc_id", "text_hash", "digest")
            },
            "owner": records["row"].take(owner_indices),
            "keep_id": records["doc_id"].take(owner_indices),
            "copies": group_sizes[owner_indices],
            "content": pa.array(
                contents,
                pa.binary(),
                mask=settled | (owner_indices != np.arange(len(owner_indices))),
            ),
        }
    )


def _resolve_owners(next_level: DataFrame, level: DataFrame) -> DataFrame:
    """Propagate each canonical record's final result from `next_level` to its group in `level`."""
    result_columns = ("owner", "keep_id", "copies")
    owner_results = next_level.select(
        col("row").alias("owner"), struct(*result_columns).alias("final")
    )
    joined = level.join(owner_results, "owner", "left")
    return joined.withColumns(
        {name: coalesce(f"final.{name}", name) for name in result_columns}
    ).drop("final")
