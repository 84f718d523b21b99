"""Fuzzy join of short strings by edit distance, using symmetric deletion to avoid a cross join.

Two strings within n edits can be made equal by deleting at most n characters from each, and the same holds
for their prefixes. Strings are joined on these deletion variants, and the candidate pairs are then verified.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    levenshtein,
    lit,
    posexplode,
    sequence,
    substr,
    xxhash64,
)

from chicane.sources.storage import create_process_workspace

_INDEXED_CHARS = 24
_VARIANTS_PER_TASK = 2_000_000


def join_by_edit_distance(
    left_df: DataFrame, right_df: DataFrame, max_edits: int
) -> DataFrame:
    """Return (`left`, `right`, `distance`) for all pairs of strings within `max_edits` edits.

    Each input is a single column of distinct strings. An edit inserts, deletes or replaces one code point.
    """
    workspace = create_process_workspace(left_df.sparkSession, "texts")
    left_df, left_count = workspace.save_and_count(left_df.toDF("left"))
    right_df, right_count = workspace.save_and_count(right_df.toDF("right"))

    # Spark estimates the variants' size from the input, which has about 100x fewer rows. It would generate them
    # in one task and broadcast them, so set the partition count and the join strategy explicitly.
    max_variants = (left_count + right_count) * sum(
        math.comb(_INDEXED_CHARS, edits) for edits in range(max_edits + 1)
    )
    num_partitions = max(
        left_df.sparkSession.sparkContext.defaultParallelism,
        max_variants // _VARIANTS_PER_TASK,
    )
    left_df, right_df = (
        _generate_deletion_variants(
            df.repartition(num_partitions), max_edits
        ).repartition(num_partitions, "form")
        for df in (left_df, right_df)
    )
    distance = levenshtein("left", "right", max_edits).alias("distance")
    candidates_df = (
        left_df.hint("merge").join(right_df, "form").select("left", "right", distance)
    )
    return candidates_df.where(col("distance") >= 0).distinct()


def _generate_deletion_variants(df: DataFrame, max_deletions: int) -> DataFrame:
    """Pair each string with the hash (`form`) of each deletion variant of its prefix, deleting left to right."""
    (text_col,), variant, position, one = df.columns, col("form"), col("place"), lit(1)
    variants_df = df.withColumns(
        {"form": left(text_col, lit(_INDEXED_CHARS)), "place": lit(0)}
    )
    for _ in range(max_deletions):
        # The position past the end deletes nothing. In a run of equal characters, only the first needs deleting.
        positions_df = variants_df.select(
            text_col,
            variant,
            posexplode(sequence(position, length(variant))).alias("step", "place"),
        )
        pruned_df = positions_df.where(
            (col("step") == 0)
            | (variant.substr(position, one) != variant.substr(position + 1, one))
        )
        variants_df = pruned_df.withColumn(
            "form", concat(left(variant, position), substr(variant, position + 2))
        )
    return variants_df.select(text_col, xxhash64(variant).alias("form"))
