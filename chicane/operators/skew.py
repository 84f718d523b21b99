"""Detection of skewed groups that are too large for a single task.

Operators that process whole groups accept an optional upper bound on the group size, for callers
that can get one cheaply. If the bound is within the limit, they use the standard plan. Otherwise they
count the rows per group and apply a more expensive, skew-aware plan to the skewed groups only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from chicane.operators.combine import join_groups
from chicane.sources.storage import materialize

GROUP_LIMIT_SETTING = "spark.chicane.maxGroupRows"
PAIRING_LIMIT_SETTING = "spark.chicane.maxPairedRows"


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a task may sort or collect."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, "65536"))


def get_pairing_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a task may compare pairwise."""
    return int(spark.conf.get(PAIRING_LIMIT_SETTING, "256"))


def get_max_group_size(df: DataFrame, *group_cols: str) -> int:
    """Return the row count of the largest group, or 0 for an empty DataFrame."""
    return df.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0


class SplitGroups(NamedTuple):
    ordinary: DataFrame
    crowded: DataFrame | None


def split_skewed_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    limit: int,
    max_group_size: int | None = None,
) -> SplitGroups:
    """Split `df` into regular groups and skewed groups (more than `limit` rows), if there are any.

    Counting scans only `group_cols`. Only the skewed groups' keys and rows are materialized.
    """
    if (max_group_size is not None and max_group_size <= limit) or get_max_group_size(
        df, *group_cols
    ) <= limit:
        return SplitGroups(df, None)
    group_sizes_df = df.groupBy(*group_cols).agg(count("*").alias("_rows"))
    skewed_keys_df = materialize(
        group_sizes_df.where(col("_rows") > limit).drop("_rows")
    )
    skewed_df = materialize(join_groups(df, skewed_keys_df, group_cols, "left_semi"))
    return SplitGroups(
        join_groups(df, skewed_keys_df, group_cols, "left_anti"), skewed_df
    )


def apply_with_skew_split(
    df: DataFrame,
    group_cols: Sequence[str],
    transform: Callable[[DataFrame, int | None], DataFrame],
    max_group_size: int | None = None,
) -> DataFrame:
    """Apply `transform(df, max_group_size)` to regular and skewed groups separately and union the results.

    When `transform` chains several operators over the same groups, the regular rows (the majority)
    are split off once instead of once per operator.
    """
    limit = get_group_limit(df.sparkSession)
    regular_df, skewed_df = split_skewed_groups(df, group_cols, limit, max_group_size)
    result_df = transform(regular_df, limit)
    return (
        result_df
        if skewed_df is None
        else result_df.unionByName(transform(skewed_df, None))
    )
