"""Union and join helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name. With `fill`, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=fill), dfs)


def join_groups(
    df: DataFrame, groups_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to group-level data on null-safe keys, matching how `groupBy` treats nulls.

    Use this wherever the join keys may be skewed. A plain join would reuse the aggregation's
    partitioning, but Spark splits a skewed join only when both sides come directly from a shuffle.
    Null-safe keys hash differently, which forces that shuffle.
    """
    key_aliases = {key: f"_group_{key}" for key in on}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        groups_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
