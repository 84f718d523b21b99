"""Ranks and exact quantiles for a few large groups, where a row-level window would not scale.

Both first count the rows per distinct value, which allows partial aggregation before the shuffle, and
then run the window over those counts. Points, positions and millisecond times have bounded
cardinality, so the work per task stays constant as the row count grows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    desc_nulls_first,
    floor,
    lit,
    when,
)

from chicane.operators.combine import join_groups
from chicane.operators.running import Ordering, Total, with_running
from chicane.operators.skew import get_group_limit, split_skewed_groups


def with_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    rank_cols: Mapping[str, str],
    *,
    highest_first: bool = True,
    dense: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Add ranks within each group. `rank_cols` maps each output column to the column to rank by.

    Null sorts as the highest value. Ties share a rank and leave gaps (1, 2, 2, 4) unless `dense` is set.
    `weight` names a column holding the number of rows each row represents. Each rank adds one scan of `df`.
    """
    ranked_df = df
    for rank_col, value_col in rank_cols.items():
        counts_df = df.groupBy(*group_cols, value_col).agg(
            (F.sum(weight) if weight else count("*")).alias("_rows")
        )
        sort_key = (
            desc_nulls_first(value_col) if highest_first else asc_nulls_last(value_col)
        )
        running_window = (
            Window.partitionBy(*group_cols)
            .orderBy(sort_key)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        rank = (
            count("*").over(running_window)
            if dense
            else F.sum("_rows").over(running_window) - col("_rows") + 1
        )
        ranked_df = join_groups(
            ranked_df,
            counts_df.select(*group_cols, value_col, rank.alias(rank_col)),
            [*group_cols, value_col],
        )
    return ranked_df


def histogram(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and non-null value, with the counts `rows`, `rows_below` and `group_rows`.

    To compute quantiles, group the result by `group_cols` and aggregate with `quantile`.
    """
    # Drop nulls by their zero count. Filtering on the value would make Spark evaluate a parsed value twice.
    counts_df = (
        df.groupBy(*group_cols, value_col)
        .agg(count(value_col).alias("rows"))
        .where(col("rows") > 0)
    )
    cumulative_df = counts_df.withColumns(
        _build_count_columns(group_cols, value_col, col("rows"))
    )
    return cumulative_df.withColumn("rows_below", col("_up_to") - col("rows")).drop(
        "_up_to"
    )


def with_histogram_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Add the `histogram` counts for each row's value. `value_col` must hold non-null integers.

    Use this when most groups are small and every row may have a distinct value.
    """
    regular_df, skewed_df = split_skewed_groups(
        df, group_cols, get_group_limit(df.sparkSession), max_group_size
    )
    rows_below = F.rank().over(Window.partitionBy(*group_cols).orderBy(value_col)) - 1
    cumulative_df = regular_df.withColumns(
        {
            **_build_count_columns(group_cols, value_col, lit(1)),
            "rows_below": rows_below,
        }
    )
    result_df = cumulative_df.withColumn(
        "rows", col("_up_to") - col("rows_below")
    ).drop("_up_to")
    if skewed_df is None:
        return result_df

    counts_df = skewed_df.groupBy(*group_cols, value_col).agg(count("*").alias("rows"))
    running_df = with_running(
        counts_df, Ordering(group_cols, [], value_col), {"_up_to": Total(col("rows"))}
    )
    histogram_df = running_df.withColumn(
        "rows_below", col("_up_to") - col("rows")
    ).drop("_up_to")
    group_sizes_df = skewed_df.groupBy(*group_cols).agg(count("*").alias("group_rows"))
    return result_df.unionByName(
        join_groups(
            join_groups(skewed_df, histogram_df, [*group_cols, value_col]),
            group_sizes_df,
            group_cols,
        )
    )


def _build_count_columns(
    group_cols: Sequence[str], value_col: str, row_count: Column
) -> dict[str, Column]:
    running_window = Window.partitionBy(*group_cols).orderBy(value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "_up_to": F.sum(row_count).over(running_window),
        "group_rows": F.sum(row_count).over(group_window),
    }


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate a `histogram` to the linearly interpolated value at position `probability * (n - 1)`."""
    position = (col("group_rows") - 1) * probability

    def value_at(index: Column) -> Column:
        return F.max(when(col("rows_below") <= index, col(value_col).cast("double")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def median(value_col: str) -> Column:
    """Aggregate a `histogram` to its median, averaging the two middle values for an even count."""
    return quantile(value_col, 0.5)
