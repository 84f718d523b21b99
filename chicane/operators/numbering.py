"""Dense surrogate keys without a global sort."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright

from chicane.sources.storage import materialize

_RANGE_BITS = 14
_MAX_INLINE_RANGES = 512


def number_rows(
    df: DataFrame, id_column: str, key_column: str, first_key: int = 1
) -> DataFrame:
    """Prepend `key_column` with consecutive surrogate keys in ascending `id_column` order.

    Ids must be unique, non-null integers. They are partitioned into ranges of 16,384 values, so each
    range fits in a task regardless of skew. Each range is numbered independently, offset by the row
    count of the preceding ranges. Keys depend only on the set of ids, so they are deterministic
    across task retries and input orderings. The ids are scanned more than once.
    """
    numbered_df = _with_prefix_sum(df, col(id_column).cast("bigint"), lit(1))
    return numbered_df.select(
        (col("_below") + first_key).alias(key_column), *df.columns
    )


def _with_prefix_sum(df: DataFrame, position: Column, weight: Column) -> DataFrame:
    """Add `_below`, the exclusive prefix sum of `weight` ordered by `position`."""
    bucketed_df = df.withColumns(
        {"_range": shiftright(position, _RANGE_BITS), "_weight": weight}
    )
    range_totals = bucketed_df.groupBy(col("_range").alias("position")).agg(
        F.sum("_weight").alias("weight")
    )

    first_ranges = (
        range_totals.orderBy("position").limit(_MAX_INLINE_RANGES + 1).collect()
    )
    if len(first_ranges) <= _MAX_INLINE_RANGES:
        offsets = accumulate((row.weight for row in first_ranges), initial=0)
        map_entries = ", ".join(
            f"{row.position}L, {offset}L" for row, offset in zip(first_ranges, offsets)
        )
        bucketed_df = bucketed_df.withColumn(
            "_start", expr(f"map({map_entries})[_range]") if first_ranges else lit(0)
        )
    else:
        # Too many ranges to inline in the query plan. Range ids are also unique integers, so recurse on them.
        offsets = _with_prefix_sum(
            materialize(range_totals), col("position"), col("weight")
        )
        bucketed_df = bucketed_df.join(
            offsets.select(
                col("position").alias("_range"), col("_below").alias("_start")
            ),
            "_range",
        )

    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        col("_start") + F.sum("_weight").over(cumulative_window) - col("_weight")
    )
    return bucketed_df.select(*df.columns, prefix_sum.alias("_below"))
