"""Running aggregates over steps such as rounds or days, where all rows in a step get the same value."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chicane.operators.combine import join_groups
from chicane.operators.skew import get_group_limit, split_skewed_groups


@dataclass(frozen=True)
class StepWindow:
    """A range window partitioned by `group` and ordered by `step`, a non-null integer with few values per group.

    The frame covers earlier steps, plus the current step if `include_own` is set. An empty frame yields null.
    `combine` must be an aggregate that can merge its own partial results, such as sum or max.
    """

    group: Sequence[str]
    step: str
    include_own: bool = False
    combine: Callable[[Column], Column] = F.sum

    def accumulate(
        self,
        df: DataFrame,
        value_exprs: Mapping[str, Column],
        max_group_size: int | None = None,
    ) -> DataFrame:
        """Add a running aggregate for each expression. Use this when only a few groups are large."""
        regular_df, skewed_df = split_skewed_groups(
            df, self.group, get_group_limit(df.sparkSession), max_group_size
        )
        result_df = self._running(regular_df, value_exprs)
        return (
            result_df
            if skewed_df is None
            else result_df.unionByName(
                self.attach(skewed_df, self.table(skewed_df, value_exprs))
            )
        )

    def table(self, df: DataFrame, value_exprs: Mapping[str, Column]) -> DataFrame:
        """Return running aggregates per group and step. Rows are pre-aggregated, so groups may be of any size."""
        agg_exprs = (
            self.combine(expr).alias(name) for name, expr in value_exprs.items()
        )
        steps_df = df.groupBy(*self.group, self.step).agg(*agg_exprs)
        return self._running(steps_df, {name: col(name) for name in value_exprs})

    def attach(self, df: DataFrame, aggregates_df: DataFrame) -> DataFrame:
        """Join the aggregates returned by `table` to `df` on group and step."""
        return join_groups(df, aggregates_df, [*self.group, self.step])

    def _running(self, df: DataFrame, value_exprs: Mapping[str, Column]) -> DataFrame:
        frame_end = 0 if self.include_own else -1
        running_window = (
            Window.partitionBy(*self.group)
            .orderBy(self.step)
            .rangeBetween(Window.unboundedPreceding, frame_end)
        )
        return df.withColumns(
            {
                name: self.combine(expr).over(running_window)
                for name, expr in value_exprs.items()
            }
        )
