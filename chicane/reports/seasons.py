"""Per-season driver and constructor reports. They group by id, so entities sharing a name stay separate.

A result with an unknown status still scores points and is excluded only from reports that count statuses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from chicane.functions.outcomes import ACCIDENT, FINISHED, MECHANICAL, status_class
from chicane.functions.rounding import exact_percent, exact_ratio
from chicane.operators.ranking import with_ranks
from chicane.operators.running import Ordering, TrailingMean, with_running
from chicane.operators.steps import StepWindow
from chicane.sources.storage import materialize
from chicane.warehouse.schema import CONSTRUCTOR, DRIVER, RACE, STATUS
from chicane.warehouse.star import Star

FORM_RACES = 5
MIN_GRID_STARTS = 5

_ENTRY_COLUMNS = (
    "result_id",
    "driver_id",
    "forename",
    "surname",
    "year",
    "round",
    "race_date",
)


def _as_double(*col_names: str) -> list[Column]:
    return [col(col_name).cast("double") for col_name in col_names]


def cumulative_points(star: Star) -> DataFrame:
    """Return each result with the driver's cumulative season points. Results in the same round share a total."""
    results_df = star.results(RACE, DRIVER).select(*_ENTRY_COLUMNS, "points")
    round_window = StepWindow(["driver_id", "year"], "round", include_own=True)
    cumulative_df = round_window.accumulate(
        results_df, {"cumulative_points": col("points")}, star.most_results_per(DRIVER)
    )
    return cumulative_df.select(
        *_ENTRY_COLUMNS, *_as_double("points", "cumulative_points")
    )


def championship_progression(star: Star) -> DataFrame:
    """Return `cumulative_points` with a rank among all entrants in the round.

    Sums and ranks are computed on one narrow row per driver and round, then joined back to the results once.
    """
    join_keys = ["driver_id", "year", "round"]
    results_df = star.results(RACE, DRIVER).select(*_ENTRY_COLUMNS, "points")
    round_totals_df = results_df.groupBy(join_keys).agg(
        count("*").alias("results"), F.sum("points").alias("cumulative_points")
    )
    running_total = F.sum("cumulative_points").over(
        Window.partitionBy("driver_id", "year").orderBy("round")
    )
    cumulative_df = materialize(
        round_totals_df.withColumn("cumulative_points", running_total.cast("double"))
    )
    rank_cols = {"championship_rank_after_race": "cumulative_points"}
    ranked_df = results_df.join(
        with_ranks(cumulative_df, ["year", "round"], rank_cols, weight="results"),
        join_keys,
    )
    return ranked_df.select(
        *_ENTRY_COLUMNS, *_as_double("points"), "cumulative_points", *rank_cols
    )


def _count_outcomes_per_team(star: Star) -> DataFrame:
    outcome = status_class(col("status"))
    results_df = star.results(RACE, CONSTRUCTOR, STATUS)
    return results_df.groupBy("constructor_id", "constructor_name", "year").agg(
        count("*").alias("total_entries"),
        count_if(outcome == MECHANICAL).alias("mechanical_failures"),
        count_if(outcome == ACCIDENT).alias("accidents"),
        count_if(outcome == FINISHED).alias("finishes"),
    )


def constructor_reliability(star: Star) -> DataFrame:
    """Count outcomes per constructor and season, with failures and finishes as percentages of all entries."""
    total_entries = col("total_entries")
    return _count_outcomes_per_team(star).select(
        "constructor_id",
        "constructor_name",
        "year",
        "total_entries",
        "mechanical_failures",
        exact_percent(col("mechanical_failures"), total_entries).alias(
            "mechanical_failure_rate_pct"
        ),
        "accidents",
        "finishes",
        exact_percent(col("finishes"), total_entries).alias("finish_rate_pct"),
    )


def accident_rate(star: Star) -> DataFrame:
    """Return the percentage of entries that ended in an accident, per constructor and season."""
    rate = exact_percent(col("accidents"), col("total_entries"))
    return (
        _count_outcomes_per_team(star)
        .drop("mechanical_failures", "finishes")
        .withColumn("accident_rate_pct", rate)
    )


def season_positions_gained(star: Star, min_starts: int = MIN_GRID_STARTS) -> DataFrame:
    """Return mean positions gained per driver and season over grid starts, including retirements, to 2 decimals.

    Aggregates on numeric columns first, then joins the driver dimension to the much smaller totals.
    """
    star = star.counted()
    starts_df = star.results(RACE, later=[DRIVER]).where(col("grid") > 0)
    positions_gained = col("grid").cast("bigint") - col("position_order")
    totals_df = starts_df.groupBy(star.link_column(DRIVER), "year").agg(
        count("*").alias("starts"),
        F.sum(positions_gained).alias("gained"),
        count(positions_gained).alias("placed"),
    )
    driver_seasons_df = (
        star.with_members(totals_df, DRIVER)
        .groupBy("driver_id", "forename", "surname", "year")
        .agg(
            F.sum("starts").alias("races_completed"),
            exact_ratio(F.sum("gained"), F.sum("placed"), 2).alias(
                "avg_positions_gained"
            ),
        )
    )
    return driver_seasons_df.where(col("races_completed") >= min_starts)


def overtaking_rank(star: Star, min_starts: int = MIN_GRID_STARTS) -> DataFrame:
    """Return `season_positions_gained` with a dense rank on the rounded mean within each season."""
    driver_seasons_df = materialize(season_positions_gained(star, min_starts))
    return with_ranks(
        driver_seasons_df,
        ["year"],
        {"overtaking_rank": "avg_positions_gained"},
        dense=True,
    )


def rolling_form_report(star: Star) -> DataFrame:
    """Return each result with the driver's mean points over their last five entries by round, to 2 decimals."""
    results_df = star.results(RACE, DRIVER).select(*_ENTRY_COLUMNS, "points")
    round_ordering = Ordering(["driver_id", "year"], ["round"], "result_id")
    aggregates = {"form": TrailingMean(col("points"), FORM_RACES)}
    return with_running(
        results_df, round_ordering, aggregates, star.most_results_per(DRIVER)
    ).select(
        *_ENTRY_COLUMNS,
        *_as_double("points"),
        F.round("form", 2).cast("double").alias("rolling_5race_form"),
    )
