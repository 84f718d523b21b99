"""Aggregate statistics by circuit and country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    sqrt,
    var_pop,
    when,
)

from chicane.dashboards.extract import flat_view
from chicane.functions.outcomes import FINISHED, flag, is_win
from chicane.operators.selection import where_between
from chicane.warehouse.star import Star

# 2 ** 14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Approximate quantiles have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_LAP_QUANTILES = {"p10_ms": 0.1, "p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def _correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null if either column is constant. Both must be null on the same rows."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)))


def circuit_profile(star: Star) -> DataFrame:
    """Compute each circuit's DNF rate and how strongly grid position predicts finishing position."""
    has_grid_delta = col("grid_delta").isNotNull()
    grid = col("grid")
    finish = col("finish_position")
    return (
        flat_view(star.counted(), "circuit_id", "race_id")
        .groupBy("circuit_id", "circuit_name")
        .agg(
            count_distinct("race_id").alias("race_count"),
            count("*").alias("entries"),
            avg(flag(col("status_category") != FINISHED)).alias("dnf_rate"),
            avg(when(grid == 1, flag(is_win(finish)))).alias("pole_win_rate"),
            avg(F.abs(col("grid_delta").cast("bigint"))).alias("avg_places_changed"),
            _correlation(
                when(has_grid_delta, grid), when(has_grid_delta, finish)
            ).alias("grid_finish_corr"),
        )
    )


def driver_sketches(star: Star) -> DataFrame:
    """Return the number of `entries` and a mergeable HyperLogLog `sketch` of driver ids per country and season."""
    return (
        flat_view(star, "driver_id")
        .groupBy("circuit_country", "year")
        .agg(
            count("*").alias("entries"),
            hll_sketch_agg("driver_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def distinct_drivers(sketches: DataFrame) -> DataFrame:
    """Estimate each country's per-season and cumulative distinct driver counts from `driver_sketches`."""
    cumulative_window = (
        Window.partitionBy("circuit_country")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sketches.select(
        "circuit_country",
        "year",
        "entries",
        hll_sketch_estimate("sketch").alias("approx_drivers"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "approx_drivers_to_date"
        ),
    )


def distinct_drivers_between(
    sketches: DataFrame, first_year: int | None, last_year: int | None
) -> DataFrame:
    """Estimate distinct drivers per country over a range of seasons from `driver_sketches`."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_drivers")
    return (
        where_between(sketches, "year", first_year, last_year)
        .groupBy("circuit_country")
        .agg(estimate)
    )


def lap_time_quantiles(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Compute approximate quantiles of `timed_laps` per circuit and season. The count and best lap are exact."""
    quantiles = percentile_approx(
        "lap_ms", list(_LAP_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    season_stats = (
        laps.join(races, "race_id")
        .groupBy("circuit_id", "year")
        .agg(
            count("lap_ms").alias("laps"),
            F.min("lap_ms").alias("best_ms"),
            *(
                quantiles[index].cast("double").alias(name)
                for index, name in enumerate(_LAP_QUANTILES)
            ),
        )
    )
    return season_stats.where(col("laps") > 0)
