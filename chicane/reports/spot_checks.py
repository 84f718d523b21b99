"""Small reports for manually checking a load or dashboard. They group by name, merging entities that share one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    posexplode,
    sort_array,
    struct,
)

from chicane.operators.selection import (
    first_per_group,
    take_first,
    take_last,
    where_between,
    where_equal,
)
from chicane.warehouse.schema import CONSTRUCTOR, DRIVER, RACE
from chicane.warehouse.star import Star


def season_calendar(star: Star, first_year: int | None = None) -> DataFrame:
    """Return each season's distinct round count and last race date, including races without results."""
    races_df = where_between(star.dimension(RACE), "year", low=first_year)
    return races_df.groupBy("year").agg(
        count_distinct("round").alias("races_count"),
        F.max("race_date").alias("last_race"),
    )


def season_standings(star: Star) -> DataFrame:
    """Return total points per season and driver name. The total is null if all its points are null."""
    results_df = star.results(RACE, DRIVER)
    return results_df.groupBy("year", "forename", "surname").agg(
        F.sum("points").cast("double").alias("total_points")
    )


def season_top_drivers(star: Star, top_n: int = 5) -> DataFrame:
    """Return the `top_n` drivers per season from `season_standings`, breaking ties by forename, then surname."""
    standings_df = season_standings(star).dropna(subset="total_points")
    top_drivers_df = first_per_group(
        standings_df, ["year"], ["-total_points", "forename", "surname"], top_n
    )
    return top_drivers_df.select("year", "place", "forename", "surname", "total_points")


def driver_first_results(star: Star, surname: str, num_rows: int = 10) -> DataFrame:
    """Return the earliest results across all drivers with `surname`. `position` is null for a non-finisher."""
    order_by = ["year", "round", "result_id"]
    earliest_df = take_first(
        star.surname(surname).results(RACE, DRIVER), num_rows, *order_by
    )
    result_struct = struct(
        *order_by, "forename", "surname", "race_name", "position", "points"
    )
    numbered_df = earliest_df.agg(
        sort_array(collect_list(result_struct)).alias("entries")
    ).select(posexplode("entries"))
    return numbered_df.select((col("pos") + 1).alias("place"), "col.*").select(
        "place",
        "result_id",
        "forename",
        "surname",
        "year",
        "race_name",
        "position",
        col("points").cast("double"),
    )


def latest_results(
    star: Star, num_rows: int = 10, constructor_name: str | None = None
) -> DataFrame:
    """Return the latest results by season and round, optionally for one constructor, to check data freshness."""
    results_df = where_equal(
        star.results(RACE, DRIVER, CONSTRUCTOR), constructor_name=constructor_name
    ).select(
        "result_id",
        "year",
        "round",
        "driver_name",
        "constructor_name",
        "position",
        col("points").cast("double"),
    )
    return take_last(results_df, num_rows, "year", "round", "result_id")
