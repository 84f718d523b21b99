"""Feature jobs. `data_dir` holds raw tables or, except for `status_category`, a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chicane.features import base, pre_race, season, store
from chicane.functions import outcomes
from chicane.sources.raw import read_distinct, read_raw
from chicane.sources.storage import output_path
from chicane.warehouse.schema import DRIVER, RACE
from chicane.warehouse.star import open_star


def _load_driver_seasons(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Return classified results partitioned by driver season (sized by row count) and an upper bound on group size."""
    star = open_star(spark, data_dir).counted()
    results = base.classified_results(star, keys=[DRIVER])
    max_group_size = star.longest_season()
    return (
        star.by_group(results, season.DRIVER_SEASON.group, max_group_size),
        max_group_size,
    )


def _compute_season_feature(
    spark: SparkSession, data_dir: str, feature: season.SeasonFeature, *input_cols: str
) -> DataFrame:
    results, max_group_size = _load_driver_seasons(spark, data_dir)
    input_df = results.select(
        "result_id", "driver_key", "year", "race_date", *input_cols
    )
    return season.with_features(input_df, feature, largest_group=max_group_size)


def status_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report and dashboard status categories and the outcome flags for each raw result."""
    results = read_distinct(spark, data_dir, "results").join(
        read_raw(spark, data_dir, "statuses"), "statusid", "left"
    )
    finish = col("positionorder")
    dashboard_category = outcomes.dashboard_status_class(col("status"))
    return results.select(
        col("resultid").alias("result_id"),
        "status",
        outcomes.status_class(col("status")).alias("status_category"),
        dashboard_category.alias("status_category_bi"),
        outcomes.flag(outcomes.is_win(finish)).alias("is_win"),
        outcomes.flag(outcomes.is_podium(finish)).alias("is_podium"),
        outcomes.flag(dashboard_category != outcomes.FINISHED).alias("is_dnf"),
        outcomes.flag(dashboard_category == outcomes.MECHANICAL_OR_OTHER).alias(
            "is_mechanical"
        ),
    )


def results_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each result to its driver, team, race and status to build the base table for features."""
    return base.results_base(open_star(spark, data_dir))


def rolling_form_index(
    spark: SparkSession, data_dir: str, window: int = season.FORM_WINDOW
) -> DataFrame:
    """Compute each driver's rolling average points over the last `window` entries of the season, in date order."""
    return _compute_season_feature(
        spark, data_dir, season.rolling_form(window), "points"
    )


def reliability_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's season-to-date finish rate as a percentage."""
    return _compute_season_feature(spark, data_dir, season.reliability(), "status")


def grid_delta_running_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute positions gained in each race and the driver's season-to-date average."""
    return _compute_season_feature(
        spark, data_dir, season.grid_gain(), "grid", "position_order"
    )


def teammate_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many positions each driver finished ahead of each teammate."""
    star = open_star(spark, data_dir)
    output_cols = [
        "driver_key",
        "race_key",
        "year",
        "round",
        "forename",
        "surname",
        "constructor_name",
        "position_order",
    ]
    results = base.results_base(star).select(
        *output_cols, "result_id", "constructor_key"
    )
    return store.with_teammate_delta(results, star.most_results_per(RACE)).drop(
        "result_id", "constructor_key"
    )


def season_end_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season reliability per driver surname and team, as of the last race for that team."""
    return season.season_end_reliability(*_load_driver_seasons(spark, data_dir))


def feature_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table with all season and teammate features."""
    return store.write_feature_store(
        open_star(spark, data_dir), output_path(spark, output_dir, "feature_store")
    )


def pre_race_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute season-to-date driver and team features for each result, as of the day before the race."""
    star = open_star(spark, data_dir)
    return pre_race.pre_race_features(
        pre_race.dated_results(star), largest_group=star.most_results_per(DRIVER)
    )
