"""Point-in-time features as of the day before a race, safe to use for predicting its outcome.

Only strictly earlier dates are used, which prevents data leakage between races on the same day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide, unix_date

from chicane.features.base import classified_results
from chicane.features.season import FORM_WINDOW
from chicane.functions.outcomes import FINISHED, MECHANICAL, flag, status_class
from chicane.operators.running import Ordering, Total, TrailingMean, with_running
from chicane.operators.skew import apply_with_skew_split
from chicane.operators.steps import StepWindow
from chicane.sources.storage import materialize
from chicane.warehouse.schema import CIRCUIT, to_points
from chicane.warehouse.star import Star

_DRIVER_SEASON_KEY = ("driver_id", "year")


def dated_results(star: Star) -> DataFrame:
    """Return classified results that have a race date, with `finished` and `failed` flags, materialized for reuse."""
    status_category = status_class(col("status"))
    results = (
        classified_results(star)
        .where(col("race_date").isNotNull())
        .select(
            "result_id",
            "driver_id",
            "constructor_id",
            "year",
            "grid",
            "position_order",
            "points",
            unix_date("race_date").alias("race_day"),
            col(star.link_column(CIRCUIT)).alias("circuit"),
            flag(status_category == FINISHED).alias("finished"),
            flag(status_category == MECHANICAL).alias("failed"),
        )
    )
    return materialize(results)


def pre_race_features(
    results: DataFrame, window: int = FORM_WINDOW, largest_group: int | None = None
) -> DataFrame:
    """Compute season-to-date driver and team features for each `dated_results` row, as of the previous day.

    `prior_form` is the driver's mean points over the last `window` prior results of the season.
    `largest_group` is an upper bound on the number of results per driver, if known.
    """
    running_aggs = {
        "starts": Total(lit(1)),
        "finishes": Total(col("finished")),
        "form": TrailingMean(col("points"), window),
    }

    def with_prior_driver_stats(df: DataFrame, max_group_size: int | None) -> DataFrame:
        season_to_date = with_running(
            df,
            Ordering(_DRIVER_SEASON_KEY, ["race_day"], "result_id"),
            running_aggs,
            max_group_size,
        )
        # `starts` is the first struct field, so the max over earlier days gives the driver's latest pre-race stats.
        driver_window = StepWindow(_DRIVER_SEASON_KEY, "race_day", combine=F.max)
        return driver_window.accumulate(
            season_to_date, {"eve": struct(*running_aggs)}, max_group_size
        )

    driver_features = apply_with_skew_split(
        results, _DRIVER_SEASON_KEY, with_prior_driver_stats, largest_group
    )
    team_window = StepWindow(["constructor_id", "year"], "race_day")
    team_totals = {
        "team_starts": lit(1),
        "team_failures": col("failed"),
        "team_points": to_points(col("points")),
        "team_scored": flag(col("points").isNotNull()),
    }
    return team_window.attach(
        driver_features, team_window.table(results, team_totals)
    ).select(
        "result_id",
        coalesce("eve.starts", lit(0)).alias("prior_starts"),
        col("eve.form").alias("prior_form"),
        try_divide("eve.finishes", "eve.starts").alias("prior_finish_rate"),
        try_divide(col("team_points").cast("double"), "team_scored").alias(
            "team_prior_points"
        ),
        try_divide("team_failures", "team_starts").alias("team_prior_failure_rate"),
    )
