"""Driver ratings that are comparable across teams and seasons."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    rint,
    struct,
    transform,
    try_divide,
)

from chicane.operators.combine import join_groups
from chicane.operators.ranking import with_histogram_counts
from chicane.operators.skew import get_pairing_limit
from chicane.reports.teammates import teammate_pairs, wins_over
from chicane.sources.storage import Workspace, empty_table, materialize, read_table
from chicane.warehouse.schema import DRIVER, RACE
from chicane.warehouse.star import Star

STRENGTH_ITERATIONS = 20

INITIAL_RATING = 1500.0
# A rating difference of this size means 10:1 odds. It is also the maximum gain per season.
RATING_SCALE = 400.0

_RATINGS_SCHEMA = "driver_id bigint, year int, comparisons bigint, rating_before double, rating_after double"

# With this band width and point count, the interpolated expected score is accurate to double precision.
_BAND_WIDTH = 100.0
_POINTS_PER_BAND = 12


def teammate_strength(star: Star, iterations: int = STRENGTH_ITERATIONS) -> DataFrame:
    """Fit Bradley-Terry strengths to teammate head-to-head results using Hunter's (2004) MM algorithm.

    As regularization, every driver gets one win and one loss against a dummy opponent of strength 1,
    which keeps strengths positive and on a common scale.
    """
    star = star.counted()
    strength = col("strength")
    opponent_strength = col("opponent_strength")
    expected_wins_per_strength = 2 / (strength + 1) + F.sum(
        col("duels") / (strength + opponent_strength)
    )
    next_strength = ((F.sum("wins") + 1) / expected_wins_per_strength).alias("next")

    with Workspace(star.spark, "strength") as workspace:
        head_to_heads = workspace.save(_teammate_head_to_heads(star))
        driver_totals = head_to_heads.groupBy("driver_id").agg(
            F.sum("duels").alias("duels"), F.sum("wins").alias("wins")
        )
        strengths = workspace.save(
            driver_totals.select("driver_id", lit(1.0).alias("strength"))
        )
        for _ in range(iterations):
            with_opponent_strength = head_to_heads.join(
                strengths.toDF("opponent_id", "opponent_strength"), "opponent_id"
            )
            updated = (
                with_opponent_strength.join(strengths, "driver_id")
                .groupBy("driver_id", "strength")
                .agg(next_strength)
            )
            strengths = workspace.save(
                updated.selectExpr("driver_id", "next AS strength")
            )

        drivers = star.results(DRIVER).select("driver_id").distinct()
        rated_drivers = drivers.join(
            driver_totals.join(strengths, "driver_id"), "driver_id", "left"
        )
        return materialize(
            rated_drivers.fillna({"duels": 0, "wins": 0, "strength": 1.0})
        )


def _teammate_head_to_heads(star: Star) -> DataFrame:
    """Count head-to-heads that had a winner (`duels`) and the driver's `wins`, per driver and `opponent_id`."""
    pair_wins = (
        teammate_pairs(star)
        .groupBy("driver_a_id", "driver_b_id")
        .agg(wins_over("a", "b").alias("a_wins"), wins_over("b", "a").alias("b_wins"))
    )
    directed_pairs = [
        struct(
            col(f"driver_{side}_id").alias("driver_id"),
            col(f"driver_{other_side}_id").alias("opponent_id"),
            col(f"{side}_wins").alias("wins"),
        )
        for side, other_side in ("ab", "ba")
    ]
    head_to_head_count = (col("a_wins") + col("b_wins")).alias("duels")
    return pair_wins.select(inline(array(directed_pairs)), head_to_head_count).where(
        col("duels") > 0
    )


def elo_ratings(star: Star) -> DataFrame:
    """Compute Elo ratings, updated once per season from each driver's results against all opponents in all races.

    Seasons run sequentially because each depends on the previous ratings. No pairwise driver rows are generated.
    """
    spark = star.spark
    pairing_limit = get_pairing_limit(spark)
    with Workspace(spark, "starters") as inputs, Workspace(spark, "ratings") as outputs:
        starters = inputs.save(
            _starter_scores(star).hint("rebalance", "year"), partition_by=["year"]
        )
        ratings = outputs.save(empty_table(spark, _RATINGS_SCHEMA))
        for year, max_field_size in sorted(
            starters.groupBy("year").max("field").collect()
        ):
            previous_ratings = ratings.selectExpr("driver_id", "rating_after AS rating")
            season_starters = starters.where(col("year") == year)
            rated_starters = season_starters.join(
                previous_ratings, "driver_id", "left"
            ).fillna({"rating": INITIAL_RATING})
            season_scores = _with_exact_expected_score(
                rated_starters.where(col("field") <= pairing_limit)
            )
            if max_field_size > pairing_limit:
                season_scores = season_scores.unionByName(
                    _with_approx_expected_score(
                        rated_starters.where(col("field") > pairing_limit)
                    )
                )
            ratings = outputs.save(_update_ratings(previous_ratings, season_scores))
        return materialize(
            read_table(spark, _RATINGS_SCHEMA, *outputs.paths).where(
                col("comparisons") > 0
            )
        )


def _starter_scores(star: Star) -> DataFrame:
    """Return the driver's number of `cars`, the `field` size and the actual `score`, per race and driver.

    A car scores 1 for each car behind it and 0.5 for each tie. The driver's own cars contribute
    equally to the actual and expected scores, so they cancel out.
    """
    star = star.counted()
    positions = (
        star.results(RACE, DRIVER)
        .select("year", "race_id", "driver_id", "position_order")
        .dropna()
    )
    with_counts = with_histogram_counts(
        star.by_race(positions),
        ["race_id"],
        "position_order",
        star.census.largest_field,
    )
    car_score = col("group_rows") - col("rows_below") - col("rows") / 2
    return with_counts.groupBy(
        "year", "race_id", "driver_id", col("group_rows").alias("field")
    ).agg(count("*").alias("cars"), F.sum(car_score).alias("score"))


def _with_power(df: DataFrame) -> DataFrame:
    """Add `power`, derived from `rating` so that car A beats car B with probability power_a / (power_a + power_b)."""
    return df.withColumn(
        "power", F.pow(10.0, (col("rating") - INITIAL_RATING) / RATING_SCALE)
    )


def _expected_score(power: Column, opponents_column: str) -> Column:
    return power * aggregate(
        opponents_column,
        lit(0.0),
        lambda acc, opponent: acc + opponent.cars / (power + opponent.power),
    )


def _with_exact_expected_score(rated_starters: DataFrame) -> DataFrame:
    """Add the `expected` score per car, for races with few enough starters to collect into one array."""
    by_race = _with_power(rated_starters.repartition("race_id"))
    race_starters = by_race.groupBy("race_id").agg(
        collect_list(struct("*")).alias("starters")
    )
    with_expected = transform(
        "starters",
        lambda starter: starter.withField(
            "expected", _expected_score(starter.power, "starters")
        ),
    )
    return race_starters.select(inline(with_expected))


def _with_approx_expected_score(rated_starters: DataFrame) -> DataFrame:
    """Add the `expected` score per car, for races of any size, using Chebyshev interpolation.

    The expected score is a smooth function of the opponent's rating, so it can be interpolated accurately
    at a few Chebyshev points per narrow rating band. Each opponent's car count is distributed over its
    band's points by Lagrange weight, and the weighted counts are partially aggregated before the shuffle.
    """
    angles = (
        (index + 0.5) * math.pi / _POINTS_PER_BAND for index in range(_POINTS_PER_BAND)
    )
    chebyshev_points = lit([math.cos(angle) * _BAND_WIDTH / 2 for angle in angles])
    band_centre = rint(col("rating") / _BAND_WIDTH) * _BAND_WIDTH
    offset = col("rating") - band_centre
    point = col("point")
    weight = aggregate(
        array_remove(chebyshev_points, point),
        col("cars").cast("double"),
        lambda acc, other_point: acc * (offset - other_point) / (point - other_point),
    )
    weighted_points = rated_starters.withColumn(
        "point", explode(chebyshev_points)
    ).withColumns({"rating": band_centre + point, "cars": weight})
    point_totals = _with_power(
        weighted_points.groupBy("race_id", "rating").agg(F.sum("cars").alias("cars"))
    )
    race_opponents = point_totals.groupBy("race_id").agg(
        collect_list(struct("power", "cars")).alias("rivals")
    )
    with_opponents = join_groups(
        _with_power(rated_starters), race_opponents, ["race_id"]
    )
    return with_opponents.withColumn(
        "expected", _expected_score(col("power"), "rivals")
    ).drop("rivals")


def _update_ratings(previous_ratings: DataFrame, season_scores: DataFrame) -> DataFrame:
    """Apply one season's scores to all ratings. Inactive drivers keep their rating and have null `comparisons`."""
    totals = (
        season_scores.unionByName(previous_ratings, allowMissingColumns=True)
        .groupBy("driver_id")
        .agg(
            F.max("year").alias("year"),
            expr("sum(cars * (field - cars))").alias("comparisons"),
            F.max("rating").alias("rating_before"),
            expr("sum(score - cars * expected)").alias("surplus"),
        )
    )
    rating_delta = RATING_SCALE * coalesce(
        try_divide("surplus", "comparisons"), lit(0.0)
    )
    return totals.withColumn("rating_after", col("rating_before") + rating_delta).drop(
        "surplus"
    )
