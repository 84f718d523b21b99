"""Season and career aggregates for drivers. Null points are treated as 0."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
)

from chicane.functions.outcomes import flag, is_podium, is_win
from chicane.operators.ranking import with_ranks
from chicane.operators.running import Ordering, Previous, Total, with_running
from chicane.operators.skew import apply_with_skew_split
from chicane.sources.storage import materialize
from chicane.warehouse.schema import CONSTRUCTOR, DRIVER, RACE, RESULTS, SPRINTS
from chicane.warehouse.star import RawStar, Star


def _sum_points(points: str | Column) -> Column:
    return coalesce(F.sum(points), lit(0)).cast("double")


def championship_with_sprints(star: RawStar) -> DataFrame:
    """Sum race and sprint points per driver and season, and rank drivers with and without sprint points."""
    races, sprints = (
        star.facts(table, RACE, DRIVER).select(
            "driver_id", "year", col("points").alias(name)
        )
        for table, name in ((RESULTS, "race_points"), (SPRINTS, "sprint_points"))
    )
    season_totals = (
        races.unionByName(sprints, allowMissingColumns=True)
        .groupBy("driver_id", "year")
        .agg(
            _sum_points("race_points").alias("race_points"),
            _sum_points("sprint_points").alias("sprint_points"),
            _sum_points(coalesce("race_points", "sprint_points")).alias("total_points"),
        )
    )
    rank_columns = {
        "championship_rank": "total_points",
        "rank_without_sprints": "race_points",
    }
    return with_ranks(materialize(season_totals), ["year"], rank_columns)


def career_summary(star: Star) -> DataFrame:
    """Return career totals and win and podium rates for every driver, including those with no results."""
    finish = col("position_order")
    season_team_totals = (
        star.counted()
        .results(RACE, DRIVER, CONSTRUCTOR)
        .groupBy("driver_id", "year", "constructor_id")
        .agg(
            count("*").alias("entries"),
            count_if(is_win(finish)).alias("wins"),
            count_if(is_podium(finish)).alias("podiums"),
            count_if(col("grid") == 1).alias("poles"),
            F.sum("points").alias("points"),
        )
    )
    career_totals = season_team_totals.groupBy("driver_id").agg(
        F.sum("entries").alias("entries"),
        count_distinct("year").alias("seasons"),
        count_distinct("constructor_id").alias("teams"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        *(F.sum(name).alias(name) for name in ("wins", "podiums", "poles")),
        _sum_points("points").alias("total_points"),
    )
    entries = col("entries")
    with_rates = career_totals.withColumns(
        {"win_rate": col("wins") / entries, "podium_rate": col("podiums") / entries}
    )
    all_drivers = (
        star.dimension(DRIVER)
        .select("driver_id", "driver_name")
        .join(with_rates, "driver_id", "left")
    )
    return all_drivers.fillna(
        0, ["entries", "seasons", "teams", "wins", "podiums", "poles", "total_points"]
    )


def team_spells(star: Star) -> DataFrame:
    """Group a driver's consecutive results for one team into spells. Only a result for another team ends a spell."""
    career_order = Ordering(["driver_id"], ["year", "round"], "result_id")
    team = col("constructor_id")
    team_changes = Total(flag(~team.eqNullSafe(col("previous_team"))))

    def with_spell_no(df: DataFrame, max_group_size: int | None) -> DataFrame:
        with_previous_team = with_running(
            df, career_order, {"previous_team": Previous(team)}, max_group_size
        )
        return with_running(
            with_previous_team, career_order, {"spell_no": team_changes}, max_group_size
        )

    entries = star.results(RACE, DRIVER, CONSTRUCTOR).select(
        "driver_id", "year", "round", "result_id", team, "points"
    )
    numbered = apply_with_skew_split(
        entries, career_order.group, with_spell_no, star.most_results_per(DRIVER)
    )
    first_race = F.min(struct("year", "round"))
    last_race = F.max(struct("year", "round"))
    return numbered.groupBy("driver_id", "spell_no", "constructor_id").agg(
        first_race["year"].alias("first_year"),
        first_race["round"].alias("first_round"),
        last_race["year"].alias("last_year"),
        last_race["round"].alias("last_round"),
        count("*").alias("entries"),
        _sum_points("points").alias("points"),
    )
