"""Queries for each dashboard chart and tile.

`view` is the flat view or a stored extract, already filtered to the displayed seasons. Charts group
by name, as a dashboard does, so entities with the same name are merged. A sum is null if all inputs are null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, explode, lit, when

from chicane.functions.outcomes import (
    FINISHED,
    MECHANICAL_OR_OTHER,
    flag,
    is_podium,
    is_win,
)
from chicane.operators.ranking import histogram, median, quantile
from chicane.operators.selection import (
    Members,
    sort_by_measure_desc,
    first_per_group,
    where_member,
    where_top_member,
)
from chicane.operators.skew import apply_with_skew_split
from chicane.sources.storage import materialize
from chicane.warehouse.schema import POINTS_TYPE

# The bit each cube dimension sets in `grouping_level` when it is rolled up.
_CUBE_GROUPING_BITS = {"year": 4, "constructor_name": 2, "circuit_country": 1}
_CUBE_MEASURES = ("entries", "points", "wins", "podiums", "dnfs")


def _decimal_points() -> Column:
    """Cast points to decimal so that equal totals tie exactly. Stored extracts hold them as doubles."""
    return col("points").cast(POINTS_TYPE)


def _points() -> Column:
    return F.sum(_decimal_points()).cast("double").alias("points")


def _wins() -> Column:
    return count_if(is_win(col("finish_position"))).alias("wins")


def _podiums() -> Column:
    return count_if(is_podium(col("finish_position"))).alias("podiums")


def _dnfs() -> Column:
    return count_if(col("status_category") != FINISHED).alias("dnfs")


def _failure_rate() -> Column:
    return avg(flag(col("status_category") == MECHANICAL_OR_OTHER))


def kpi_totals(view: DataFrame) -> DataFrame:
    """Return a single row with total DNFs, podiums, points and wins."""
    return view.agg(_dnfs(), _podiums(), _points(), _wins()).withColumnRenamed(
        "points", "total_points"
    )


def constructor_standings(view: DataFrame) -> DataFrame:
    """Return total points per team, highest first."""
    return sort_by_measure_desc(
        view.groupBy("constructor_name").agg(_points()), "points", "constructor_name"
    )


def constructor_wins_podiums(view: DataFrame) -> DataFrame:
    """Count wins and podiums per team and season. Two cars on the same podium count as two podiums."""
    return view.groupBy("constructor_name", "year").agg(_wins(), _podiums())


def failure_rate_heatmap(view: DataFrame, years: Iterable[int]) -> DataFrame:
    """Pivot each team's failure rate into `rate_<year>` columns. A failure is any DNF other than a crash."""
    rates = view.groupBy("constructor_name", "year").agg(_failure_rate().alias("rate"))
    return rates.groupBy("constructor_name").agg(
        *(
            F.max(when(col("year") == year, col("rate"))).alias(f"rate_{year}")
            for year in years
        )
    )


def constructor_finish_rate(view: DataFrame) -> DataFrame:
    """Return each team's share of entries without a failure, highest first. Crashes don't count as failures."""
    rates = view.groupBy("constructor_name").agg(
        (1 - _failure_rate()).alias("finish_rate")
    )
    return sort_by_measure_desc(rates, "finish_rate", "constructor_name")


def retirements(
    view: DataFrame, group_col: str, members: Members | None = None
) -> DataFrame:
    """Count retirements by `group_col` and cause, sorted by each group's `total_dnfs` descending."""
    dnf_results = where_member(view, group_col, members).where(
        col("status_category") != FINISHED
    )
    dnfs_by_cause = dnf_results.groupBy(group_col, "status_category").agg(
        count("*").alias("dnfs")
    )
    with_totals = dnfs_by_cause.withColumn(
        "total_dnfs", F.sum("dnfs").over(Window.partitionBy(group_col))
    )
    return sort_by_measure_desc(with_totals, "total_dnfs", group_col, "status_category")


def _top_drivers(
    view: DataFrame,
    measures: dict[str, Column],
    top_n: int,
    candidates: Members | None,
    ranking_view: DataFrame | None,
) -> DataFrame:
    """Aggregate `measures` over `view` for the top N drivers, ranked by the last measure."""
    *_, rank_measure = measures

    def aggregate_top_n(df: DataFrame, members: Members | None) -> DataFrame:
        totals = (
            where_member(df, "driver_name", members)
            .groupBy("driver_name")
            .agg(*measures.values())
        )
        return sort_by_measure_desc(totals, rank_measure, "driver_name").limit(top_n)

    return aggregate_top_n(
        view,
        (
            candidates
            if ranking_view is None
            else aggregate_top_n(ranking_view, candidates).select("driver_name")
        ),
    )


def driver_standings(
    view: DataFrame,
    top_n: int,
    candidates: Members | None = None,
    ranking_view: DataFrame | None = None,
) -> DataFrame:
    """Return points for the top N drivers, ranked by points in `ranking_view` (default: `view`)."""
    return _top_drivers(view, {"points": _points()}, top_n, candidates, ranking_view)


def driver_wins_podiums(
    view: DataFrame,
    top_n: int,
    candidates: Members | None = None,
    ranking_view: DataFrame | None = None,
) -> DataFrame:
    """Return wins and podiums for the top N drivers, ranked by podiums in `ranking_view` (default: `view`)."""
    return _top_drivers(
        view, {"wins": _wins(), "podiums": _podiums()}, top_n, candidates, ranking_view
    )


def points_by_season(view: DataFrame, excluded: Members | None = None) -> DataFrame:
    """Sum points per driver and season. Totals are not cumulative across seasons."""
    return (
        where_member(view, "driver_name", excluded, exclude=True)
        .groupBy("driver_name", "year")
        .agg(_points())
    )


def driver_avg_position_gained(
    view: DataFrame, excluded: Members | None = None
) -> DataFrame:
    """Average grid minus finish position per driver, highest first. Unlike `grid_delta`, this includes grid 0."""
    avg_gained = avg(col("grid").cast("bigint") - col("finish_position")).alias(
        "avg_position_gained"
    )
    averages = (
        where_member(view, "driver_name", excluded, exclude=True)
        .groupBy("driver_name")
        .agg(avg_gained)
    )
    return sort_by_measure_desc(averages, "avg_position_gained", "driver_name")


def top_driver_progression(
    view: DataFrame,
    top_n: int,
    candidates: Members | None = None,
    ranking_view: DataFrame | None = None,
) -> DataFrame:
    """Return the top N drivers' running points by round in a single-season `view`. Rank on `ranking_view` if given."""
    round_points = view.groupBy("driver_name", "round").agg(
        F.sum(_decimal_points()).alias("points")
    )
    if ranking_view is not None:
        ranking_view = ranking_view.withColumn("points", _decimal_points())
    top_drivers = where_top_member(
        round_points,
        "driver_name",
        "points",
        top_n,
        candidates=candidates,
        ranked_on=ranking_view,
    )
    running_points = F.sum("points").over(
        Window.partitionBy("driver_name").orderBy("round")
    )
    return top_drivers.select(
        "driver_name", "round", running_points.cast("double").alias("running_points")
    )


def grid_vs_finish(view: DataFrame, drivers: Members) -> DataFrame:
    """Return one scatter plot point per result for `drivers`, with a reference line where finish equals grid."""
    return where_member(view, "driver_name", drivers).select(
        "result_id",
        "driver_name",
        "grid",
        "finish_position",
        col("grid").alias("diagonal_reference"),
    )


def grid_delta_distribution(view: DataFrame) -> DataFrame:
    """Compute exact box plot statistics of positions gained from the grid for each driver."""
    return (
        histogram(view, ["driver_name"], "grid_delta")
        .groupBy("driver_name")
        .agg(
            F.sum("rows").alias("n"),
            F.min("grid_delta").alias("min_delta"),
            quantile("grid_delta", 0.25).alias("q1"),
            median("grid_delta").alias("median"),
            quantile("grid_delta", 0.75).alias("q3"),
            F.max("grid_delta").alias("max_delta"),
        )
    )


def season_headline(view: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each season's leader, the gap to second place, and `total_races` from a `season_calendar`."""
    totals = (
        view.groupBy("year", "driver_name")
        .agg(F.sum(_decimal_points()).alias("points"))
        .dropna(subset="points")
    )

    def value_at_rank(rank: int, col_name: str) -> Column:
        return F.max(when(col("place") == rank, col(col_name)))

    leaders = (
        first_per_group(totals, ["year"], ["-points", "driver_name"], 2)
        .groupBy("year")
        .agg(
            value_at_rank(1, "driver_name").alias("leader"),
            value_at_rank(1, "points").cast("double").alias("leader_points"),
            (value_at_rank(1, "points") - value_at_rank(2, "points"))
            .cast("double")
            .alias("points_gap"),
        )
    )
    return leaders.join(
        calendar.select("year", col("races_count").alias("total_races")), "year"
    )


def season_leader(view: DataFrame, season: int) -> DataFrame:
    """Return the season leader tile for both rank scopes. `view` must contain all seasons.

    Scope `filtered` ranks within the season and gives the correct leader. Scope `all` ranks across all
    seasons before filtering, as a dashboard top-1 filter may, and is wrong whenever the two differ.
    """
    in_season = col("year") == season
    totals = view.groupBy("driver_name").agg(
        F.sum(_decimal_points()).cast("double").alias("career_points"),
        F.sum(when(in_season, _decimal_points())).cast("double").alias("points"),
        bool_or(in_season).alias("raced"),
    )
    totals_by_scope = totals.withColumn("rank_scope", explode(lit(["filtered", "all"])))
    is_all_scope = col("rank_scope") == "all"
    ranking_points = when(is_all_scope, col("career_points")).otherwise(col("points"))
    candidates = totals_by_scope.where(is_all_scope | col("raced")).withColumns(
        {"ranking_points": ranking_points, "deficit": -ranking_points}
    )
    leaders = first_per_group(candidates, ["rank_scope"], ["deficit", "driver_name"])
    return leaders.select("rank_scope", "driver_name", "ranking_points", "points")


def leader_flag(view: DataFrame, highlighted: str | None = None) -> DataFrame:
    """Sum points per driver. `is_leader` is the result count for `highlighted` (default: top scorer), else 0."""
    totals = view.groupBy("driver_name").agg(_points(), count("*").alias("results"))
    if highlighted is None:
        highlighted_name = (
            sort_by_measure_desc(totals, "points", "driver_name")
            .limit(1)
            .select("driver_name")
            .scalar()
        )
    else:
        highlighted_name = lit(highlighted)
    highlighted_count = when(
        col("driver_name") == highlighted_name, col("results")
    ).otherwise(0)
    return totals.select("driver_name", "points", highlighted_count.alias("is_leader"))


def with_last_winner_name(view: DataFrame) -> DataFrame:
    """Add `max_winner_name`, the alphabetically last name among all race winners, to every row."""
    winners = view.where(is_win(col("finish_position")))
    return view.withColumn(
        "max_winner_name", winners.agg(F.max("driver_name")).scalar()
    )


def dashboard_cube(view: DataFrame) -> DataFrame:
    """Aggregate the dashboard measures for every combination of season, team and country filters.

    `grouping_level` is a bitmask of the rolled-up dimensions: 4 for season, 2 for team and 1 for country.
    Results are shuffled once by team and once by driver, and only then exploded into grouping levels.
    """
    finish = col("finish_position")
    outcomes = {
        "wins": is_win(finish),
        "podiums": is_podium(finish),
        "dnfs": col("status_category") != FINISHED,
    }
    outcome_flags = (outcome.alias(name) for name, outcome in outcomes.items())
    results = materialize(
        view.select(
            *_CUBE_GROUPING_BITS,
            "driver_name",
            _decimal_points().alias("points"),
            *outcome_flags,
        )
    )
    cube = _aggregate_cube_levels(results, "constructor_name", [0, 1, 4, 5]).union(
        _aggregate_cube_levels(results, "driver_name", [2, 3, 6, 7])
    )
    points = col("points").cast("double")
    return cube.select(
        "grouping_level",
        *_CUBE_GROUPING_BITS,
        "entries",
        "drivers",
        points,
        "wins",
        "podiums",
        "dnfs",
    )


def _aggregate_cube_levels(
    df: DataFrame, partition_col: str, levels: list[int]
) -> DataFrame:
    """Partition by `partition_col` and aggregate `levels`, which must not roll it up. Hot keys aren't repartitioned."""
    group_cols = ["grouping_level", *_CUBE_GROUPING_BITS]

    def null_if_rolled_up(name: str, bit: int) -> Column:
        always_rolled_up = all(level & bit for level in levels)
        return when(
            lit(not always_rolled_up) & (col("grouping_level").bitwiseAND(bit) == 0),
            col(name),
        )

    def aggregate_by_driver(
        split_df: DataFrame, max_group_size: int | None
    ) -> DataFrame:
        partitioned = (
            split_df if max_group_size is None else split_df.repartition(partition_col)
        )
        dimension_cols = {
            name: null_if_rolled_up(name, bit)
            for name, bit in _CUBE_GROUPING_BITS.items()
            if name != partition_col
        }
        exploded = partitioned.withColumn(
            "grouping_level", explode(lit(levels))
        ).withColumns(dimension_cols)
        return exploded.groupBy(*group_cols, "driver_name").agg(
            count("*").alias("entries"),
            F.sum("points").alias("points"),
            *(count_if(name).alias(name) for name in ("wins", "podiums", "dnfs")),
        )

    def aggregate_by_cell(driver_totals: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in _CUBE_MEASURES)
        return driver_totals.groupBy(group_cols).agg(
            count("driver_name").alias("drivers"), *totals
        )

    if partition_col in group_cols:
        return apply_with_skew_split(
            df,
            [partition_col],
            lambda split_df, max_group_size: aggregate_by_cell(
                aggregate_by_driver(split_df, max_group_size)
            ),
        )
    return aggregate_by_cell(
        apply_with_skew_split(df, [partition_col], aggregate_by_driver)
    )
