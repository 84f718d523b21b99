"""Pace metrics from qualifying, lap and pit stop times. Non-positive times are ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    min_by,
    regr_slope,
    when,
)

from chicane.functions.lap_time import null_if_non_positive, timed_ms
from chicane.functions.outcomes import flag
from chicane.operators.combine import join_groups, union_all
from chicane.operators.ranking import histogram, median, with_ranks
from chicane.operators.running import Ordering, Total, with_running
from chicane.operators.selection import first_per_group
from chicane.operators.skew import get_max_group_size
from chicane.sources.storage import materialize
from chicane.warehouse.schema import CONSTRUCTOR, DRIVER, QUALIFYING, RACE, SESSIONS
from chicane.warehouse.star import Star

# Identifies one driver's car in one race.
CAR_KEY = ("race_id", "driver_id")

SLOW_STOP_EXCESS_MS = 5000


def _car_key_columns() -> list[Column]:
    return [col("raceid").alias("race_id"), col("driverid").alias("driver_id")]


def timed_laps(lap_times: DataFrame) -> DataFrame:
    """Parse raw laps into (`race_id`, `driver_id`, `lap`, `position`, `lap_ms`)."""
    return lap_times.select(
        *_car_key_columns(), "lap", "position", timed_ms(col("time")).alias("lap_ms")
    )


def timed_stops(pit_stops: DataFrame) -> DataFrame:
    """Parse raw pit stops into (`race_id`, `driver_id`, `lap`, `stop_ms`)."""
    return pit_stops.select(
        *_car_key_columns(), "lap", timed_ms(col("duration")).alias("stop_ms")
    )


def _best_session_ms() -> Column:
    return least(*(null_if_non_positive(col(f"{session}_ms")) for session in SESSIONS))


def qualifying_gaps(star: Star) -> DataFrame:
    """Compare each qualifying result's best time with the fastest overall and with the fastest teammate's."""
    team_key = ["race_id", "constructor_id"]
    facts = star.facts(QUALIFYING, RACE, DRIVER, CONSTRUCTOR)
    best_times = materialize(
        facts.select(
            "qualify_id",
            *CAR_KEY,
            "constructor_id",
            _best_session_ms().alias("best_ms"),
        )
    )
    race_best = best_times.groupBy("race_id").agg(F.min("best_ms").alias("fastest"))

    # A team's fastest driver is compared with its second fastest, and everyone else with the fastest.
    # Only the top two drivers per team are needed, which avoids a pairwise self-join.
    driver_best = best_times.groupBy(*team_key, "driver_id").agg(
        F.min("best_ms").alias("best_ms")
    )
    is_quickest = col("place") == 1
    team_best = (
        first_per_group(driver_best, team_key, ["best_ms", "driver_id"], 2)
        .groupBy(team_key)
        .agg(
            F.min(when(is_quickest, col("driver_id"))).alias("quickest"),
            F.min("best_ms").alias("quickest_ms"),
            F.min(when(~is_quickest, col("best_ms"))).alias("second_ms"),
        )
    )
    teammate_ms = when(col("driver_id") == col("quickest"), col("second_ms")).otherwise(
        col("quickest_ms")
    )
    return join_groups(
        join_groups(best_times, race_best, ["race_id"]), team_best, team_key
    ).select(
        *best_times.columns,
        (100.0 * (col("best_ms") - col("fastest")) / col("fastest")).alias("gap_pct"),
        (col("best_ms") - teammate_ms).alias("teammate_gap_ms"),
    )


def qualifying_vs_race_pace(qualifying: DataFrame, laps: DataFrame) -> DataFrame:
    """Compare each car's best raw `qualifying` time with the median of its `timed_laps`, and rank both per race."""
    qualifying_pace = (
        QUALIFYING.conform(qualifying)
        .groupBy(*CAR_KEY)
        .agg(F.min(_best_session_ms()).alias("qualifying_ms"))
    )
    race_pace = (
        histogram(laps, CAR_KEY, "lap_ms")
        .groupBy(*CAR_KEY)
        .agg(F.sum("rows").alias("timed_laps"), median("lap_ms").alias("median_lap_ms"))
    )
    ratio = col("median_lap_ms") / col("qualifying_ms")
    car_pace = (
        qualifying_pace.dropna()
        .join(race_pace, list(CAR_KEY))
        .withColumn("pace_ratio", ratio)
    )
    rank_columns = {
        "qualifying_rank": "qualifying_ms",
        "race_pace_rank": "median_lap_ms",
    }
    return with_ranks(
        materialize(car_pace), ["race_id"], rank_columns, highest_first=False
    )


def _pit_laps(pit_stops: DataFrame) -> DataFrame:
    return (
        timed_stops(pit_stops)
        .dropna(subset="lap")
        .select(*CAR_KEY, "lap", lit(True).alias("pitted"))
    )


def lap_position_changes(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Count each car's laps led and positions gained and lost from raw tables, reporting pit lap changes separately."""
    # Emit each position again under the next lap's number. A single groupBy then deduplicates laps and
    # attaches the previous position and pit flag, without sorting each car's laps.
    laps = timed_laps(lap_times)
    lap = col("lap").cast("bigint")
    lap_events = union_all(
        [
            laps.select(*CAR_KEY, lap, "position", lit(True).alias("driven")),
            laps.select(
                *CAR_KEY, (lap + 1).alias("lap"), col("position").alias("previous")
            ),
            _pit_laps(pit_stops),
        ],
        fill=True,
    )
    event_columns = ("position", "driven", "previous", "pitted")
    merged = lap_events.groupBy(*CAR_KEY, "lap").agg(
        *(F.max(name).alias(name) for name in event_columns)
    )
    change = col("previous").cast("bigint") - col("position")
    no_pit_stop = col("pitted").isNull()

    def sum_if(condition: Column, value: Column) -> Column:
        return coalesce(F.sum(when(condition, value)), lit(0))

    return (
        merged.where("driven")
        .groupBy(*CAR_KEY)
        .agg(
            count("*").alias("laps"),
            count_if(col("position") == 1).alias("laps_led"),
            sum_if(no_pit_stop & (change > 0), change).alias("places_gained"),
            sum_if(no_pit_stop & (change < 0), -change).alias("places_lost"),
            sum_if(~no_pit_stop, change).alias("pit_lap_change"),
        )
    )


def stint_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Compute the mean and least-squares slope of each stint's lap times from the raw tables.

    A pit lap is the last lap of its stint. Pit laps and the race's opening lap are excluded from pace metrics.
    """
    laps = timed_laps(lap_times).withColumn("driven", lit(True))
    lap_events = union_all([laps, _pit_laps(pit_stops)], fill=True)
    merged = lap_events.groupBy(*CAR_KEY, "lap").agg(
        F.max("lap_ms").alias("lap_ms"),
        F.max("driven").alias("driven"),
        flag(F.max("pitted")).alias("pitted"),
    )
    running_totals = {"stops_made": Total(col("pitted"))}
    with_stop_count = with_running(
        merged,
        Ordering(CAR_KEY, [], "lap"),
        running_totals,
        get_max_group_size(lap_events, *CAR_KEY),
    )

    stint = (col("stops_made") - col("pitted") + 1).cast("int").alias("stint")
    clean_lap_ms = when((col("lap") != 1) & (col("pitted") == 0), col("lap_ms"))
    return (
        with_stop_count.where("driven")
        .groupBy(*CAR_KEY, stint)
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            count("*").alias("laps"),
            count(clean_lap_ms).alias("clean_laps"),
            avg(clean_lap_ms).alias("mean_lap_ms"),
            regr_slope(clean_lap_ms, col("lap")).alias("slope_ms_per_lap"),
        )
    )


def pit_stop_performance(stops: DataFrame, star: Star) -> DataFrame:
    """Aggregate pit stop durations, and their excess over each race's median, per team and season.

    Subtracting the race median controls for pit lane length. Each stop is attributed to the team on
    its driver's first result in that race.
    """
    team_season_key = ["constructor_id", "year"]
    car_teams = (
        star.results(RACE, DRIVER, CONSTRUCTOR)
        .groupBy(*CAR_KEY, "year")
        .agg(min_by("constructor_id", "result_id").alias("constructor_id"))
    )
    team_stops = materialize(
        join_groups(stops, car_teams, CAR_KEY).select(
            "race_id", *team_season_key, "stop_ms"
        )
    )

    race_medians = (
        histogram(team_stops, ["race_id"], "stop_ms")
        .groupBy("race_id")
        .agg(median("stop_ms").alias("typical"))
    )
    with_excess = join_groups(team_stops, race_medians, ["race_id"]).withColumn(
        "excess", col("stop_ms") - col("typical")
    )
    duration_stats = (
        histogram(team_stops, team_season_key, "stop_ms")
        .groupBy(team_season_key)
        .agg(
            F.sum("rows").alias("stops"),
            F.min("stop_ms").alias("best_ms"),
            median("stop_ms").alias("median_ms"),
        )
    )
    excess_stats = (
        histogram(with_excess, team_season_key, "excess")
        .groupBy(team_season_key)
        .agg(
            median("excess").alias("median_excess_ms"),
            F.sum(
                when(col("excess") > SLOW_STOP_EXCESS_MS, col("rows")).otherwise(0)
            ).alias("slow_stops"),
        )
    )
    return duration_stats.join(excess_stats, team_season_key)
