"""Analysis jobs.

`data_dir` holds raw tables. It can also point to a loaded warehouse, except for jobs that need
laps, pit stops, sprints or career summaries, which the warehouse doesn't store.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from chicane.analysis import careers, circuits, matching, network, pace, ratings
from chicane.sources.csv_files import scan_csv
from chicane.sources.raw import read_distinct, read_raw
from chicane.sources.storage import output_path, write_table
from chicane.warehouse.schema import DRIVER, RACE
from chicane.warehouse.star import RawStar, Star, open_star

logger = logging.getLogger(__name__)


def _read_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return pace.timed_laps(read_distinct(spark, data_dir, "lap_times"))


def _read_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return pace.timed_stops(read_distinct(spark, data_dir, "pit_stops"))


def _read_career_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    column_mapping = {
        "summaryid": "summary_id",
        "driver": "driver_name",
        "nationality": "driver_nationality",
    }
    return read_distinct(spark, data_dir, "career_stats").withColumnsRenamed(
        column_mapping
    )


def _match_and_enrich_drivers(
    star: Star, summaries: DataFrame, output_dir: str | None
) -> DataFrame:
    drivers = star.dimension(DRIVER)
    path = output_path(star.spark, output_dir, "career_matches")
    matches = write_table(matching.match_summaries(drivers, summaries), path)
    if problem_counts := dict(
        matches.dropna(subset="problem").groupBy("problem").count().collect()
    ):
        logger.warning(
            "Career summaries without a driver, listed in %s: %s", path, problem_counts
        )
    return matching.enrich_drivers(drivers, matches)


def championship_with_sprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sprint points to the season standings, and show how they change the ranks."""
    return careers.championship_with_sprints(RawStar(spark, data_dir))


def driver_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every driver's career totals and win and podium rates."""
    return careers.career_summary(open_star(spark, data_dir))


def career_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each external career summary to a driver, or report why it is unmatched."""
    return matching.match_summaries(
        RawStar(spark, data_dir).dimension(DRIVER),
        _read_career_summaries(spark, data_dir),
    )


def career_stats_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich drivers with external career statistics, and write the match result for each summary."""
    return _match_and_enrich_drivers(
        RawStar(spark, data_dir), _read_career_summaries(spark, data_dir), output_dir
    )


def enrich_drivers(
    spark: SparkSession,
    data_dir: str,
    summaries_csv: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Enrich drivers like `career_stats_enrichment`, from any CSV with `driver_name` and `driver_nationality`."""
    return _match_and_enrich_drivers(
        open_star(spark, data_dir), scan_csv(spark, summaries_csv).rows, output_dir
    )


def career_match_review(
    spark: SparkSession, data_dir: str, max_edits: int = matching.MAX_EDITS
) -> DataFrame:
    """Suggest fuzzy matches for career summaries whose name matches no driver."""
    return matching.suggest_drivers(
        RawStar(spark, data_dir).dimension(DRIVER),
        _read_career_summaries(spark, data_dir),
        max_edits,
    )


def driver_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each driver's career into spells of consecutive results for one team."""
    return careers.team_spells(open_star(spark, data_dir))


def circuit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare circuits by DNF rate and by how strongly grid position predicts finishing position."""
    return circuits.circuit_profile(open_star(spark, data_dir))


def approx_distinct_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches per country and season, and estimate distinct driver counts from them."""
    sketches = circuits.driver_sketches(open_star(spark, data_dir))
    return circuits.distinct_drivers(
        write_table(sketches, output_path(spark, output_dir, "driver_sketches"))
    )


def approx_lap_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lap time quantiles per circuit and season."""
    return circuits.lap_time_quantiles(
        _read_laps(spark, data_dir), RawStar(spark, data_dir).dimension(RACE)
    )


def qualifying_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each qualifying time's gap to the fastest car and to the fastest teammate."""
    return pace.qualifying_gaps(open_star(spark, data_dir))


def qualifying_vs_race_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each car's best qualifying lap with its median race lap."""
    return pace.qualifying_vs_race_pace(
        read_raw(spark, data_dir, "qualifying"), _read_laps(spark, data_dir)
    )


def lap_position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each car's laps led and the positions it gained and lost between laps."""
    return pace.lap_position_changes(
        read_raw(spark, data_dir, "lap_times"), read_raw(spark, data_dir, "pit_stops")
    )


def stint_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each car's mean lap time and pace degradation per stint."""
    return pace.stint_pace(
        read_raw(spark, data_dir, "lap_times"), read_raw(spark, data_dir, "pit_stops")
    )


def pit_stop_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pit stop durations per team and season, adjusted for each race's pit lane length."""
    return pace.pit_stop_performance(
        _read_pit_stops(spark, data_dir), RawStar(spark, data_dir)
    )


def teammate_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate network, within which drivers can be compared."""
    return network.teammate_components(open_star(spark, data_dir))


def teammate_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops from each driver to the nearest champion in the teammate network."""
    return network.teammate_separation(open_star(spark, data_dir))


def teammate_strength_rating(
    spark: SparkSession, data_dir: str, iterations: int = ratings.STRENGTH_ITERATIONS
) -> DataFrame:
    """Rate drivers by head-to-head results against teammates, which controls for the car."""
    return ratings.teammate_strength(open_star(spark, data_dir), iterations)


def driver_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's Elo rating, updated once per season."""
    return ratings.elo_ratings(open_star(spark, data_dir))
