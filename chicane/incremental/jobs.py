"""Jobs that write a table and then update it incrementally. `data_dir` contains the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chicane.incremental import restating, revisions
from chicane.incremental.append import IncrementalFactTable, load_persistent_key_maps
from chicane.incremental.features import SeasonFeatureTable
from chicane.operators.selection import Members, where_between
from chicane.sources.raw import read_raw
from chicane.sources.storage import output_path, write_table
from chicane.warehouse.schema import RACE
from chicane.warehouse.star import RawStar

REPORTING_TIMESTAMPS = (
    "2017-08-27 23:00:00",
    "2023-04-23 23:00:00",
    "2024-12-31 23:00:00",
)


def season_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_loaded_season: int = 2023,
) -> DataFrame:
    """Load results through `last_loaded_season`, then append a batch that overlaps the initial load.

    Already loaded results are skipped, so their rows and surrogate keys are unchanged. Each subsequent run
    against the same directory appends any new results as another load.
    """
    results = read_raw(spark, data_dir, "results")
    races = read_raw(spark, data_dir, "races")
    target_dir = output_path(spark, output_dir, "appended_results")
    key_maps = load_persistent_key_maps(spark, data_dir, f"{target_dir}/keys")
    fact_table = IncrementalFactTable(spark, f"{target_dir}/table")
    race_seasons = key_maps[RACE].join(
        races.select(col("raceid").alias("race_id"), "year"), "race_id"
    )
    if not fact_table.loads():
        fact_table.append(
            results,
            key_maps,
            where_between(race_seasons, "year", high=last_loaded_season),
        )
    fact_table.append(results, key_maps)

    facts = fact_table.read().join(race_seasons, "race_key")
    return facts.select(
        "result_key", "result_id", "year", col("points").cast("double"), "load_no"
    )


def result_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the results, then merge penalties, deletes and late-arriving results from the revision feed."""
    table = revisions.VersionedResultsTable(
        spark, output_path(spark, output_dir, "revised_results")
    )
    table.start(read_raw(spark, data_dir, "results"))
    table.merge(read_raw(spark, data_dir, "result_revisions"))
    return table.read()


def result_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of the results: one row per version, with its validity interval."""
    results = read_raw(spark, data_dir, "results")
    revision_feed = read_raw(spark, data_dir, "result_revisions")
    history = revisions.result_history(results, revision_feed)
    return write_table(history, output_path(spark, output_dir, "result_history"))


def feature_store_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the season feature table if it doesn't exist, then recompute the driver seasons affected by revisions."""
    table = SeasonFeatureTable(
        RawStar(spark, data_dir), output_path(spark, output_dir, "season_features")
    )
    if not table.exists():
        table.build()
    table.refresh(read_raw(spark, data_dir, "result_revisions"))
    return table.read().drop("race_date", "grid", "position_order", "points", "status")


def standings_as_of(
    spark: SparkSession, data_dir: str, moments: Members = REPORTING_TIMESTAMPS
) -> DataFrame:
    """Compute every season's driver standings as of each timestamp in `moments` (`YYYY-MM-DD HH:MM:SS`)."""
    results = read_raw(spark, data_dir, "results")
    revision_feed = read_raw(spark, data_dir, "result_revisions")
    return restating.standings(
        restating.versions_as_of(results, revision_feed, moments),
        RawStar(spark, data_dir),
    )
