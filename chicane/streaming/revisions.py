"""Consumers of the raw revision stream. Each stores its tables and checkpoint in `output_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from chicane.incremental.revisions import VersionedResultsTable
from chicane.sources.publishing import UpsertTable
from chicane.sources.storage import Workspace, to_ddl_schema
from chicane.streaming.runner import deduplicate_stream, upsert_aggregates, run_batches
from chicane.warehouse.schema import CONSTRUCTOR, DRIVER, RACE, to_points
from chicane.warehouse.star import Star

LATE_AFTER_SECONDS = 3600

_TEAM_SEASON_KEYS = ["constructor_id", "year"]
_TOTAL_TYPES = {
    "entries_before": "bigint",
    "points_before": "decimal(28,2)",
    "entries": "bigint",
    "points": "decimal(28,2)",
}
_STANDINGS_SCHEMA = to_ddl_schema(
    {"constructor_id": "bigint", "year": "int"} | _TOTAL_TYPES
)


def _compute_signed_contributions(versions_df: DataFrame, star: Star) -> DataFrame:
    """Return each non-deleted version's contribution to its team's season totals, multiplied by `sign`."""
    active_df = star.attach(
        versions_df.where(~col("deleted")), RACE, DRIVER, CONSTRUCTOR
    )
    signed_points = to_points(col("points")) * col("sign")
    return active_df.select(
        *_TEAM_SEASON_KEYS, col("sign").alias("entries"), signed_points.alias("points")
    )


def _sum_by_team_season(df: DataFrame) -> DataFrame:
    totals = (
        coalesce(F.sum(name), lit(0)).cast(dtype).alias(name)
        for name, dtype in _TOTAL_TYPES.items()
    )
    return df.groupBy(_TEAM_SEASON_KEYS).agg(*totals)


def maintain_revised_standings(
    stream_df: DataFrame, results_df: DataFrame, star: Star, output_dir: str
) -> DataFrame:
    """Incrementally apply revisions to team standings, retaining the original totals for comparison.

    Each micro-batch retracts the old contribution of every changed result and adds the new one.
    The raw `results_df` is read only on the first run.
    """
    results_table = VersionedResultsTable(star.spark, f"{output_dir}/results")
    standings = UpsertTable(
        star.spark, f"{output_dir}/table", _STANDINGS_SCHEMA, _TEAM_SEASON_KEYS
    )
    if standings.last_batch() < 0:
        results_table.start(results_df)
        baseline_df = _compute_signed_contributions(
            results_table.versions.read().withColumn("sign", lit(1)), star
        )
        baseline_columns = {
            "entries_before": col("entries"),
            "points_before": col("points"),
        }
        standings.replace(
            _sum_by_team_season(baseline_df.withColumns(baseline_columns))
        )

    def apply_revisions(revisions_df: DataFrame, batch: int) -> None:
        with Workspace(star.spark, "batch") as workspace:
            changes_df = workspace.save(results_table.changes(revisions_df))
            retractions_df = changes_df.select("old.*", lit(-1).alias("sign"))
            additions_df = changes_df.select("new.*", lit(1).alias("sign"))
            deltas_df = workspace.save(
                _compute_signed_contributions(
                    retractions_df.unionByName(additions_df), star
                )
            )
            current_df = standings.read(matching=deltas_df)
            # Upsert the standings first. If the job stops between the two writes, the replay finds the
            # results unchanged, recomputes the same changes, and skips the committed standings batch.
            standings.upsert(
                _sum_by_team_season(
                    current_df.unionByName(deltas_df, allowMissingColumns=True)
                ),
                batch=batch,
            )
            results_table.versions.upsert(changes_df.select("new.*"), batch=batch)

    run_batches(stream_df.drop("note"), output_dir, apply_revisions)
    standings_df = standings.read().where(
        (col("entries_before") > 0) | (col("entries") > 0)
    )
    return standings_df.withColumns(
        {name: col(name).cast("double") for name in ("points_before", "points")}
    )


def maintain_daily_revision_stats(stream_df: DataFrame, output_dir: str) -> DataFrame:
    """Maintain daily revision counts, deletions and delivery delays. Late revisions update their issue date."""
    delay = (col("received_at") - col("issued_at")).cast("decimal(19,6)")
    issue_day = col("issued_at").cast("date")
    revisions_df = stream_df.select(
        "revisionid", issue_day.alias("issue_day"), "deleted", delay.alias("delay")
    )
    daily_stats_df = (
        deduplicate_stream(revisions_df, ["revisionid"])
        .groupBy("issue_day")
        .agg(
            count("*").alias("revisions"),
            count_if("deleted").alias("removals"),
            count_if(col("delay") > LATE_AFTER_SECONDS).alias("late_revisions"),
            F.max("delay").cast("double").alias("max_delay_seconds"),
        )
    )
    return upsert_aggregates(daily_stats_df, output_dir, ["issue_day"])
