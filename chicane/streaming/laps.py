"""Live timing leaderboard built from the lap stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from chicane.analysis.pace import CAR_KEY, timed_laps
from chicane.streaming.runner import deduplicate_stream, upsert_aggregates


def maintain_lap_leaderboard(stream_df: DataFrame, output_dir: str) -> DataFrame:
    """Maintain each car's latest lap, position, best lap and total time from the raw lap stream."""
    # The minimum (time, lap) struct is the fastest lap, with ties broken by the earliest lap.
    best_lap = F.min(when(col("lap_ms").isNotNull(), struct("lap_ms", "lap")))
    leaderboard_df = (
        deduplicate_stream(timed_laps(stream_df), [*CAR_KEY, "lap"])
        .groupBy(*CAR_KEY)
        .agg(
            count("*").alias("laps_seen"),
            F.max("lap").alias("last_lap"),
            max_by("position", "lap").alias("position"),
            best_lap["lap_ms"].alias("best_lap_ms"),
            best_lap["lap"].alias("best_lap"),
            F.sum("lap_ms").alias("total_ms"),
        )
    )
    return upsert_aggregates(leaderboard_df, output_dir, CAR_KEY)
