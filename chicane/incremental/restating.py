"""Point-in-time results and standings. Revisions issued after the as-of timestamp are ignored."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    to_date,
    year,
)

from chicane.functions.outcomes import is_win
from chicane.incremental.revisions import (
    PRECEDENCE_COLUMNS,
    original_versions,
    revised_versions,
)
from chicane.operators.ranking import with_ranks
from chicane.operators.selection import last_per_group
from chicane.sources.storage import materialize
from chicane.warehouse.schema import RESULTS, to_points
from chicane.warehouse.star import Star


def versions_as_of(
    results: DataFrame, revisions: DataFrame, timestamps: Collection[str]
) -> DataFrame:
    """Return raw result versions with a `moments` array of the `timestamps` at which each was valid.

    Most results are never revised, and these produce a single row regardless of the number of timestamps.
    """
    as_of_timestamps = array_distinct(
        lit(list(timestamps)).cast("array<timestamp_ntz>")
    )
    revised = revised_versions(revisions)
    issued_versions = revised.withColumn("as_of", explode(as_of_timestamps)).where(
        col("issued_at") <= col("as_of")
    )
    active_versions = last_per_group(
        issued_versions, ["result_id", "as_of"], PRECEDENCE_COLUMNS
    ).where(~col("deleted"))

    first_revision_times = revised.groupBy("result_id").agg(
        F.min("issued_at").alias("replaced_at")
    )
    pre_revision_timestamps = F.filter(
        as_of_timestamps,
        lambda ts: col("replaced_at").isNull() | (ts < col("replaced_at")),
    )
    originals = (
        original_versions(results)
        .join(first_revision_times, "result_id", "left")
        .withColumn("moments", pre_revision_timestamps)
    )
    return originals.drop("replaced_at").unionByName(
        active_versions.withColumn("moments", array("as_of")).drop("as_of")
    )


def standings(versions: DataFrame, star: Star) -> DataFrame:
    """Compute driver standings per season at each `versions_as_of` timestamp, counting only races held by then.

    A race with a null date is included from the start of its year.
    """
    entries = star.attach(versions, *RESULTS.requires).withColumn(
        "as_of", explode("moments")
    )
    is_race_held = coalesce(
        col("race_date") <= to_date("as_of"), col("year") <= year("as_of")
    )
    season_totals = (
        entries.where(is_race_held)
        .groupBy("as_of", "year", "driver_id")
        .agg(
            count("*").alias("entries"),
            count_if(is_win(col("position_order"))).alias("wins"),
            coalesce(F.sum(to_points(col("points"))), lit(0))
            .cast("double")
            .alias("points"),
        )
    )
    return with_ranks(
        materialize(season_totals), ["as_of", "year"], {"championship_rank": "points"}
    )
