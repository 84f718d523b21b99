"""Apply result revisions: penalties, appeals, deletes and late-arriving results.

The most recently issued revision of a result takes precedence, with ties broken by the higher revision id.
The final table is the same regardless of the feed's arrival order or batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from chicane.operators.running import Ordering, Total, with_running
from chicane.operators.selection import last_per_group
from chicane.operators.skew import get_max_group_size
from chicane.sources.publishing import UpsertTable

# Source-to-target name mapping for the columns that identify a result or that a revision overwrites.
RESULT_COLUMNS = {
    "resultid": "result_id",
    "raceid": "race_id",
    "driverid": "driver_id",
    "constructorid": "constructor_id",
    "grid": "grid",
    "positionorder": "position_order",
    "points": "points",
    "laps": "laps",
    "statusid": "status_id",
}

VERSION_SCHEMA = """result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, grid int,
    position_order int, points double, laps int, status_id bigint,
    revision_id bigint, issued_at timestamp_ntz, deleted boolean"""

PRECEDENCE_COLUMNS = ["issued_at", "revision_id"]


def original_versions(results: DataFrame) -> DataFrame:
    """Deduplicate raw results by id and conform them to `VERSION_SCHEMA`."""
    return (
        results.select(*RESULT_COLUMNS)
        .dropDuplicates(["resultid"])
        .withColumnsRenamed(RESULT_COLUMNS)
        .withColumns(
            {
                "revision_id": lit(None).cast("bigint"),
                "issued_at": lit(None).cast("timestamp_ntz"),
                "deleted": lit(False),
            }
        )
    )


def revised_versions(revisions: DataFrame) -> DataFrame:
    """Conform raw revisions to `VERSION_SCHEMA` without deduplicating them."""
    selected = revisions.select(
        *RESULT_COLUMNS, col("revisionid").alias("revision_id"), "issued_at", "deleted"
    )
    return selected.withColumnsRenamed(RESULT_COLUMNS)


def latest_versions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each revised result."""
    return last_per_group(
        revised_versions(revisions), ["result_id"], PRECEDENCE_COLUMNS
    )


class VersionedResultsTable:
    """A persisted results table that applies revisions as upserts.

    Deleted results remain in `versions` as tombstones, so that an older, late-arriving revision
    can't restore them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.versions = UpsertTable(spark, path, VERSION_SCHEMA, keys=["result_id"])

    def start(self, results: DataFrame) -> None:
        """Overwrite the table with raw, unrevised results."""
        self.versions.replace(original_versions(results))

    def changes(self, revisions: DataFrame) -> DataFrame:
        """Return the `old` and `new` versions of each result that a merge would change. `old` is null for inserts."""
        source = latest_versions(revisions)
        target = self.versions.read(matching=revised_versions(revisions))
        joined = source.select("result_id", struct("*").alias("new")).join(
            target.select("result_id", struct("*").alias("old")), "result_id", "left"
        )
        old_precedence, new_precedence = (
            struct(*(f"{side}.{name}" for name in PRECEDENCE_COLUMNS))
            for side in ("old", "new")
        )
        return joined.where(
            col("old.revision_id").isNull() | (new_precedence > old_precedence)
        ).select("old", "new")

    def merge(self, revisions: DataFrame) -> None:
        """Upsert raw revisions, writing only the results that changed."""
        self.versions.upsert(self.changes(revisions).select("new.*"))

    def read(self) -> DataFrame:
        """Return the current, non-deleted results with their last applied `revision_id` (null if unrevised)."""
        return self.versions.read().where(~col("deleted")).drop("issued_at", "deleted")


def result_history(results: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of the results. Each version is valid from its issue time until the next version's.

    Version 0 is the original result and has a null `valid_from`.
    """
    revised = revised_versions(revisions).dropDuplicates(["revision_id"])
    since_epoch = col("issued_at") - lit("1970-01-01").cast("timestamp_ntz")
    with_micros = revised.withColumn(
        "issued_micros", (since_epoch.cast("decimal(19,6)") * 1_000_000).cast("bigint")
    )
    issue_order = Ordering(["result_id"], [], "issued_micros", ties=["revision_id"])
    max_group_size = get_max_group_size(revisions, "resultid")
    numbered = with_running(
        with_micros, issue_order, {"version": Total(lit(1))}, max_group_size
    )

    versions = (
        original_versions(results)
        .withColumn("version", lit(0))
        .unionByName(numbered.drop("issued_micros"))
    )
    end_times = numbered.select(
        "result_id",
        (col("version") - 1).alias("version"),
        col("issued_at").alias("valid_to"),
    )
    return versions.join(end_times, ["result_id", "version"], "left").select(
        "result_id",
        col("version").cast("int"),
        "revision_id",
        col("issued_at").alias("valid_from"),
        "valid_to",
        "position_order",
        "points",
        "status_id",
        col("deleted").alias("is_deleted"),
        (col("valid_to").isNull() & ~col("deleted")).alias("is_current"),
    )


def results_as_of(history: DataFrame, timestamp: str) -> DataFrame:
    """Return the non-deleted `result_history` rows that were valid at `timestamp` (`YYYY-MM-DD HH:MM:SS`)."""
    as_of = lit(timestamp).cast("timestamp_ntz")
    has_started = col("valid_from").isNull() | (col("valid_from") <= as_of)
    not_expired = col("valid_to").isNull() | (col("valid_to") > as_of)
    return history.where(has_started & not_expired & ~col("is_deleted"))
