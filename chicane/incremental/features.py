"""Incrementally refresh season features, recomputing only the driver seasons affected by revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chicane.features.base import classified_results
from chicane.features.season import (
    DRIVER_SEASON,
    grid_gain,
    reliability,
    rolling_form,
    with_features,
)
from chicane.incremental.revisions import VERSION_SCHEMA, VersionedResultsTable
from chicane.operators.combine import join_groups
from chicane.operators.skew import get_max_group_size
from chicane.sources.publishing import UpsertTable
from chicane.sources.storage import Workspace, empty_table
from chicane.warehouse.schema import CONSTRUCTOR, DRIVER, RACE, STATUS, to_points
from chicane.warehouse.star import Star

_INPUT_COLUMNS = [
    "result_id",
    "driver_key",
    "year",
    "race_date",
    "grid",
    "position_order",
    "points",
    "status",
]

_SCHEMA = """result_id bigint, driver_key bigint, year int, race_date date, grid int, position_order int,
    points double, status string,
    rolling_form_index double, reliability_rate double, grid_delta_running_avg double, recomputed boolean"""


class SeasonFeatureTable:
    """Persisted season features. Input columns are stored alongside them, so a refresh doesn't scan the fact table."""

    def __init__(self, star: Star, path: str) -> None:
        self._star = star
        self._table = UpsertTable(star.spark, path, _SCHEMA, keys=["result_id"])
        self._applied = VersionedResultsTable(star.spark, f"{path}/applied_revisions")

    def exists(self) -> bool:
        return self._table.last_batch() >= 0

    def read(self) -> DataFrame:
        return self._table.read()

    def build(self) -> None:
        """Overwrite the table with features computed from the unrevised results."""
        if self._applied.versions.last_batch() >= 0:
            self._applied.versions.replace(
                empty_table(self._star.spark, VERSION_SCHEMA)
            )
        inputs = classified_results(self._star, keys=[DRIVER]).select(_INPUT_COLUMNS)
        self._table.replace(
            _compute_features(
                inputs, self._star.most_results_per(DRIVER), recomputed=False
            )
        )

    def refresh(self, revisions: DataFrame) -> None:
        """Apply raw revisions in any order or batching, ignoring those superseded by an already applied revision.

        A driver season is recomputed if it contains a revised result before or after the update. Revisions are
        marked as applied in the final step, so an interrupted refresh is safe to retry.
        """
        season_keys = list(DRIVER_SEASON.group)
        stored_inputs = self.read().select(_INPUT_COLUMNS)

        with Workspace(self._star.spark, "refresh") as workspace:
            changes, change_count = workspace.save_and_count(
                self._applied.changes(revisions).select("new.*")
            )
            if not change_count:
                return
            revised_ids = changes.select("result_id")
            active_versions = changes.where(~col("deleted"))
            enriched = self._star.attach(
                active_versions, RACE, DRIVER, CONSTRUCTOR, STATUS, keys=[DRIVER]
            )
            new_rows = workspace.save(
                enriched.withColumn(
                    "points", to_points(col("points")).cast("double")
                ).select(_INPUT_COLUMNS)
            )
            old_rows = workspace.save(
                stored_inputs.join(revised_ids, "result_id", "left_semi")
            )
            affected_seasons = (
                old_rows.unionByName(new_rows).select(season_keys).distinct()
            )
            unchanged_rows = join_groups(
                stored_inputs, affected_seasons, season_keys, "left_semi"
            ).join(revised_ids, "result_id", "left_anti")
            inputs = workspace.save(unchanged_rows.unionByName(new_rows))
            self._table.upsert(
                _compute_features(
                    inputs, get_max_group_size(inputs, *season_keys), recomputed=True
                ),
                removed=old_rows.join(new_rows, "result_id", "left_anti"),
            )
            self._applied.versions.upsert(changes)


def _compute_features(
    df: DataFrame, max_group_size: int, recomputed: bool
) -> DataFrame:
    features = with_features(
        df, rolling_form(), reliability(), grid_gain(), largest_group=max_group_size
    )
    return features.withColumn("recomputed", lit(recomputed))
