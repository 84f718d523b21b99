"""Append batches of results to a fact table while keeping existing surrogate keys stable."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from chicane.operators.numbering import number_rows
from chicane.session import run_concurrently
from chicane.sources.publishing import AppendTable
from chicane.sources.storage import Workspace
from chicane.warehouse.schema import RACE, RESULTS, Table
from chicane.warehouse.tables import KeyMaps, build_facts, dimension_ids, match_facts

logger = logging.getLogger(__name__)


def load_persistent_key_maps(
    spark: SparkSession, data_dir: str, keys_dir: str
) -> KeyMaps:
    """Return the surrogate key maps for the results' dimensions, persisted in `keys_dir` so stored facts stay valid.

    The first call assigns the same keys as a full load. Dimension members that arrive later get the next
    available key, even if their natural key sorts before existing ones.
    """

    def update_key_map(table: Table) -> DataFrame:
        key_table = AppendTable(
            spark, f"{keys_dir}/{table.name}", f"{table.key} bigint, {table.id} bigint"
        )
        new_ids = dimension_ids(spark, data_dir, table)
        existing_count = 0
        if key_table.batches():
            existing_keys = key_table.read()
            new_ids = new_ids.join(existing_keys, table.id, "left_anti")
            existing_count = existing_keys.count()
            if new_ids.isEmpty():
                return existing_keys
        key_table.append(
            number_rows(new_ids, table.id, table.key, existing_count + 1),
            key_table.last_batch() + 1,
        )
        return key_table.read()

    return run_concurrently(spark, update_key_map, RESULTS.links)


class IncrementalFactTable:
    """Append-only `fact_race_results` table, with a `load_no` column identifying the load that wrote each row."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = AppendTable(spark, path, f"{RESULTS.schema}, load_no int")

    def read(self) -> DataFrame:
        return self._table.read()

    def loads(self) -> int:
        """Return the number of committed loads."""
        return len(self._table.batches())

    def append(
        self, batch: DataFrame, key_maps: KeyMaps, races: DataFrame | None = None
    ) -> None:
        """Append the new raw results in `batch` as the next load, assigning surrogate keys after the current maximum.

        If `races` is given, only results with a matching `race_key` are loaded. Loads are atomic. After the
        initial load, a batch with no new results doesn't create a load.
        """
        existing_facts = self.read()
        load_no = self.loads() + 1
        max_key = existing_facts.agg(F.max(RESULTS.key)).first()[0] or 0
        with Workspace(self._spark, "ledger") as workspace:
            matched, _ = match_facts(batch, RESULTS, key_maps, workspace)
            if races is not None:
                matched = matched.join(races, RACE.key, "left_semi")
            new_results, new_count = workspace.save_and_count(
                matched.join(existing_facts, RESULTS.id, "left_anti")
            )
            logger.info("The delivery holds %d new results", new_count)
            if new_count or load_no == 1:
                facts = build_facts(batch, RESULTS, new_results, first_key=max_key + 1)
                self._table.append(facts.withColumn("load_no", lit(load_no)), load_no)
