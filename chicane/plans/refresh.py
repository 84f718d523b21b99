"""Full refresh of all layers: processed tables, warehouse, feature table and dashboard extracts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chicane.dashboards.extract import (
    read_csv_extract,
    read_typed_extract,
    write_csv_extract,
    write_typed_extract,
)
from chicane.features.store import write_feature_store
from chicane.ingest.cleaning import clean_tables
from chicane.operators.combine import union_all
from chicane.operators.profiling import row_counts
from chicane.plans.load import load_warehouse
from chicane.session import run_concurrently, get_unset_defaults, overridden
from chicane.sources.raw import read_raw
from chicane.sources.storage import list_names, touch
from chicane.warehouse.schema import TABLES
from chicane.warehouse.star import StoredStar, open_published_star

logger = logging.getLogger(__name__)

# A refresh writes the full history to Parquet four times, so better compression than Snappy is worth the CPU time.
_STORAGE_DEFAULTS = {"spark.sql.parquet.compression.codec": "zstd"}


class RefreshPipeline:
    """Builds four layers under `output_dir` from the raw tables in `data_dir`.

    Each stage reads only the previous stage's output and overwrites its own, so a run
    that was interrupted at any point can safely be restarted.
    """

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._progress_dir = f"{output_dir}/_runs"
        self.processed_dir = f"{output_dir}/processed"
        self.warehouse_dir = f"{output_dir}/warehouse"
        self.features_path = f"{output_dir}/features/feature_store"
        self.typed_extract_path = f"{output_dir}/extract/typed_extract"
        self.csv_extract_path = f"{output_dir}/extract/csv_extract"

    def run(self, run_id: str | None = None) -> None:
        """Run the stages in order. Restarting with the same `run_id` skips completed stages."""
        completed_stages = (
            list_names(self._spark, f"{self._progress_dir}/{run_id}") if run_id else []
        )
        for stage in (self.clean, self.load, self.publish):
            if stage.__name__ in completed_stages:
                logger.info(
                    "Run %s has already finished the stage %s", run_id, stage.__name__
                )
                continue
            with overridden(
                self._spark, get_unset_defaults(self._spark, _STORAGE_DEFAULTS)
            ):
                stage()
            if run_id:
                touch(self._spark, f"{self._progress_dir}/{run_id}/{stage.__name__}")

    def clean(self) -> None:
        clean_tables(self._sources(self._data_dir), self.processed_dir)

    def load(self) -> None:
        load_warehouse(self._spark, self.processed_dir, self.warehouse_dir)

    def publish(self) -> None:
        run_concurrently(
            self._spark,
            lambda write: write(self._warehouse()),
            [self._write_features, self._write_extracts],
        )

    def reconciliation(self) -> DataFrame:
        """Return (`layer`, `table_name`, `row_count`) for every table, counted from the stored files."""
        tables_by_layer = {
            "processed": self._sources(self.processed_dir),
            "warehouse": self._warehouse().tables(),
            "features": {"feature_store": self._spark.read.parquet(self.features_path)},
            "extract": {
                "typed_extract": read_typed_extract(
                    self._spark, self.typed_extract_path
                ),
                "csv_extract": read_csv_extract(self._spark, self.csv_extract_path),
            },
        }
        count_dfs = (
            row_counts(tables).select(lit(layer).alias("layer"), "*")
            for layer, tables in tables_by_layer.items()
        )
        return union_all(count_dfs)

    def _write_features(self, star: StoredStar) -> None:
        write_feature_store(star, self.features_path)

    def _write_extracts(self, star: StoredStar) -> None:
        write_csv_extract(
            write_typed_extract(star, self.typed_extract_path), self.csv_extract_path
        )

    def _sources(self, source_dir: str) -> dict[str, DataFrame]:
        return {
            table.source: read_raw(self._spark, source_dir, table.source)
            for table in TABLES
        }

    def _warehouse(self) -> StoredStar:
        star = open_published_star(self._spark, self.warehouse_dir)
        if star is None:
            raise FileNotFoundError(
                f"No warehouse has been published in {self.warehouse_dir}"
            )
        return star
