"""Denormalize the star schema to one row per result, available as a view, Parquet or CSV."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from chicane.functions.outcomes import dashboard_status_class, places_gained_from_grid
from chicane.sources.csv_files import read_csv, write_csv
from chicane.sources.storage import (
    rebalance_by,
    is_file,
    read_table,
    to_ddl_schema,
    touch,
    write_table,
)
from chicane.warehouse.integrity import IntegrityError
from chicane.warehouse.schema import (
    CIRCUIT,
    CONSTRUCTOR,
    DIMENSIONS,
    DRIVER,
    RACE,
    STATUS,
)
from chicane.warehouse.star import Star

logger = logging.getLogger(__name__)

VIEW_NAME = "dashboard_results"
_MARKER_FILE = "_EXTRACT"

EXTRACT_TYPES = {
    "result_id": "bigint",
    "driver_name": "string",
    "driver_nationality": "string",
    "constructor_name": "string",
    "constructor_nationality": "string",
    "circuit_name": "string",
    "circuit_country": "string",
    "year": "int",
    "round": "int",
    "race_date": "date",
    "race_name": "string",
    "grid": "int",
    "finish_position": "int",
    "points": "double",
    "laps": "int",
    "status": "string",
    "status_category": "string",
    "grid_delta": "int",
}
EXTRACT_SCHEMA = to_ddl_schema(EXTRACT_TYPES)


def flat_view(star: Star, *extra_columns: str) -> DataFrame:
    """Return the results that match all five dimensions, with the extract columns and `extra_columns`.

    Pit-lane starts are included with a null `grid_delta`. Points remain exact decimals.
    """
    return _select_extract_columns(star.results(*DIMENSIONS), *extra_columns)


def _select_extract_columns(results: DataFrame, *extra_columns: str) -> DataFrame:
    derived_columns = {
        "finish_position": col("position_order"),
        "status_category": dashboard_status_class(col("status")),
        "grid_delta": places_gained_from_grid(col("grid"), col("position_order")),
    }
    return results.withColumns(derived_columns).select(*EXTRACT_TYPES, *extra_columns)


def cast_to_extract_schema(view: DataFrame) -> DataFrame:
    """Select and cast the view's columns to match the extract schema."""
    return view.select(
        *(col(name).cast(dtype) for name, dtype in EXTRACT_TYPES.items())
    )


def write_typed_extract(star: Star, path: str) -> DataFrame:
    """Register the flat view as temp view `VIEW_NAME` and overwrite the Parquet extract, partitioned by year."""
    flat_view(star).createOrReplaceTempView(VIEW_NAME)
    # Rebalance by year before adding status, circuit and derived columns to keep the shuffled rows narrow.
    rebalanced = rebalance_by(star.results(RACE, CONSTRUCTOR, DRIVER), "year")
    view = _select_extract_columns(star.with_members(rebalanced, STATUS, CIRCUIT))
    observation = Observation()
    observed_df = cast_to_extract_schema(view).observe(
        observation, count("*").alias("rows")
    )
    extract_df = write_table(observed_df, path, partition_by=["year"])
    view_count = observation.get["rows"]
    extract_count = extract_df.count()
    if view_count != extract_count:
        raise IntegrityError(
            f"The extract in {path} has {extract_count} rows, but the view has {view_count}"
        )
    touch(star.spark, f"{path}/{_MARKER_FILE}")
    logger.info("Wrote %d rows to the extract in %s", extract_count, path)
    return extract_df


def is_typed_extract(spark: SparkSession, path: str) -> bool:
    """Return whether `path` holds an extract written and validated by `write_typed_extract`."""
    return is_file(spark, f"{path}/{_MARKER_FILE}")


def read_typed_extract(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, EXTRACT_SCHEMA, path).select(*EXTRACT_TYPES)


def write_csv_extract(view: DataFrame, path: str) -> int:
    """Overwrite the CSV extract of the flat view and return the number of rows exported."""
    observation = Observation()
    write_csv(
        cast_to_extract_schema(view).observe(observation, count("*").alias("rows")),
        path,
    )
    logger.info("Exported %d rows as CSV to %s", observation.get["rows"], path)
    return observation.get["rows"]


def read_csv_extract(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, EXTRACT_SCHEMA, path)
