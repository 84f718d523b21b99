"""Jobs that load a single warehouse table or run data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from chicane.operators import profiling
from chicane.operators.combine import union_all
from chicane.sources.raw import HISTORY_TABLES, read_raw
from chicane.sources.storage import Workspace, output_path, write_table
from chicane.warehouse import integrity
from chicane.warehouse.schema import (
    CIRCUIT,
    CONSTRUCTOR,
    DRIVER,
    FACTS,
    QUALIFYING,
    RACE,
    RESULTS,
    STATUS,
    TABLES,
    Table,
)
from chicane.warehouse.star import open_star
from chicane.warehouse.tables import (
    build_dimension,
    build_facts,
    key_ledger,
    key_maps,
    match_facts,
)


def _load_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: Table
) -> DataFrame:
    dim_df = build_dimension(
        read_raw(spark, data_dir, table.source),
        table,
        key_maps(spark, data_dir, table.links),
    )
    return write_table(dim_df, output_path(spark, output_dir, table.name))


def _load_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: Table
) -> DataFrame:
    raw_df = read_raw(spark, data_dir, table.source)
    with Workspace(spark, "ledger") as workspace:
        matched_df, _ = match_facts(
            raw_df, table, key_maps(spark, data_dir, table.links), workspace
        )
        return write_table(
            build_facts(raw_df, table, matched_df),
            output_path(spark, output_dir, table.name),
        )


def dim_driver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the driver dimension. Drivers with the same name remain separate rows."""
    return _load_dimension(spark, data_dir, output_dir, DRIVER)


def dim_constructor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the constructor (team) dimension."""
    return _load_dimension(spark, data_dir, output_dir, CONSTRUCTOR)


def dim_circuit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the circuit dimension, with coordinates and altitude."""
    return _load_dimension(spark, data_dir, output_dir, CIRCUIT)


def dim_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the finishing status dimension."""
    return _load_dimension(spark, data_dir, output_dir, STATUS)


def dim_race(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the race dimension. Races at unknown circuits are kept with a null circuit key."""
    return _load_dimension(spark, data_dir, output_dir, RACE)


def fact_race_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the race results fact table and log how many rows had no matching race, driver or constructor."""
    return _load_facts(spark, data_dir, output_dir, RESULTS)


def fact_qualifying(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the qualifying fact table, with surrogate keys and session times in milliseconds."""
    return _load_facts(spark, data_dir, output_dir, QUALIFYING)


def unmatched_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact rows a load would drop, with their failed dimension lookups, so they can be corrected."""
    dimension_keys = key_maps(spark, data_dir, RESULTS.links)

    def find_unmatched(table: Table) -> DataFrame:
        keyed_df = key_ledger(
            read_raw(spark, data_dir, table.source), table, dimension_keys
        )
        failed_lookups = [
            when(col(dimension.key).isNull(), dimension.entity)
            for dimension in table.requires
        ]
        return keyed_df.where(~col("matched")).select(
            lit(table.name).alias("table_name"),
            col(table.id).alias("fact_id"),
            *(dimension.id for dimension in table.requires),
            concat_ws(",", *failed_lookups).alias("unmatched"),
        )

    return union_all(find_unmatched(table) for table in FACTS)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each warehouse table. For raw input, count the rows a load would produce."""
    star = open_star(spark, data_dir)
    tables = {
        table.name: star.facts(table) if table.requires else star.table(table)
        for table in TABLES
    }
    return profiling.row_counts(tables)


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned values for each foreign key in the raw tables."""
    return integrity.raw_orphans(
        {name: read_raw(spark, data_dir, name) for name in HISTORY_TABLES}
    )


def grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List races where a driver has multiple results or a constructor has more than two cars."""
    return integrity.grain_findings(open_star(spark, data_dir))
