"""Jobs that profile and clean incoming data."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chicane.functions.lap_time import lap_time_ms, to_minutes
from chicane.ingest import cleaning, landing, merging
from chicane.operators import profiling
from chicane.operators.combine import union_all
from chicane.operators.selection import Members
from chicane.session import run_concurrently
from chicane.sources.csv_files import ScannedCsv, scan_dataset, scan_landing_folder
from chicane.sources.raw import (
    HISTORY_TABLES,
    SCHEMAS,
    raw_path,
    read_with_inferred_schema,
    read_distinct,
    read_raw,
)
from chicane.sources.storage import empty_table, output_path, write_table
from chicane.warehouse.schema import TABLES

INSPECTED_TABLES = (*HISTORY_TABLES, "career_stats")


def _read_raw_tables(
    spark: SparkSession, data_dir: str, table_names: Iterable[str] = HISTORY_TABLES
) -> dict[str, DataFrame]:
    return {name: read_raw(spark, data_dir, name) for name in table_names}


def _read_tables_as_stored(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    return run_concurrently(
        spark,
        lambda name: read_with_inferred_schema(spark, data_dir, name),
        table_names,
    )


def land_downloads(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Load the files at `<data_dir>/<dataset>/<filename>` into the raw `landing_files` table in `output_dir`."""
    return write_table(
        scan_landing_folder(spark, data_dir), raw_path(output_dir, "landing_files")
    ).drop("content")


def ingest_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute metadata for every landed CSV file, and write a JSON manifest for each dataset."""
    target_dir = output_path(spark, output_dir, "manifests")
    file_stats = write_table(
        landing.describe_files(read_raw(spark, data_dir, "landing_files")),
        f"{target_dir}/files",
    )
    landing.write_manifests(file_stats, f"{target_dir}/datasets")
    return file_stats


def clean_landed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean landed CSV files into Parquet, quarantine records with too many fields, and summarise each file."""
    return landing.clean_files(
        read_raw(spark, data_dir, "landing_files"),
        output_path(spark, output_dir, "landed"),
    )


def merge_landed_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge landed files with the same name into a typed table, and report schema drift and cast failures."""
    target_dir = output_path(spark, output_dir, "merged")
    return merging.merge_tables(read_raw(spark, data_dir, "landing_files"), target_dir)


def csv_results_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate all landed results files, and write the records partitioned by `verdict`.

    The `verdict=ok` partition is the typed table. The other partitions contain quarantined records.
    """
    records = landing.scan_results_files(read_raw(spark, data_dir, "landing_files"))
    written = write_table(
        records,
        output_path(spark, output_dir, "landed_results"),
        partition_by=["verdict"],
    )
    return written.drop("record")


def csv_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every landed CSV file, before and after cleaning."""
    return landing.profile_columns(read_raw(spark, data_dir, "landing_files"))


def clean_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ten history tables to the processed layer, and count their nulls before and after cleaning."""
    return cleaning.clean_tables(
        _read_raw_tables(spark, data_dir), output_path(spark, output_dir, "processed")
    )


def clean_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Write every CSV file in `data_dir` to the processed layer, and report its null and quarantine counts."""
    return cleaning.clean_export(
        spark, data_dir, output_path(spark, output_dir, "processed"), line_breaks
    )


def clean_nulls(
    spark: SparkSession, data_dir: str, table: str = "results"
) -> DataFrame:
    """Return a raw table with blank strings, missing markers and NaN replaced by null."""
    return profiling.clean_nulls(read_raw(spark, data_dir, table))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the history tables, before and after cleaning."""
    return profiling.null_profile(_read_raw_tables(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored history table's columns, types, row count and drift from the declared schema."""
    declared_tables = {
        name: empty_table(spark, SCHEMAS[name]) for name in HISTORY_TABLES
    }
    return profiling.schema_drift(
        _read_tables_as_stored(spark, data_dir, HISTORY_TABLES), declared_tables
    )


def column_statistics(
    spark: SparkSession, data_dir: str, tables: Members = INSPECTED_TABLES
) -> DataFrame:
    """Profile each stored column: type, distinct values, skew, range and maximum string length."""
    return profiling.column_statistics(_read_tables_as_stored(spark, data_dir, tables))


def dataset_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read every CSV file in `data_dir` as a table, and list its columns, inferred types and row count.

    Records with more fields than the header are counted in `rejected_rows` and written to `rejected_records`.
    """
    scans = scan_dataset(spark, data_dir, line_breaks)

    def get_rejected_records(name: str, scan: ScannedCsv) -> DataFrame:
        return scan.rejected.where(lit(scan.rejected_rows > 0)).select(
            lit(name).alias("table_name"), "record"
        )

    write_table(
        union_all(starmap(get_rejected_records, scans.items())),
        output_path(spark, output_dir, "rejected_records"),
    )
    profile_rows = [
        (name, ordinal, *field, scan.row_count, scan.rejected_rows)
        for name, scan in scans.items()
        for ordinal, field in enumerate(scan.rows.dtypes, start=1)
    ]
    base_schema = "table_name string, ordinal int, column_name string, data_type string"
    return spark.createDataFrame(
        profile_rows, f"{base_schema}, row_count bigint, rejected_rows bigint"
    )


def sentinel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows of the warehouse's source tables in which any value contains the missing marker."""
    return profiling.marked_rows(
        _read_raw_tables(spark, data_dir, [table.source for table in TABLES])
    )


def lap_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each lap time to milliseconds, returning null for invalid values."""
    return read_distinct(spark, data_dir, "lap_times").select(
        col("raceid").alias("race_id"),
        col("driverid").alias("driver_id"),
        "lap",
        col("time").alias("time_text"),
        lap_time_ms(col("time")).alias("lap_ms"),
    )


def lap_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parseable fastest lap time as text, milliseconds and minutes, for spot-checking the conversion."""
    lap_text = col("fastestlaptime")
    laps = read_distinct(spark, data_dir, "results").select(
        col("resultid").alias("result_id"),
        lap_text.alias("lap_text"),
        lap_time_ms(lap_text).alias("lap_ms"),
    )
    return laps.dropna(subset="lap_ms").withColumn("minutes", to_minutes(col("lap_ms")))
