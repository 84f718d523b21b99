"""Readers for the raw layer, which stores each race-history export table as `<name>.parquet`.

Column names are lowercased, and numeric columns remain strings where the export uses placeholders.
The processed layer has the same layout, so these readers work for both layers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chicane.operators.selection import deduplicate
from chicane.session import enable_skew_splitting
from chicane.sources.storage import is_file, read_input

SCHEMAS = {
    "results": """resultid bigint, raceid bigint, driverid bigint, constructorid bigint, number string, grid int,
        position string, positiontext string, positionorder int, points double, laps int, time string,
        milliseconds string, fastestlap string, rank string, fastestlaptime string, fastestlapspeed string,
        statusid bigint""",
    "qualifying": """qualifyid bigint, raceid bigint, driverid bigint, constructorid bigint, number int,
        position int, q1 string, q2 string, q3 string""",
    "sprint_results": """sprintid bigint, raceid bigint, driverid bigint, constructorid bigint, grid int,
        position string, positionorder int, points double, laps int, statusid bigint""",
    "lap_times": "raceid bigint, driverid bigint, lap int, position int, time string",
    "pit_stops": "raceid bigint, driverid bigint, stop int, lap int, time string, duration string",
    "races": "raceid bigint, year int, round int, circuitid bigint, name string, date string, time string, url string",
    "drivers": """driverid bigint, driverref string, number string, code string, forename string, surname string,
        dob string, nationality string, url string""",
    "constructors": "constructorid bigint, constructorref string, name string, nationality string, url string",
    "circuits": """circuitid bigint, circuitref string, name string, location string, country string, lat double,
        lng double, alt string, url string""",
    "statuses": "statusid bigint, status string",
    "result_revisions": """revisionid bigint, issued_at timestamp_ntz, received_at timestamp_ntz, deleted boolean,
        resultid bigint, raceid bigint, driverid bigint, constructorid bigint, grid int, positionorder int,
        points double, laps int, statusid bigint, note string""",
    "landing_files": "fileid bigint, dataset string, filename string, content string",
    "career_stats": """summaryid bigint, driver string, nationality string, race_entries int, race_wins int,
        podiums int, points double, win_rate double, podium_rate double""",
}

HISTORY_TABLES = (
    "results",
    "qualifying",
    "sprint_results",
    "lap_times",
    "pit_stops",
    "races",
    "drivers",
    "constructors",
    "circuits",
    "statuses",
)

# These tables have at-least-once delivery. Rows with the same key are duplicates.
DEDUP_KEYS = {
    "results": ["resultid"],
    "qualifying": ["qualifyid"],
    "sprint_results": ["sprintid"],
    "lap_times": ["raceid", "driverid", "lap"],
    "pit_stops": ["raceid", "driverid", "stop"],
    "result_revisions": ["revisionid"],
    "career_stats": ["summaryid"],
}

BATCH_SIZE_SETTING = "spark.chicane.stream.maxBytesPerTrigger"
DEFAULT_BATCH_BYTES = 64 * 2**30


def raw_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table, including duplicates."""
    enable_skew_splitting(spark)
    return read_input(spark, SCHEMAS[table_name], raw_path(data_dir, table_name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a raw table using the merged schema of its files instead of the declared schema."""
    return spark.read.option("mergeSchema", True).parquet(
        raw_path(data_dir, table_name)
    )


def read_distinct(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read and deduplicate a raw table. Duplicates are combined map-side, before the shuffle."""
    return deduplicate(read_raw(spark, data_dir, table_name), DEDUP_KEYS[table_name])


def stream_raw(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table as a file stream, including duplicates."""
    enable_skew_splitting(spark)
    path = raw_path(data_dir, table_name)
    if is_file(spark, path):
        # The file source requires a directory or a glob, so pass a single-file table as a glob.
        path = raw_path(data_dir, f"{{{table_name}}}")
    batch_bytes = spark.conf.get(BATCH_SIZE_SETTING, str(DEFAULT_BATCH_BYTES))
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
