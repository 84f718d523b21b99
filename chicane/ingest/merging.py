"""Merge the landed files of all datasets into one cleaned, typed table per file name.

Table and column names come from the files. Profiling and quarantine use a single query plan across
all tables; each table is then written separately, since each has its own schema.
"""

from __future__ import annotations

from itertools import islice
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from chicane.functions.text import SCIENTIFIC, matches_pattern
from chicane.ingest.landing import (
    FILE_COLUMNS,
    cleaned_cell,
    csv_files,
    has_value,
    split_records,
)
from chicane.operators.combine import join_groups
from chicane.operators.profiling import TEXT_KINDS, text_kind
from chicane.session import MAX_CONCURRENT_ACTIONS, run_concurrently
from chicane.sources.storage import Workspace, write_table

NUMERIC_PERCENT = 95

_COLUMN_KEY = ["table_name", "column_name"]
_INTEGER, _DOUBLE, _TEXT = (
    list(TEXT_KINDS).index(kind) for kind in ("integer", "double", "text")
)


def merged_table_path(output_dir: str, table_name: str) -> str:
    return f"{output_dir}/_tables/table-{quote(table_name, safe='')}"


def merge_tables(landing: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite `output_dir` with a column profile, writing the merged tables and quarantined data to subdirectories.

    Fields are matched by exact name, and are null where a file lacks them. A column is numeric if at
    least `NUMERIC_PERCENT` percent of its values are. Its other values become null and go to
    `_quarantine/values`. Records with more fields than their header go to `_quarantine/records`.
    """
    files = csv_files(landing).withColumn(
        "table_name", regexp_replace("filename", r"\.csv\z", "")
    )
    header = col("header")
    unique_fields = transform(
        header, lambda name, i: when(array_position(header, name) == i + 1, name)
    )
    parsed = split_records(
        files, table_name=col("table_name"), fields=unique_fields
    ).withColumns(
        {
            "table_key": xxhash64("table_name"),
            "record": when(col("too_long"), col("record")),
        }
    )

    with Workspace(landing.sparkSession, "records") as workspace:
        records = workspace.save(parsed, partition_by=["table_key"])
        valid_records = records.where(~col("too_long"))
        exploded = valid_records.select(
            *FILE_COLUMNS,
            "record_no",
            "table_name",
            inline(arrays_zip("fields", "cells")),
        )
        cells = exploded.withColumnsRenamed(
            {"fields": "column_name", "cells": "value"}
        ).dropna(subset="column_name")
        values = cells.where(has_value(col("value"))).withColumn(
            "kind", text_kind(cleaned_cell(col("value")))
        )

        profile = write_table(
            _profile_columns(files, valid_records, values), output_dir
        )
        flagged_columns = profile.where(col("bad_values") > 0).select(_COLUMN_KEY)
        invalid_values = join_groups(
            values.where(col("kind") == _TEXT),
            flagged_columns,
            _COLUMN_KEY,
            "left_semi",
        )
        write_table(invalid_values.drop("kind"), f"{output_dir}/_quarantine/values")
        malformed_records = records.where("too_long").select(
            *FILE_COLUMNS, "record_no", "record"
        )
        write_table(malformed_records, f"{output_dir}/_quarantine/records")
        _write_tables(valid_records, profile, output_dir)
    return profile.drop("place")


def _profile_columns(
    files: DataFrame, records: DataFrame, values: DataFrame
) -> DataFrame:
    fields = files.select(
        "table_name", posexplode(array_distinct("header")).alias("place", "column_name")
    )
    header_stats = fields.groupBy(_COLUMN_KEY).agg(
        count("*").alias("files"), avg("place").alias("place")
    )
    row_counts = records.groupBy("table_name").agg(count("*").alias("row_count"))
    kind = col("kind")
    value_counts = values.groupBy(_COLUMN_KEY).agg(
        count("*").alias("raw"),
        count_if(kind > 0).alias("cleaned"),
        count_if(kind.isin(_INTEGER, _DOUBLE)).alias("numbers"),
        count_if(kind == _INTEGER).alias("integers"),
    )
    n_cleaned = col("cleaned")
    n_numeric = col("numbers")
    is_text = 100 * n_numeric < NUMERIC_PERCENT * n_cleaned
    column_type = (
        when(n_cleaned == 0, "empty")
        .when(is_text, "text")
        .when(col("integers") == n_numeric, "integer")
    )
    return (
        header_stats.join(value_counts, _COLUMN_KEY, "left")
        .join(row_counts, "table_name", "left")
        .fillna(0)
        .select(
            *_COLUMN_KEY,
            "files",
            "row_count",
            (col("row_count") - col("raw")).alias("nulls_before"),
            (col("row_count") - n_cleaned).alias("nulls_after"),
            column_type.otherwise("double").alias("column_type"),
            when(is_text, 0).otherwise(n_cleaned - n_numeric).alias("bad_values"),
            "place",
        )
    )


def _write_tables(records: DataFrame, profile: DataFrame, output_dir: str) -> None:
    """Write tables in batches to limit the schemas held in memory. Each write reads only its own table's records."""

    def cast_column(text: Column, column_type: str) -> Column:
        dtype = TEXT_KINDS[column_type]
        return (
            text
            if dtype == "string"
            else when(matches_pattern(text, SCIENTIFIC), text.try_cast(dtype))
        )

    def write_merged_table(table: Row) -> None:
        projection: dict[str, Column] = {}
        for index, (_, name, column_type) in enumerate(table.columns):
            # Parquet readers are case-insensitive, so append underscores to names that differ only by case.
            output_name = name or "_"
            while output_name.lower() in projection:
                output_name += "_"
            projection[output_name.lower()] = cast_column(
                get("cleaned", index), column_type
            ).alias(output_name)
        rows = records.where(
            (col("table_key") == table.key) & (col("table_name") == table.table_name)
        )
        # Look up and clean cells with array transforms. Per-column expressions grow too large for the JVM to compile.
        cells = transform(
            lit([column.column_name for column in table.columns]), _get_cell
        )
        rows = rows.select(transform(cells, cleaned_cell).alias("cleaned"))
        write_table(
            rows.select(*projection.values()),
            merged_table_path(output_dir, table.table_name),
        )

    sorted_columns = sort_array(
        collect_list(struct("place", "column_name", "column_type"))
    ).alias("columns")
    tables = (
        profile.groupBy("table_name")
        .agg(sorted_columns, xxhash64("table_name").alias("key"))
        .toLocalIterator()
    )
    while batch := list(islice(tables, MAX_CONCURRENT_ACTIONS)):
        run_concurrently(
            records.sparkSession,
            lambda index: write_merged_table(batch[index]),
            range(len(batch)),
        )


def _get_cell(field: Column) -> Column:
    """Return the record's value for `field`, or null if its source file has no such field."""
    return get("cells", (array_position("fields", field) - 1).cast("int"))
