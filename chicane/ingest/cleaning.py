"""Write the raw and processed layers."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.types import StructType

from chicane.functions.text import SCIENTIFIC, clean_text, to_double, to_integer
from chicane.operators.combine import union_all
from chicane.operators.profiling import (
    TEXT_KINDS,
    clean_nulls,
    column,
    null_cells,
    text_kind,
)
from chicane.session import run_concurrently, get_unset_defaults, overridden
from chicane.sources.csv_files import CsvText, dataset_files, read_csv_text
from chicane.sources.raw import HISTORY_TABLES, SCHEMAS, raw_path
from chicane.sources.storage import Workspace, write_table

logger = logging.getLogger(__name__)

# Maps file names in the race-history export to table names, where they differ.
_TABLE_OF_FILE = {"status": "statuses"}

# When casting a wide table, whole-stage codegen produces a method too large for the JVM to JIT-compile.
# Matching the JVM's own limit makes Spark fall back to smaller methods.
_CODEGEN_DEFAULTS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def clean_tables(tables: Mapping[str, DataFrame], processed_dir: str) -> DataFrame:
    """Write each table with `clean_nulls` applied, and return its shape and null counts before and after cleaning.

    Null counts are observed during the write, so each input is scanned only once.
    """
    spark = next(iter(tables.values())).sparkSession

    def clean_table(name: str) -> DataFrame:
        raw = tables[name]
        raw_metrics = Observation()
        cleaned_metrics = Observation()
        null_count = null_cells(raw).alias("nulls")
        cleaned = clean_nulls(raw.observe(raw_metrics, null_count)).observe(
            cleaned_metrics, null_count
        )
        written = write_table(cleaned, raw_path(processed_dir, name))
        logger.info(
            "Cleaned %s: %d nulls became %d",
            name,
            raw_metrics.get["nulls"],
            cleaned_metrics.get["nulls"],
        )
        return written.agg(
            lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            lit(len(raw.columns)).alias("column_count"),
            lit(raw_metrics.get["nulls"]).cast("bigint").alias("nulls_before"),
            lit(cleaned_metrics.get["nulls"]).cast("bigint").alias("nulls_after"),
        )

    return union_all(run_concurrently(spark, clean_table, tables).values())


def clean_export(
    spark: SparkSession, csv_dir: str, processed_dir: str, line_breaks: bool = True
) -> DataFrame:
    """Write each CSV file in `csv_dir` as a cleaned table with all its columns, and return a summary per table.

    Values are counted and cleaned as strings, then cast to the type declared in the raw schema, or to the
    narrowest inferred type if none is declared. Column names are lowercased. Records with too many fields
    and values that fail to cast are counted and written to `_quarantine/<table>`.
    """
    paths = dataset_files(spark, csv_dir)
    for file, table in _TABLE_OF_FILE.items():
        if file in paths and table not in paths:
            paths[table] = paths.pop(file)

    def clean_file(name: str) -> DataFrame:
        # Parse the CSV only once. Later passes read a columnar copy, which can be split across tasks.
        with Workspace(spark, "text") as workspace:
            csv_text = CsvText(
                workspace.save(
                    read_csv_text(spark, paths[name], line_breaks=line_breaks).records
                )
            )
            metrics = _clean_text_table(csv_text, name, processed_dir)
        dtypes = dict.fromkeys(metrics, "bigint") | {"column_count": "int"}
        metric_exprs = (
            lit(count).cast(dtypes[metric]).alias(metric)
            for metric, count in metrics.items()
        )
        return spark.range(1, numPartitions=1).select(
            lit(name).alias("table_name"), *metric_exprs
        )

    with overridden(spark, get_unset_defaults(spark, _CODEGEN_DEFAULTS)):
        return union_all(run_concurrently(spark, clean_file, paths).values())


def _clean_text_table(
    csv_text: CsvText, table_name: str, processed_dir: str
) -> dict[str, int]:
    raw = csv_text.rows()
    declared_schema = (
        StructType.fromDDL(SCHEMAS[table_name]) if table_name in HISTORY_TABLES else []
    )
    dtypes = {field.name: field.dataType.simpleString() for field in declared_schema}
    clean_exprs = {header.lower(): clean_text(column(header)) for header in raw.columns}
    undeclared_columns = [name for name in clean_exprs if name not in dtypes]
    row_count, nulls_before, counts, *type_indexes = raw.agg(
        F.count("*"),
        null_cells(raw),
        array(*map(F.count, clean_exprs.values())),
        *(F.max(text_kind(clean_exprs[name])) for name in undeclared_columns),
    ).first()
    non_null_counts = dict(zip(clean_exprs, counts))
    dtypes |= {
        name: list(TEXT_KINDS.values())[type_index or 0]
        for name, type_index in zip(undeclared_columns, type_indexes)
    }

    cleaned = raw.select(*(expr.alias(name) for name, expr in clean_exprs.items()))
    cast_exprs = {name: _cast_text(column(name), dtypes[name]) for name in clean_exprs}
    failed_columns = []
    if cast_exprs:
        typed = cleaned.select(*(expr.alias(name) for name, expr in cast_exprs.items()))
        written = write_table(typed, raw_path(processed_dir, table_name))
        # Casting is expensive, so repeat it only for columns whose non-null count dropped.
        if numeric_columns := [
            name for name in clean_exprs if dtypes[name] != "string"
        ]:
            written_counts = written.agg(
                *(F.count(column(name)) for name in numeric_columns)
            ).first()
            failed_columns = [
                name
                for name, count in zip(numeric_columns, written_counts)
                if count < non_null_counts[name]
            ]

    quarantine = csv_text.rejected().select(
        lit(None).cast("string").alias("column_name"), col("record").alias("text")
    )
    if failed_columns:
        cast_failures = (
            struct(lit(name), when(cast_exprs[name].isNull(), column(name)))
            for name in failed_columns
        )
        quarantine = quarantine.union(
            cleaned.select(inline(array(*cast_failures))).dropna()
        )
    written_quarantine = write_table(
        quarantine, f"{processed_dir}/_quarantine/{table_name}"
    )
    quarantined_count, bad_value_count = written_quarantine.agg(
        F.count("*"), F.count("column_name")
    ).first()
    if quarantined_count:
        logger.warning(
            "%s: set aside %d records and %d values",
            table_name,
            quarantined_count - bad_value_count,
            bad_value_count,
        )
    return {
        "row_count": row_count,
        "column_count": len(clean_exprs),
        "nulls_before": nulls_before,
        "nulls_after": row_count * len(clean_exprs) - sum(counts),
        "rejected_rows": quarantined_count - bad_value_count,
        "bad_values": bad_value_count,
    }


def _cast_text(text: Column, dtype: str) -> Column:
    if dtype == "double":
        return to_double(text, SCIENTIFIC)
    if dtype == "string":
        return text
    # Fast path: skip regex validation when the integer round-trips to the original string.
    parsed = text.try_cast(dtype)
    return when(parsed.cast("string") == text, parsed).otherwise(
        to_integer(text, dtype)
    )
