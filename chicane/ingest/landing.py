"""Process landed downloads: a large number of small CSV files, stored one per row, each with its own header.

`landing_files` is a DataFrame with the schema of the raw table of the same name. All files from all datasets
are processed in a single query plan, so the number of Spark jobs doesn't depend on the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    current_timestamp,
    floor,
    get,
    greatest,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_replace,
    rint,
    size,
    struct,
    to_json,
    transform,
    when,
)

from chicane.functions.csv_text import csv_fields, csv_first_record, csv_records
from chicane.functions.text import (
    CSV_NULL_TOKENS,
    clean_text,
    is_missing,
    to_double,
    to_integer,
)
from chicane.operators.combine import join_groups
from chicane.operators.profiling import TEXT_KINDS, text_kind
from chicane.operators.selection import where_equal
from chicane.sources.storage import write_table

FILE_COLUMNS = ("file_id", "dataset", "filename")

# (CSV header, target column, data type) for each field read from a landed results file.
RESULTS_FILE_FIELDS = (
    ("resultId", "result_id", "bigint"),
    ("raceId", "race_id", "bigint"),
    ("driverId", "driver_id", "bigint"),
    ("constructorId", "constructor_id", "bigint"),
    ("statusId", "status_id", "bigint"),
    ("grid", "grid", "int"),
    ("position", "position", "int"),
    ("positionOrder", "position_order", "int"),
    ("points", "points", "double"),
    ("fastestLapTime", "fastest_lap_time", "string"),
)

_RECORDS_PER_SLICE = 1024


def csv_files(landing_files: DataFrame) -> DataFrame:
    """Return each dataset's top-level `.csv` files, with `size_bytes`, `header` and all their `records`."""
    filename = col("filename")
    files = landing_files.where(
        filename.endswith(".csv") & ~filename.contains("/")
    ).select(
        col("fileid").alias("file_id"),
        "dataset",
        "filename",
        coalesce(octet_length("content"), lit(0)).alias("size_bytes"),
        csv_first_record(col("content")).alias("header"),
        csv_records(col("content")).alias("records"),
    )
    return files.withColumn("header", coalesce(csv_fields(col("header")), array()))


def split_records(files: DataFrame, **extra_columns: Column) -> DataFrame:
    """Explode files into one row per data record, with its `cells` and a `too_long` flag if it has more than the header.

    `extra_columns` are evaluated once per file. Records are repartitioned in slices before their fields
    are parsed, so a large file is spread across many tasks instead of causing skew.
    """
    passthrough_columns = [*FILE_COLUMNS, "column_count", *extra_columns]
    per_file = files.withColumns({"column_count": size("header"), **extra_columns})
    exploded = per_file.select(
        *passthrough_columns, posexplode_outer("records").alias("record_no", "record")
    )
    records = exploded.where(col("record_no") > 0)
    repartitioned = records.repartition(
        "file_id", floor(col("record_no") / _RECORDS_PER_SLICE)
    )
    parsed = repartitioned.withColumn("cells", csv_fields(col("record")))
    return parsed.withColumn("too_long", size("cells") > col("column_count"))


def has_value(cell: Column) -> Column:
    """Return whether a raw cell is neither empty nor a common null token."""
    return ~cell.isin(*CSV_NULL_TOKENS)


def cleaned_cell(cell: Column) -> Column:
    return when(has_value(cell), clean_text(cell))


def describe_files(landing_files: DataFrame) -> DataFrame:
    """Return each CSV file's `row_count` (excluding the header), `column_count` and `size_kb`."""
    return csv_files(landing_files).select(
        *FILE_COLUMNS,
        greatest(size("records") - 1, lit(0)).cast("bigint").alias("row_count"),
        size("header").alias("column_count"),
        (rint(col("size_bytes") / 1024 * 100) / 100).alias("size_kb"),
    )


def write_manifests(file_stats: DataFrame, path: str) -> None:
    """Overwrite the manifests at `path` as JSON Lines, with one document per dataset listing its `describe_files` rows.

    To avoid holding a whole document in memory, each file's entry is serialised as a separate JSON fragment.
    The first and last fragments open and close the document, and all fragments are sorted and written sequentially.
    """
    filename_bounds = file_stats.groupBy("dataset").agg(
        F.min("filename").alias("first"), F.max("filename").alias("last")
    )
    header_json = to_json(
        struct("dataset", current_timestamp().alias("download_timestamp"))
    )
    entry = struct(
        "filename",
        col("row_count").alias("rows"),
        col("column_count").alias("columns"),
        "size_kb",
    )
    json_fragment = concat(
        when(
            col("filename") == col("first"),
            regexp_replace(header_json, r"\}\z", ',"files":['),
        ).otherwise(""),
        to_json(entry),
        when(col("filename") == col("last"), "]}\n").otherwise(","),
    )
    fragments = join_groups(file_stats, filename_bounds, ["dataset"]).select(
        "dataset", "filename", json_fragment.alias("text")
    )
    sorted_fragments = fragments.repartition("dataset").sortWithinPartitions(
        "dataset", "filename"
    )
    sorted_fragments.select("text").write.mode("overwrite").text(path, lineSep=" ")


def clean_files(landing_files: DataFrame, cleaned_dir: str) -> DataFrame:
    """Write every CSV file's cleaned records under `cleaned_dir`, and return one summary row per file.

    `records/rejected=false` contains the cleaned `cells`, padded with nulls to the header's length. Records with
    more fields than the header are quarantined unchanged in `records/rejected=true`. `files` contains the
    summary and the headers. Use `read_cleaned_file` to read a single file back as a table.
    """
    files = csv_files(landing_files)
    is_valid = ~col("too_long")
    padding = array_repeat(
        lit(None).cast("string"), col("column_count") - size("cells")
    )
    non_nulls_before = array_size(F.filter("cells", has_value))
    cleaned = split_records(files).select(
        *FILE_COLUMNS,
        "record_no",
        when(is_valid, concat(transform("cells", cleaned_cell), padding)).alias(
            "cells"
        ),
        when(is_valid, col("column_count") - non_nulls_before).alias("nulls_before"),
        when(~is_valid, col("record")).alias("record"),
        col("too_long").alias("rejected"),
    )
    cleaned = cleaned.withColumn(
        "nulls_after", array_size(F.filter("cells", lambda cell: cell.isNull()))
    )
    sorted_records = cleaned.sortWithinPartitions(
        "rejected", "dataset", "filename", "record_no"
    )
    written_records = write_table(
        sorted_records, f"{cleaned_dir}/records", partition_by=["rejected"]
    )

    agg_exprs = {
        "row_count": count_if(~col("rejected")),
        "rejected_rows": count_if("rejected"),
        "nulls_before": F.sum("nulls_before"),
        "nulls_after": F.sum("nulls_after"),
    }
    file_counts = written_records.groupBy("file_id").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    summary = (
        files.select(*FILE_COLUMNS, "header")
        .join(file_counts, "file_id", "left")
        .fillna(0, list(agg_exprs))
    )
    written_summary = write_table(summary, f"{cleaned_dir}/files").withColumn(
        "column_count", size("header")
    )
    return written_summary.select(
        *FILE_COLUMNS,
        "row_count",
        "rejected_rows",
        "column_count",
        "nulls_before",
        "nulls_after",
    )


def read_cleaned_file(
    spark: SparkSession, cleaned_dir: str, dataset: str, filename: str
) -> DataFrame:
    """Read a single file written by `clean_files`, with one string column per header field."""
    file_summary = where_equal(
        spark.read.parquet(f"{cleaned_dir}/files"), dataset=dataset, filename=filename
    ).first()
    if file_summary is None:
        raise FileNotFoundError(
            f"{dataset}/{filename} is not among the files cleaned into {cleaned_dir}"
        )
    reader = spark.read.schema(
        "dataset string, filename string, cells array<string>, rejected boolean"
    )
    records = where_equal(
        reader.parquet(f"{cleaned_dir}/records"),
        dataset=dataset,
        filename=filename,
        rejected=False,
    )
    return records.select(
        *(
            get("cells", index).alias(name)
            for index, name in enumerate(file_summary.header)
        )
    )


def profile_columns(landing_files: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column in each file, before and after cleaning.

    A type that changes from `text` to numeric indicates a numeric column that contains missing markers.
    """
    files = csv_files(landing_files)
    valid_cells = when(~col("too_long"), col("cells"))
    cells = split_records(files).select(
        "file_id", posexplode(valid_cells).alias("index", "cell")
    )
    cell = col("cell")
    column_stats = (
        cells.withColumn("kind", when(has_value(cell), text_kind(cell)))
        .groupBy("file_id", "index")
        .agg(
            F.max("kind").alias("raw_kind"),
            F.max(when(~is_missing(cell), col("kind"))).alias("cleaned_kind"),
            count("*").alias("cell_count"),
        )
    )
    header_fields = files.select(
        "file_id", posexplode_outer("header").alias("index", "column_name")
    ).dropna()
    type_names = lit(list(TEXT_KINDS))
    return (
        header_fields.join(column_stats, ["file_id", "index"], "left")
        .fillna(0)
        .select(
            "file_id",
            (col("index") + 1).alias("ordinal"),
            "column_name",
            get(type_names, "raw_kind").alias("raw_type"),
            get(type_names, "cleaned_kind").alias("cleaned_type"),
            # Every record has at least one cell, so the maximum cell count across columns equals the row count.
            F.max("cell_count").over(Window.partitionBy("file_id")).alias("row_count"),
        )
    )


def scan_results_files(landing_files: DataFrame) -> DataFrame:
    """Parse the records of every `results.csv` using `RESULTS_FILE_FIELDS`, and add a validation status in `verdict`.

    The status is the first that applies of `too_long`, `bad_value`, `no_id` and `ok`. `record` retains
    the raw text of records that fail validation.
    """
    files = csv_files(landing_files.where(col("filename") == "results.csv"))
    field_indexes = array(
        *(
            (array_position("header", field) - 1).cast("int")
            for field, _, _ in RESULTS_FILE_FIELDS
        )
    )
    records = split_records(files, places=field_indexes)
    selected_cells = transform(
        "places", lambda index: cleaned_cell(get("cells", index))
    )
    extracted = records.withColumn("texts", when(~col("too_long"), selected_cells))

    def cast_field(text: Column, dtype: str) -> Column:
        if dtype == "string":
            return text
        return to_double(text) if dtype == "double" else to_integer(text, dtype)

    cast_exprs = {
        name: cast_field(get("texts", index), dtype)
        for index, (_, name, dtype) in enumerate(RESULTS_FILE_FIELDS)
    }
    cast_failures = [
        get("texts", index).isNotNull() & col(name).isNull()
        for index, name in enumerate(cast_exprs)
    ]
    validation_status = (
        when(col("too_long"), "too_long")
        .when(greatest(*cast_failures), "bad_value")
        .when(col("result_id").isNull(), "no_id")
        .otherwise("ok")
    )
    validated = extracted.withColumns(cast_exprs).select(
        "file_id", *cast_exprs, validation_status.alias("verdict"), "record"
    )
    return validated.withColumn("record", when(col("verdict") != "ok", col("record")))
