"""Test landing file ingestion against Python's CSV reader. The edge-case files are synthetic."""

import csv
import io
import json
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chicane.functions.text import CSV_NULL_TOKENS
from chicane.ingest import jobs
from chicane.ingest.landing import RESULTS_FILE_FIELDS, read_cleaned_file
from chicane.ingest.merging import merged_table_path
from tests.history import write_history

EDGE_CASE_CONTENTS = [
    None,
    "",
    "\ufeff\r\n",
    "resultId,grid",
    '\n"resultId",points,resultId,\r\n1, 2.5 ,9,x\r\n2,1e3\r\n,\\N\r\n"3","NA"\r\n4,1,1,1,1\r\n \r\n',
    'grid,fastestLapTime,resultId\n2147483648," 1:2,""3""\n",9223372036854775807\n+1, \\N ,9223372036854775808',
    "x" * 128,
]


@pytest.fixture(scope="module")
def files(small_dir):
    edge_case_files = [
        {
            "fileid": -n,
            "dataset": f"odd {n}",
            "filename": "results.csv",
            "content": content,
        }
        for n, content in enumerate(EDGE_CASE_CONTENTS, start=1)
    ]
    long_file = {
        "fileid": -99,
        "dataset": "odd 1",
        "filename": "laps.csv",
        "content": "lap\n" + "1\n" * 5000,
    }
    return [
        *pq.read_table(f"{small_dir}/landing_files.parquet").to_pylist(),
        *edge_case_files,
        long_file,
    ]


@pytest.fixture(scope="module")
def landing_dir(files, tmp_path_factory):
    return write_history(tmp_path_factory.mktemp("landing"), landing_files=files)


def parse_csv_files(files):
    """Yield (file, header, valid records padded with None, records with extra fields) for each top-level CSV file."""
    for file in files:
        if re.fullmatch(r"[^/]*\.csv", file["filename"]):
            buffer = io.StringIO(
                (file["content"] or "").removeprefix("\ufeff"), newline=""
            )
            header, *records = [record for record in csv.reader(buffer) if record] or [
                []
            ]
            padded = [
                record + [""] * (len(header) - len(record))
                for record in records
                if len(record) <= len(header)
            ]
            valid_records = [
                [None if cell in CSV_NULL_TOKENS else cell for cell in record]
                for record in padded
            ]
            yield file, header, valid_records, [
                record for record in records if len(record) > len(header)
            ]


def cleaned(cells):
    return [
        None if cell is None or cell.strip() in ("", "\\N") else cell for cell in cells
    ]


def get_file_key(file):
    return file["fileid"], file["dataset"], file["filename"]


def collect_multiset(df):
    return Counter(map(tuple, df.collect()))


def read_manifests(output_dir):
    paths = Path(output_dir, "manifests/datasets").glob("part-*")
    return [json.loads(line) for path in paths for line in path.open() if line.strip()]


def test_manifests_list_every_file_and_are_overwritten_on_rerun(
    spark, files, landing_dir, tmp_path
):
    expected = [
        (
            *get_file_key(file),
            len(valid_records) + len(rejected_records),
            len(header),
            round(len((file["content"] or "").encode()) / 1024, 2),
        )
        for file, header, valid_records, rejected_records in parse_csv_files(files)
    ]
    jobs.ingest_manifest(spark, landing_dir, str(tmp_path))
    assert collect_multiset(
        jobs.ingest_manifest(spark, landing_dir, str(tmp_path))
    ) == Counter(expected)

    manifests = read_manifests(tmp_path)
    assert sorted(manifest["dataset"] for manifest in manifests) == sorted(
        {row[1] for row in expected}
    )
    assert all(manifest["download_timestamp"] for manifest in manifests)
    entries = [
        (manifest["dataset"], *entry.values())
        for manifest in manifests
        for entry in manifest["files"]
    ]
    assert sorted(entries) == sorted(row[1:] for row in expected)


def test_large_dataset_produces_single_manifest(spark, tmp_path, tight_limits):
    landing_files = [
        {"fileid": n, "dataset": 'big "}', "filename": f"{n}.csv", "content": "a"}
        for n in range(66_000)
    ]
    jobs.ingest_manifest(
        spark,
        write_history(tmp_path / "raw", landing_files=landing_files),
        str(tmp_path),
    )
    (manifest,) = read_manifests(tmp_path)
    assert manifest["dataset"] == 'big "}'
    assert [entry["filename"] for entry in manifest["files"]] == sorted(
        file["filename"] for file in landing_files
    )
    assert spark.read.json(f"{tmp_path}/manifests/datasets").count() == 1


def test_merged_tables_include_all_records_and_columns(
    spark, files, landing_dir, tmp_path
):
    header_counts = defaultdict(Counter)
    records = defaultdict(list)
    for file, header, valid_records, _ in parse_csv_files(files):
        header_counts[file["filename"][:-4]].update(set(header))
        records[file["filename"][:-4]] += [
            dict(zip(header[::-1], record[::-1])) for record in valid_records
        ]

    def profile_column(table, column):
        raw_values = [record.get(column) for record in records[table]]
        values = [cell for cell in cleaned(raw_values) if cell is not None]
        numbers = [
            cell
            for cell in values
            if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell, re.A)
        ]
        all_integers = all(
            re.fullmatch(r" *[+-]?\d+ *", cell) and -(2**63) <= int(cell) < 2**63
            for cell in numbers
        )
        inferred_type = (
            "text"
            if 20 * len(numbers) < 19 * len(values)
            else "integer" if all_integers else "double"
        )
        counts = (
            header_counts[table][column],
            len(raw_values),
            raw_values.count(None),
            len(raw_values) - len(values),
        )
        return (
            table,
            column,
            *counts,
            inferred_type if values else "empty",
            (len(values) - len(numbers)) * (inferred_type != "text"),
        )

    expected = Counter(
        profile_column(table, column)
        for table, columns in header_counts.items()
        for column in columns
    )
    assert (
        collect_multiset(jobs.merge_landed_tables(spark, landing_dir, str(tmp_path)))
        == expected
    )


def test_merge_infers_types_quarantines_invalid_data_and_overwrites_output(
    spark, tmp_path
):
    def run_merge(table_name, *contents):
        landing_files = [
            {
                "fileid": n,
                "dataset": str(n),
                "filename": f"{table_name}.csv",
                "content": text,
            }
            for n, text in contents
        ]
        jobs.merge_landed_tables(
            spark,
            write_history(tmp_path / table_name, landing_files=landing_files),
            str(tmp_path),
        )
        return merged_table_path(f"{tmp_path}/merged", table_name)

    previous_path = run_merge("earlier", (0, "a\n1"))
    laps_path = run_merge(
        "laps*",
        (1, "lap,a.b\n" + "1, x\n" * 18 + "pit,\\N\n1,2,3"),
        (2, "Lap,lap\n0.5,2"),
    )
    laps_df = spark.read.parquet(laps_path)
    assert (
        laps_df.dtypes == [("Lap", "double"), ("lap_", "bigint"), ("a.b", "string")]
        and not Path(previous_path).exists()
    )
    assert collect_multiset(laps_df) == {
        (None, 1, " x"): 18,
        (None, None, None): 1,
        (0.5, 2, None): 1,
    }
    quarantine_dir = f"{tmp_path}/merged/_quarantine"
    assert spark.read.parquet(f"{quarantine_dir}/values").select(
        "file_id", "value"
    ).collect() == [(1, "pit")]
    assert spark.read.parquet(f"{quarantine_dir}/records").select(
        "file_id", "record"
    ).collect() == [(1, "1,2,3")]


def test_every_record_is_cleaned_or_quarantined(spark, files, landing_dir, tmp_path):
    expected = [
        (*get_file_key(file), len(valid_records), len(rejected_records), len(header))
        + (
            sum(record.count(None) for record in valid_records),
            sum(cleaned(record).count(None) for record in valid_records),
        )
        for file, header, valid_records, rejected_records in parse_csv_files(files)
    ]
    jobs.clean_landed_files(spark, landing_dir, str(tmp_path))
    assert collect_multiset(
        jobs.clean_landed_files(spark, landing_dir, str(tmp_path))
    ) == Counter(expected)

    quarantined = spark.read.parquet(
        f"{tmp_path}/landed/records/rejected=true"
    ).collect()
    expected_quarantined = [
        (file["fileid"], record)
        for file, _, _, rejected_records in parse_csv_files(files)
        for record in rejected_records
    ]
    assert sorted(
        (row.file_id, next(csv.reader([row.record]))) for row in quarantined
    ) == sorted(expected_quarantined)

    file, header, valid_records, _ = next(
        parsed
        for parsed in parse_csv_files(files)
        if parsed[0]["filename"] == "drivers.csv"
    )
    drivers_df = read_cleaned_file(
        spark, f"{tmp_path}/landed", file["dataset"], file["filename"]
    )
    assert drivers_df.columns == header
    assert collect_multiset(drivers_df) == Counter(
        tuple(cleaned(record)) for record in valid_records
    )
    with pytest.raises(FileNotFoundError):
        read_cleaned_file(spark, f"{tmp_path}/landed", file["dataset"], "absent.csv")


def parse_number(text, pattern, convert, bits=None):
    if text is None or not re.fullmatch(rf" *[+-]?{pattern} *", text, re.ASCII):
        return None
    return (
        convert(text)
        if bits is None or -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
        else None
    )


def infer_column_type(cells):
    non_null_cells = [cell for cell in cells if cell is not None]
    if not non_null_cells:
        return "empty"
    if all(parse_number(cell, r"\d+", int, 64) is not None for cell in non_null_cells):
        return "integer"
    if all(
        parse_number(cell, r"(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", float) is not None
        for cell in non_null_cells
    ):
        return "double"
    return "text"


def test_infers_column_types_before_and_after_cleaning(spark, files, landing_dir):
    expected = Counter()
    for file, header, valid_records, _ in parse_csv_files(files):
        for index, column in enumerate(header):
            cells = [record[index] for record in valid_records]
            expected[
                file["fileid"],
                index + 1,
                column,
                infer_column_type(cells),
                infer_column_type(cleaned(cells)),
                len(valid_records),
            ] += 1
    assert collect_multiset(jobs.csv_schema_profile(spark, landing_dir)) == expected


def test_results_scan_casts_columns_using_per_file_headers(
    spark, files, landing_dir, tmp_path
):
    parsers = {
        "bigint": lambda text: parse_number(text, r"\d+", int, 64),
        "int": lambda text: parse_number(text, r"\d+", int, 32),
        "double": lambda text: parse_number(text, r"(\d+\.?\d*|\.\d+)", float),
        "string": lambda text: text,
    }
    expected = Counter()
    for file, header, valid_records, rejected_records in parse_csv_files(
        file for file in files if file["filename"] == "results.csv"
    ):
        expected.update(
            [(file["fileid"], *[None] * len(RESULTS_FILE_FIELDS), "too_long")]
            * len(rejected_records)
        )
        for record in map(cleaned, valid_records):
            raw_values = [
                record[header.index(field)] if field in header else None
                for field, _, _ in RESULTS_FILE_FIELDS
            ]
            values = [
                parsers[dtype](text)
                for text, (_, _, dtype) in zip(raw_values, RESULTS_FILE_FIELDS)
            ]
            status = (
                "bad_value"
                if values.count(None) > raw_values.count(None)
                else "no_id" if values[0] is None else "ok"
            )
            expected[(file["fileid"], *values, status)] += 1

    assert {row[-1] for row in expected} == {"ok", "no_id", "bad_value", "too_long"}
    assert (
        collect_multiset(jobs.csv_results_scan(spark, landing_dir, str(tmp_path)))
        == expected
    )
    valid_df = spark.read.parquet(f"{tmp_path}/landed_results/verdict=ok")
    assert valid_df.count() == sum(
        count for row, count in expected.items() if row[-1] == "ok"
    )
