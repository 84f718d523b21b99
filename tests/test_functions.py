"""Unit tests for column expressions. The malformed inputs are synthetic."""

import csv
import io
from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from chicane.functions.csv_text import csv_fields, csv_records
from chicane.functions.lap_time import lap_time_ms, timed_ms, to_minutes
from chicane.functions.outcomes import (
    dashboard_status_class,
    places_gained,
    places_gained_from_grid,
    status_class,
)
from chicane.functions.text import clean_text, to_date, to_decimal, to_integer


def assert_maps(spark, column_fn, cases, dtype="string"):
    actual_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {dtype}"
    ).select(column_fn(col("value")))
    assert dict(zip(cases, (row[0] for row in actual_df.collect()))) == cases


def test_clean_text_nulls_only_blanks_and_standalone_null_markers(spark):
    null_inputs = [
        None,
        "",
        "  ",
        "\t",
        "\u00a0",
        "\u2028\u3000",
        "\\N",
        " \\N\n",
        "\u0085\\N",
    ]
    valid_inputs = [
        "\\n",
        "\\N\\N",
        "\\ N",
        "a\\Nb",
        "nan",
        " x ",
        "\\",
        "[",
        "~~",
        "\u200b",
        "\x00",
        "\\N\nx",
    ]
    assert_maps(
        spark,
        clean_text,
        dict.fromkeys(null_inputs) | {text: text for text in valid_inputs},
    )


def test_to_integer_accepts_only_ascii_integers_within_range(spark):
    invalid_inputs = [
        "1.0",
        "1e2",
        "12a",
        "1 2",
        "\t1",
        "1\n",
        "-",
        "",
        "2147483648",
        "\u0663",
        None,
    ]
    assert_maps(
        spark,
        to_integer,
        {" 12 ": 12, "+3": 3, "007": 7, "-2147483648": -(2**31)}
        | dict.fromkeys(invalid_inputs),
    )


def test_to_decimal_rounds_half_away_from_zero(spark):
    cases = {
        "1.0005": Decimal("1.001"),
        "-1.0005": Decimal("-1.001"),
        " .5 ": Decimal("0.5"),
        "9.": Decimal(9),
    }
    invalid_inputs = ["99999.9995", "1e2", "1,5", ".", "NaN", "9" * 60]
    assert_maps(
        spark,
        lambda text: to_decimal(text, "decimal(8,3)"),
        cases | dict.fromkeys(invalid_inputs),
    )


def test_to_date_accepts_only_valid_full_iso_dates(spark):
    invalid_inputs = [
        "2023-02-29",
        "0000-00-00",
        "0000-01-01",
        "2020-1-2",
        "2020",
        "2020-01-02T00:00",
        "14/05/2022",
    ]
    assert_maps(
        spark,
        to_date,
        {" 2024-02-29 ": date(2024, 2, 29)} | dict.fromkeys(invalid_inputs),
    )


def test_parses_lap_times_to_milliseconds(spark):
    cases = {
        "1:23.456": 83456,
        "23.456": 23456,
        "0:59.999": 59999,
        "\u00a01 :\t23.456 ": 83456,
        "+5.478": 5478,
        "+1:02.5": 62500,
        "-1:30": -30000,
        "1:-30": 30000,
        "1:75": 135000,
        "1e2": 100000,
        "88.": 88000,
        ".5": 500,
        "0.0005": 0,
        "0.0015": 2,
        "2147483.647": 2**31 - 1,
    }
    invalid_inputs = [
        None,
        "",
        "\\N",
        "1:34:50.616",
        "1.5:10",
        "1:",
        ":30",
        "1d",
        "nan",
        "inf",
        "+1 Lap",
        "1 2",
        "2147483.648",
        "1e999",
    ]
    assert_maps(spark, lap_time_ms, cases | dict.fromkeys(invalid_inputs))
    assert_maps(spark, timed_ms, {"0.001": 1, "0": None, "-1": None, "x": None})


def test_to_minutes_rounds_half_to_even(spark):
    times_ms = [83456, *range(59_970, 66_000, 30), -90, 2**31 - 1]
    cases = {
        ms: float((Decimal(ms) / 60_000).quantize(Decimal("0.001"), ROUND_HALF_EVEN))
        for ms in times_ms
    }
    assert_maps(spark, to_minutes, cases, "int")


def test_standard_and_dashboard_status_classification(spark):
    classes = {
        "Finished": "Finished",
        "+12 Laps": "Finished",
        "Spun off": "Accident",
        "Fatal accident": "Other",
        "107% Rule": "Other",
        "finished": "Mechanical",
        "+1 lap": "Mechanical",
        "Lap counter": "Mechanical",
        "Accident ": "Mechanical",
        None: "Mechanical",
    }
    dashboard_classes = classes | {
        status: "Mechanical/Other"
        for status in classes
        if classes[status] in ("Mechanical", "Other")
    }
    assert_maps(spark, status_class, classes)
    assert_maps(spark, dashboard_status_class, dashboard_classes)


def test_places_gained_with_and_without_grid_validation(spark):
    assert_maps(
        spark,
        lambda grid: places_gained(grid, lit(3)),
        {5: 2, 0: -3, None: None, -(2**31): None},
        "int",
    )
    assert_maps(
        spark,
        lambda grid: places_gained_from_grid(grid, lit(3)),
        {5: 2, 0: None, None: None},
        "int",
    )


def parse_csv_documents(spark, documents):
    content_df = spark.createDataFrame(
        [(text,) for text in documents], "content string"
    )
    return [
        row[0]
        for row in content_df.select(
            transform(csv_records(col("content")), csv_fields)
        ).collect()
    ]


def test_csv_line_endings_and_empty_lines(spark):
    cases = {
        None: [],
        "\ufeff": [],
        "\r\n\n": [],
        '\ufeff"a",b\r\n\r\n1,\n \n""': [["a", "b"], ["1", ""], [" "], [""]],
        'a\n5" nail,x\\\nnext': [["a"], ['5" nail', "x\\"], ["next"]],
    }
    assert parse_csv_documents(spark, cases) == list(cases.values())


def test_csv_long_fields_and_wide_records(spark):
    field = 'long, "quoted"\n' * 50_000
    quoted = '"' + field.replace('"', '""') + '"'
    assert parse_csv_documents(spark, [quoted + ",x" * 20_000]) == [
        [[field] + ["x"] * 20_000]
    ]


_CELLS = st.text(alphabet='ab ,"\r\n\\\u00e9\U0001d4b5', max_size=5)
_DOCUMENTS = st.lists(
    st.lists(st.lists(_CELLS, min_size=1, max_size=4), max_size=4),
    min_size=20,
    max_size=30,
)


@settings(max_examples=5, deadline=None, database=None)
@given(
    documents=_DOCUMENTS, quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
)
def test_csv_round_trips_with_stdlib_writer(spark, documents, quoting):
    def serialize_csv(records):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(records)
        return buffer.getvalue()

    assert parse_csv_documents(spark, map(serialize_csv, documents)) == documents
