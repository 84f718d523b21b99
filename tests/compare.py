"""Helpers for running reference queries in DuckDB and comparing the results with Spark's."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from chicane.check_sql import check_sql


def expected_table(data_dir: str, query_name: str) -> pa.Table:
    """Run the reference query `query_name` against the raw tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(check_sql(query_name)))


def expected_rows(data_dir: str, query_name: str) -> list[dict]:
    return expected_table(data_dir, query_name).to_pylist()


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    # Sort by floating-point columns last so rounding errors can't reorder rows that differ in other columns.
    columns = sorted(
        table.column_names,
        key=lambda name: (pa.types.is_floating(table[name].type), name),
    )
    sorted_table = table.sort_by([(name, "ascending") for name in columns])
    return list(zip(*(sorted_table[name].to_pylist() for name in columns)))


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring order."""
    actual_pa, expected_pa = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert {f.name: f.type for f in actual_pa.schema} == {
        f.name: f.type for f in expected_pa.schema
    }
    assert actual_pa.num_rows == expected_pa.num_rows
    for left, right in zip(_sorted_rows(actual_pa), _sorted_rows(expected_pa)):
        assert left == right or all(
            map(_values_equal, left, right)
        ), f"{left} is not {right}"
