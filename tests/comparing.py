"""Helpers for comparing Spark results with expected rows from DuckDB or plain Python."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TOLERANCE = 1e-7

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<int>": "INTEGER[]",
    "array<double>": "DOUBLE[]",
    "array<string>": "VARCHAR[]",
    "array<boolean>": "BOOLEAN[]",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def fetch(data_dir: str, sql: str) -> list[tuple]:
    """Run the SQL query against the tables in ``data_dir`` and return all rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first, so that floating-point error cannot change the order."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    rounded_floats = [f"{value + 0.0:.4e}" for value in row if isinstance(value, float)]
    return exact_values, rounded_floats


def _values_match(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=TOLERANCE
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance."""
    collected = [
        rows.collect() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    ]
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in collected
    )
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (got, wanted): {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match a DuckDB query over the same tables."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        actual_types = [
            _DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in result_df.dtypes
        ]
        assert actual_types == [str(dtype) for dtype in expected.types]
        assert_same_rows(result_df, expected.fetchall())
