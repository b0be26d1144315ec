"""Order-insensitive assertions for comparing Spark results with expected rows."""

from pathlib import Path

import duckdb
import pytest

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "DECIMAL(18,6)": "decimal(18,6)",
}


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected):
    """Assert that rows are equal in any order, comparing floats with a relative tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert (
                list(actual_row) == approx_row
            ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def run_sql(statement, data_dir):
    """Query the tables in `data_dir` with DuckDB and return (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"create view {path.stem} as from '{files}'")
        result = connection.sql(statement)
        spark_types = [_SPARK_TYPES[str(duckdb_type)] for duckdb_type in result.types]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(result, statement, data_dir):
    expected_dtypes, expected_rows = run_sql(statement, data_dir)
    assert (
        result.dtypes == expected_dtypes
    ), f"got {result.dtypes}, wanted {expected_dtypes}"
    assert_same_rows(result, expected_rows)
