"""Helpers for comparing a DataFrame with a DuckDB query over the same tables."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from bidloom.sources.schemas import TABLE_SCHEMAS
from bidloom.sources.tables import table_path

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "DOUBLE[]": "array<double>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database and load the standard tables found in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            # Use a table, not a view: Parquet statistics ignore NaN, which breaks filter pushdown.
            connection.execute(f"CREATE TABLE {name} AS FROM read_parquet('{files}')")
    return connection


def _sort_key(value, digits: int):
    if isinstance(value, (list, tuple)):
        return 1, tuple(_sort_key(item, digits) for item in value)
    if isinstance(value, float):
        return (
            (2, 0)
            if math.isnan(value)
            else (1, float(f"{value:.{digits}g}") if digits else 0)
        )
    return (0, 0) if value is None else (1, value)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: (_sort_key(row, 0), _sort_key(row, 7)))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` matches the DuckDB query's column names, types and rows."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types)), (df.dtypes, types)
        assert_same_rows(df.collect(), expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
