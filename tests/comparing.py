"""Assertion helpers for comparing Spark results with DuckDB results or with each other."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 2, [_sort_key(item) for item in value]
    if value is None:
        return 0, 0
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, round(value, 7))
    return 2, value


def _values_match(actual, expected) -> bool:
    if isinstance(expected, list | tuple):
        return (
            actual is not None
            and len(actual) == len(expected)
            and all(map(_values_match, actual, expected))
        )
    if isinstance(expected, float) and isinstance(actual, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-10)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets. Doubles are compared with a tolerance far below one cent."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not _values_match(*pair)]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())
