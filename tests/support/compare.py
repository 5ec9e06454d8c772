"""Helpers for comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def _row_sort_key(row: dict) -> str:
    non_float_values = (
        value for _, value in sorted(row.items()) if not isinstance(value, float)
    )
    return repr([None if value is None else str(value) for value in non_float_values])


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        if actual_row.keys() != expected_row.keys() or not all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)
