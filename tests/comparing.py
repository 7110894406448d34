"""Helpers for comparing Spark results with DuckDB query results and with each other."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts, in the same format as ``run_sql``."""
    return df.toArrow().to_pylist()


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan, with one operator per line."""
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    return type(actual) is type(expected) and actual == expected


def _row_sort_key(row: dict) -> list[str]:
    return [
        str(value)
        for value in row.values()
        if isinstance(value, int | str) or hasattr(value, "toordinal")
    ]


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order; floats may differ by ``tolerance``."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the result of a DuckDB query."""
    assert_same_rows(collect_rows(df), run_sql(sql, data_dir))
