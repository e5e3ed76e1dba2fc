"""Compare results regardless of row order, with a tolerance for floats."""

from __future__ import annotations

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shelflens.sources.tables import SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), expected.to_pylist())


def assert_same_rows(
    actual: Sequence[dict], expected: Sequence[dict], tolerance: float = 1e-9
) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"{_abbreviate_row(actual_row)} != {_abbreviate_row(expected_row)}"


def _sort_key(row: dict) -> tuple[list[str], list[float]]:
    """Return a sort key that orders by exact values first and uses floats only to break ties."""
    values = [value for _, value in sorted(row.items())]
    exact_values = [
        str(value) for value in values if not isinstance(value, (float, list))
    ]
    return exact_values, [value for value in values if isinstance(value, float)]


def _close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _close(actual[key], expected[key], tolerance) for key in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _abbreviate_row(row: dict) -> dict:
    return {name: repr(value)[:120] for name, value in row.items()}
