"""Compare Spark results with DuckDB results, or with each other, ignoring row order."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame

TABLES = (
    "mechanism_stats",
    "player_daily",
    "cohort_base",
    "retention_flags",
    "traced_players",
    "game_sources",
    "dashboard_requests",
)


def run_duckdb_query(sql: str, data_dir: str) -> pyarrow.Table:
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def to_records(table: DataFrame | pyarrow.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def assert_same_rows(
    actual: DataFrame | pyarrow.Table,
    expected: DataFrame | pyarrow.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns match in order and rows match up to floating-point summation error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    pairs = zip(
        sorted(to_records(actual), key=_row_sort_key),
        sorted(to_records(expected), key=_row_sort_key),
    )
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in pairs
        if not _values_match(actual_row, expected_row, tolerance)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def _row_sort_key(row: dict) -> tuple:
    """Sort by exact values first so that floating-point rounding error cannot reorder rows."""
    exact_values = [
        _text(v) for v in row.values() if not isinstance(v, float | dict | list | None)
    ]
    return exact_values, [
        f"{v:.6g}" if isinstance(v, float) else _text(v) for v in row.values()
    ]


def _text(value) -> str:
    return str(value.astimezone(UTC)) if isinstance(value, datetime) else repr(value)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and _values_match(
            [*actual.values()], [*expected.values()], tolerance
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    return type(actual) is type(expected) and actual == expected
