"""Helpers for comparing job output with DuckDB results computed from the same files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from clickmill.sources.shop import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    connection.execute("SET enable_progress_bar = false")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def assert_matches_sql(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that column names, types and rows match the query result, ignoring row order. Return the row count."""
    expected = connection.sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"
    return len(actual_rows)


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(column.name, column.type.id) for column in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*map(_normalize_column, table.columns), strict=True), key=repr)


def _normalize_column(column: pa.ChunkedArray) -> list:
    """Convert a column to a list, with naive or zoned timestamps as epoch microseconds and maps sorted by key."""
    if pa.types.is_timestamp(column.type):
        return (
            column.cast(pa.timestamp("us", column.type.tz)).cast(pa.int64()).to_pylist()
        )
    if pa.types.is_map(column.type):
        return [entries and sorted(entries) for entries in column.to_pylist()]
    return column.to_pylist()


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected
