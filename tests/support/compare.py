"""Helpers for order-insensitive comparison of job output with expected rows."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from datetime import UTC, datetime
from importlib.resources import files

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from squadlake.sources.tables import DELIVERED_TABLES


def plain(value):
    """Recursively convert timezone-aware datetimes in ``value`` to naive UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return {key: plain(item) for key, item in value.items()}
    return [plain(item) for item in value] if isinstance(value, list) else value


def collect_rows(df: DataFrame, json_columns: Sequence[str] = ()) -> list[dict]:
    """Collect a DataFrame as dicts, parsing the JSON strings in ``json_columns``."""
    rows = plain(df.toArrow().to_pylist())
    for row in rows:
        row.update(
            {name: json.loads(row[name]) for name in json_columns if row.get(name)}
        )
    return rows


def collect_sorted_column(df: DataFrame, column: str) -> list:
    """Return the values of one column in ascending order, nulls last."""
    return sorted(
        (row[column] for row in collect_rows(df)),
        key=lambda value: (value is None, value),
    )


def query(data_dir: str, sql: str) -> list[dict]:
    """Run a SQL query in DuckDB against the delivered tables and return its rows."""
    with duckdb.connect() as conn:
        for table in DELIVERED_TABLES:
            conn.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return plain(conn.sql(sql).to_arrow_table().to_pylist())


def run_duckdb_query(query_name: str, **tables: list[dict]) -> list[dict]:
    """Run a packaged SQL file in DuckDB against the given in-memory tables and return its rows."""
    sql = (files("squadlake.plans") / "sql" / f"{query_name}.sql").read_text("utf-8")
    with duckdb.connect() as conn:
        for name, rows in tables.items():
            conn.register(name, pa.Table.from_pylist(rows))
        return plain(conn.sql(sql).to_arrow_table().to_pylist())


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs contain the same rows in any order, within floating-point tolerance."""
    actual, expected = (
        collect_rows(r) if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert len(actual) == len(expected)
    cells = [cell for row in actual + expected for cell in row.items()]
    inexact_columns = {
        name for name, value in cells if isinstance(value, float | dict | list)
    }

    def sort_key(row: dict) -> tuple:
        exact_values = [
            repr(row[name]) for name in sorted(row) if name not in inexact_columns
        ]
        return exact_values, [
            f"{row[name]:.6g}" for name in sorted(row) if isinstance(row[name], float)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert set(actual_row) == set(expected_row)
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"got and wanted {mismatches} in {actual_row}"
