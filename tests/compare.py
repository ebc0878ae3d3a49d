"""Helpers for comparing results against DuckDB or pure Python reference implementations."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quoteloom.sources.tables import SCHEMAS, table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            if Path(table_path(data_dir, table)).exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{table_path(data_dir, table)}')"
                )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    assert_same_table(result.toArrow(), run_sql(query, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    assert _columns(actual) == _columns(expected)
    assert_same_rows(
        *(
            zip(*(column.to_pylist() for column in table.columns))
            for table in (actual, expected)
        )
    )


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"\n{got}\n  instead of\n{wanted}"
    assert len(actual) == len(expected)


def kruskal(edges) -> tuple[list[tuple], dict[str, str]]:
    """Return the maximum spanning forest of (a, b, weight) edges and the smallest node in each node's component."""
    forest, labels = [], {}
    for a, b, weight in sorted(edges, key=lambda edge: (-edge[2], edge[0], edge[1])):
        components = {labels.setdefault(a, a), labels.setdefault(b, b)}
        if len(components) == 2:
            forest.append((a, b, weight))
            labels = {
                node: min(components) if label in components else label
                for node, label in labels.items()
            }
    return forest, labels


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-doubles, then rounded doubles, then exact doubles, so floating-point error does not reorder rows."""
    doubles = [value + 0.0 for value in row if isinstance(value, float)]
    non_doubles = [
        "double" if isinstance(value, float) else str(value) for value in row
    ]
    return non_doubles, [f"{value:.6g}" for value in doubles], list(map(repr, doubles))


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
