"""Helpers for comparing query results against DuckDB, ignoring row order."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from basketloom.sources.tables import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql).arrow())


def _strip_timezone(value):
    if isinstance(value, list):
        return tuple(map(_strip_timezone, value))
    if isinstance(value, dict):
        return tuple(map(_strip_timezone, value.values()))
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _order(value):
    if isinstance(value, tuple):
        return (1, tuple(map(_order, value)))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, value)
    return (0, 0) if value is None else (1, value)


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, converting lists and structs to tuples and timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted((_strip_timezone(row) for row in table.to_pylist()), key=_order)


def _values_match(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns and rows, within floating-point tolerance."""
    assert actual.schema.names == expected.schema.names, (
        actual.schema.names,
        expected.schema.names,
    )
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)
    ]
    assert len(actual_rows) == len(expected_rows) and not mismatches, (
        len(actual_rows),
        len(expected_rows),
        mismatches[:2],
    )
