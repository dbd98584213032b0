"""Helpers for comparing query results with each other and with DuckDB reference output."""

import math
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.expected import expected_sql
from tickerloom.schemas import INPUT_SCHEMAS

TOLERANCE = 1e-9


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(parquet_glob)).create_view(name)
    return connection


def run_expected_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference SQL query against the tables in ``data_dir``."""
    return connect_duckdb(data_dir).sql(expected_sql(query_name)).to_arrow_table()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, in a sort order robust to small floating-point differences."""
    columns = (column.to_pylist() for column in _to_arrow(result).columns)
    return sorted(zip(*columns, strict=True), key=_row_sort_key)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same column names, types and rows, ignoring row order."""
    left = _to_arrow(actual)
    right = _to_arrow(expected)
    assert (left.schema.names, left.schema.types) == (
        right.schema.names,
        right.schema.types,
    )
    assert left.num_rows == right.num_rows
    for got, want in zip(rows(left), rows(right), strict=True):
        assert got == want or _close(got, want), f"{left.column_names}\n{got}\n{want}"


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _close(got: Any, want: Any) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    if isinstance(got, dict) and isinstance(want, dict):
        return _close(list(got.items()), list(want.items()))
    if isinstance(got, list | tuple) and isinstance(want, list | tuple):
        return len(got) == len(want) and all(map(_close, got, want))
    return got == want


def _row_sort_key(row: tuple) -> tuple:
    exact_keys = [
        (value is None, value)
        for value in row
        if not isinstance(value, float | list | dict)
    ]
    return repr(exact_keys), [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
