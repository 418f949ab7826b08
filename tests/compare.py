"""Helpers for comparing Spark results with expected rows and DuckDB results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillbook.registry import with_shared_views
from tillbook.sources.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw table in ``data_dir``."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return conn


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against ``data_dir`` and return its rows. The query may use the shared views."""
    with connect_duckdb(data_dir) as conn:
        return conn.sql(with_shared_views(query)).fetchall()


def assert_rows_equal(
    actual: DataFrame,
    expected: DataFrame | Iterable[Sequence],
    *,
    ordered: bool = False,
) -> None:
    """Assert that the rows match, including duplicates, with a float tolerance to allow for summation order."""
    actual_rows = [tuple(row) for row in actual.collect()]
    expected_rows = [
        tuple(row)
        for row in (expected.collect() if isinstance(expected, DataFrame) else expected)
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]}"
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    mismatches = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _rows_equal(a, b)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ, first (actual, expected): {mismatches[:3]}"


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types))
        assert_rows_equal(actual, expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    # The offset keeps amounts in cents away from rounding boundaries, so floating-point error cannot change the order.
    values = (
        round(value + 0.000137, 3) if isinstance(value, float) else value
        for value in row
    )
    return tuple(
        (value is None, str(value) if isinstance(value, dict) else value)
        for value in values
    )


def _rows_equal(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(map(_values_equal, a, b))


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    return a == b
