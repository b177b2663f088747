"""Helpers for comparing results from Spark, DuckDB and plain Python."""

import math
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb


def plain(value):
    """Normalize timezone-aware datetimes to naive UTC and decimals to floats."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return float(value) if isinstance(value, Decimal) else value


def _sort_key(row):
    non_numeric_key = [
        (v is None, str(v)) for v in row if not isinstance(v, (int, float))
    ]
    return non_numeric_key, [round(v, 6) for v in row if isinstance(v, (int, float))]


def sort_rows(rows):
    return sorted((tuple(map(plain, row)) for row in rows), key=_sort_key)


def collect_sorted_rows(df):
    """Collect ``df`` as sorted tuples, using Arrow to avoid conversion to the local time zone."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(df, expected):
    """Assert that ``df`` contains exactly the ``expected`` rows, in any order."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(df, data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_rows_equal(df, expected.fetchall())
