"""Helpers for comparing Spark results with other DataFrames, Python rows and DuckDB queries."""

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from wattledger.schemas import FEED_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_normalize_value, row)) for row in zip(*columns, strict=True)]


def _normalize_value(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    return value


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows (DataFrames or tuples) are equal as multisets, comparing floats within ``tolerance``."""
    actual, expected = (
        (
            collect_rows(rows)
            if isinstance(rows, DataFrame)
            else [tuple(map(_normalize_value, row)) for row in rows]
        )
        for rows in (actual, expected)
    )
    float_indices = {
        i
        for row in actual + expected
        for i, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row):
        exact_key = [
            (value is None, value)
            for i, value in enumerate(row)
            if i not in float_indices
        ]
        return exact_key, [
            (row[i] is None, round(row[i] or 0.0, 6)) for i in sorted(float_indices)
        ]

    pairs = zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=False
    )
    for actual_row, expected_row in pairs:
        rows_match = all(
            _is_close(left, right, tolerance)
            for left, right in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} rows against {len(expected)})"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each feed stored in ``data_dir``."""
    connection = duckdb.connect()
    for name in FEED_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
            )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir) -> int:
    """Assert that ``df`` matches the DuckDB query's column names, types and rows, and return the row count."""
    connection = connect_duckdb(data_dir)
    sql_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in sql_schema
    ]
    assert (
        df.dtypes == expected_dtypes
    ), f"got columns {df.dtypes}, expected {expected_dtypes}"
    expected = connection.execute(sql).fetchall()
    assert_same_rows(df, expected)
    return len(expected)


def fetch_sql_rows(feeds, sql: str) -> list[tuple]:
    """Run a DuckDB query against the feeds and return its rows."""
    return connect_duckdb(feeds.folder).execute(sql).fetchall()


def fetch_sql_pandas(feeds, sql: str) -> pd.DataFrame:
    """Run a DuckDB query against the feeds and return a pandas DataFrame."""
    return connect_duckdb(feeds.folder).execute(sql).df()


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_partition_files(table) -> dict[str, set[str]]:
    """Return a warehouse table's data file names, keyed by partition directory."""
    root = Path(table.location.path)
    partition_dirs = {file.parent for file in root.glob("*=*/**/*.parquet")}
    return {
        str(path.relative_to(root)): {file.name for file in path.glob("*.parquet")}
        for path in partition_dirs
    }
