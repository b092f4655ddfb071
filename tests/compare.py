"""Helpers for comparing job output with reference SQL."""

from __future__ import annotations

import datetime
import importlib
import importlib.util
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from letterweave.plans.catalog import Job

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def sql_of(job: Job) -> str | None:
    """Return the job's reference SQL from its sibling ``_sql`` module, if any."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a data folder."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def _comparable(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime.datetime):
        return value.timestamp()
    if isinstance(value, (list, tuple)):
        return tuple(map(_comparable, value))
    return value


def assert_rows(actual: DataFrame, expected: DataFrame | list[tuple]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    expected = expected.collect() if isinstance(expected, DataFrame) else expected
    actual_counts, expected_counts = (
        Counter(map(_comparable, rows)) for rows in (actual.collect(), expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result matches the columns, types and rows of the SQL run on ``data_dir``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, expected_types)), (
            actual.dtypes,
            expected_types,
        )
        assert_rows(actual, expected.fetchall())
