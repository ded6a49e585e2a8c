"""Helpers for comparing results as multisets of rows."""

import tomllib
from collections import Counter
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from saldomart import expected_sql
from tests.landing import SCHEMAS

RESULT_TYPES = tomllib.loads(Path(__file__).with_name("result_types.toml").read_text())


@cache
def _open_duckdb(landing: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{landing}/{name}.parquet").create_view(name)
    return connection


def query_expected_rows(query_name: str, landing: str) -> tuple[list[str], list[tuple]]:
    """Run a reference query from ``expected_sql`` in DuckDB and return its columns and rows."""
    result = _open_duckdb(landing).cursor().sql(expected_sql.statement(query_name))
    return result.columns, result.fetchall()


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, rounding floats to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(actual, expected) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra, missing = (
        sorted(rows, key=repr)[:3]
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert not extra and not missing, f"unexpected {extra}, missing {missing}"


def assert_result_types(actual_df: DataFrame, query_name: str) -> None:
    actual_schema = ", ".join(f"{column} {dtype}" for column, dtype in actual_df.dtypes)
    assert actual_schema == " ".join(RESULT_TYPES[query_name].split())


def assert_matches_sql(actual_df: DataFrame, query_name: str, landing: str) -> int:
    """Assert that a result matches its reference query and schema, and return the row count."""
    assert_result_types(actual_df, query_name)
    columns, expected_rows = query_expected_rows(query_name, landing)
    if query_name in expected_sql.get_complete_query_names():
        assert actual_df.columns == columns
    assert_same_rows(actual_df.select(*columns), expected_rows)
    return len(expected_rows)
