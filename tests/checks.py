"""Helpers for collecting and comparing query results."""

import math
from functools import cache

import duckdb
from pyspark.sql import DataFrame

from tests.made_up import INPUT_TABLES

TOLERANCE = 1e-7


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    relation = _connect_duckdb(data_dir).sql(sql)
    return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def only(rows: list[dict], *columns: str) -> list[dict]:
    """Select the given columns from each row."""
    return [{column: row[column] for column in columns} for row in rows]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    actual, expected = (
        collect_rows(r) if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert len(actual) == len(expected)
    approx_columns = {
        name for row in actual + expected for name in row if _is_inexact(row[name])
    }

    def sort_key(row: dict) -> str:
        return repr([(name, row[name]) for name in sorted(row.keys() - approx_columns)])

    for got, wanted in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert got.keys() == wanted.keys()
        mismatched_columns = [
            name for name in wanted if not _is_close(got[name], wanted[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ: {got} is not {wanted}"


def _is_inexact(value) -> bool:
    return isinstance(value, float | list)


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return type(got) is type(wanted) and got == wanted
