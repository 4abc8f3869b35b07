"""Test that every query with a SQL equivalent matches the DuckDB result for that SQL."""

import json
from importlib import import_module
from operator import itemgetter

import pytest

from tests import made_up
from tests.checks import assert_same_rows, collect_rows, run_sql
from topicloom.queries.catalogue import all_queries
from topicloom.queries.inputs_sql import PARSED_VECTORS

QUERIES = all_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    """Create an input directory where all tables except the saved models are empty."""
    models = {"model_terms": made_up.odd_tables()["model_terms"]}
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), models)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    expected = run_sql(data_dir, SQL[name])
    assert_same_rows(result_df, expected)
    assert not expected or result_df.columns == list(expected[0])


def test_exported_json_matches_stored_vectors_exactly(spark, data_dir):
    exported = collect_rows(QUERIES["vector_json"](spark, data_dir))
    stored = run_sql(data_dir, f"FROM ({PARSED_VECTORS}) WHERE vector IS NOT NULL")
    key = itemgetter("post_row_id", "model_version")
    assert sorted(
        (key(row), row["dim"], json.loads(row["vector_json"])) for row in exported
    ) == (sorted((key(row), len(row["vector"]), row["vector"]) for row in stored))


@pytest.mark.parametrize("name", SQL)
def test_reference_sql_returns_rows_on_synthetic_data(made_up_dir, name):
    assert run_sql(made_up_dir, SQL[name])
