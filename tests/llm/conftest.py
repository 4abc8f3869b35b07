"""Fixtures for small test tables. All texts, addresses and numbers in them are synthetic."""

import pytest

from tests.llm import made_up


@pytest.fixture
def as_docs(spark):
    """Return a DataFrame factory that takes a list of texts (ids from 0) or an id-to-text dict."""

    def create_docs(texts):
        rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
        return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)

    return create_docs


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return made_up.write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), made_up.odd_corpus()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return made_up.write_corpus(tmp_path_factory.mktemp("empty_corpus"), {})
