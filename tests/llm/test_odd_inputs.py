"""Tests that every operator handles arbitrary extra columns, duplicate rows and null ids."""

import re
from inspect import getsource
from pkgutil import iter_modules, resolve_name

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm import made_up
from topicloom import llm
from topicloom.llm.decontamination import find_leaks
from topicloom.llm.html_templates import infer_templates, extract_articles
from topicloom.llm.importance_resampling import resample
from topicloom.llm.language_id import fit_languages, identify_languages
from topicloom.llm.licenses import scan_licenses
from topicloom.llm.mixing import mix_sources
from topicloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from topicloom.llm.ngrams import fit_ngram_ratio
from topicloom.llm.pii import sanitise
from topicloom.llm.quality_rules import evaluate_quality
from topicloom.llm.substring_dedup import remove_repeats


def fit_ratio_model(docs):
    return fit_ngram_ratio(docs, docs.filter("doc_id < 3"), buckets=64)


def items(docs):
    return docs.filter("doc_id = 1").withColumn("item_id", F.col("doc_id"))


COLUMN_ADDING_OPERATORS = {
    "repeats": remove_repeats,
    "leaks": lambda docs: find_leaks(docs, items(docs)),
    "articles": lambda docs: extract_articles(docs, infer_templates(docs)),
    "languages": lambda docs: identify_languages(docs, fit_languages(docs)),
    "licenses": scan_licenses,
    "personal_data": sanitise,
    "mix": lambda docs: mix_sources(docs, [2, 1]),
    "quality": lambda docs: evaluate_quality(docs, fit_ratio_model(docs)),
}
ID_RETURNING_OPERATORS = {
    "near_duplicates": group_near_duplicates,
    "importance": lambda docs: resample(docs, fit_ratio_model(docs), 0.5),
}


def conflicting_column_names(exclude: list[str]) -> list[str]:
    """Return quoted words in the package source (covering all its columns) and edge-case names."""
    modules = (
        resolve_name(f"{llm.__name__}.{info.name}")
        for info in iter_modules(llm.__path__)
    )
    names = {
        name
        for module in modules
        for name in re.findall(r'"([a-z_]+)"', getsource(module))
    }
    return sorted(names - set(exclude)) + ["carried_0", "_salt", "a.b", "a`b c"]


def with_conflicting_columns(docs):
    return docs.select(
        "*",
        *(lit("mine").alias(name) for name in conflicting_column_names(docs.columns)),
    )


def sorted_rows(rows, columns):
    return sorted(repr([row[name] for name in columns]) for row in rows)


@pytest.fixture(scope="module")
def docs(spark):
    # The email address is synthetic.
    text = made_up.prose(1) + " zed@mail.example, MIT License"
    row = (1, text, "aa", "s", "http://h.example/1", made_up.page(1, "<p>one"))
    rows = [
        *[row] * 4,
        (2, *row[1:]),
        (None, *row[1:]),
        (None,) * 6,
        (3, *[None] * 5),
        (4, *[""] * 5),
        (5, made_up.prose(5), *row[2:]),
        (5, made_up.prose(6), *row[2:]),
    ]
    schema = (
        "doc_id long, text string, lang string, source string, url string, html string"
    )
    return spark.createDataFrame(rows, schema).coalesce(2)


@pytest.mark.parametrize("name", COLUMN_ADDING_OPERATORS | ID_RETURNING_OPERATORS)
def test_returns_one_result_per_row_regardless_of_extra_columns(docs, name):
    operator = (COLUMN_ADDING_OPERATORS | ID_RETURNING_OPERATORS)[name]
    base_df = operator(docs)
    wide_df = operator(with_conflicting_columns(docs))
    rows = wide_df.collect()
    assert len(rows) == docs.count()
    assert len(set(wide_df.columns)) == len(wide_df.columns)
    assert sorted_rows(rows, base_df.columns) == sorted_rows(
        base_df.collect(), base_df.columns
    )
    if name in COLUMN_ADDING_OPERATORS:
        assert {
            row[col]
            for row in rows
            for col in conflicting_column_names(base_df.columns)
        } == {"mine"}


def test_substring_dedup_ignores_matches_between_null_or_equal_ids(docs):
    modified_ids = {row.doc_id for row in remove_repeats(docs).collect() if row.removed}
    assert modified_ids == {2}


def test_drop_near_duplicates_keeps_one_row_per_non_null_id(docs):
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(docs))
    assert deduplicated_df.columns == with_conflicting_columns(docs).columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        0,
        1,
        3,
        4,
        5,
    ]
