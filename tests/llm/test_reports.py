"""Check each report against a brute-force reference on edge-case rows and the sample tables."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from topicloom.llm import queries

REPORTS = [
    queries.repeated_substrings,
    queries.benchmark_leaks,
    queries.page_articles,
    queries.document_languages,
    queries.license_labels,
    queries.near_duplicate_groups,
    queries.personal_data,
    queries.source_mix,
    queries.importance_sample,
    queries.quality_verdicts,
]


@pytest.fixture
def folder(data_dir, made_up_dir, odd_corpus):
    return odd_corpus if data_dir == made_up_dir else data_dir


def column(folder: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.fixture
def texts(folder):
    return column(folder, "documents", "text")


@pytest.fixture
def report(spark, folder, texts):
    """Return a report runner that asserts one row per document and keys the rows by doc_id."""

    def run_report(query) -> dict:
        rows = query(spark, folder).collect()
        assert sorted(row.doc_id for row in rows) == sorted(texts)
        return {row.doc_id: row for row in rows}

    return run_report


def assert_rows_start_with(rows: dict, expected: dict) -> None:
    assert {
        key: rows[key][1 : 1 + len(values)] for key, values in expected.items()
    } == expected


def test_repeated_substrings(report, texts):
    expected = brute_force.repeated_substrings(texts)
    assert_rows_start_with(report(queries.repeated_substrings), expected)


def test_benchmark_leaks(report, folder, texts):
    expected = brute_force.benchmark_leaks(
        texts, column(folder, "benchmark", "text").items()
    )
    assert any(values[-1] for values in expected.values())
    assert_rows_start_with(report(queries.benchmark_leaks), expected)


def test_near_duplicate_groups(report, texts):
    expected = brute_force.near_duplicate_groups(texts)
    assert_rows_start_with(report(queries.near_duplicate_groups), expected)


def test_license_labels(report, texts):
    rows = report(queries.license_labels)
    assert_rows_start_with(
        rows,
        {doc_id: brute_force.license_baseline(text) for doc_id, text in texts.items()},
    )
    for row in rows.values():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


def test_personal_data(report, texts):
    rows = report(queries.personal_data)
    assert_rows_start_with(
        rows,
        {doc_id: brute_force.personal_data(text) for doc_id, text in texts.items()},
    )
    for row in rows.values():
        assert brute_force.digest(row.spans.split(",term:")[0]) == row.base_sha256


def test_quality_verdicts(report, folder, texts):
    rows = report(queries.quality_verdicts)
    assert_rows_start_with(
        rows,
        {doc_id: brute_force.quality_baseline(text) for doc_id, text in texts.items()},
    )
    assert not any(row.kept and row.base_failed for row in rows.values())
    labels = column(folder, "labels", "quality")
    eval_ids = [
        doc_id
        for doc_id in rows
        if labels.get(doc_id) is not None and not rows[doc_id].base_failed
    ]
    assert sum(
        rows[doc_id].kept == labels[doc_id] for doc_id in eval_ids
    ) >= 0.98 * len(eval_ids)


def test_importance_sample(report, folder):
    rows = report(queries.importance_sample)
    labels = column(folder, "labels", "quality")
    non_null_labels = [quality for quality in labels.values() if quality is not None]
    assert sum(row.kept for row in rows.values()) == round(
        sum(non_null_labels) / len(non_null_labels) * len(rows)
    )
    eval_ids = [doc_id for doc_id in rows if labels.get(doc_id) is not None]
    assert sum(
        rows[doc_id].kept == labels[doc_id] for doc_id in eval_ids
    ) >= 0.95 * len(eval_ids)


def test_language_detection_on_holdout_set(report, folder, texts):
    rows = report(queries.document_languages)
    languages = column(folder, "documents", "lang")
    for doc_id, row in rows.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, texts[doc_id] or ""))
        )
        assert 0 <= row.score <= 1
    eval_ids = [
        doc_id
        for doc_id, row in rows.items()
        if row.held_out and languages[doc_id] and texts[doc_id]
    ]
    assert (
        sum(rows[doc_id].lang_pred == languages[doc_id] for doc_id in eval_ids)
        >= 0.98 * len(eval_ids)
        > 0
    )


def test_source_mix(report, folder, texts):
    rows = report(queries.source_mix)
    sources = column(folder, "documents", "source")
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, row in rows.items():
        assert row.size == len(brute_force.split_on_whitespace(texts[doc_id]))
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        source_sizes[sources[doc_id]] += row.size
        sampled_sizes[sources[doc_id]] += row.taken
    targets = brute_force.source_targets(source_sizes)
    for source, target in targets.items():
        source_rows = [row for doc_id, row in rows.items() if sources[doc_id] == source]
        assert {row.source_size for row in source_rows} == {source_sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        min_error = brute_force.min_budget_error(
            [row.size for row in source_rows],
            round(target) % (source_sizes[source] or 1),
        )
        assert abs(sampled_sizes[source] - round(target)) == min_error


def test_page_articles_on_edge_case_pages(spark, odd_corpus):
    texts = column(odd_corpus, "documents", "text")
    for row in queries.page_articles(spark, odd_corpus).collect():
        assert row.text == (
            f"T{row.page_id}\n{texts[row.page_id]}" if row.page_id <= 30 else ""
        )
        assert row.n_chars == len(row.text)


@pytest.mark.parametrize("query", REPORTS)
def test_empty_tables_produce_empty_report(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
