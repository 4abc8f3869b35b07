"""Tests that each stage is applied, clean documents pass, and native stages use no Python UDFs."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute_force, made_up
from tests.llm.test_odd_inputs import with_conflicting_columns
from topicloom.llm import queries
from topicloom.sources.scratch import stage_to_parquet


def test_each_stage_processes_previous_stage_output(spark, odd_corpus):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    null_id_df = spark.createDataFrame(
        [(None, made_up.prose(777), None, None, None)], docs.schema
    )
    docs = with_conflicting_columns(
        docs.union(docs.filter("doc_id = 0")).union(null_id_df)
    )
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage_to_parquet(stage(spark, docs, odd_corpus))
        results.append(docs.select("doc_id", "text", "n_chars").collect())
        assert docs.dtypes == input_dtypes or stage is corpus_pipeline.mix_to_weights
    filtered, deduped, decontaminated, masked, mixed = (
        {row[0]: row[1] for row in rows} for rows in results
    )

    assert filtered.keys() >= {None, *range(120)} and not filtered.keys() & set(
        range(120, 150)
    )
    groups = brute_force.near_duplicate_groups(
        {i: filtered[i] for i in filtered if i is not None}
    )
    assert (
        deduped.keys()
        == {None} | {i for i, row in groups.items() if row[-1]}
        < filtered.keys()
    )
    assert len(results[1]) == len(deduped)
    leaks = brute_force.benchmark_leaks(deduped, made_up.odd_corpus()["benchmark"])
    assert (
        decontaminated.keys()
        == {i for i, row in leaks.items() if not row[-1]}
        < deduped.keys()
    )

    pii_ids = {
        i
        for i, text in decontaminated.items()
        if any(brute_force.personal_data(text)[:4])
    }
    assert pii_ids and pii_ids == {
        i for i in decontaminated if masked[i] != decontaminated[i]
    }
    assert not any(any(brute_force.personal_data(text)[:4]) for text in masked.values())
    assert all(
        row.n_chars == len(row.text) for row in results[3] if row.doc_id in pii_ids
    )
    assert mixed.items() < masked.items()
    assert max(Counter(row.doc_id for row in results[4]).values()) == 3


def test_pipeline_recovers_from_executor_loss(spark, odd_corpus, start_losing):
    start_losing()
    mixed = corpus_pipeline.run(spark, odd_corpus).collect()
    texts = {row.doc_id: row.text for row in mixed}
    assert (
        len({(row.doc_id, row["copy"]) for row in mixed})
        == len(mixed)
        > len(texts)
        > 50
    )
    assert not texts.keys() & set(range(120, 150))
    assert all(
        is_kept for *_, is_kept in brute_force.near_duplicate_groups(texts).values()
    )


def test_empty_tables_produce_empty_mix(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "query", [queries.license_labels, queries.personal_data, queries.quality_verdicts]
)
def test_native_operator_plans_contain_no_python_udfs(spark, odd_corpus, capsys, query):
    query(spark, odd_corpus).explain()
    plan = capsys.readouterr().out
    assert "Generate" in plan and not any(
        node in plan for node in ("EvalPython", "InArrow")
    )
