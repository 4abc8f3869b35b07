"""Tests for the n-gram likelihood ratio and its use in quality rules and importance resampling."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tests.llm.made_up import junk, prose
from topicloom.llm.importance_resampling import resample
from topicloom.llm.ngrams import LOG_RATIO_UNIT, NgramRatio, fit_ngram_ratio
from topicloom.llm.quality_rules import QualityRules, evaluate_quality


def ngrams(text: str) -> list:
    tokens = text.split()
    return [*tokens, *zip([None, *tokens], tokens)]


def test_log_ratio_matches_smoothed_multinomial_formula(as_docs):
    texts = ["a b a b c", "a b !! !!", "c c C", ""]
    docs = as_docs(texts)
    model = fit_ngram_ratio(docs, docs.filter("doc_id = 0"), smoothing=1.0)
    trusted = Counter(ngrams(texts[0]))
    raw = Counter(n for text in texts for n in ngrams(text))
    scale = trusted.total() / raw.total()
    log_ratios = [
        [math.log((trusted[n] + 1) / (raw[n] * scale + 1)) for n in ngrams(text)]
        for text in texts
    ]
    actual = [row.log_ratio for row in sorted(evaluate_quality(docs, model).collect())]
    assert actual == pytest.approx(
        [sum(r) / (len(r) or 1) for r in log_ratios], abs=LOG_RATIO_UNIT
    )


def test_rejects_unlabelled_junk_and_keeps_unlabelled_prose(as_docs):
    docs = as_docs([*map(prose, range(150)), *map(junk, range(200, 230))])
    rows = evaluate_quality(
        docs, fit_ngram_ratio(docs, docs.filter("doc_id < 50"))
    ).collect()
    assert {row.doc_id for row in rows if row.kept} == set(range(150))
    assert not all(row.base_failed for row in rows if not row.kept)


def test_falls_back_to_inclusive_base_thresholds_without_trusted_text(as_docs):
    words = [f"w{i}" for i in range(45)]
    texts = [
        " ".join(seq)
        for seq in (words[:9], words[:10], words + words[:5], words[1:] + words[1:6])
    ]
    docs = as_docs(texts)
    evaluated_df = evaluate_quality(
        docs, fit_ngram_ratio(docs, docs.limit(0)), QualityRules(min_log_ratio=0)
    )
    assert [row.kept for row in sorted(evaluated_df.collect())] == [
        False,
        True,
        True,
        False,
    ]


def test_samples_documents_in_proportion_to_importance_weight(spark):
    text = when(col("id") % 2 == 0, "heavy")
    docs = spark.range(40_000).select(col("id").alias("doc_id"), text.alias("text"))
    model = NgramRatio((round(math.log(3) / 2 / LOG_RATIO_UNIT),))

    def sample_ids(docs, seed: int) -> set[int]:
        return {
            row.doc_id
            for row in resample(docs, model, 0.025, seed).filter("kept").collect()
        }

    ids = sample_ids(docs, 1)
    assert len(ids) == 1000 and 700 < sum(doc_id % 2 == 0 for doc_id in ids) < 790
    assert sample_ids(docs.repartition(3), 1) == ids != sample_ids(docs, 2)
