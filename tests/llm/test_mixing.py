"""Tests that source mixing minimises budget error and is deterministic for a given seed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.llm import brute_force
from topicloom.llm.mixing import fit_budget, mix_sources, repeat_rows


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 300), st.integers(1, 9), max_size=6), st.floats(0, 1)
)
def test_knapsack_minimises_budget_error(counts, fraction):
    doc_sizes = [size for size, count in counts.items() for _ in range(count)]
    budget = int(fraction * sum(doc_sizes))
    selected = dict(
        zip(counts, fit_budget(list(counts), list(counts.values()), budget))
    )
    assert all(0 <= selected[size] <= counts[size] for size in counts)
    n_words = sum(size * count for size, count in selected.items())
    assert abs(n_words - budget) == brute_force.min_budget_error(doc_sizes, budget)


def test_meets_large_budget_exactly_and_preserves_length_distribution():
    sizes = list(range(7, 3000, 11))
    counts = [10**9] * 273
    budget = 10**9 * sum(sizes) // 3 + 1
    selected = fit_budget(sizes, counts, budget)
    assert sum(size * count for size, count in zip(sizes, selected)) == budget
    assert selected == pytest.approx([10**9 / 3] * 273, rel=1e-3)


@pytest.mark.usefixtures("many_partitions")
def test_samples_equal_length_documents_evenly_without_partition_skew(spark):
    source = when(col("id") < 10, "a").when(col("id") < 9000, "b")
    docs = spark.range(10_000).select(
        col("id").alias("doc_id"),
        lit("two words").alias("text"),
        source.alias("source"),
    )
    mixed_df = mix_sources(docs, [5, 1, 1])
    mixed_pdf = mixed_df.withColumn("task", spark_partition_id()).toPandas()
    assert mixed_pdf.groupby("source", dropna=False).taken.sum().tolist() == [
        60,
        13_940,
        6000,
    ]
    assert mixed_pdf.task.value_counts().max() < 2000
    assert repeat_rows(mixed_df).select("doc_id", "copy").distinct().count() == 10_000

    def sample_copies(docs, **kwargs):
        return sorted(
            mix_sources(docs, [5, 1, 1], **kwargs).select("doc_id", "copies").collect()
        )

    baseline = sorted(zip(mixed_pdf.doc_id, mixed_pdf.copies))
    assert sample_copies(docs.repartition(5)) == baseline != sample_copies(docs, seed=1)
