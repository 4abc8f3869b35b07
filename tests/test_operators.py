"""Test operator code paths for large or skewed tables by forcing them on small datasets."""

import random
from collections import defaultdict
from dataclasses import replace
from functools import partial
from itertools import accumulate, repeat

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from tests import numerics
from tests.checks import assert_same_rows, collect_rows, run_sql
from topicloom.errors import InvalidTableError
from topicloom.operators import classifier, passes, scaling, sequences
from topicloom.operators.matrices import SparseRows, to_list_array
from topicloom.operators.neighbours import SearchSettings, find_related_posts
from topicloom.operators.posts import get_latest_rows
from topicloom.operators.scaling import (
    join_with_hot_key_broadcast,
    create_local_dataframe,
)
from topicloom.operators.terms import select_vocabulary, find_frequent_terms
from topicloom.operators.text_models import InlineModel, JoinedModel, load_model
from topicloom.queries import crawls, crawls_sql, posts, posts_sql
from topicloom.settings import MODEL_VERSION, VocabularyRule
from topicloom.sources.scratch import Staging
from topicloom.sources.tables import MODEL_TERMS, QUESTIONS, STOP_WORDS


@pytest.fixture
def as_vectors(spark):
    return lambda matrix: create_local_dataframe(
        spark, id=np.arange(len(matrix)), vector=to_list_array(matrix)
    )


@pytest.fixture
def staging():
    with Staging() as staging_area:
        yield staging_area


def largest_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_blobs(
    n_samples: int, n_clusters: int, dim: int = 12, noise: float = 0.15
) -> np.ndarray:
    rng = np.random.default_rng(3)
    return np.eye(dim)[np.arange(n_samples) % n_clusters] + rng.normal(
        0, noise, (n_samples, dim)
    )


def as_sparse(matrix: np.ndarray) -> SparseRows:
    rows, columns = matrix.nonzero()
    return SparseRows.from_cells(rows, columns, matrix[rows, columns], *matrix.shape)


@pytest.mark.usefixtures("many_partitions")
def test_range_slicing_splits_hot_key_and_preserves_window_results(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("hhhhhhabcz"), time, rng.choice([0, 1, 5])) for time in range(600)
    ]
    sliced_df = sequences.assign_range_slices(
        spark.createDataFrame(rows, ["key", "time", "n"]), "key", "time"
    )
    assert (
        sliced_df.groupBy(sequences.SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < 150
    )

    lag_lead_df = sequences.with_lag_and_lead(sliced_df, ["time"], ["key"], ["time"])
    running_sum_df = sequences.with_running_sum(
        lag_lead_df, "so_far", col("n"), ["key"], ["time"]
    )
    totals_df = sequences.with_total(running_sum_df, "total", col("n"), ["key"])
    expected = []
    for key in "habcz":
        _, times, amounts = zip(*(row for row in rows if row[0] == key))
        sums = accumulate(amounts), repeat(sum(amounts))
        expected += zip(times, [None, *times], [*times[1:], None], *sums)
    result_df = totals_df.select(
        "time", "previous.time", "next.time", "so_far", "total"
    )
    assert sorted(result_df.collect()) == sorted(expected)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "query, sql",
    [
        (posts.post_edit_history, posts_sql.POST_EDIT_HISTORY),
        (posts.upsert_posts, posts_sql.UPSERT_POSTS),
        (crawls.fetch_failure_streaks, crawls_sql.FETCH_FAILURE_STREAKS),
    ],
    ids=["versions", "new_ids", "failures"],
)
def test_streaks_and_row_numbers_continue_across_slices(spark, made_up_dir, query, sql):
    assert_same_rows(query(spark, made_up_dir), run_sql(made_up_dir, sql))


def test_tree_aggregate_merges_across_multiple_levels(spark):
    df = spark.range(1000, numPartitions=20)
    total = passes.tree_aggregate(
        df, lambda batch: batch["id"].to_numpy().sum(), fan_in=3
    )
    assert total == sum(range(1000))
    assert passes.tree_aggregate(df.filter("id < 0"), len) is None


def test_tree_aggregate_caps_task_count(spark):
    max_tasks = max(passes.TASKS_PER_CORE * spark.sparkContext.defaultParallelism, 8)
    df = spark.range(10 * max_tasks, numPartitions=10 * max_tasks)
    partition_ids = passes.tree_aggregate(
        df, lambda batch: {TaskContext.get().partitionId()}, set.union
    )
    assert len(partition_ids) == max_tasks


def test_hash_samples_with_different_salts_are_independent(spark):
    is_trial, is_leader = (
        passes.hash_uniform("id", salt, 1) < 0.1 for salt in ("trial", "leader")
    )
    counts = (
        spark.range(100_000)
        .agg(count_if(is_trial), count_if(is_trial & is_leader))
        .first()
    )
    assert counts == pytest.approx((10_000, 1000), rel=0.15)


def test_large_model_falls_back_to_join_and_matches_inline_model(store):
    inline_model = load_model(store.read(MODEL_TERMS), MODEL_VERSION)
    joined_model = load_model(
        store.read(MODEL_TERMS), MODEL_VERSION, max_inline_numbers=1000
    )
    assert isinstance(inline_model, InlineModel) and isinstance(
        joined_model, JoinedModel
    )
    questions_df = store.read(QUESTIONS)
    assert_same_rows(
        joined_model.embed(questions_df, "text"),
        inline_model.embed(questions_df, "text"),
    )
    assert_same_rows(
        joined_model.weigh(questions_df, "text"),
        inline_model.weigh(questions_df, "text"),
    )


def test_load_model_rejects_ragged_loadings(spark):
    ragged_rows = [("v", "aa", 1.0, [1.0]), ("v", "bb", 1.0, [1.0, 2.0])]
    with pytest.raises(InvalidTableError, match="from 1 to 2 loadings"):
        load_model(spark.createDataFrame(ragged_rows, MODEL_TERMS.schema), "v")


def test_vocabulary_bounds_are_inclusive_and_exact(spark):
    counts = [
        ("rare", 4, 99),
        ("low", 5, 5),
        ("high", 63, 63),
        ("common", 64, 64),
        ("tie", 5, 5),
    ]
    term_stats_df = spark.createDataFrame(counts, "term string, df long, total long")
    vocabulary_df = select_vocabulary(term_stats_df, 90, VocabularyRule(max_terms=2))
    assert vocabulary_df.select("term_id", "term").collect() == [
        (0, "high"),
        (1, "low"),
    ]


def test_frequent_terms_stay_within_error_bounds_on_sketch_overflow(spark):
    row_id = col("id")
    text = concat_ws(
        " ",
        concat(lit("once"), row_id),
        when(row_id % 990 == 0, "above"),
        when(row_id % 2100 == 0, "below"),
    )
    texts_df = spark.range(400_000, numPartitions=9).withColumn("clean_text", text)
    (result,) = find_frequent_terms(texts_df, STOP_WORDS.empty(spark)).collect()
    assert (result.term, result.all_terms) == ("above", 400_000 + 405 + 191)
    assert abs(result.estimate - 405) <= 0.00025 * result.all_terms


@pytest.mark.parametrize("broadcast_rows", [100, 4], ids=["broadcast", "salted"])
def test_classifier_keeps_all_terms_with_either_join_strategy(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(scaling, "BROADCAST_ROWS", broadcast_rows)
    stop_words_df = spark.createDataFrame([("the",)], STOP_WORDS.schema)
    train_df = spark.createDataFrame(
        [(3, "aa aa aa aa bb the once"), (7, "bb cc cc only")],
        "cluster_id int, clean_text string",
    )
    texts = list(enumerate(["only", "aa ONLY aa the", "unheard", None]))
    model = classifier.fit_classifier(train_df, stop_words_df)
    predictions_df = model.predict(
        spark.createDataFrame(texts, ["id", "clean_text"]), stop_words_df
    )

    # With add-one smoothing over five terms, the total count is 11 for label 3 and 9 for label 7.
    rare_odds = (2 / 9) / (1 / 11)
    mixed_odds = (5 * 5 / 11**3) / (2 / 9**3)
    _, labels, confidences = zip(*sorted(predictions_df.collect()))
    assert labels == (7, 3, 3, 3)
    assert_allclose(
        confidences,
        [rare_odds / (1 + rare_odds), mixed_odds / (1 + mixed_odds), 0.5, 0.5],
    )


@pytest.mark.usefixtures("many_partitions")
def test_hot_key_broadcast_join_avoids_partition_skew(spark):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(1000, numPartitions=10).withColumn(
        "key", nullif(key, lit(7))
    )
    lookup_df = spark.range(900).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = join_with_hot_key_broadcast(
        skewed_df, lookup_df, "key", col("key") == 0, at_most=1
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 100
    )


def test_sparse_operations_match_dense():
    rng = np.random.default_rng(0)
    matrix = rng.random((300, 40)) * (
        rng.random((300, 40)) < rng.random((300, 1)) - 0.2
    )
    sparse = as_sparse(matrix)
    other = rng.random((40, 900))
    labels = rng.integers(3, size=300)
    assert_allclose(sparse @ other, matrix @ other)
    assert_allclose(sparse.transposed().dense(), matrix.T)
    assert_allclose(sparse.take([7, 0, 7]).dense(), matrix[[7, 0, 7]])
    assert_allclose(sparse.squared_norms(), (matrix**2).sum(axis=1))
    assert_allclose(
        sparse.sum_by(labels, 4, labels + 1), np.diag([1, 2, 3, 4])[labels].T @ matrix
    )


@pytest.mark.parametrize(
    "settings",
    [
        SearchSettings(trial_queries=150, tile=16),
        SearchSettings(trial_queries=150, max_leaders=10),
        SearchSettings(trial_queries=30),
    ],
    ids=["split_cells", "bounded_leaders", "more_leaders_than_trials"],
)
def test_search_maintains_recall_with_large_cells_and_duplicates(as_vectors, settings):
    matrix = make_blobs(1800, 10, noise=0.3)
    matrix[::3] = matrix[0]
    neighbours = defaultdict(list)
    for row in collect_rows(
        find_related_posts(as_vectors(matrix), 5, settings).orderBy("rank")
    ):
        neighbours[row["id"]].append(row["related_id"])
    assert neighbours[0] == [3, 6, 9, 12, 15] and neighbours[6] == [0, 3, 9, 12, 15]
    assert neighbours[900] == [0, 3, 6, 9, 12]

    cosines = numerics.l2_normalize(matrix) @ numerics.l2_normalize(
        matrix
    ).T - 3 * np.eye(len(matrix))
    neighbour_cosines = np.take_along_axis(
        cosines, np.array([neighbours[i] for i in range(len(matrix))]), axis=1
    )
    hits = neighbour_cosines >= np.sort(cosines)[:, [-5]] - 1e-9
    assert hits[np.arange(len(matrix)) % 3 > 0].mean() >= 0.85


def test_search_returns_all_neighbours_when_fewer_than_k(as_vectors):
    related_df = find_related_posts(as_vectors(np.array([[1.0, 0.0], [-2.0, 0.0]])), 5)
    assert sorted(related_df.collect()) == [(0, 1, 1, -1.0), (1, 1, 0, -1.0)]
    assert find_related_posts(as_vectors(np.ones((1, 2))), 5).isEmpty()


@pytest.mark.usefixtures("many_partitions")
def test_frequent_out_of_vocabulary_term_does_not_cause_skew(spark, monkeypatch):
    monkeypatch.setattr(scaling, "BROADCAST_ROWS", 0)
    # A left join keeps out-of-vocabulary terms so that their partitioning can be checked.
    monkeypatch.setattr(
        classifier, "join_lookup", partial(scaling.join_lookup, how="left")
    )
    train_df = spark.createDataFrame(
        [(0, "aa"), (1, "bb")], "cluster_id int, clean_text string"
    )
    texts_df = spark.range(4000).selectExpr(
        "id", "concat('trending w', id) AS clean_text"
    )
    model = classifier.fit_classifier(train_df, STOP_WORDS.empty(spark))
    assert largest_share(model._known_terms(texts_df, STOP_WORDS.empty(spark))) < 0.3


@pytest.mark.usefixtures("many_partitions")
def test_duplicate_question_text_does_not_cause_skew(spark, store):
    model = load_model(store.read(MODEL_TERMS), MODEL_VERSION, max_inline_numbers=1)
    questions_df = spark.range(4000).selectExpr(
        "id", "if(id % 5 = 0, concat('w', id), 'ab1') AS text"
    )
    assert (
        largest_share(model.embed(questions_df, "text").filter("known_terms >= 0"))
        < 0.35
    )


@pytest.mark.usefixtures("many_partitions")
def test_latest_rows_are_distributed_across_partitions(spark):
    assert largest_share(get_latest_rows(spark.range(10_000), 4000)) < 0.2
