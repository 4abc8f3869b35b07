"""Test that batch jobs write the expected output and leave unrelated data unchanged."""

import json
from datetime import date
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests import made_up, numerics
from tests.checks import assert_same_rows, collect_rows
from topicloom.errors import InvalidTableError, ModelNotFoundError
from topicloom.operators.centroids import Centroids
from topicloom.operators.posts import eligible
from topicloom.operators.stored_vectors import usable_vectors
from topicloom.operators.text_models import filter_by_version
from topicloom.plans import clustering, embedding, imports, ingest, topics, updates
from topicloom.plans.loading import compute_centroids, load_router, load_vectors
from topicloom.settings import MODEL_VERSION
from topicloom.sources import results
from topicloom.sources import store as store_module
from topicloom.sources.store import Store
from topicloom.sources.tables import (
    CLUSTER_LABELS,
    CLUSTER_TOPICS,
    MODEL_TERMS,
    POST_EMBEDDINGS,
    POST_UPDATES,
    POSTS,
    STOP_WORDS,
    ParquetSource,
)

LABELLING_JOBS = [
    clustering.cluster_embeddings,
    clustering.cluster_tfidf,
    clustering.recluster,
    clustering.assign_new_posts,
    lambda store: clustering.publish_run(store, "tfidf_svd_v3", 8),
]


@pytest.fixture
def store_with(spark, tmp_path_factory):
    """Return a factory for stores backed by the synthetic tables, with optional overrides."""

    def make_store(**overrides: list[dict]) -> Store:
        tables_dir = tmp_path_factory.mktemp("tables")
        made_up.write_tables(tables_dir, made_up.odd_tables() | overrides)
        return Store(ParquetSource(spark, str(tables_dir)), tables_dir / "store")

    return make_store


@pytest.fixture
def posts():
    return made_up.odd_tables()["posts"]


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_listings,
        ingest.ingest_runs,
        ingest.upsert_posts,
        ingest.backfill_clean_text,
    ],
)
def test_ingest_is_idempotent(store, job):
    job(store)
    first_run_df = store.read(POSTS)
    job(store)
    assert store.latest().number == 2
    assert_same_rows(store.read(POSTS), first_run_df)


@pytest.mark.parametrize(
    "job",
    [ingest.upsert_posts, ingest.backfill_clean_text, clustering.assign_new_posts],
)
def test_post_updates_rewrite_only_affected_ranges(store, tmp_path, monkeypatch, job):
    monkeypatch.setattr(store_module, "RANGE_BITS", 7)
    full_rewrite_store = Store(store.inputs, tmp_path / "rewritten")
    job(full_rewrite_store)
    with store.update() as txn:
        txn.replace(POSTS, txn.read(POSTS))
    job(store)
    assert store.latest().tables["posts"].whole == txn.tables["posts"].whole
    assert_same_rows(store.read(POSTS), full_rewrite_store.read(POSTS))


def test_import_copies_all_values_and_overwrites_existing_tables(store):
    ingest.backfill_clean_text(store)
    imports.import_stored_tables(store)
    for table in imports.STORED_TABLES:
        assert store.latest().has(table)
        assert_same_rows(store.read(table), store.inputs.read(table))


@pytest.mark.parametrize("changed", [{"id": 1}, {"post_id": "other"}])
def test_import_rejects_duplicate_keys(store_with, posts, changed):
    store = store_with(posts=[posts[0], posts[0] | changed])
    with pytest.raises(InvalidTableError, match="posts repeats the key"):
        imports.import_stored_tables(store)
    assert store.latest().number == 0


def test_import_rejects_missing_column(spark, store, made_up_dir, tmp_path):
    missing_column_path = str(tmp_path / "narrow")
    store.read(POSTS).drop("is_ad").write.parquet(missing_column_path)
    inputs = ParquetSource(spark, made_up_dir, {"posts": missing_column_path})
    with pytest.raises(InvalidTableError, match="posts lacks the column.*is_ad"):
        imports.import_stored_tables(Store(inputs, store.root))


def test_every_vector_is_either_imported_or_quarantined(store):
    result = imports.import_vectors(store)
    imported_df = store.read(results.VECTORS)
    join_keys = list(POST_EMBEDDINGS.key)
    assert_same_rows(
        imported_df, result.rows.filter("status = 'ok'").select(imported_df.columns)
    )
    assert_same_rows(
        store.read(results.QUARANTINED_VECTORS).drop("status"),
        store.read(POST_EMBEDDINGS).join(imported_df, join_keys, "left_anti"),
    )
    assert {
        "ok",
        "unreadable",
        "no_model",
        "wrong_length",
        "no_post",
    } <= result.report.keys()


def test_model_import_is_lossless_and_idempotent(store):
    imports.import_models(store)
    imports.import_models(store)
    source_df = store.inputs.read(MODEL_TERMS)
    loaded_df = store.read(MODEL_TERMS)
    assert sorted(loaded_df.collect()) == sorted(source_df.collect())
    with pytest.raises(ModelNotFoundError, match="'missing'"):
        imports.read_model(store, "missing")


def test_upsert_timestamps_written_vectors_and_preserves_others(store):
    result = collect_rows(embedding.upsert_embeddings(store).rows)
    before, after = (
        {
            (row["post_row_id"], row["model_version"]): row
            for row in collect_rows(source.read(POST_EMBEDDINGS))
        }
        for source in (store.inputs, store)
    )
    assert store.read(POST_EMBEDDINGS).count() == len(result)
    for row in result:
        key = row["post_row_id"], row["model_version"]
        if row["action"] == "kept":
            assert after[key] == before[key]
        else:
            assert json.loads(after[key]["vector_json"]) == row["vector"]
            assert after[key]["created_at"] > made_up.START


def test_only_refreshed_keywords_get_new_timestamps(store):
    for row in topics.extract_keywords(store, n_terms=2).rows.collect():
        assert (row.created_at > made_up.START) == row.refreshed
        assert not row.refreshed or row.top_terms.count(", ") <= 1


@pytest.mark.parametrize("job", LABELLING_JOBS)
def test_labelling_jobs_update_only_cluster_id(store, job):
    labels = {
        row.id: {"cluster_id": row.cluster_id} for row in job(store).rows.collect()
    }
    before = collect_rows(store.inputs.read(POSTS))
    assert labels
    assert_same_rows(
        store.read(POSTS), [post | labels.get(post["id"], {}) for post in before]
    )


def test_record_run_overwrites_only_same_run_and_leaves_posts_unchanged_until_published(
    store,
):
    clustering.record_run(store, MODEL_VERSION, 3)
    previous_labels_df = store.read(CLUSTER_LABELS)
    clustering.record_run(store, MODEL_VERSION, 9)
    new_labels_df = clustering.record_run(store, MODEL_VERSION, 9).rows
    assert_same_rows(
        store.read(CLUSTER_LABELS), previous_labels_df.union(new_labels_df)
    )
    assert not store.latest().has(POSTS)

    vector_rows = numerics.stored_vectors(store.inputs.folder)
    clustering.publish_run(store, MODEL_VERSION, 9)
    published_labels = dict(store.read(POSTS).select("id", "cluster_id").collect())
    labels = np.array([published_labels[row["id"]] for row in vector_rows])
    numerics.assert_converged(numerics.column(vector_rows, "vector"), labels, 9)


def test_clustering_counts_unusable_vectors_and_lists_representatives(store):
    result = clustering.cluster_embeddings(store, k=3, n_representatives=2, latest=150)
    assert result.report["unusable_vectors"] == 17
    assert result.rows.count() == 150
    representatives_df = store.read(results.REPRESENTATIVES).filter("scope = 'all'")
    assert representatives_df.count() == 6
    assert_same_rows(
        representatives_df.filter("rank = 1").select("cluster_id", "distance"),
        result.rows.groupBy("cluster_id").agg(F.min("distance").alias("distance")),
    )


def test_tfidf_representatives_truncate_titles_and_snippets(store_with, posts):
    texts = [f"é{i % 5} " * 100 for i in range(len(posts))]
    store = store_with(
        posts=[p | {"title": t, "clean_text": t} for p, t in zip(posts, texts)]
    )
    clustering.cluster_tfidf(store)
    representatives = store.read(results.TFIDF_REPRESENTATIVES).collect()
    assert len(representatives) == 5 * 2 * 3
    assert {(len(row.title), len(row.snippet)) for row in representatives} == {
        (120, 220)
    }


@pytest.mark.parametrize(
    "job",
    [embedding.embed_posts, clustering.cluster_embeddings, clustering.cluster_tfidf],
)
def test_insufficient_data_skips_job_without_writing(store_with, posts, job):
    same_text_posts = [post | {"clean_text": "ab1 ab2"} for post in posts[198:262]]
    store = store_with(posts=same_text_posts)
    result = job(store)
    assert "skipped" in result.report and result.rows.isEmpty()
    assert store.latest().number == 0


def load_routing_centroids(store: Store, k: int = 8) -> Centroids:
    return load_router(store.latest(), MODEL_VERSION, k).centroids


def test_saved_classifier_predictions_are_independent_of_test_labels(
    store, store_with, posts
):
    split_date = date(2024, 3, 18)
    result = topics.train_classifier(store, split_date)
    # Standard naive Bayes correctly classifies 65 of the 100 held-out posts.
    assert result.report["test_accuracy"] == 0.65

    def mislabel(post: dict) -> dict:
        is_held_out = post["created_at"] and post["created_at"].date() >= split_date
        return post | {"cluster_id": 6} if is_held_out else post

    mislabelled_store = store_with(posts=[mislabel(post) for post in posts])
    assert (
        topics.train_classifier(mislabelled_store, split_date).report["test_accuracy"]
        == 0
    )
    texts_df = eligible(store.read(POSTS)).select("id", "clean_text")
    predictions_df = topics.load_classifier(mislabelled_store.latest()).predict(
        texts_df, store.read(STOP_WORDS)
    )
    assert_same_rows(predictions_df, result.rows.drop("role"))


def test_classifier_handles_missing_labels_or_empty_vocabulary(store_with, posts):
    def get_predictions(overrides: dict) -> set[tuple]:
        store = store_with(posts=[post | overrides for post in posts[:30]])
        df = topics.train_classifier(store, date(2024, 3, 18)).rows
        return set(df.select("predicted", "confidence").collect())

    assert get_predictions({"cluster_id": None}) == {(None, None)}
    assert get_predictions({"cluster_id": 2, "clean_text": "the !"}) == {(2, 1.0)}


def test_word_vectors_work_as_separate_model_version(spark, store):
    embedding.embed_with_word_vectors(store, "words", dim=16)
    clustering.cluster_embeddings(store, "words", k=9)
    topics.extract_keywords(store, "words", k=9, n_terms=3)
    questions_df = spark.createDataFrame([(1, "gh1 gh7")], "query_id long, text string")
    answer = topics.answer_questions(store, questions_df, "words", k=9).rows.first()
    assert [term[:2] for term in answer.top_terms.split(", ")] == ["gh"] * 3
    assert_same_rows(
        filter_by_version(store.read(POST_EMBEDDINGS), MODEL_VERSION),
        filter_by_version(store.inputs.read(POST_EMBEDDINGS), MODEL_VERSION),
    )
    assert (
        store.read(CLUSTER_TOPICS).count()
        == store.inputs.read(CLUSTER_TOPICS).count() + 9
    )


def test_stale_centroids_are_not_served_after_concurrent_refit(store, monkeypatch):
    original_cluster = clustering._cluster

    def refit_then_cluster(*args):
        embedding.embed_posts(store, dim=16)
        return original_cluster(*args)

    monkeypatch.setattr(clustering, "_cluster", refit_then_cluster)
    clustering.cluster_embeddings(store)
    actual = load_routing_centroids(store)
    expected = compute_centroids(store, MODEL_VERSION, 8, 16)
    np.testing.assert_allclose(actual.means, expected.means, atol=1e-12)


@pytest.mark.parametrize(
    "job, dim",
    [(partial(embedding.embed_posts, dim=16), 16), (imports.import_vectors, 128)],
)
def test_load_vectors_uses_stored_arrays_until_json_changes(store, job, dim):
    def reads_arrays() -> bool:
        vectors_df = load_vectors(store.latest(), MODEL_VERSION, dim)
        posts_df = store.read(POSTS).select("id", "cluster_id")
        assert_same_rows(
            vectors_df,
            usable_vectors(store.read(POST_EMBEDDINGS), posts_df, MODEL_VERSION, dim),
        )
        return not any("post_embeddings" in path for path in vectors_df.inputFiles())

    job(store)
    assert reads_arrays()
    with store.update() as txn:
        txn.upsert(
            POST_EMBEDDINGS,
            txn.read(POST_EMBEDDINGS).withColumn("vector_json", lit("")),
        )
    assert not reads_arrays()


def test_update_persists_returned_rows_and_is_idempotent(store):
    first = updates.update_changed_posts(store)
    included_df = first.rows.filter("action <> 'excluded'").select(
        "post_id", "cluster_id", "vector"
    )
    assert_same_rows(
        load_vectors(store, MODEL_VERSION, 128, "post_id").drop("id"), included_df
    )
    assert (
        store.read(POSTS).filter("cluster_id IS NULL").count()
        == first.report["excluded"]
        > 0
    )
    embeddings_df = store.read(POST_EMBEDDINGS)

    second = updates.update_changed_posts(store)
    assert (
        second.report["embedded"]
        == 0
        < min(first.report["embedded"], first.report["kept"])
    )
    assert_same_rows(second.rows.drop("action"), first.rows.drop("action"))
    assert_same_rows(store.read(POST_EMBEDDINGS), embeddings_df)


@pytest.mark.parametrize("copies", [0, 2], ids=["no posts", "repeated sightings"])
def test_update_reports_action_counts_and_returns_nulls_for_excluded_posts(
    store, copies
):
    with store.update() as txn:
        updates_df = txn.read(POST_UPDATES).crossJoin(store.spark.range(copies))
        txn.replace(POST_UPDATES, updates_df)
        txn.replace(POSTS, txn.read(POSTS).filter(lit(copies > 0)))
    result = updates.update_changed_posts(store)
    rows = result.rows.collect()
    assert len(rows) == len({row.post_id for row in rows}) == store.read(POSTS).count()
    for action in updates.ACTIONS:
        action_rows = [row[2:] for row in rows if row.action == action]
        assert result.report[action] == len(action_rows) and bool(action_rows) == bool(
            copies
        )
        assert all(
            (value is None) == (action == "excluded")
            for row in action_rows
            for value in row
        )


def test_export_with_different_column_names_and_types_imports_losslessly(
    spark, store, tmp_path
):
    source_df = store.read(POSTS)
    export_path = str(tmp_path / "export")
    utc_timestamp = expr("to_timestamp(concat(string(created_at), 'Z'))")
    export_df = source_df.withColumns(
        {"is_ad": col("is_ad").cast("int"), "created_at": utc_timestamp}
    )
    export_df = export_df.select(sorted(source_df.columns)).withColumnRenamed(
        "board", "forum"
    )
    export_df.write.parquet(export_path)
    column_map = {"forum": "board"}
    assert_same_rows(
        imports.import_posts_export(store, export_path, column_map).rows, source_df
    )
    assert_same_rows(
        ParquetSource(
            spark, paths={"posts": export_path}, column_names=column_map
        ).read(POSTS),
        source_df,
    )

    with pytest.raises(InvalidTableError, match="lacks the column.*board"):
        imports.import_posts_export(store, export_path)
    export_df.limit(1).write.parquet(export_path, mode="append")
    with pytest.raises(InvalidTableError, match="repeats the key"):
        imports.import_posts_export(store, export_path, column_map)
    assert store.latest().number == 1


def test_mixtures_and_word_vectors_keep_every_qualifying_term(store_with):
    terms = [f"t{i}" for i in range(5400)]
    texts = [" ".join(terms[i % 180 :: 180]) for i in range(900)]
    store = store_with(
        posts=[
            {"id": i, "post_id": str(i), "clean_text": text}
            for i, text in enumerate(texts)
        ]
    )
    topics.learn_topic_mixtures(store, k=2)
    embedding.embed_with_word_vectors(store, "words", dim=2)
    for terms_df in (
        store.read(results.TOPIC_TERMS),
        filter_by_version(store.read(MODEL_TERMS), "words"),
    ):
        assert {row.term for row in terms_df.select("term").collect()} == set(terms)
