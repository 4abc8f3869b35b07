"""Test that streams match batch results despite out-of-order data, duplicates and restarts."""

from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.checks import assert_same_rows, collect_rows, run_sql
from tests.numerics import column
from topicloom.operators.text_models import filter_by_version
from topicloom.plans import loading
from topicloom.plans.freshness import is_current
from topicloom.plans.loading import load_router
from topicloom.plans.topics import extract_keywords
from topicloom.queries import streams_sql
from topicloom.settings import MODEL_VERSION, K
from topicloom.sources import results
from topicloom.sources.files import HadoopFileSystem
from topicloom.sources.store import Store
from topicloom.sources.tables import (
    LISTING_PAGES,
    POST_EMBEDDINGS,
    POST_UPDATES,
)
from topicloom.streaming import crawls, topics
from topicloom.streaming.runner import FileStreamSource


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that adds a file to a table's input directory and returns its source."""

    def write_batch(table, rows: list[dict]) -> FileStreamSource:
        input_dir = tmp_path / table.name
        made_up.write_rows(input_dir / "_arriving", table, rows)
        (input_dir / "_arriving").rename(
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        )
        return FileStreamSource(str(input_dir))

    return write_batch


@pytest.fixture
def run_roughly(store, deliver, monkeypatch):
    """Stream a table newest first in three batches, crashing before and after publishing."""
    publish = HadoopFileSystem.publish

    def crash_before_publish(fs, staged, target):
        raise OSError("made-up crash")

    def crash_after_publish(fs, staged, target):
        publish(fs, staged, target)
        raise OSError("made-up crash")

    def run_with_crashes(start_stream, table) -> None:
        rows = sorted(
            made_up.odd_tables()[table.name], key=lambda row: -row[table.key[0]]
        )
        batch_size = len(rows) // 3
        batches = (
            rows[:batch_size],
            rows[batch_size : 2 * batch_size],
            rows[2 * batch_size :] + rows[:9],
        )
        for batch, crash in zip(
            batches, (crash_after_publish, crash_before_publish, None)
        ):
            source = deliver(table, batch)
            if crash:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(HadoopFileSystem, "publish", crash)
                    start_stream(store, source).awaitTermination()
            start_stream(store, source).awaitTermination()

    return run_with_crashes


def test_topic_assignments_match_batch_after_crashes(store, made_up_dir, run_roughly):
    run_roughly(topics.assign_topics, POST_UPDATES)
    expected = run_sql(made_up_dir, streams_sql.STREAM_ASSIGN_TOPICS)
    assert_same_rows(topics.get_current_topics(store), expected)


def test_centroids_match_batch_after_crashes(store, made_up_dir, run_roughly):
    with store.update() as draft:
        draft.clear(POST_EMBEDDINGS)
    run_roughly(topics.centroids, POST_EMBEDDINGS)
    centroids_df = store.read(results.CENTROIDS).select(
        "cluster_id", "size", "centroid"
    )
    assert_same_rows(centroids_df, run_sql(made_up_dir, streams_sql.STREAM_CENTROIDS))


def test_centroids_merge_streamed_and_stored_vectors_without_double_counting(
    store, deliver
):
    stored_rows = collect_rows(
        filter_by_version(store.read(POST_EMBEDDINGS), MODEL_VERSION).orderBy(
            "post_row_id"
        )
    )
    held_out_ids = [row["post_row_id"] for row in stored_rows[:20]]
    with store.update() as draft:
        remaining_df = draft.read(POST_EMBEDDINGS).filter(
            f"post_row_id NOT IN {tuple(held_out_ids)}"
        )
        draft.replace(POST_EMBEDDINGS, remaining_df)
    updated_rows = [
        row | {"vector_json": str([1.0] * 128)} for row in stored_rows[40:50]
    ]
    for rows in (stored_rows[:10] * 2, stored_rows[5:30] + updated_rows):
        topics.centroids(store, deliver(POST_EMBEDDINGS, rows)).awaitTermination()

    assert is_current(store.latest(), results.CENTROIDS, MODEL_VERSION)
    served = load_router(store.latest(), MODEL_VERSION, K).centroids
    original, current = (
        loading.compute_centroids(source, MODEL_VERSION, K, 128)
        for source in (store.inputs, store)
    )
    assert served.sizes.tolist() == original.sizes.tolist()
    np.testing.assert_allclose(served.means, current.means, atol=1e-12)
    assert not np.allclose(served.means, original.means)


def sighting(
    update_seq: int, post_id: str, text: str, days: int = 0, is_ad: bool = False
) -> dict:
    seen_at = made_up.START + timedelta(days)
    content = {"post_id": post_id, "clean_text": text, "is_ad": is_ad}
    return {"update_seq": update_seq, "seen_at": seen_at} | content


def test_late_update_does_not_restore_retracted_label(store, deliver):
    steps = [
        ([sighting(5, "a", "ab1"), sighting(6, "b", "ab1")], {"a", "b"}),
        ([sighting(8, "a", "ab1", is_ad=True), sighting(9, "b", "")], set()),
        ([sighting(7, "a", "ab1"), sighting(10, "b", "cd1")], {"b"}),
    ]
    for rows, expected_ids in steps:
        topics.assign_topics(store, deliver(POST_UPDATES, rows)).awaitTermination()
        assert {
            row.post_id for row in topics.get_current_topics(store).collect()
        } == expected_ids


def test_online_clusters_update_centres_with_time_decay(spark, store, deliver):
    router = load_router(store.latest(), MODEL_VERSION, K)
    post_df = spark.createDataFrame([("cd1 cd2",)], "text string")
    topic = router.route(post_df, "text").first().cluster_id
    vector = np.array(router.model.embed(post_df, "text").first().vector)
    ignored_rows = [sighting(7, "ad", "cd1", is_ad=True), sighting(8, "x", "unheard")]
    first_batch = [
        sighting(1, "a", "cd1 cd2"),
        sighting(2, "a", "cd1 cd2"),
        *ignored_rows,
    ]
    second_batch = [
        sighting(4, "b", "cd1 cd2", days=14),
        sighting(3, "c", "cd1 cd2", days=7),
        first_batch[0],
    ]
    for rows in (first_batch, second_batch):
        topics.online_clusters(store, deliver(POST_UPDATES, rows)).awaitTermination()

    weights = router.centroids.sizes / 4
    centres = router.centroids.means.copy()
    added_weight = 1 / 4 + 1 / 2 + 1
    centres[topic] = (weights[topic] * centres[topic] + added_weight * vector) / (
        weights[topic] + added_weight
    )
    weights[topic] += added_weight
    result = collect_rows(store.read(results.MOVING_CENTRES))
    np.testing.assert_allclose(column(result, "weight", "cluster_id"), weights)
    np.testing.assert_allclose(
        column(result, "centre", "cluster_id"), centres, atol=1e-12
    )
    assert [row["cluster_id"] for row in result if (row["drift"] or 0) > 1e-9] == [
        topic
    ]
    assert sum(row["sightings"] for row in result) == 3


def question(query_id: int, days: int = 0) -> dict:
    return {
        "query_id": query_id,
        "asked_at": made_up.START + timedelta(days),
        "text": "ab3 ab4",
    }


@pytest.mark.parametrize(
    "start, table, result",
    [
        (crawls.crawl_health, LISTING_PAGES, results.CRAWL_HEALTH),
        (topics.online_clusters, POST_UPDATES, results.MOVING_CENTRES),
    ],
    ids=["crawl_health", "online_clusters"],
)
def test_large_max_delay_matches_unbounded_result(store, deliver, start, table, result):
    bounded_store = Store(store.inputs, f"{store.root}-bounded")
    rows = made_up.odd_tables()[table.name]
    for batch in (rows[::2], rows[1::2]):
        source = deliver(table, batch)
        start(store, source).awaitTermination()
        start(bounded_store, source, max_delay="60 days").awaitTermination()
    assert_same_rows(bounded_store.read(result), store.read(result))


def page(fetch_seq: int, board: str, title: str) -> dict:
    html = made_up.make_entry_html("new", title)
    return {
        "fetch_seq": fetch_seq,
        "run_id": 1,
        "board": board,
        "status": 200,
        "html": html,
    }
