"""Test report queries against hand-computed results on small tables."""

from datetime import date, datetime, timedelta
from math import log

import pytest

from tests import made_up
from topicloom.queries import clusters, crawls, terms, topics
from topicloom.settings import MODEL_VERSION

MONDAY = datetime(2024, 3, 4)


@pytest.fixture
def rows(spark, tmp_path):
    """Provide a function that runs a query and returns sorted rows; omitted tables are empty."""
    return lambda query, **tables: [
        pytest.approx(tuple(row))
        for row in sorted(
            query(spark, made_up.write_tables(tmp_path, tables)).collect()
        )
    ]


def posts(*records: tuple) -> list[dict]:
    """Build posts from (cluster_id, clean_text, created_at) tuples; trailing fields are optional."""
    return [
        {"id": row_id, "post_id": f"p{row_id}"}
        | dict(zip(("cluster_id", "clean_text", "created_at"), record))
        for row_id, record in enumerate(records)
    ]


def make_collinear_embeddings(*coordinates: float) -> list[dict]:
    return [
        {
            "post_row_id": row_id,
            "model_version": MODEL_VERSION,
            "vector_json": str([x] + [0] * 127),
        }
        for row_id, x in enumerate(coordinates)
    ]


def make_cluster_labels(k: int, *labels: int) -> list[dict]:
    return [
        {"post_row_id": row_id, "model_version": "v", "k": k, "cluster_id": label}
        for row_id, label in enumerate(labels)
    ]


def test_cluster_quality(rows):
    # Squared distances: 4 between the points at 0 and 2; 25 and 9 to the singleton cluster at 5.
    actual = rows(
        clusters.cluster_quality,
        posts=posts((0,), (0,), (3,), (9,)),
        post_embeddings=make_collinear_embeddings(0, 2, 5, 1),
    )
    assert actual == [(0, 2, 2.0, (21 / 25 + 5 / 9) / 2), (3, 1, 0.0, 0.0)]


def test_clustering_agreement(rows):
    # Of six pairs, two share a cluster in one run, one in the other and one in both. The runs have
    # entropies of 1 and 1.5 bits, and 1 bit of mutual information.
    actual = rows(
        topics.clustering_agreement,
        cluster_labels=make_cluster_labels(2, 0, 0, 1, 1)
        + make_cluster_labels(3, 2, 2, 0, 1, 1),
    )
    assert actual == [("v", 2, "v", 3, 4, (1 - 1 / 3) / (3 / 2 - 1 / 3), 1 / 1.25)]


def test_rising_terms(rows):
    text_by_day = {0: "aa aa bb the", 6: "aa", 7: "aa bb", 13: "bb", 21: "aa"}
    actual = rows(
        terms.rising_terms,
        posts=posts(
            *((1, text, MONDAY + timedelta(day)) for day, text in text_by_day.items()),
            (1, "cc"),
        ),
        stop_words=[{"word": "the"}],
    )
    assert actual == [
        (1, date(2024, 3, 4), 1, "aa", 2, 0),
        (1, date(2024, 3, 4), 2, "bb", 1, 0),
        (1, date(2024, 3, 11), 1, "bb", 2, 1),
        (1, date(2024, 3, 25), 1, "aa", 1, 0),
    ]


def test_keyword_coherence(rows):
    # Of five documents, two contain aa, two bb and one both; cc is its cluster's only keyword.
    model = {"model_version": MODEL_VERSION, "idf": 1.0, "loadings": [1.0]}
    actual = rows(
        terms.keyword_coherence,
        posts=posts((0, "aa bb"), (0, "aa"), (1, "cc"), (None, "bb"), (None, "dd")),
        post_embeddings=make_collinear_embeddings(1, 1, 1),
        model_terms=[model | {"term": term} for term in ("aa", "bb", "cc")],
    )
    npmi = log(5 / 4) / log(5)
    assert actual == [
        (0, 1, "aa", 2, 1, npmi),
        (0, 2, "bb", 2, 1, npmi),
        (1, 1, "cc", 1, 0, -1),
    ]


def test_discovery_delay(rows):
    def make_update(
        update_seq: int, post_id: str, board: str, hours: int, created_at=MONDAY
    ) -> dict:
        timestamps = {
            "seen_at": MONDAY + timedelta(hours=hours),
            "created_at": created_at,
        }
        return {
            "update_seq": update_seq,
            "post_id": post_id,
            "board": board,
        } | timestamps

    updates = [
        make_update(1, "a", "x", 1),
        make_update(2, "a", "y", 2),
        make_update(3, "b", "x", 24),
    ]
    updates += [
        make_update(4, "c", "x", 29),
        make_update(5, "d", "x", 3, None),
        make_update(6, "p0", "y", 1),
    ]
    actual = rows(crawls.discovery_delay, post_updates=updates, posts=posts(()))
    assert actual == [("x", 4, 1, 0, 1, 2, 18 * 3600.0)]
