"""Test that the results of a full fit can be reproduced from the saved model."""

import json

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tests import numerics
from tests.checks import assert_same_rows, collect_rows, run_sql
from tests.numerics import column
from topicloom.operators.text_models import filter_by_version
from topicloom.plans import documents, embedding
from topicloom.queries.inputs import Archive
from topicloom.queries.questions_sql import ANSWER_QUESTIONS
from topicloom.settings import MODEL_VERSION
from topicloom.sources.results import DOCUMENT_MODELS, REPRESENTATIVES
from topicloom.sources.tables import MODEL_TERMS, POST_EMBEDDINGS


@pytest.fixture
def fresh_store(spark, data_dir):
    return Archive.at(spark, data_dir).new_store()


def is_eligible(post: dict) -> bool:
    return bool(post["clean_text"]) and not post["is_ad"]


def weigh(data_dir: str, texts: list[str]) -> tuple[dict[str, float], np.ndarray]:
    counts = numerics.term_counts(data_dir, texts)
    idf = numerics.fit_idf(counts)
    return idf, numerics.tfidf(counts, idf)


def read_checked_loadings(model_terms_df, idf: dict[str, float]) -> np.ndarray:
    """Assert that a saved model has the expected terms and IDF weights, and return its loadings."""
    saved_terms = collect_rows(model_terms_df)
    assert {row["term"]: row["idf"] for row in saved_terms} == pytest.approx(idf)
    return column(saved_terms, "loadings", "term")


def read_saved_vectors(store) -> np.ndarray:
    rows = collect_rows(
        filter_by_version(store.read(POST_EMBEDDINGS), MODEL_VERSION).orderBy(
            "post_row_id"
        )
    )
    return np.array([json.loads(row["vector_json"]) for row in rows])


def test_embed_posts(fresh_store, data_dir):
    posts = numerics.eligible_posts(data_dir)
    result = collect_rows(embedding.embed_posts(fresh_store).rows)
    idf, weights = weigh(data_dir, [post["clean_text"] for post in posts])
    loadings = read_checked_loadings(
        filter_by_version(fresh_store.read(MODEL_TERMS), MODEL_VERSION), idf
    )
    vectors = column(result, "vector", "post_row_id")

    assert_array_equal(
        column(result, "post_row_id", "post_row_id"), column(posts, "id")
    )
    dim = min(128, len(posts) - 1, len(idf) - 1)
    metadata = {(row["model_version"], row["method"], row["dim"]) for row in result}
    assert metadata == {(MODEL_VERSION, "tfidf+svd", dim)}
    assert_allclose(vectors, numerics.l2_normalize(weights @ loadings), atol=1e-7)
    assert_array_equal(read_saved_vectors(fresh_store), vectors)
    numerics.assert_consistent_for_duplicates(weights.round(12), vectors.round(9))
    for table in (MODEL_TERMS, POST_EMBEDDINGS):
        is_other_version = f"model_version <> '{MODEL_VERSION}'"
        before_df = fresh_store.inputs.read(table)
        after_df = fresh_store.read(table)
        assert_same_rows(
            after_df.filter(is_other_version), before_df.filter(is_other_version)
        )


def test_fit_and_answer_documents(fresh_store, data_dir):
    result = collect_rows(documents.fit_and_answer_documents(fresh_store).rows)
    corpus = run_sql(
        data_dir, "SELECT doc_id id, text FROM documents WHERE text <> '' ORDER BY 1"
    )
    questions = run_sql(
        data_dir, "SELECT item_id AS id, text FROM benchmark ORDER BY 1"
    )
    idf, corpus_weights = weigh(data_dir, [row["text"] for row in corpus])
    loadings = read_checked_loadings(fresh_store.read(DOCUMENT_MODELS), idf)
    vectors = numerics.l2_normalize(corpus_weights @ loadings)
    doc_labels = column(
        [row for row in result if row["kind"] == "document"], "cluster_id"
    )
    inertia = numerics.assert_converged(vectors, doc_labels, 12).sum()
    assert inertia <= 1.2 * numerics.best_inertia(vectors, 12)
    centroids = numerics.l2_normalize(numerics.means(vectors, doc_labels))
    top_terms = np.array(numerics.keywords(corpus_weights, list(idf), doc_labels))

    for kind, texts in (("document", corpus), ("question", questions)):
        rows = [row for row in result if row["kind"] == kind]
        weights = numerics.tfidf(
            numerics.term_counts(data_dir, [t["text"] for t in texts]), idf
        )
        distances = 1 - numerics.l2_normalize(weights @ loadings) @ centroids.T
        labels = doc_labels if kind == "document" else distances.round(9).argmin(axis=1)
        assert_array_equal(column(rows, "id"), column(texts, "id"))
        assert_array_equal(
            column(rows, "known_terms"), np.count_nonzero(weights, axis=1)
        )
        assert_array_equal(column(rows, "cluster_id"), labels)
        assigned_distances = distances[np.arange(len(rows)), labels]
        assert_allclose(column(rows, "distance"), assigned_distances, atol=1e-7)
        assert_array_equal(column(rows, "size"), np.bincount(doc_labels)[labels])
        assert_array_equal(column(rows, "top_terms"), top_terms[labels])
