"""In-memory NumPy reference implementations used to validate the distributed model fits."""

import re
from collections import Counter
from functools import cache

import numpy as np

from tests.checks import run_sql
from topicloom.queries.inputs_sql import ELIGIBLE, USABLE_VECTORS


def column(rows: list[dict], name: str, order_by: str = "id") -> np.ndarray:
    """Return the named column as an array, sorted by the `order_by` column."""
    return np.array([row[name] for row in sorted(rows, key=lambda row: row[order_by])])


@cache
def stored_vectors(data_dir: str, nonzero: bool = False) -> list[dict]:
    rows = run_sql(data_dir, f"FROM ({USABLE_VECTORS}) ORDER BY id")
    return [row for row in rows if any(row["vector"]) or not nonzero]


@cache
def eligible_posts(data_dir: str) -> list[dict]:
    return run_sql(data_dir, f"{ELIGIBLE} ORDER BY id")


def term_counts(data_dir: str, texts: list[str]) -> list[Counter]:
    stop_words = {row["word"] for row in run_sql(data_dir, "FROM stop_words")}
    tokenized = (re.findall(r"\w\w+", (text or "").lower()) for text in texts)
    return [
        Counter(token for token in tokens if token not in stop_words)
        for tokens in tokenized
    ]


def fit_idf(
    counts: list[Counter], max_terms: int = 5000, bounded: bool = True
) -> dict[str, float]:
    doc_freq, corpus_freq = Counter(), Counter()
    for term_freq in counts:
        doc_freq.update(term_freq.keys())
        corpus_freq.update(term_freq)
    candidates = [
        t
        for t in doc_freq
        if not bounded or (doc_freq[t] >= 5 and 10 * doc_freq[t] <= 7 * len(counts))
    ]
    vocabulary = sorted(candidates, key=lambda term: (-corpus_freq[term], term))[
        :max_terms
    ]
    return {
        term: np.log((1 + len(counts)) / (1 + doc_freq[term])) + 1
        for term in sorted(vocabulary)
    }


def tfidf(counts: list[Counter], idf: dict[str, float]) -> np.ndarray:
    term_to_index = {term: index for index, term in enumerate(idf)}
    matrix = np.zeros((len(counts), len(idf)))
    for row, term_freq in zip(matrix, counts):
        for term in term_freq.keys() & idf.keys():
            row[term_to_index[term]] = term_freq[term] * idf[term]
    return l2_normalize(matrix)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / (np.linalg.norm(matrix, axis=1, keepdims=True) + 1e-12)


def means(matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [matrix[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def squared_distances(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack(
        [((matrix - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )


def keywords(weights: np.ndarray, terms: list[str], labels: np.ndarray) -> list[str]:
    """Return each cluster's top ten terms by mean weight as a comma-separated string."""
    ranked = (
        sorted(
            (-round(weight, 9), term) for weight, term in zip(mean, terms) if weight > 0
        )
        for mean in means(weights, labels)
    )
    return [", ".join(term for _, term in pairs[:10]) for pairs in ranked]


def kmeans_labels(
    matrix: np.ndarray, k: int, seed: int, spherical: bool = False
) -> np.ndarray:
    """Compute cluster labels using k-means++ initialization and Lloyd's algorithm."""
    rng = np.random.default_rng(seed)
    centroids = matrix[[rng.integers(len(matrix))]]
    while len(centroids) < k:
        costs = squared_distances(matrix, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, matrix[rng.choice(len(matrix), p=costs / costs.sum())]]
        )
    labels = None
    for _ in range(300):
        scores = (centroids**2).sum(axis=1) - 2 * matrix @ centroids.T
        previous_labels = labels
        labels = scores.argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        centroids = (
            l2_normalize(means(matrix, labels)) if spherical else means(matrix, labels)
        )
    return np.unique(labels, return_inverse=True)[1]


def best_inertia(matrix: np.ndarray, k: int, spherical: bool = False) -> float:
    """Return the lowest inertia (within-cluster sum of squares) across ten k-means runs."""

    def compute_inertia(labels: np.ndarray) -> float:
        centroids = (
            l2_normalize(means(matrix, labels)) if spherical else means(matrix, labels)
        )
        return ((matrix - centroids[labels]) ** 2).sum()

    return min(
        compute_inertia(kmeans_labels(matrix, k, seed, spherical)) for seed in range(10)
    )


def assert_consistent_for_duplicates(matrix: np.ndarray, values: np.ndarray) -> None:
    seen = {}
    for row, value in zip(matrix, values):
        assert np.array_equal(
            seen.setdefault(hash((row + 0.0).tobytes()), value), value
        )


def assert_converged(
    matrix: np.ndarray, labels: np.ndarray, k: int, spherical: bool = False
) -> np.ndarray:
    """Assert that the labels form a converged k-means solution with no empty clusters.

    Return each row's squared distance to its assigned centroid.
    """
    assert set(labels) == set(range(k))
    assert_consistent_for_duplicates(matrix, labels)
    centroids = (
        l2_normalize(means(matrix, labels)) if spherical else means(matrix, labels)
    )
    distances = squared_distances(matrix, centroids)
    assigned_distances = distances[np.arange(len(matrix)), labels]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.99
    return assigned_distances


def pca_project(matrix: np.ndarray) -> np.ndarray:
    centered = matrix - matrix.mean(axis=0)
    components = np.linalg.svd(centered, full_matrices=False)[2][:2]
    return (
        centered
        @ np.array(
            [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in components]
        ).T
    )
