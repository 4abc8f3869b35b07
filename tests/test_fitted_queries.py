"""Test fitted and approximate queries against invariants and in-memory reference results."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tests import numerics
from tests.checks import assert_same_rows, only, collect_rows, run_sql
from tests.numerics import column
from topicloom.operators import neighbours
from topicloom.queries import clusters, questions, terms, vectors
from topicloom.queries.questions_sql import EMBED_QUESTIONS


@pytest.fixture
def stored(data_dir):
    return numerics.stored_vectors(data_dir)


@pytest.fixture
def nonzero(data_dir):
    return numerics.stored_vectors(data_dir, nonzero=True)


@pytest.fixture
def members(stored):
    return [row for row in stored if row["label"] in range(8)]


@pytest.fixture
def posts(data_dir):
    return numerics.eligible_posts(data_dir)


@pytest.fixture
def counts(data_dir, posts):
    return numerics.term_counts(data_dir, [post["clean_text"] for post in posts])


def collect_checked_result(input_rows: list[dict], df) -> list[dict]:
    """Collect a query result and assert that it has exactly one row per input ID."""
    result = collect_rows(df)
    assert_array_equal(column(result, "id"), column(input_rows, "id"))
    return result


def purity(predicted: np.ndarray, true_labels: np.ndarray) -> float:
    """Return the fraction of rows whose true label is the most common one in their cluster."""
    return sum(
        max(Counter(true_labels[predicted == cluster]).values())
        for cluster in set(predicted)
    ) / len(predicted)


def test_svd_fit_is_close_to_the_exact_decomposition(spark, data_dir, counts):
    matrix = numerics.tfidf(counts, numerics.fit_idf(counts))
    dim = min(128, *(size - 1 for size in matrix.shape))
    exact = np.sqrt(np.linalg.eigvalsh(matrix.T @ matrix)[::-1][:dim].clip(0))
    result = collect_rows(vectors.svd_fit(spark, data_dir))
    values, basis = (
        column(result, name, "component") for name in ("singular_value", "loadings")
    )

    assert_array_equal(column(result, "component", "component"), range(dim))
    assert_allclose(basis @ basis.T, np.diag(values > 0), atol=1e-9)
    assert_allclose(np.linalg.norm(matrix @ basis.T, axis=0), values, atol=1e-6)
    assert_allclose(values, exact, rtol=0.03, atol=1e-4)
    assert (values**2).sum() >= 0.99 * (exact**2).sum()
    assert (np.diff(values) <= 0).all() and (
        basis.max(axis=1) >= -basis.min(axis=1)
    ).all()


def test_cluster_embeddings(spark, data_dir, stored):
    result = collect_checked_result(
        stored, clusters.cluster_embeddings(spark, data_dir)
    )
    matrix = column(stored, "vector")
    sq_distances = numerics.assert_converged(matrix, column(result, "cluster_id"), 8)
    assert_allclose(column(result, "distance"), np.sqrt(sq_distances), atol=1e-7)
    assert sq_distances.sum() <= 1.1 * numerics.best_inertia(matrix, 8)


def test_cluster_tfidf(spark, data_dir, posts, counts):
    result = collect_checked_result(posts, clusters.cluster_tfidf(spark, data_dir))
    matrix = numerics.tfidf(counts, numerics.fit_idf(counts, 3000, bounded=False))
    sq_distances = numerics.assert_converged(matrix, column(result, "cluster_id"), 5)
    assert_allclose(column(result, "distance"), np.sqrt(sq_distances), atol=1e-7)


def test_recluster_cosine(spark, data_dir, nonzero):
    result = collect_checked_result(nonzero, clusters.recluster_cosine(spark, data_dir))
    matrix = numerics.l2_normalize(column(nonzero, "vector"))
    sq_distances = numerics.assert_converged(
        matrix, column(result, "cluster_id"), 12, spherical=True
    )
    assert_allclose(column(result, "distance"), sq_distances / 2, atol=1e-7)
    assert sq_distances.sum() <= 1.2 * numerics.best_inertia(matrix, 12, spherical=True)


def test_recluster_warm_start_matches_lloyds_algorithm(
    spark, data_dir, stored, members
):
    matrix = column(stored, "vector")
    old_labels = column(members, "label")
    centroids = numerics.means(column(members, "vector"), old_labels)
    labels = None
    prev_labels = []
    while not np.array_equal(prev_labels, labels):
        distances = np.sqrt(numerics.squared_distances(matrix, centroids))
        prev_labels = labels
        labels = distances.round(9).argmin(axis=1)
        centroids[np.unique(labels)] = numerics.means(matrix, labels)

    result = collect_checked_result(
        stored, clusters.recluster_warm_start(spark, data_dir)
    )
    assert_array_equal(column(result, "old_cluster_id"), column(stored, "label"))
    assert_array_equal(column(result, "cluster_id"), np.unique(old_labels)[labels])
    assert_allclose(column(result, "distance"), distances.min(axis=1), atol=1e-7)


def test_choose_k(spark, data_dir, stored):
    matrix = column(stored, "vector")
    result = collect_rows(clusters.choose_k(spark, data_dir))
    assert {row["vectors"] for row in result} == {len(matrix)}
    for k, max_inertia_ratio in ((5, 1.1), (8, 1.1), (12, 1.2)):
        fit = [row for row in result if row["k"] == k]
        centroids = column(fit, "centre", "cluster_id")
        sizes = column(fit, "size", "cluster_id")
        sq_distances = numerics.squared_distances(matrix, centroids)
        labels = sq_distances.argmin(axis=1)
        assert len(fit) == k and sizes.min() > 0
        assert_array_equal(sizes, np.bincount(labels))
        assert_allclose(column(fit, "share", "cluster_id"), sizes / len(matrix))
        inertia = np.bincount(labels, sq_distances.min(axis=1))
        assert_allclose(column(fit, "inertia", "cluster_id"), inertia, atol=1e-9)
        assert (
            np.linalg.norm(centroids - numerics.means(matrix, labels), axis=1).max()
            <= 0.02
        )
        assert inertia.sum() <= max_inertia_ratio * numerics.best_inertia(matrix, k)


def test_split_subtopics(spark, data_dir, members):
    result = collect_checked_result(members, clusters.split_subtopics(spark, data_dir))
    matrix = column(members, "vector")
    topics = column(members, "label")
    subtopics = column(result, "subtopic")
    distances = column(result, "distance")
    assert_array_equal(column(result, "cluster_id"), topics)
    best_inertia = 0
    for mask in (topics == topic for topic in set(topics)):
        k = min(5, len(np.unique(matrix[mask], axis=0)))
        sq_distances = numerics.assert_converged(matrix[mask], subtopics[mask], k)
        assert_allclose(distances[mask], np.sqrt(sq_distances), atol=1e-7)
        best_inertia += numerics.best_inertia(matrix[mask], k)
    assert (distances**2).sum() <= 1.15 * best_inertia


def reestimate_gmm(
    matrix: np.ndarray, memberships: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a Gaussian mixture to the memberships and return its posteriors and log-likelihood."""
    log_probs = []
    for weights in memberships.T + 1e-300:
        sq_deviations = (matrix - np.average(matrix, axis=0, weights=weights)) ** 2
        variance = np.average(sq_deviations, axis=0, weights=weights) + 1e-6
        log_density = (
            -(sq_deviations @ (1 / variance) + np.log(2 * np.pi * variance).sum()) / 2
        )
        log_probs.append(np.log(weights.mean()) + log_density)
    log_likelihoods = np.logaddexp.reduce(log_probs)
    return np.exp(log_probs - log_likelihoods).T, log_likelihoods.sum()


def test_soft_clusters(spark, data_dir, nonzero):
    result = collect_checked_result(nonzero, clusters.soft_clusters(spark, data_dir))
    matrix = column(nonzero, "vector")
    memberships = column(result, "memberships")
    posteriors, loglik = reestimate_gmm(matrix, memberships)
    assert_allclose(memberships.sum(axis=1), 1)
    assert_array_equal(column(result, "cluster_id"), memberships.argmax(axis=1))
    numerics.assert_consistent_for_duplicates(matrix, memberships)
    assert np.abs(posteriors - memberships).sum(axis=1).mean() <= 0.02

    _, single_gaussian_loglik = reestimate_gmm(matrix, np.ones((len(matrix), 1)))
    for seed in range(10):
        baseline_memberships = np.eye(8)[numerics.kmeans_labels(matrix, 8, seed)]
        for _ in range(15):
            baseline_memberships, baseline_loglik = reestimate_gmm(
                matrix, baseline_memberships
            )
        assert loglik - single_gaussian_loglik >= 0.7 * (
            baseline_loglik - single_gaussian_loglik
        )


def test_pca_projection_and_density_grid(spark, data_dir, stored):
    labelled = [row for row in stored if row["label"] is not None]
    points = numerics.pca_project(column(labelled, "vector"))
    result = collect_checked_result(labelled, clusters.pca_projection(spark, data_dir))
    assert_allclose(
        np.c_[column(result, "pc1"), column(result, "pc2")], points, atol=1e-9
    )
    assert_array_equal(column(result, "cluster_id"), column(labelled, "label"))

    cells = defaultdict(Counter)
    for (x, y), row in zip(np.floor(points / 0.05).astype(int).tolist(), labelled):
        cells[x, y][row["label"]] += 1
    expected = [
        {
            "cell_x": x,
            "cell_y": y,
            "points": label_counts.total(),
            "top_cluster_id": max(sorted(label_counts), key=label_counts.get),
            "top_points": max(label_counts.values()),
        }
        for (x, y), label_counts in cells.items()
    ]
    assert_same_rows(clusters.pca_density_grid(spark, data_dir), expected)


def test_distance_quantiles(spark, data_dir, members):
    matrix = column(members, "vector")
    labels = column(members, "label")
    result = collect_rows(clusters.distance_quantiles_approx(spark, data_dir))
    assert {row["cluster_id"]: row["size"] for row in result} == Counter(labels)
    for row in result:
        cluster_vectors = matrix[labels == row["cluster_id"]]
        distances = (
            1
            - numerics.l2_normalize(cluster_vectors)
            @ numerics.l2_normalize(cluster_vectors.mean(axis=0)[None])[0]
        )
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            bounds = [quantile - 0.005, quantile + 0.005]
            low, high = np.quantile(distances, bounds, method="inverted_cdf")
            assert low - 1e-9 <= row[name] <= high + 1e-9


def test_frequent_terms(spark, data_dir, counts):
    totals = Counter(term for post_terms in counts for term in post_terms.elements())
    n_tokens = totals.total()
    result = collect_rows(terms.frequent_terms_approx(spark, data_dir))
    assert {row["all_terms"] for row in result} == {n_tokens}
    assert {row["term"] for row in result} >= {
        t for t in totals if totals[t] >= 0.001 * n_tokens
    }
    for row in result:
        assert totals[row["term"]] >= 0.0005 * n_tokens
        assert abs(row["estimate"] - totals[row["term"]]) <= 0.0005 * n_tokens


def test_topic_classifier_meets_naive_bayes_baseline(spark, data_dir, posts, counts):
    result = collect_checked_result(posts, clusters.topic_classifier(spark, data_dir))
    labels = column(posts, "cluster_id")
    is_recent = [str(post["created_at"] or "") >= "2024-03-18" for post in posts]
    splits = np.where(
        np.isin(labels, range(8)), np.where(is_recent, "test", "train"), "unlabelled"
    )
    assert_array_equal(column(result, "role"), splits)
    assert all(0 < row["confidence"] <= 1 for row in result)

    priors = Counter(labels[splits == "train"])
    class_term_counts = defaultdict(Counter)
    for i in np.flatnonzero(splits == "train"):
        class_term_counts[labels[i]].update(counts[i])
    vocabulary = set().union(*class_term_counts.values())
    smoothed_totals = {
        label: class_term_counts[label].total() + len(vocabulary) for label in priors
    }

    def predict(post_terms: Counter) -> int:
        tokens = [term for term in post_terms.elements() if term in vocabulary]
        likelihoods = {
            c: [(class_term_counts[c][t] + 1) / smoothed_totals[c] for t in tokens]
            for c in sorted(priors)
        }
        return max(
            likelihoods, key=lambda c: np.log([priors[c], *likelihoods[c]]).sum()
        )

    test_idx = np.flatnonzero(splits == "test")
    baseline = np.mean([predict(counts[i]) == labels[i] for i in test_idx])
    assert (
        np.mean(column(result, "predicted")[test_idx] == labels[test_idx])
        >= baseline - 0.01
    )


def test_topic_mixtures_recover_stored_topics(spark, data_dir, posts):
    result = collect_checked_result(posts, clusters.topic_mixtures(spark, data_dir))
    mixtures = column(result, "mixture")
    topics = column(result, "topic")
    assert mixtures.shape[1] == 8 and mixtures.min() >= 0
    assert_allclose(mixtures.sum(axis=1), 1)
    assert all((row["topic"] is None) == (row["top_terms"] is None) for row in result)
    true_labels = column(posts, "cluster_id")
    assert (
        purity(topics, true_labels)
        >= purity(np.zeros(len(true_labels)), true_labels) + 0.1
    )


def test_word_vectors_separate_stored_topics(spark, data_dir, posts):
    embeddings_df = vectors.word_vector_embeddings(spark, data_dir).selectExpr(
        "post_row_id AS id", "*"
    )
    matrix = column(collect_checked_result(posts, embeddings_df), "vector")
    true_labels = column(posts, "cluster_id")
    assert set(np.linalg.norm(matrix, axis=1).round(6)) <= {0, 1}
    predicted = numerics.kmeans_labels(matrix, 12, seed=0)
    assert (
        purity(predicted, true_labels)
        >= purity(np.zeros(len(true_labels)), true_labels) + 0.2
    )


def assert_neighbour_recall(
    result: list[dict], queries: dict, candidates: list[dict], own: bool
):
    """Assert that each query has five correctly ranked matches and mean recall@5 is >= 0.88."""
    ids = column(candidates, "id")
    matrix = numerics.l2_normalize(column(candidates, "vector"))
    matches, hits = defaultdict(list), []
    for query_id, rank, match_id, similarity in sorted(
        tuple(row.values()) for row in result
    ):
        matches[query_id].append((rank, match_id, similarity))
    assert matches.keys() == queries.keys()
    for query_id, vector in queries.items():
        ranks, match_ids, similarities = map(np.array, zip(*matches[query_id]))
        cosines = np.where(
            own & (ids == query_id),
            -2,
            matrix @ numerics.l2_normalize(np.array([vector]))[0],
        )
        assert list(ranks) == [1, 2, 3, 4, 5] and len(set(match_ids)) == 5
        assert_allclose(similarities, cosines[ids.searchsorted(match_ids)], atol=1e-9)
        assert list(np.lexsort((match_ids, -similarities.round(9)))) == [0, 1, 2, 3, 4]
        hits.extend(similarities >= np.partition(cosines, -5)[-5] - 1e-9)
    assert np.mean(hits) >= 0.88


@pytest.fixture
def scored_pairs(spark, monkeypatch):
    """Return an accumulator that counts the query-candidate pairs scored during a search."""
    pair_count = spark.sparkContext.accumulator(0)
    original_matches = neighbours._matches

    def count_pairs(queries, candidates, n):
        pair_count.add(len(queries) * len(candidates))
        return original_matches(queries, candidates, n)

    monkeypatch.setattr(neighbours, "_matches", count_pairs)
    return pair_count


def test_related_posts(spark, data_dir, nonzero, scored_pairs):
    result = collect_rows(vectors.related_posts_approx(spark, data_dir))
    queries = {row["id"]: row["vector"] for row in nonzero}
    matches = only(result, "id", "rank", "related_id", "similarity")
    assert_neighbour_recall(matches, queries, nonzero, own=True)
    assert 0 < scored_pairs.value < 0.6 * len(queries) * len(nonzero)


def test_search_posts(spark, data_dir, nonzero, scored_pairs):
    result = collect_rows(questions.search_posts_approx(spark, data_dir))
    embeddings = run_sql(data_dir, EMBED_QUESTIONS)
    queries = {
        row["query_id"]: row["vector"] for row in embeddings if any(row["vector"])
    }
    matches = only(result, "query_id", "rank", "id", "similarity")
    assert_neighbour_recall(matches, queries, nonzero, own=False)
    assert 0 < scored_pairs.value < 0.6 * len(queries) * len(nonzero)
