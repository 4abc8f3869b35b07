"""Jobs that assign cluster labels. Posts that a job does not label keep their existing label."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from topicloom.operators.centroids import Centroids, representatives
from topicloom.operators.kmeans import fit_kmeans, membership
from topicloom.operators.posts import (
    is_eligible,
    get_latest_rows,
    select_previews,
    relabel,
    select_titles,
)
from topicloom.operators.reclustering import fit_warm_start_kmeans
from topicloom.operators.runs import get_run_labels
from topicloom.operators.scaling import spread
from topicloom.operators.text_models import filter_by_version
from topicloom.plans.concurrency import run_concurrently
from topicloom.plans.loading import load_validated_vectors, load_corpus, load_router
from topicloom.plans.outcome import Outcome, job
from topicloom.plans.saving import save_centroids, save_labels, save_newest_posts
from topicloom.settings import MODEL_VERSION, NUM_REPRESENTATIVES, SPARSE_VOCABULARY, K
from topicloom.sources import results
from topicloom.sources.scratch import checkpoint
from topicloom.sources.store import Store
from topicloom.sources.tables import CLUSTER_LABELS, POSTS

LABELLED_SCHEMA = "id bigint, cluster_id int, distance double"


@job(LABELLED_SCHEMA)
def cluster_embeddings(
    store: Store,
    model_version: str = MODEL_VERSION,
    k: int = K,
    n_representatives: int = NUM_REPRESENTATIVES,
    dim: int | None = None,
    latest: int | None = None,
) -> Outcome:
    """Run k-means on a model version's vectors and save the posts nearest each centroid."""
    with store.update() as draft:
        posts = draft.read(POSTS)
        vectors, report = load_validated_vectors(draft, model_version, dim)
        vectors = get_latest_rows(vectors, latest)
        labels, centroids = _cluster(vectors, k, report["dim"])
        nearest_posts = representatives(
            vectors, centroids, select_titles(posts), n_representatives
        )
        run_concurrently(
            store.spark,
            lambda: save_labels(draft, relabel(posts, labels)),
            lambda: draft.replace_version(
                results.REPRESENTATIVES, model_version, nearest_posts
            ),
        )
        save_newest_posts(draft)
        # Save centroids only after a full fit: a fit on the latest posts omits older posts,
        # whose existing labels also contribute to the centroids.
        if latest is None:
            save_centroids(draft, model_version, centroids)
    return Outcome(labels, report)


@job(LABELLED_SCHEMA)
def cluster_tfidf(store: Store, k: int = 5, latest: int | None = None) -> Outcome:
    """Cluster the eligible posts directly on their sparse TF-IDF weights, with no saved model."""
    with store.update() as draft:
        posts = draft.read(POSTS)
        corpus = load_corpus(draft, SPARSE_VOCABULARY, latest)
        vectors = checkpoint(corpus.weighed())
        labels, centroids = _cluster(vectors, k, len(corpus.vocabulary))
        nearest_posts = representatives(
            vectors, centroids, select_previews(posts), NUM_REPRESENTATIVES
        )
        run_concurrently(
            store.spark,
            lambda: save_labels(draft, relabel(posts, labels)),
            lambda: draft.replace(results.TFIDF_REPRESENTATIVES, nearest_posts),
        )
    return Outcome(labels, {"posts": corpus.size, "terms": len(corpus.vocabulary)})


@job("id bigint, old_cluster_id int, cluster_id int, distance double")
def recluster(
    store: Store, model_version: str = MODEL_VERSION, k: int = K, dim: int | None = None
) -> Outcome:
    """Refit k-means, warm-starting from the stored labels to keep cluster IDs stable."""
    with store.update() as draft:
        vectors, report = load_validated_vectors(draft, model_version, dim)
        labels = checkpoint(fit_warm_start_kmeans(vectors, k, report["dim"]))
        save_labels(draft, relabel(draft.read(POSTS), labels))
    return Outcome(labels, report)


@job()
def assign_new_posts(
    store: Store, model_version: str = MODEL_VERSION, k: int = K
) -> Outcome:
    """Assign each eligible, unlabelled post to its nearest existing topic without refitting."""
    with store.update() as draft:
        posts = draft.read(POSTS)
        is_new = is_eligible() & col("cluster_id").isNull()
        # Route full rows to avoid joining the labels back to the posts table.
        unlabelled = spread(posts.filter(is_new).drop("cluster_id"))
        routed = checkpoint(
            load_router(draft, model_version, k).route(unlabelled, "clean_text")
        )
        labelled = POSTS.conform(routed)
        assigned_count = routed.count()
        draft.upsert(POSTS, labelled, whole=posts.filter(~is_new).union(labelled))
        draft.clear(results.CENTROIDS)
    labels = routed.select("id", "cluster_id", "distance", "known_terms")
    return Outcome(labels, {"assigned": assigned_count})


@job(CLUSTER_LABELS.schema)
def record_run(store: Store, model_version: str, k: int) -> Outcome:
    """Cluster a model version's stored vectors and record the labels as an experiment run.

    The posts table is not modified, so runs can be compared before the best one is published.
    """
    with store.update() as draft:
        vectors, report = load_validated_vectors(draft, model_version, None)
        labels, _ = _cluster(vectors, k, report["dim"])
        run_columns = {
            "post_row_id": col("id"),
            "model_version": lit(model_version),
            "k": lit(k),
        }
        run_labels = CLUSTER_LABELS.conform(labels.withColumns(run_columns))
        other_runs = filter_by_version(
            draft.read(CLUSTER_LABELS), model_version
        ).filter(col("k") != k)
        draft.replace_version(
            CLUSTER_LABELS, model_version, other_runs.unionByName(run_labels)
        )
    return Outcome(run_labels, report)


@job()
def publish_run(store: Store, model_version: str, k: int) -> Outcome:
    """Write the labels of one recorded clustering run into the posts table."""
    with store.update() as draft:
        posts = relabel(
            draft.read(POSTS),
            get_run_labels(draft.read(CLUSTER_LABELS), model_version, k),
        )
        save_labels(draft, posts)
    label_changed = ~col("cluster_id").eqNullSafe(col("old_cluster_id"))
    return Outcome(
        posts.select(
            "id", "old_cluster_id", "cluster_id", label_changed.alias("changed")
        )
    )


def _cluster(vectors: DataFrame, k: int, width: int) -> tuple[DataFrame, Centroids]:
    fit = fit_kmeans(vectors, k, width)
    labels = vectors.select("id", membership("vector", fit).alias("new")).select(
        "id", "new.*"
    )
    return checkpoint(labels), Centroids(fit.sizes, fit.means)
