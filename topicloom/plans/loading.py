"""Load stored corpora, vectors, centroids and models for downstream jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, size

from topicloom.operators.centroids import Centroids
from topicloom.operators.fitting import (
    Corpus,
    TableCorpus,
    fit_table_vocabulary,
    fit_vocabulary,
)
from topicloom.operators.keywords import stored_keywords
from topicloom.operators.posts import eligible, get_latest_rows
from topicloom.operators.routing import (
    Answerer,
    Router,
    get_recent_posts,
    build_topic_summaries,
)
from topicloom.operators.stored_vectors import usable_vectors
from topicloom.operators.text_models import (
    load_model,
    get_model_shape,
    filter_by_version,
)
from topicloom.plans.concurrency import run_concurrently
from topicloom.plans.freshness import is_current
from topicloom.settings import NUM_RECENT_POSTS, VocabularyRule
from topicloom.sources.results import (
    CENTROIDS,
    NEWEST_POSTS,
    VECTOR_ARRAYS,
    VECTOR_WEIGHTS,
)
from topicloom.sources.scratch import Staging, checkpoint
from topicloom.sources.store import Release
from topicloom.sources.tables import (
    CLUSTER_TOPICS,
    MODEL_TERMS,
    POST_EMBEDDINGS,
    POSTS,
    STOP_WORDS,
    TableSource,
)


def select_training_texts(posts: DataFrame, latest: int | None = None) -> DataFrame:
    """Select ``id`` and ``clean_text`` for eligible posts, optionally only the ``latest`` N."""
    return get_latest_rows(eligible(posts).select("id", "clean_text"), latest)


def load_corpus(
    tables: TableSource,
    rule: VocabularyRule = VocabularyRule(),
    latest: int | None = None,
) -> Corpus:
    """Load the eligible posts and fit a new vocabulary on them."""
    return fit_vocabulary(
        select_training_texts(tables.read(POSTS), latest), tables.read(STOP_WORDS), rule
    )


def load_full_corpus(
    tables: TableSource, staging: Staging, min_posts: int
) -> TableCorpus:
    """Load the eligible posts and fit an uncapped vocabulary on them.

    The vocabulary has every term that occurs in at least ``min_posts`` posts but not in most posts.
    """
    texts = select_training_texts(tables.read(POSTS))
    rule = VocabularyRule(min_posts=min_posts)
    return fit_table_vocabulary(texts, tables.read(STOP_WORDS), rule, staging)


def load_weights(tables: TableSource, model_version: str) -> DataFrame:
    """Load each post's ``id`` and sparse ``weights`` from a model version's latest fit."""
    return filter_by_version(tables.read(VECTOR_WEIGHTS), model_version).select(
        col("post_row_id").alias("id"), arrays_zip("term_id", "weight").alias("weights")
    )


def load_vectors(
    tables: TableSource, model_version: str, dim: int, *post_columns: str
) -> DataFrame:
    """Load a model version's valid vectors with each post's ``id``, ``post_columns`` and label."""
    posts = tables.read(POSTS).select("id", *post_columns, "cluster_id")
    if is_current(tables, VECTOR_WEIGHTS, model_version):
        vector = load_model(tables.read(MODEL_TERMS), model_version).project("weights")
        with_weights = posts.join(
            load_weights(tables, model_version).hint("merge"), "id"
        )
        return (
            with_weights.withColumn("vector", vector)
            .drop("weights")
            .filter(size("vector") == dim)
        )
    if is_current(tables, VECTOR_ARRAYS, model_version):
        arrays = filter_by_version(tables.read(VECTOR_ARRAYS), model_version)
        valid_vectors = arrays.filter(size("vector") == dim).selectExpr(
            "post_row_id AS id", "vector"
        )
        return posts.join(valid_vectors.hint("merge"), "id")
    return usable_vectors(tables.read(POST_EMBEDDINGS), posts, model_version, dim)


def load_validated_vectors(
    tables: TableSource, model_version: str, dim: int | None
) -> tuple[DataFrame, dict[str, int]]:
    """Return a model version's valid vectors and a report of the valid and skipped counts.

    The vectors are checkpointed so that they are parsed only once. ``dim`` defaults to the saved
    model's dimension.
    """
    dim = dim or get_model_shape(tables.read(MODEL_TERMS), model_version)[1]
    vectors, total_count = run_concurrently(
        tables.spark,
        lambda: checkpoint(load_vectors(tables, model_version, dim)),
        filter_by_version(tables.read(POST_EMBEDDINGS), model_version).count,
    )
    valid_count = vectors.count()
    return vectors, {
        "dim": dim,
        "usable_vectors": valid_count,
        "unusable_vectors": total_count - valid_count,
    }


def compute_centroids(
    tables: TableSource, model_version: str, k: int, dim: int
) -> Centroids:
    """Compute centroids from a model version's stored vectors and the posts' current labels."""
    return Centroids.of(load_vectors(tables, model_version, dim), k, dim)


def load_centroids(release: Release, model_version: str, k: int, dim: int) -> Centroids:
    """Load the published centroids, or recompute them if they are stale or missing."""
    if is_current(release, CENTROIDS, model_version):
        saved = filter_by_version(release.read(CENTROIDS), model_version).filter(
            col("k") == k
        )
        if not saved.isEmpty():
            return Centroids.from_frame(saved)
    return compute_centroids(release, model_version, k, dim)


def load_router(release: Release, model_version: str, k: int) -> Router:
    """Build a ``Router`` from a saved model and its topic centroids."""
    model = load_model(release.read(MODEL_TERMS), model_version)
    return Router(model, load_centroids(release, model_version, k, model.dim))


def load_answerer(release: Release, model_version: str, k: int) -> Answerer:
    """Build an ``Answerer`` with topic keywords and recent posts, reusable across batches."""
    keywords = stored_keywords(release.read(CLUSTER_TOPICS), model_version, k)
    if is_current(release, NEWEST_POSTS):
        recent_posts = release.read(NEWEST_POSTS)
    else:
        recent_posts = get_recent_posts(release.read(POSTS), NUM_RECENT_POSTS)
    router, topic_summaries = run_concurrently(
        release.spark,
        lambda: load_router(release, model_version, k),
        lambda: checkpoint(
            build_topic_summaries(recent_posts, keywords, k, NUM_RECENT_POSTS)
        ),
    )
    return Answerer(router, topic_summaries, NUM_RECENT_POSTS)
