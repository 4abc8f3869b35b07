"""Incremental updates to vectors, labels, centroids and keywords between model refits."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from topicloom.operators.centroids import Centroids
from topicloom.operators.keywords import (
    keyword_strings,
    mean_term_weights,
    stored_keywords,
)
from topicloom.operators.posts import backfill, has_valid_cluster_id, is_eligible
from topicloom.operators.scaling import broadcast_if_small
from topicloom.operators.stored_vectors import TFIDF_SVD, to_embedding_rows
from topicloom.operators.text_models import TextModel, load_model, filter_by_version
from topicloom.plans.concurrency import run_concurrently
from topicloom.plans.ingest import merge_updates
from topicloom.plans.loading import load_vectors
from topicloom.plans.outcome import Outcome, job
from topicloom.plans.saving import save_centroids, save_keywords, save_newest_posts
from topicloom.settings import NUM_KEYWORDS, MODEL_VERSION, K
from topicloom.sources.scratch import stage_to_parquet
from topicloom.sources.store import Store
from topicloom.sources.tables import CLUSTER_TOPICS, MODEL_TERMS, POST_EMBEDDINGS, POSTS

KEPT, EMBEDDED, EXCLUDED = ACTIONS = "kept", "embedded", "excluded"


@job()
def update_changed_posts(
    store: Store,
    model_version: str = MODEL_VERSION,
    k: int = K,
    n_terms: int = NUM_KEYWORDS,
) -> Outcome:
    """Upsert post updates, then incrementally embed and label posts without refitting the model.

    An eligible post is 'kept' if it has a valid vector, one of the ``k`` labels and unchanged text.
    Other eligible posts are 'embedded' with the saved model and assigned to the nearest pre-update
    centroid. The rest are 'excluded' and have their vector and label removed.
    Posts, vectors, centroids and keywords are published atomically, so an interrupted job never
    leaves updated text with a stale vector. New vectors are much larger than their source text, so
    they are recomputed where needed instead of being staged or shuffled.
    """
    action = col("action")
    with store.update() as draft:
        model = load_model(draft.read(MODEL_TERMS), model_version)
        merged = merge_updates(draft)
        stored = load_vectors(
            draft, model_version, model.dim, "post_id", "clean_text", "is_ad"
        )
        stored = stage_to_parquet(
            _with_validity_flag(stored.filter(has_valid_cluster_id(k)), merged.updated),
            compact=True,
        )
        unchanged = (
            stored.filter("stands").drop("stands").withColumn("action", lit(KEPT))
        )

        # Anti-join on id so the following join with the unchanged posts needs no second shuffle.
        not_updated = draft.read(POSTS).join(
            merged.updated.select("id"), "id", "left_anti"
        )
        posts = _with_action(merged.changed, unchanged).unionByName(
            _with_action(not_updated, unchanged)
        )
        posts = _assign_labels(posts, model, Centroids.of(stored, k, model.dim))
        # Collect the report counts during the write to avoid an extra scan of the posts.
        observation = Observation()
        counts = [count_if(action == name).alias(name) for name in ACTIONS]
        posts = stage_to_parquet(posts.observe(observation, *counts), compact=True)
        report = dict(observation.get)
        changed = posts.filter(action != KEPT).select(unchanged.drop("vector").columns)
        embedded = model.embed(changed.filter(action == EMBEDDED), "clean_text").drop(
            "known_terms"
        )
        members = unchanged.unionByName(embedded)
        centroids = Centroids.of(members, k, model.dim)
        sizes = centroids.to_frame(store.spark).select("cluster_id", "size")

        def save_posts() -> None:
            draft.replace(POSTS, posts)
            save_newest_posts(draft)

        def save_vectors() -> None:
            stale_ids = changed.select(col("id").alias("post_row_id"))
            existing_rows = filter_by_version(
                draft.read(POST_EMBEDDINGS), model_version
            )
            new_rows = to_embedding_rows(embedded, model_version, model.dim, TFIDF_SVD)
            current_rows = existing_rows.join(
                stale_ids, "post_row_id", "left_anti"
            ).unionByName(new_rows.drop("vector"))
            draft.replace_version(POST_EMBEDDINGS, model_version, current_rows)
            save_centroids(draft, model_version, centroids)

        def refresh_keywords() -> None:
            weights = model.weigh(
                members.select("id", "cluster_id", "clean_text"), "clean_text"
            )
            keywords = keyword_strings(mean_term_weights(weights, sizes, k), k, n_terms)
            save_keywords(draft, model_version, k, keywords)

        run_concurrently(store.spark, save_posts, save_vectors, refresh_keywords)

    topics = stored_keywords(draft.read(CLUSTER_TOPICS), model_version, k).join(
        sizes, "cluster_id"
    )
    # Read embedded and excluded posts in one scan; the latter have null labels and match no topic.
    changed_with_vectors = _with_new_vectors(changed, model).withColumn(
        "vector", when(action == EMBEDDED, col("vector"))
    )
    return Outcome(
        unchanged.unionByName(changed_with_vectors)
        .join(broadcast_if_small(topics, k), "cluster_id", "left")
        .select("post_id", "action", "vector", "cluster_id", "size", "top_terms"),
        report,
    )


def _with_validity_flag(stored: DataFrame, updated: DataFrame) -> DataFrame:
    """Add a ``stands`` flag for stored vectors whose post is eligible and has unchanged text."""
    updates = backfill(updated).select(
        "id", col("clean_text").alias("new_text"), is_eligible().alias("fit")
    )
    is_valid_after_update = col("fit") & (col("clean_text") == col("new_text"))
    is_valid = when(col("fit").isNull(), is_eligible()).otherwise(is_valid_after_update)
    joined = stored.join(updates, "id", "left")
    return joined.withColumn("stands", is_valid).drop("new_text", "fit", "is_ad")


def _with_action(posts: DataFrame, unchanged: DataFrame) -> DataFrame:
    action = coalesce("action", when(is_eligible(), EMBEDDED).otherwise(EXCLUDED))
    joined = backfill(posts).join(unchanged.select("id", "action"), "id", "left")
    return joined.withColumn("action", action)


def _with_new_vectors(posts: DataFrame, model: TextModel) -> DataFrame:
    """Compute ``vector`` for 'embedded' posts. Other posts skip embedding and get a zero vector."""
    texts = posts.withColumn(
        "new_text", when(col("action") == EMBEDDED, col("clean_text"))
    )
    return model.embed(texts, "new_text").drop("new_text", "known_terms")


def _assign_labels(
    posts: DataFrame, model: TextModel, centroids: Centroids
) -> DataFrame:
    """Preserve 'kept' labels, assign 'embedded' posts to the nearest cluster, and null the rest."""
    is_kept = col("action") == KEPT
    is_embedded = col("action") == EMBEDDED
    routed = _with_new_vectors(posts, model).withColumn(
        "nearest", centroids.nearest("vector")
    )
    label = when(is_kept, col("cluster_id")).when(
        is_embedded, col("nearest.cluster_id")
    )
    return routed.withColumn("cluster_id", label).select(posts.columns)
