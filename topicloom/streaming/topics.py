"""Streaming jobs that update topic labels and centroids between model refits.

Jobs that embed text load the model and topics once, at startup.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, md5, struct, to_json, when
from pyspark.sql.streaming import StreamingQuery

from topicloom.operators.centroids import Centroids
from topicloom.operators.moving_centres import MovingCentres
from topicloom.operators.posts import eligible, is_eligible
from topicloom.operators.scaling import broadcast_if_small
from topicloom.operators.stored_vectors import usable_vectors
from topicloom.operators.text_models import filter_by_version
from topicloom.plans.concurrency import run_concurrently
from topicloom.plans.loading import load_centroids, load_router
from topicloom.plans.saving import save_centroids
from topicloom.settings import DIM, MODEL_VERSION, K
from topicloom.sources.results import MOVING_CENTRES, POST_TOPICS
from topicloom.sources.scratch import checkpoint
from topicloom.sources.store import Draft, Store
from topicloom.sources.tables import POST_EMBEDDINGS, POST_UPDATES, POSTS
from topicloom.streaming.runner import (
    FileStreamSource,
    deduplicate_stream,
    publish_batches,
)


def assign_topics(
    store: Store,
    updates: FileStreamSource,
    model_version: str = MODEL_VERSION,
    k: int = K,
) -> StreamingQuery:
    """Assign each incoming post to its nearest topic, based on its latest update.

    If a post becomes an ad or its text becomes empty, its label is set to null.
    """
    router = load_router(store.latest(), model_version, k)

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        has_text = col("text").isNotNull()
        label_columns = {
            name: when(has_text, col(name)) for name in ("cluster_id", "distance")
        }
        draft.upsert(
            POST_TOPICS, router.route(batch_df, "text").withColumns(label_columns)
        )

    text = when(is_eligible(), col("clean_text"))
    latest_df = (
        updates.read(store.spark, POST_UPDATES)
        .groupBy("post_id")
        .agg(
            F.max("update_seq").alias("update_seq"),
            max_by(text, "update_seq").alias("text"),
        )
    )
    return publish_batches(latest_df, updates, store, "assign_topics", write_batch)


def get_current_topics(store: Store) -> DataFrame:
    """Return the non-null topic assignments written by :func:`assign_topics`."""
    return store.read(POST_TOPICS).filter(col("cluster_id").isNotNull())


def centroids(
    store: Store,
    vectors: FileStreamSource,
    model_version: str = MODEL_VERSION,
    k: int = K,
    dim: int = DIM,
) -> StreamingQuery:
    """Upsert incoming vectors and publish incrementally updated centroids with each batch.

    Centroids are initialised from the stored vectors. Each post is counted once: an incoming vector
    replaces the stored one, and only the latest vector per post in a batch is used.
    """

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        latest_row = max_by(struct("*"), struct("created_at", "vector_json")).alias(
            "row"
        )
        latest_df = checkpoint(
            batch_df.groupBy("post_row_id").agg(latest_row).select("row.*")
        )
        row_count, min_id = latest_df.agg(count("*"), F.min("post_row_id")).first()

        def filter_to_batch_keys(df: DataFrame, join_key: str) -> DataFrame:
            keys_df = broadcast_if_small(
                latest_df.select(col("post_row_id").alias(join_key)), row_count
            )
            return df.filter(col(join_key) >= min_id).join(
                keys_df, join_key, "left_semi"
            )

        labels_df = filter_to_batch_keys(
            draft.read(POSTS).select("id", "cluster_id"), "id"
        )
        replaced_df = filter_to_batch_keys(draft.read(POST_EMBEDDINGS), "post_row_id")
        previous, removed, added = run_concurrently(
            store.spark,
            lambda: load_centroids(draft, model_version, k, dim),
            lambda: Centroids.of(
                usable_vectors(replaced_df, labels_df, model_version, dim), k, dim
            ),
            lambda: Centroids.of(
                usable_vectors(latest_df, labels_df, model_version, dim), k, dim
            ),
        )
        draft.upsert(POST_EMBEDDINGS, latest_df)
        save_centroids(draft, model_version, previous.exchanging(removed, added))

    embeddings_df = filter_by_version(
        vectors.read(store.spark, POST_EMBEDDINGS), model_version
    )
    return publish_batches(
        embeddings_df, vectors, store, "centroids", write_batch, "append"
    )


def online_clusters(
    store: Store,
    updates: FileStreamSource,
    model_version: str = MODEL_VERSION,
    k: int = K,
    half_life_days: float = 7.0,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Update the stored topic centres from incoming posts, with exponential decay of older posts.

    Updates are deduplicated by post, day and text, so a post that appears on every page cannot
    skew its cluster centre.
    """
    router = load_router(store.latest(), model_version, k)

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        if draft.has(MOVING_CENTRES):
            centres = MovingCentres.from_frame(draft.read(MOVING_CENTRES))
        else:
            centres = MovingCentres.starting_at(router.centroids)
        updated_centres = centres.follow(
            router.model.embed(batch_df, "clean_text"), half_life_days
        )
        draft.replace(
            MOVING_CENTRES, updated_centres.to_frame(store.spark, router.centroids)
        )

    day = col("seen_at").cast("date")
    observations_df = eligible(updates.read(store.spark, POST_UPDATES)).select(
        md5(to_json(struct("post_id", day, "clean_text"))).alias("sighting"),
        day.alias("day"),
        day.cast("timestamp_ntz").alias("midnight"),
        "clean_text",
    )
    deduplicated_df = deduplicate_stream(
        observations_df, "sighting", "midnight", max_delay
    )
    return publish_batches(
        deduplicated_df, updates, store, "online_clusters", write_batch, "append"
    )
