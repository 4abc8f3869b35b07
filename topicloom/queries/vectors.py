"""Queries that fit, store, validate and search embeddings."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, to_json

from topicloom.functions import vectors
from topicloom.operators import neighbours, stored_vectors
from topicloom.operators.fitting import usable_dim
from topicloom.operators.matrices import to_list_array
from topicloom.operators.runs import get_run_labels
from topicloom.operators.scaling import create_local_dataframe
from topicloom.operators.svd import truncated_svd
from topicloom.plans import embedding, imports
from topicloom.plans.loading import load_corpus
from topicloom.queries.inputs import Archive, Source, empty_on_insufficient_data
from topicloom.settings import DIM, NUM_SIMILAR_POSTS
from topicloom.sources.scratch import Staging, checkpoint
from topicloom.sources.tables import CLUSTER_LABELS, POST_EMBEDDINGS


@empty_on_insufficient_data(
    "component int, singular_value double, loadings array<double>"
)
def svd_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the truncated SVD basis that projects TF-IDF weights to dense vectors."""
    corpus = load_corpus(Archive.at(spark, source))
    with Staging() as staging:
        dim = usable_dim(DIM, corpus.size, len(corpus.vocabulary))
        basis = truncated_svd(
            staging.table(corpus.weighed()), corpus.texts_per_term, dim
        )
    return create_local_dataframe(
        spark,
        component=np.arange(len(basis.components), dtype=np.int32),
        singular_value=basis.singular_values,
        loadings=to_list_array(basis.components),
    )


def embed_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Fit and save a new model, and return each eligible post's L2-normalized embedding."""
    archive = Archive.at(spark, source)
    return embedding.embed_posts(archive.new_store(), archive.model_version).rows


def word_vector_embeddings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each eligible post's mean word vector and store it under a separate model version."""
    return embedding.embed_with_word_vectors(Archive.at(spark, source).new_store()).rows


def upsert_embeddings(spark: SparkSession, source: Source) -> DataFrame:
    """Re-embed all eligible posts with the saved model and return the upserted embeddings table."""
    archive = Archive.at(spark, source)
    return embedding.upsert_embeddings(archive.new_store(), archive.model_version).rows


def import_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each stored vector and return it L2-normalized, or give its rejection reason."""
    validated = imports.import_vectors(Archive.at(spark, source).new_store()).rows
    return validated.select(
        "post_row_id", "model_version", "status", "n_values", "norm", "vector"
    )


def model_roundtrip(spark: SparkSession, source: Source) -> DataFrame:
    """Save each model under its version and return the reloaded models."""
    return imports.import_models(Archive.at(spark, source).new_store()).rows


def version_embeddings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the usable vectors with each post's title, text and cluster label."""
    return Archive.at(spark, source).vectors("title", "clean_text").fillna("", "title")


def labelled_embeddings(spark: SparkSession, source: Source) -> DataFrame:
    """Join the usable vectors to the labels from the k=10 clustering run only."""
    archive = Archive.at(spark, source)
    labels = get_run_labels(archive.read(CLUSTER_LABELS), archive.model_version, 10)
    return labels.join(archive.vectors("clean_text").drop("cluster_id"), "id")


def vector_json(spark: SparkSession, source: Source) -> DataFrame:
    """Serialize each parseable stored vector to uniform JSON for export, with its actual length."""
    return _load_valid_vectors(spark, source).select(
        *POST_EMBEDDINGS.key,
        size("vector").alias("dim"),
        to_json("vector").alias("vector_json"),
    )


def l2_normalize(spark: SparkSession, source: Source) -> DataFrame:
    """L2-normalize each parseable stored vector, regardless of model version, dimension or post."""
    return _load_valid_vectors(spark, source).withColumn(
        "vector", vectors.l2_normalize("vector")
    )


def vector_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the drift between each stored vector and one recomputed with the saved model."""
    archive = Archive.at(spark, source)
    return stored_vectors.compute_vector_drift(
        archive.vectors("clean_text"), archive.model()
    )


def related_posts_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Find five approximate nearest neighbours for each post with a nonzero embedding."""
    nonzero = Archive.at(spark, source).vectors().filter(~vectors.is_zero("vector"))
    return neighbours.find_related_posts(
        checkpoint(nonzero.select("id", "vector")), NUM_SIMILAR_POSTS
    )


def _load_valid_vectors(spark: SparkSession, source: Source) -> DataFrame:
    return stored_vectors.parse_valid_vectors(
        Archive.at(spark, source).read(POST_EMBEDDINGS)
    )
