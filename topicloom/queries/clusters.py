"""Queries that fit clusters and evaluate stored clusters against their vectors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicloom.functions.vectors import is_zero
from topicloom.operators import diagnostics, reclustering
from topicloom.operators.centroids import distances_to_means, representatives
from topicloom.operators.mixture import fit_mixture
from topicloom.operators.posts import has_valid_cluster_id, select_titles
from topicloom.operators.projection import density_grid, with_coordinates
from topicloom.plans import clustering, documents, refresh, topics, updates
from topicloom.queries.inputs import (
    NEWEST_VERSION,
    Archive,
    Source,
    empty_on_insufficient_data,
)
from topicloom.settings import NUM_REPRESENTATIVES
from topicloom.sources.scratch import checkpoint
from topicloom.sources.tables import POSTS

CANDIDATE_KS = (5, 8, 12)
COSINE_K = 12
SUBTOPICS = 5
HELD_OUT_FROM = date(2024, 3, 18)


def refresh_topics(spark: SparkSession, source: Source) -> DataFrame:
    """Run a full refresh and return each eligible post's topic, keywords and coordinates."""
    archive = Archive.at(spark, source)
    return refresh.refresh_topics(archive.new_store(), archive.settings).rows


def refresh_from_crawls(spark: SparkSession, source: Source) -> DataFrame:
    """Refresh from crawled pages and return every post with its latest crawl and new topic."""
    archive = Archive.at(spark, source)
    return refresh.refresh_from_crawls(archive.new_store(), archive.settings).rows


def update_changed_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Embed only new and changed posts, then return every post's vector and topic."""
    archive = Archive.at(spark, source)
    return updates.update_changed_posts(
        archive.new_store(), archive.model_version, archive.k
    ).rows


def fit_and_answer_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a model on long documents and use it to assign topics to documents and questions."""
    return documents.fit_and_answer_documents(
        Archive.at(spark, source).new_store()
    ).rows


def cluster_embeddings(spark: SparkSession, source: Source) -> DataFrame:
    """Run k-means on all valid vectors and return the new labels."""
    archive = Archive.at(spark, source)
    return clustering.cluster_embeddings(
        archive.new_store(), archive.model_version, archive.k, dim=archive.dim
    ).rows


def record_clustering_run(spark: SparkSession, source: Source) -> DataFrame:
    """Add a 12-topic trial run on the newest model to the run history and return its labels."""
    return clustering.record_run(
        Archive.at(spark, source).new_store(), NEWEST_VERSION, 12
    ).rows


def cluster_tfidf(spark: SparkSession, source: Source) -> DataFrame:
    """Run k-means directly on the TF-IDF weights of all eligible posts and return the labels."""
    return clustering.cluster_tfidf(Archive.at(spark, source).new_store()).rows


def recluster_warm_start(spark: SparkSession, source: Source) -> DataFrame:
    """Warm-start k-means from the stored clusters and return the old and new labels."""
    archive = Archive.at(spark, source)
    return clustering.recluster(
        archive.new_store(), archive.model_version, archive.k, archive.dim
    ).rows


@empty_on_insufficient_data(clustering.LABELLED_SCHEMA)
def recluster_cosine(spark: SparkSession, source: Source) -> DataFrame:
    """Fit 12 clusters using cosine distance, the same metric used for routing."""
    archive = Archive.at(spark, source)
    return reclustering.cluster_by_cosine(
        checkpoint(archive.vectors()), COSINE_K, archive.dim
    )


@empty_on_insufficient_data(
    "k int, cluster_id int, vectors bigint, size bigint, share double, inertia double,"
    " centre array<double>"
)
def choose_k(spark: SparkSession, source: Source) -> DataFrame:
    """Compare inertia and cluster balance for k = 5, 8 and 12 on the same vectors."""
    archive = Archive.at(spark, source)
    return reclustering.compare_k_values(
        checkpoint(archive.vectors()), CANDIDATE_KS, archive.dim
    )


def split_subtopics(spark: SparkSession, source: Source) -> DataFrame:
    """Split each stored topic into at most five subtopics."""
    archive = Archive.at(spark, source)
    members = checkpoint(archive.vectors().filter(has_valid_cluster_id(archive.k)))
    return reclustering.split_topics(members, SUBTOPICS, archive.dim)


@empty_on_insufficient_data("id bigint, cluster_id int, memberships array<double>")
def soft_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a Gaussian mixture and return each post's topic membership probabilities."""
    archive = Archive.at(spark, source)
    vectors = checkpoint(archive.vectors().filter(~is_zero("vector")))
    memberships = fit_mixture(vectors, archive.k, archive.dim).memberships("vector")
    return vectors.select("id", memberships.alias("soft")).select("id", "soft.*")


def topic_mixtures(spark: SparkSession, source: Source) -> DataFrame:
    """Fit topics as word distributions and return each eligible post's topic mixture."""
    archive = Archive.at(spark, source)
    return topics.learn_topic_mixtures(archive.new_store(), archive.k).rows


def topic_classifier(spark: SparkSession, source: Source) -> DataFrame:
    """Train a text-only classifier and predict each eligible post's topic and confidence."""
    archive = Archive.at(spark, source)
    return topics.train_classifier(archive.new_store(), HELD_OUT_FROM, archive.k).rows


def assign_new_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each unlabelled eligible post to the nearest existing topic."""
    archive = Archive.at(spark, source)
    return clustering.assign_new_posts(
        archive.new_store(), archive.model_version, archive.k
    ).rows


def cluster_centroids(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cluster's size, mean vector and L2-normalized routing centroid."""
    return Archive.at(spark, source).centroids().to_frame(spark)


def centroid_distances(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Euclidean distance from every valid vector to every cluster mean."""
    return distances_to_means(*Archive.at(spark, source).vectors_and_centroids())


def cluster_representatives(spark: SparkSession, source: Source) -> DataFrame:
    """Return the titles of the three posts nearest to each cluster mean."""
    archive = Archive.at(spark, source)
    vectors, centroids = archive.vectors_and_centroids()
    return representatives(
        vectors, centroids, select_titles(archive.read(POSTS)), NUM_REPRESENTATIVES
    )


def cluster_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the inertia and silhouette score of each stored cluster."""
    return diagnostics.cluster_quality(
        *Archive.at(spark, source).vectors_and_centroids()
    )


def stale_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Find posts whose stored label differs from the topic that routing would assign."""
    return diagnostics.find_stale_labels(
        *Archive.at(spark, source).vectors_and_centroids()
    )


def distance_quantiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate post-to-centroid distance quantiles per topic, for use as outlier thresholds."""
    return diagnostics.distance_quantiles(
        *Archive.at(spark, source).vectors_and_centroids()
    )


def pca_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Project labelled vectors to 2D with PCA for plotting the clusters."""
    archive = Archive.at(spark, source)
    return topics.map_topics(
        archive.new_store(), archive.model_version, archive.dim
    ).rows


@empty_on_insufficient_data(
    "cell_x int, cell_y int, points bigint, top_cluster_id int, top_points bigint"
)
def pca_density_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Bin the PCA projection into a grid of counts that can be plotted for any number of posts."""
    labelled = Archive.at(spark, source).vectors().filter(col("cluster_id").isNotNull())
    return density_grid(with_coordinates(checkpoint(labelled)))
