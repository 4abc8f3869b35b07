"""Queries that report on topics and clustering runs using cluster labels, without vectors."""

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators import keywords, routing, runs, trends
from topicloom.queries.inputs import NEWEST_VERSION, Archive, Source
from topicloom.settings import NUM_RECENT_POSTS
from topicloom.sources.tables import CLUSTER_LABELS, CLUSTER_TOPICS, POSTS


def topic_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each topic's size, share of posts, top board, latest activity and keywords."""
    archive = Archive.at(spark, source)
    return trends.build_topic_overview(
        archive.read(POSTS), archive.keywords(), archive.k
    )


def topic_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each topic's daily post count with its prior seven-day average to detect spikes."""
    archive = Archive.at(spark, source)
    return trends.compute_topic_trends(archive.read(POSTS), archive.k)


def board_topic_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each board's topic distribution and its lift over the forum-wide distribution."""
    archive = Archive.at(spark, source)
    return trends.compute_board_topic_mix(archive.read(POSTS), archive.k)


def recent_cluster_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five most recent posts in each cluster."""
    return routing.get_recent_posts(
        Archive.at(spark, source).read(POSTS), NUM_RECENT_POSTS
    )


def topic_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Join the labels from all clustering runs to their stored keywords."""
    archive = Archive.at(spark, source)
    return keywords.with_keywords(
        archive.read(CLUSTER_LABELS), archive.read(CLUSTER_TOPICS)
    )


def cluster_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how evenly posts are distributed across clusters in each run."""
    return runs.compute_cluster_balance(Archive.at(spark, source).read(CLUSTER_LABELS))


def cluster_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Report how the latest model's topics split and merge when k increases from 8 to 12."""
    labels = Archive.at(spark, source).read(CLUSTER_LABELS)
    old_labels, new_labels = (
        runs.get_run_labels(labels, NEWEST_VERSION, k) for k in (8, 12)
    )
    return runs.compute_cluster_transitions(old_labels, new_labels)


def clustering_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Measure pairwise agreement between clustering runs across model versions and values of k."""
    return runs.compute_run_agreement(Archive.at(spark, source).read(CLUSTER_LABELS))
