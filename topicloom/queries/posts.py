"""Queries on the posts table: merging, cleaning, selecting and copying."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicloom.functions import entries, text
from topicloom.operators import merging, posts
from topicloom.operators.stored_vectors import parse_valid_vectors
from topicloom.plans import clustering, imports, ingest
from topicloom.queries.inputs import NEWEST_VERSION, Archive, Source
from topicloom.settings import SiteSettings
from topicloom.sources.tables import POST_UPDATES, POSTS

WORKING_SET = 2000


def upsert_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert all parsed post updates and return the resulting posts table."""
    return ingest.upsert_posts(Archive.at(spark, source).new_store()).rows


def post_edit_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the post versions that upserts overwrite, with each version's validity period."""
    return merging.edit_history(Archive.at(spark, source).read(POST_UPDATES))


def backfill_clean_text(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill missing ``clean_text`` values and return every post's text."""
    backfilled = ingest.backfill_clean_text(Archive.at(spark, source).new_store()).rows
    return backfilled.select("id", "clean_text", "backfilled")


def reclean_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Return posts whose stored text is stale or still contains markup, with the cleaned text."""
    return posts.find_outdated_texts(_read_posts(spark, source))


def eligible_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cleaned, non-ad texts used to train models."""
    return Archive.at(spark, source).texts()


def latest_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 2,000 most recently stored eligible posts, the working set for a quick refresh."""
    return posts.get_latest_eligible_posts(_read_posts(spark, source), WORKING_SET)


def stage_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the posts per board that have reached each pipeline stage, from stored to labelled."""
    archive = Archive.at(spark, source)
    valid_vectors = parse_valid_vectors(archive.embeddings(), archive.dim)
    return posts.compute_stage_coverage(archive.read(POSTS), valid_vectors, archive.k)


def write_cluster_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the newest model's 12-topic run and return each post's old and new labels."""
    return clustering.publish_run(
        Archive.at(spark, source).new_store(), NEWEST_VERSION, 12
    ).rows


def import_stored_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Copy the three stored tables and return per-column counts for the copies."""
    return imports.import_stored_tables(Archive.at(spark, source).new_store()).rows


def compose_text(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate each post's title and body into the raw input for text cleaning."""
    return _read_posts(spark, source).select(
        "id", text.compose_text("title", "body").alias("text")
    )


def normalize_whitespace(spark: SparkSession, source: Source) -> DataFrame:
    """Collapse whitespace in each post's title, including newlines, to single spaces."""
    return _read_posts(spark, source).select(
        "id", text.normalize_whitespace("title").alias("title")
    )


def strip_markup(spark: SparkSession, source: Source) -> DataFrame:
    """Remove HTML tags and URLs from each post's body."""
    return _read_posts(spark, source).select(
        "id", text.strip_markup("body").alias("body")
    )


def detect_image_url(spark: SparkSession, source: Source) -> DataFrame:
    """Return each post's URL, also copied to ``image_url`` if it points to an image."""
    image_url = entries.detect_image_url(col("post_url"), SiteSettings())
    return _read_posts(spark, source).select(
        "id", "post_url", image_url.alias("image_url")
    )


def _read_posts(spark: SparkSession, source: Source) -> DataFrame:
    return Archive.at(spark, source).read(POSTS)
