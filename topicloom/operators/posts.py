"""Selecting, cleaning and labelling stored posts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    substring,
    when,
)

from topicloom.functions.text import compose_text, null_to_empty, strip_markup
from topicloom.operators.scaling import spread

# Preview lengths, in characters, for listings of TF-IDF representative posts.
TITLE_PREVIEW_LENGTH = 120
TEXT_PREVIEW_LENGTH = 220


def is_ad() -> Column:
    """Return whether a post is paid content. A null flag is treated as false."""
    return col("is_ad").eqNullSafe(True)


def is_eligible() -> Column:
    """Return whether a post is eligible for modelling: it has cleaned text and is not an ad."""
    return col("clean_text").isNotNull() & (col("clean_text") != "") & ~is_ad()


def needs_cleaning() -> Column:
    """Return whether a post has no cleaned text yet and is not an ad."""
    return (col("clean_text").isNull() | (col("clean_text") == "")) & ~is_ad()


def has_valid_cluster_id(k: int) -> Column:
    """Return whether ``cluster_id`` is in ``[0, k)``. Runs with a larger k leave stale labels."""
    return col("cluster_id").between(0, k - 1)


def cleaned_text() -> Column:
    """Return a post's combined title and body with tags and links removed."""
    return strip_markup(compose_text("title", "body"))


def get_latest_rows(df: DataFrame, n: int | None) -> DataFrame:
    """Return the ``n`` most recently stored rows (highest ids), or all rows if ``n`` is None."""
    # A limit leaves one partition, so repartition to avoid running later passes as a single task.
    return df if n is None else df.orderBy(desc("id")).limit(n).repartition("id")


def eligible(posts: DataFrame) -> DataFrame:
    """Return the posts that are eligible for modelling."""
    return posts.filter(is_eligible())


def get_latest_eligible_posts(posts: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most recently stored eligible posts, ranked newest first."""
    rank = row_number().over(Window.orderBy(desc("id")))
    return get_latest_rows(
        eligible(posts).select("id", "title", "clean_text"), n
    ).select(
        "id", rank.alias("rank"), null_to_empty("title").alias("title"), "clean_text"
    )


def select_titles(posts: DataFrame) -> DataFrame:
    """Select each post's full title, for displaying representative posts."""
    return posts.select("id", null_to_empty("title").alias("title"))


def select_previews(posts: DataFrame) -> DataFrame:
    """Select each post's truncated title and text, for displaying representative posts."""
    return posts.select(
        "id",
        substring(null_to_empty("title"), 1, TITLE_PREVIEW_LENGTH).alias("title"),
        substring("clean_text", 1, TEXT_PREVIEW_LENGTH).alias("snippet"),
    )


def backfill(posts: DataFrame, limit: int | None = None) -> DataFrame:
    """Clean the pending posts, or only the latest ``limit``, and flag them as ``backfilled``."""
    should_clean = needs_cleaning()
    if limit is not None:
        min_id = (
            get_latest_rows(posts.filter(should_clean).select("id"), limit)
            .agg(F.min("id"))
            .first()[0]
        )
        should_clean &= lit(False) if min_id is None else col("id") >= min_id
    return posts.withColumns(
        {
            "clean_text": when(should_clean, cleaned_text()).otherwise(
                col("clean_text")
            ),
            "backfilled": should_clean,
        }
    )


def find_outdated_texts(posts: DataFrame) -> DataFrame:
    """Return the eligible posts whose stored text differs from the current cleaning output."""
    # A filter on the cleaned text would be pushed down and evaluate the cleaning twice.
    changed_text = array_remove(array(cleaned_text()), col("clean_text"))
    return spread(eligible(posts)).select(
        "id",
        col("clean_text").alias("old_text"),
        explode(changed_text).alias("new_text"),
    )


def relabel(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Update ``cluster_id`` from ``labels``. Unmatched posts keep their current label.

    The previous label is preserved as ``old_cluster_id``.
    """
    new_labels = labels.select("id", col("cluster_id").alias("new_cluster_id"))
    return (
        posts.withColumn("old_cluster_id", col("cluster_id"))
        .join(new_labels, "id", "left")
        .withColumn("cluster_id", coalesce("new_cluster_id", "old_cluster_id"))
        .drop("new_cluster_id")
    )


def compute_stage_coverage(posts: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Count the posts per board that have reached each pipeline stage, from stored to labelled."""
    is_embedded = col("eligible") & col("post_row_id").isNotNull()
    return (
        posts.select(
            "id",
            "board",
            "cluster_id",
            is_ad().alias("ad"),
            needs_cleaning().alias("pending"),
            is_eligible().alias("eligible"),
        )
        .join(vectors.select("post_row_id"), col("id") == col("post_row_id"), "left")
        .groupBy("board")
        .agg(
            count("*").alias("posts"),
            count_if("ad").alias("ads"),
            count_if("pending").alias("pending"),
            count_if("eligible").alias("eligible"),
            count_if(is_embedded).alias("embedded"),
            count_if(is_embedded & has_valid_cluster_id(k)).alias("labelled"),
        )
    )
