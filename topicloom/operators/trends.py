"""Topic analytics by board and time. Window functions run on aggregates, never on raw posts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    lag,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)

from topicloom.functions.text import tokens
from topicloom.functions.times import week_start
from topicloom.operators.posts import eligible, has_valid_cluster_id, is_ad
from topicloom.operators.scaling import broadcast_if_small, spread, top_n
from topicloom.operators.terms import remove_stop_words

BASELINE_DAYS = 7


def filter_topic_posts(posts: DataFrame, k: int) -> DataFrame:
    """Return the posts that have a valid cluster ID, excluding ads."""
    return posts.filter(has_valid_cluster_id(k) & ~is_ad())


def build_topic_overview(posts: DataFrame, keywords: DataFrame, k: int) -> DataFrame:
    """Return one row per topic with its post count, share, boards, last activity and keywords."""
    topic_stats = (
        filter_topic_posts(posts, k)
        .groupBy("cluster_id", "board")
        .agg(count("*").alias("n"), F.max("created_at").alias("newest_at"))
        .groupBy("cluster_id")
        .agg(
            F.sum("n").alias("posts"),
            count("*").alias("boards"),
            min_by("board", struct(-col("n"), "board")).alias("top_board"),
            F.max("newest_at").alias("newest_at"),
        )
        .withColumn("share", _share_within())
    )
    return (
        keywords.join(broadcast_if_small(topic_stats, k), "cluster_id", "left")
        .fillna(0, ["posts", "share", "boards"])
        .select(
            "cluster_id",
            "posts",
            "share",
            "boards",
            "top_board",
            "newest_at",
            "top_terms",
        )
    )


def compute_topic_trends(posts: DataFrame, k: int) -> DataFrame:
    """Compute each topic's daily post count and its ``lift`` over the prior seven-day mean."""
    baseline_window = (
        Window.partitionBy("cluster_id")
        .orderBy(unix_date("post_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    baseline = coalesce(F.sum("posts").over(baseline_window), lit(0)) / BASELINE_DAYS
    return (
        filter_topic_posts(posts, k)
        .filter(col("created_at").isNotNull())
        .groupBy("cluster_id", col("created_at").cast("date").alias("post_date"))
        .agg(count("*").alias("posts"))
        .withColumns({"share": _share_within("post_date"), "baseline": baseline})
        .withColumn("lift", try_divide("posts", "baseline"))
    )


def compute_board_topic_mix(posts: DataFrame, k: int) -> DataFrame:
    """Rank the topics within each board and compute their ``lift`` over the forum-wide share."""
    counts = (
        filter_topic_posts(posts, k)
        .groupBy("board", "cluster_id")
        .agg(count("*").alias("posts"))
    )
    forum_shares = (
        counts.groupBy("cluster_id")
        .agg(F.sum("posts").alias("posts"))
        .select("cluster_id", _share_within().alias("forum_share"))
    )
    rank = row_number().over(
        Window.partitionBy("board").orderBy(desc("posts"), "cluster_id")
    )
    return counts.join(broadcast_if_small(forum_shares, k), "cluster_id").select(
        "board",
        "cluster_id",
        "posts",
        _share_within("board").alias("share"),
        (_share_within("board") / col("forum_share")).alias("lift"),
        rank.alias("rank"),
    )


def find_rising_terms(
    posts: DataFrame, stop_words: DataFrame, k: int, n: int
) -> DataFrame:
    """Return the top ``n`` terms per topic and week by week-over-week increase in post count."""
    weekly_window = Window.partitionBy("cluster_id", "term").orderBy("week_start")
    is_consecutive = lag("week_start").over(weekly_window) == date_sub("week_start", 7)
    increase = col("posts") - col("previous_posts")
    dated_posts = eligible(posts).filter(
        has_valid_cluster_id(k) & col("created_at").isNotNull()
    )
    post_terms = (
        spread(dated_posts.select("cluster_id", "created_at", "clean_text"))
        .withColumn("week_start", week_start(col("created_at")))
        .withColumn("term", explode(array_distinct(tokens("clean_text"))))
    )
    rising_terms = (
        remove_stop_words(post_terms, stop_words)
        .groupBy("cluster_id", "week_start", "term")
        .agg(count("*").alias("posts"))
        .withColumn(
            "previous_posts",
            when(is_consecutive, lag("posts").over(weekly_window)).otherwise(0),
        )
        .filter(increase > 0)
    )
    return top_n(
        rising_terms, n, ["cluster_id", "week_start"], [increase.desc(), "term"]
    ).select("cluster_id", "week_start", "rank", "term", "posts", "previous_posts")


def _share_within(*partition_cols: str) -> Column:
    return col("posts") / F.sum("posts").over(Window.partitionBy(*partition_cols))
