"""Routing text to its nearest topic and answering questions with that topic's summary."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    lower,
    try_divide,
    window,
)

from topicloom.functions.batches import arrow_batch_udf
from topicloom.functions.text import WHITE_SPACE, tokens
from topicloom.operators.centroids import Centroids
from topicloom.operators.matrices import to_struct
from topicloom.operators.posts import has_valid_cluster_id
from topicloom.operators.scaling import broadcast_if_small, cluster_ids, top_n
from topicloom.operators.text_models import JoinedModel, TextModel

# Interactive prompt commands, which are not treated as questions.
COMMANDS = (":help", ":pca", ":exit", ":quit", "exit", "quit")

DEMAND_WINDOW = "24 hours"
DEMAND_SLIDE = "6 hours"

ANSWER_COLUMNS = [
    "query_id",
    "rank",
    "cluster_id",
    "distance",
    "size",
    "top_terms",
    "title",
    "post_url",
]


def is_question() -> Column:
    """Return whether an input line is neither blank nor a command (case-insensitive)."""
    whitespace = f"[{WHITE_SPACE}]*+"
    return ~lower("text").rlike(
        rf"\A{whitespace}(?:{'|'.join(COMMANDS)})?{whitespace}\z"
    )


def get_distinct_questions(lines: DataFrame) -> DataFrame:
    """Filter input lines to questions and deduplicate them by ``query_id``."""
    return lines.filter(is_question()).dropDuplicates(["query_id"])


@dataclass(frozen=True)
class Router:
    """Routes text using a text model and the topic centroids in its embedding space."""

    model: TextModel
    centroids: Centroids

    def route(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``known_terms`` and the nearest topic's ``cluster_id``, ``distance`` and ``size``."""
        if isinstance(self.model, JoinedModel):
            embedded = self.model.embed(df, text_col)
            routed = embedded.withColumn("_nearest", self.centroids.nearest("vector"))
            return routed.select(*df.columns, "_nearest.*", "known_terms")

        # Embed and assign in one UDF so that the vectors never leave the task's Python worker.
        @arrow_batch_udf(
            "cluster_id int, distance double, size bigint, known_terms int"
        )
        def route_tokens(token_lists: pa.Array) -> pa.Array:
            known_terms, vectors = self.model.embed_batch(token_lists)
            return to_struct(
                **self.centroids.nearest_batch(vectors), known_terms=known_terms
            )

        routed = df.withColumn("_routed", route_tokens(tokens(text_col)))
        return routed.select(*df.columns, "_routed.*")


def get_recent_posts(posts: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most recent posts per cluster, ranked with null timestamps last."""
    labelled = posts.filter(col("cluster_id").isNotNull())
    ranked = top_n(
        labelled, n, ["cluster_id"], [desc_nulls_last("created_at"), desc("id")]
    )
    return ranked.select("cluster_id", "rank", "id", "created_at", "title", "post_url")


def build_topic_summaries(
    recent_posts: DataFrame, keywords: DataFrame, k: int, n: int
) -> DataFrame:
    """Join topic keywords to recent posts. A topic without posts gets a single row of rank 0."""
    valid_posts = broadcast_if_small(
        recent_posts.filter(has_valid_cluster_id(k)), k * n
    )
    return keywords.join(valid_posts, "cluster_id", "left").fillna(0, "rank")


@dataclass(frozen=True)
class Answerer:
    """Answers questions using a router and the output of :func:`build_topic_summaries`."""

    router: Router
    cards: DataFrame
    cards_per_topic: int

    def answer(self, questions: DataFrame) -> DataFrame:
        """Return one row per question and recent post of its nearest topic."""
        summaries = broadcast_if_small(
            self.cards, self.router.centroids.k * self.cards_per_topic
        )
        routed = self.router.route(questions.select("query_id", "text"), "text")
        return routed.join(summaries, "cluster_id", "left").select(ANSWER_COLUMNS)


def topic_demand(routed: DataFrame, centroids: Centroids) -> DataFrame:
    """Compare each topic's share of the questions with known terms to its share of the posts."""
    question_stats = (
        routed.filter(col("known_terms") > 0)
        .groupBy("cluster_id")
        .agg(count("*").alias("questions"), avg("distance").alias("mean_distance"))
    )
    question_share = try_divide(
        "questions", F.sum("questions").over(Window.partitionBy())
    )
    post_share = try_divide("size", lit(int(centroids.sizes.sum())))
    return (
        cluster_ids(routed.sparkSession, centroids.k)
        .join(broadcast_if_small(question_stats, centroids.k), "cluster_id", "left")
        .fillna(0, "questions")
        .withColumn("size", centroids.size_of("cluster_id"))
        .withColumn("demand_ratio", try_divide(question_share, post_share))
    )


def aggregate_demand_by_window(
    routed: DataFrame, previous_demand: DataFrame
) -> DataFrame:
    """Aggregate questions by topic and sliding window, and merge them with ``previous_demand``.

    Questions with no known terms are excluded.
    """
    new_demand = routed.filter(col("known_terms") > 0).select(
        window("asked_at", DEMAND_WINDOW, DEMAND_SLIDE).start.alias("window_start"),
        "cluster_id",
        lit(1).alias("questions"),
        col("distance").alias("mean_distance"),
    )
    weighted_mean = F.sum(col("questions") * col("mean_distance")) / F.sum("questions")
    return (
        previous_demand.unionByName(new_demand)
        .groupBy("window_start", "cluster_id")
        .agg(
            F.sum("questions").alias("questions"), weighted_mean.alias("mean_distance")
        )
    )
