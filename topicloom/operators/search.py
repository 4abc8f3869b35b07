"""Similarity search over posts. Questions and posts with no in-vocabulary terms are excluded."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, lower

from topicloom.functions.text import normalize_whitespace
from topicloom.functions.vectors import is_zero
from topicloom.operators.neighbours import (
    QueryEncoding,
    find_approximate_neighbours,
    find_exact_neighbours,
)
from topicloom.operators.scaling import broadcast_if_small, create_local_dataframe
from topicloom.operators.text_models import InlineModel, TextModel
from topicloom.sources.scratch import checkpoint


def get_popular_questions(questions: DataFrame, model: TextModel, n: int) -> pa.Table:
    """Return the ``n`` most ``asked`` questions and their ``vector``, ignoring case and spacing."""
    normalized_text = normalize_whitespace(lower("text")).alias("question")
    question_counts = questions.groupBy(normalized_text).agg(count("*").alias("asked"))
    embedded = model.embed(question_counts, "question").filter(~is_zero("vector"))
    return embedded.orderBy(desc("asked"), "question").limit(n).toArrow()


def search_posts_exact(
    questions: pa.Table, vectors: DataFrame, posts: DataFrame, n: int
) -> DataFrame:
    """Return the exact ``n`` nearest posts per popular question, with the columns of ``posts``."""
    keys = np.arange(len(questions))
    queries = pa.table({"key": keys, "vector": questions["vector"]})
    question_lookup = create_local_dataframe(
        posts.sparkSession,
        key=keys,
        question=questions["question"],
        asked=questions["asked"],
    )
    matches = find_exact_neighbours(
        queries, vectors.filter(~is_zero("vector")), n
    ).join(question_lookup, "key")
    return posts.join(broadcast_if_small(matches, len(questions) * n), "id").select(
        "question", "rank", "asked", "id", "similarity", *posts.drop("id").columns
    )


def search_posts_approximate(
    questions: DataFrame, model: TextModel, vectors: DataFrame, n: int
) -> DataFrame:
    """Return ``n`` posts per question using high-recall approximate nearest neighbour search."""
    queries = questions.select("query_id", "text")
    if isinstance(model, InlineModel):
        # A question has few terms, so its sparse weights are much smaller than its dense vector.
        embedded = model.embed_for_saving(queries, "text")
        encoding = QueryEncoding("weights", model.project_batch)
    else:
        embedded = checkpoint(model.embed(queries, "text").select("query_id", "vector"))
        encoding = QueryEncoding()
    return find_approximate_neighbours(
        embedded.filter(~is_zero("vector")),
        vectors.filter(~is_zero("vector")),
        n,
        form=encoding,
    )
