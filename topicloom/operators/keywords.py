"""Cluster keyword extraction based on the highest-weighted terms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    explode,
    lit,
    log,
    nullif,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
)

from topicloom.functions.text import null_to_empty, tokens
from topicloom.functions.vectors import score_sort_key
from topicloom.operators.posts import has_valid_cluster_id
from topicloom.operators.scaling import broadcast_if_small, cluster_ids, spread, top_n
from topicloom.operators.text_models import TextModel, filter_by_version
from topicloom.sources.scratch import checkpoint

TERM_SEPARATOR = ", "
TOPIC_KEY = ["model_version", "k", "cluster_id"]


def mean_term_weights(
    weights: DataFrame, cluster_sizes: DataFrame, k: int
) -> DataFrame:
    """Compute ``mean_weight`` per cluster and term, counting members without the term as zero."""
    return (
        weights.groupBy("cluster_id", "term")
        .agg(F.sum("weight").alias("total"))
        .join(broadcast_if_small(cluster_sizes, k), "cluster_id")
        .select(
            "cluster_id",
            "term",
            "size",
            (col("total") / col("size")).alias("mean_weight"),
        )
    )


def cluster_term_weights(
    posts: DataFrame, embeddings: DataFrame, model: TextModel, k: int
) -> DataFrame:
    """Compute mean term weights with a saved model, over the labelled posts it has embedded."""
    labelled = spread(
        posts.filter(has_valid_cluster_id(k)).select("id", "cluster_id", "clean_text")
    )
    members = labelled.join(embeddings, col("id") == col("post_row_id"), "left_semi")
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("size"))
    return mean_term_weights(model.weigh(members, "clean_text"), cluster_sizes, k)


def top_terms(mean_weights: DataFrame, n: int) -> DataFrame:
    """Rank each cluster's top ``n`` terms by mean weight, breaking ties by ascending term."""
    return top_n(
        mean_weights, n, ["cluster_id"], [score_sort_key("mean_weight").desc(), "term"]
    )


def keyword_strings(mean_weights: DataFrame, k: int, n: int) -> DataFrame:
    """Concatenate each cluster's ``top_terms`` into one string, or '' if it has no terms."""
    sorted_terms = sort_array(collect_list(struct("rank", "term")))
    keywords = (
        top_terms(mean_weights, n)
        .groupBy("cluster_id")
        .agg(array_join(sorted_terms["term"], TERM_SEPARATOR).alias("top_terms"))
    )
    clusters = cluster_ids(mean_weights.sparkSession, k)
    return clusters.join(broadcast_if_small(keywords, k), "cluster_id", "left").fillna(
        "", "top_terms"
    )


def stored_keywords(topics: DataFrame, model_version: str, k: int) -> DataFrame:
    """Return each cluster's stored ``top_terms`` for one run, defaulting to ''."""
    run_topics = filter_by_version(topics, model_version).filter(col("k") == k)
    return (
        cluster_ids(topics.sparkSession, k)
        .join(run_topics, "cluster_id", "left")
        .select("cluster_id", null_to_empty("top_terms").alias("top_terms"))
    )


def keyword_fit(posts: DataFrame, keywords: DataFrame, k: int) -> DataFrame:
    """Measure how well each stored keyword describes its cluster's current posts.

    ``coverage`` is the fraction of the cluster's posts that contain the keyword. ``specificity``
    is the fraction of all labelled posts containing the keyword that belong to the cluster.
    """
    members = posts.filter(has_valid_cluster_id(k)).select("cluster_id", "clean_text")
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("size"))
    exploded_terms = posexplode(split(nullif("top_terms", lit("")), TERM_SEPARATOR))
    cluster_terms = keywords.select("cluster_id", exploded_terms.alias("index", "term"))
    term_lookup = broadcast_if_small(
        cluster_terms.select("term"), cluster_terms.count()
    )
    doc_frequencies = (
        spread(members)
        .select(
            "cluster_id", explode(array_distinct(tokens("clean_text"))).alias("term")
        )
        .join(term_lookup, "term", "left_semi")
        .groupBy("cluster_id", "term")
        .agg(count("*").alias("posts"))
        .withColumn("anywhere", F.sum("posts").over(Window.partitionBy("term")))
    )
    return (
        cluster_terms.join(doc_frequencies, ["cluster_id", "term"], "left")
        .fillna(0, "posts")
        .join(broadcast_if_small(cluster_sizes, k), "cluster_id", "left")
        .select(
            "cluster_id",
            (col("index") + 1).alias("rank"),
            "term",
            "posts",
            (col("posts") / col("size")).alias("coverage"),
            (col("posts") / col("anywhere")).alias("specificity"),
        )
        .fillna(0.0)
    )


def keyword_coherence(texts: DataFrame, ranked_terms: DataFrame) -> DataFrame:
    """Score how each of the :func:`top_terms` co-occurs with its cluster's other keywords.

    Across all texts, regardless of label, ``posts`` counts those containing the keyword and
    ``accompanied`` those that also contain another keyword of the same cluster. ``coherence`` is
    the normalised pointwise mutual information (NPMI) between the keyword and any of the others:
    -1 if they never co-occur, 0 if they are independent, and 1 if they only occur together.
    """
    keywords = checkpoint(ranked_terms.select("cluster_id", "rank", "term"))
    # A cluster has few keywords, so grouping texts by keyword combination leaves few rows.
    combinations = (
        spread(texts)
        .select("id", explode(array_distinct(tokens("clean_text"))).alias("term"))
        .join(broadcast_if_small(keywords, keywords.count()), "term")
        .groupBy("id", "cluster_id")
        .agg(sort_array(collect_list("rank")).alias("ranks"))
        .groupBy("cluster_id", "ranks")
        .count()
        .withColumn("with_any", F.sum("count").over(Window.partitionBy("cluster_id")))
    )
    cooccurrences = when(size("ranks") > 1, col("count")).otherwise(0)
    counts = (
        combinations.withColumn("rank", explode("ranks"))
        .groupBy("cluster_id", "rank", "with_any")
        .agg(F.sum("count").alias("posts"), F.sum(cooccurrences).alias("accompanied"))
    )

    num_texts = texts.count()
    p_term = col("posts") / num_texts
    p_joint = col("accompanied") / num_texts
    p_others = (col("with_any") - col("posts") + col("accompanied")) / num_texts
    coherence = (
        when(col("accompanied") == 0, -1.0)
        .when(col("accompanied") == num_texts, 1.0)
        .otherwise(log(p_joint / (p_term * p_others)) / -log(p_joint))
    )
    return (
        keywords.join(counts, ["cluster_id", "rank"], "left")
        .fillna(0)
        .select(*keywords.columns, "posts", "accompanied", coherence.alias("coherence"))
    )


def with_keywords(labels: DataFrame, topics: DataFrame) -> DataFrame:
    """Join each label to the ``top_terms`` for its run and cluster, defaulting to ''."""
    return labels.join(
        topics.select(*TOPIC_KEY, "top_terms"), TOPIC_KEY, "left"
    ).select(*labels.columns, null_to_empty("top_terms").alias("top_terms"))
