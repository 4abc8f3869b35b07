"""Term counts and vocabulary selection. ``texts`` always has ``id`` and ``clean_text`` columns."""

from fractions import Fraction
from math import ceil, floor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    log,
    posexplode,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from topicloom.functions.text import tokens
from topicloom.operators.scaling import spread
from topicloom.settings import VocabularyRule
from topicloom.sources.scratch import checkpoint

# Number of intermediate groups that per-partition sketches are merged into before the final merge.
SKETCH_MERGE_GROUPS = 256


def remove_stop_words(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop rows whose ``term`` is a stop word."""
    return df.join(stop_words, col("term") == stop_words["word"], "left_anti")


def occurrences(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each term occurrence with its 1-based ``position`` among all tokens of its text."""
    exploded = spread(texts).select(
        "id", posexplode(tokens("clean_text")).alias("index", "term")
    )
    term_positions = exploded.select("id", (col("index") + 1).alias("position"), "term")
    return remove_stop_words(term_positions, stop_words)


def count_terms(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count the occurrences of each term in each text, as ``n``.

    Each text's tokens are sorted and run-length encoded, so counting requires no shuffle.
    """
    sorted_tokens = col("ordered")
    run_ends = col("ends")
    end_indices = transform(
        sorted_tokens, lambda t, i: when(~t.eqNullSafe(get(sorted_tokens, i + 1)), i)
    )
    run_lengths = transform(
        run_ends,
        lambda end, i: struct(
            sorted_tokens[end].alias("term"),
            (end - coalesce(get(run_ends, i - 1), lit(-1))).cast("long").alias("n"),
        ),
    )
    term_counts = (
        spread(texts.select("id", "clean_text"))
        .select("id", sort_array(tokens("clean_text")).alias("ordered"))
        .withColumn("ends", array_compact(end_indices))
        .select("id", inline(run_lengths))
    )
    return remove_stop_words(term_counts, stop_words)


def compute_term_statistics(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute each term's document frequency, ``df``, and its ``total`` occurrences."""
    # Append each text's distinct tokens to its tokens so one aggregation yields both counts.
    exploded = posexplode(concat("tokens", array_distinct("tokens"))).alias(
        "place", "term"
    )
    is_occurrence = col("place") < col("length")
    term_stats = (
        spread(texts.select("clean_text"))
        .select(tokens("clean_text").alias("tokens"))
        .withColumn("length", size("tokens"))
        .select("length", exploded)
        .groupBy("term")
        .agg(
            count_if(~is_occurrence).alias("df"), count_if(is_occurrence).alias("total")
        )
    )
    return remove_stop_words(term_stats, stop_words)


def filter_qualifying_terms(
    term_stats: DataFrame, text_count: int, rule: VocabularyRule
) -> DataFrame:
    """Return all terms within the rule's document frequency bounds, with their smoothed ``idf``."""
    # Use exact arithmetic: in floating point, 70% of 90 is slightly less than 63.
    max_posts = floor(Fraction(str(rule.max_post_share)) * text_count)
    idf = log((1 + text_count) / (1 + col("df"))) + 1
    return term_stats.filter(col("df").between(rule.min_posts, max_posts)).withColumn(
        "idf", idf
    )


def select_vocabulary(
    term_stats: DataFrame, text_count: int, rule: VocabularyRule
) -> DataFrame:
    """Select the most frequent qualifying terms and assign ``term_id`` in code point order."""
    term_id = row_number().over(Window.orderBy("term")) - 1
    return (
        filter_qualifying_terms(term_stats, text_count, rule)
        .orderBy(desc("total"), "term")
        .limit(rule.max_terms)
        .select("term", term_id.alias("term_id"), "df", "total", "idf")
    )


def compute_vocabulary_drift(
    texts: DataFrame,
    stop_words: DataFrame,
    saved_terms: DataFrame,
    rule: VocabularyRule,
) -> DataFrame:
    """Return the terms that a refit would keep, add or drop, with their old and new IDF."""
    term_stats = checkpoint(compute_term_statistics(texts, stop_words))
    new_vocabulary = select_vocabulary(term_stats, texts.count(), rule)
    status = (
        when(col("saved_idf").isNull(), "added")
        .when(col("fresh_idf").isNull(), "dropped")
        .otherwise("kept")
    )
    return (
        saved_terms.select("term", col("idf").alias("saved_idf"))
        .join(
            new_vocabulary.select("term", col("idf").alias("fresh_idf")), "term", "full"
        )
        .join(term_stats, "term", "left")
        .select("term", status.alias("status"), "saved_idf", "fresh_idf", "df")
        .fillna(0, "df")
    )


def find_unknown_terms(
    questions: DataFrame,
    texts: DataFrame,
    saved_terms: DataFrame,
    stop_words: DataFrame,
) -> DataFrame:
    """Find out-of-vocabulary terms in questions, with the number of ``posts`` containing each."""
    unknown_terms = (
        questions.select(
            "asked_at", explode(array_distinct(tokens("text"))).alias("term")
        )
        .groupBy("term")
        .agg(count("*").alias("questions"), F.min("asked_at").alias("first_asked_at"))
        .join(saved_terms.select("term"), "term", "left_anti")
    )
    post_counts = (
        spread(texts.select("clean_text"))
        .select(explode(array_distinct(tokens("clean_text"))).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("posts"))
    )
    return (
        remove_stop_words(unknown_terms, stop_words)
        .join(post_counts, "term", "left")
        .fillna(0, "posts")
    )


def find_frequent_terms(
    texts: DataFrame, stop_words: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find terms that make up at least ``min_share`` of all occurrences, using bounded memory.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of all occurrences.
    Limiting that to a quarter of ``min_share`` guarantees that every term meeting the threshold is
    reported, and that no term below half the threshold is.
    """
    num_counters = ceil(14 / min_share)
    merged_sketch = f"approx_top_k_combine(sketch, {num_counters})"
    return (
        occurrences(texts, stop_words)
        .groupBy(spark_partition_id() % SKETCH_MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(term, {num_counters})").alias("sketch"),
            count("*").alias("occurrences"),
        )
        .groupBy(lit("all"))
        .agg(
            expr(
                f"approx_top_k_estimate({merged_sketch}, {ceil(2 / min_share)})"
            ).alias("top"),
            F.sum("occurrences").alias("all_terms"),
        )
        .select(inline("top").alias("term", "estimate"), "all_terms")
        .filter(col("estimate") >= 0.75 * min_share * col("all_terms"))
    )
