"""Report queries that run each corpus operator on its full table with production settings.

Every query takes ``(spark, folder)`` and returns one row per record. Where an operator returns
texts or spans, the report contains their counts and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from topicloom.llm.decontamination import find_leaks
from topicloom.llm.html_templates import infer_templates, extract_articles
from topicloom.llm.importance_resampling import resample
from topicloom.llm.inputs import read_table, read_texts, trusted_ids
from topicloom.llm.language_id import fit_languages, identify_languages
from topicloom.llm.licenses import scan_licenses
from topicloom.llm.mixing import mix_sources
from topicloom.llm.near_duplicates import group_near_duplicates
from topicloom.llm.ngrams import fit_ngram_ratio
from topicloom.llm.pii import ENTITIES, sanitise
from topicloom.llm.quality_rules import evaluate_quality
from topicloom.llm.substring_dedup import remove_repeats

SOURCE_WEIGHTS = (5, 2, 1)
# One fold is held out from language identification training to measure accuracy.
FOLDS = 5


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's duplicated byte count and a digest of the remaining bytes.

    A duplicate is a substring of at least 50 bytes that also occurs in an earlier document.
    """
    return remove_repeats(read_texts(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        _size_as_long("removed").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by 10-grams from the benchmark items."""
    return find_leaks(
        read_texts(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size_as_long("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page using templates inferred from all pages."""
    pages = read_texts(spark, folder, "pages")
    return extract_articles(pages, infer_templates(pages)).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using models trained on all but the held-out fold."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    docs = read_texts(spark, folder).withColumn("held_out", fold.eqNullSafe(0))
    models = fit_languages(docs.filter(~col("held_out")))
    return identify_languages(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses detected in each document and the positions of the three base phrases."""
    base_labels = sort_array(array_distinct("base_detections.label"))
    return scan_licenses(read_texts(spark, folder)).select(
        "doc_id",
        "n_words",
        _size_as_long("base_detections").alias("n_base"),
        array_min("base_detections.start").cast("long").alias("first_word"),
        array_max("base_detections.start").cast("long").alias("last_word"),
        array_join(base_labels, ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a similarity of at least 0.75."""
    return group_near_duplicates(read_texts(spark, folder))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII in each document and the terms that would disclose it."""

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    def count_entities(kind: str) -> Column:
        return _size_as_long(
            F.filter("entity_spans", lambda span: span.kind == kind)
        ).alias(f"n_{kind}")

    return sanitise(read_texts(spark, folder)).select(
        "doc_id",
        *map(count_entities, ENTITIES),
        sha2(format_spans(col("entity_spans")), 256).alias("base_sha256"),
        format_spans(concat("entity_spans", "term_spans")).alias("spans"),
        _size_as_long("term_spans").alias("n_terms"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a source mix the size of the corpus."""
    return mix_sources(read_texts(spark, folder), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's importance weight and whether it is sampled.

    The sampling fraction is the fraction of labelled documents rated good, or 1 if there are none.
    """
    docs = read_texts(spark, folder)
    labels = read_table(spark, folder, "labels")
    sample_fraction = coalesce(avg((col("quality") == 1).cast("int")), lit(1.0))
    model = fit_ngram_ratio(docs, trusted_ids(labels))
    return resample(docs, model, labels.agg(sample_fraction).first()[0])


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality rules."""
    docs = read_texts(spark, folder)
    model = fit_ngram_ratio(docs, trusted_ids(read_table(spark, folder, "labels")))
    return evaluate_quality(docs.select("doc_id", "text"), model).drop("text")


def _size_as_long(array_col: Column | str) -> Column:
    return size(array_col).cast("long")
