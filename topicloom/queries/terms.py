"""Queries on the terms in posts and questions."""

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators import keywords, terms, trends
from topicloom.operators.centroids import Centroids, representatives
from topicloom.operators.fitting import fit_vocabulary
from topicloom.operators.posts import eligible, select_previews
from topicloom.plans import topics
from topicloom.plans.loading import load_corpus
from topicloom.queries.inputs import Archive, Source
from topicloom.settings import (
    NUM_KEYWORDS,
    NUM_REPRESENTATIVES,
    SPARSE_VOCABULARY,
    VocabularyRule,
)
from topicloom.sources.scratch import checkpoint
from topicloom.sources.tables import POSTS, STOP_WORDS


def tokenize(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per term occurrence in each eligible post, with its token position."""
    archive = Archive.at(spark, source)
    return terms.occurrences(archive.texts(), archive.read(STOP_WORDS))


def term_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the occurrences of each term in each eligible post."""
    archive = Archive.at(spark, source)
    return terms.count_terms(archive.texts(), archive.read(STOP_WORDS))


def vocabulary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the vocabulary a new model would use, with inverse document frequencies."""
    return _build_vocabulary(Archive.at(spark, source), VocabularyRule())


def idf_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Compute IDF weights for sparse TF-IDF clustering, without document frequency bounds."""
    return _build_vocabulary(Archive.at(spark, source), SPARSE_VOCABULARY).select(
        "term", "df", "idf"
    )


def tfidf_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a new vocabulary and compute L2-normalized TF-IDF weights for all eligible posts."""
    corpus = load_corpus(Archive.at(spark, source))
    return corpus.vocabulary.spell_out(corpus.weighed(), "vector").select(
        "id", "term", "weight"
    )


def vocabulary_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the saved vocabulary with a newly fitted one to show whether a refit is needed."""
    archive = Archive.at(spark, source)
    return terms.compute_vocabulary_drift(
        archive.texts(),
        archive.read(STOP_WORDS),
        archive.saved_terms(),
        VocabularyRule(),
    )


def frequent_terms_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Find the most frequent terms as stop word candidates, without counting every term."""
    archive = Archive.at(spark, source)
    return terms.find_frequent_terms(archive.texts(), archive.read(STOP_WORDS))


def unknown_question_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Find question terms that are out of vocabulary for the saved model."""
    archive = Archive.at(spark, source)
    return terms.find_unknown_terms(
        archive.questions(),
        archive.texts(),
        archive.saved_terms(),
        archive.read(STOP_WORDS),
    )


def rising_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Find each topic's ten fastest-rising terms per week, including out-of-vocabulary terms."""
    archive = Archive.at(spark, source)
    return trends.find_rising_terms(
        archive.read(POSTS), archive.read(STOP_WORDS), archive.k, NUM_KEYWORDS
    )


def cluster_term_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean TF-IDF weight per cluster and term using the saved model."""
    archive = Archive.at(spark, source)
    return keywords.cluster_term_weights(
        archive.read(POSTS), archive.embeddings(), archive.model(), archive.k
    )


def cluster_keywords(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cluster's top ten terms, ranked by mean TF-IDF weight."""
    ranked = keywords.top_terms(cluster_term_weights(spark, source), NUM_KEYWORDS)
    return ranked.select("cluster_id", "rank", "term", "mean_weight")


def extract_keywords(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute each cluster's keywords and return the updated keyword table."""
    archive = Archive.at(spark, source)
    result = topics.extract_keywords(
        archive.new_store(), archive.model_version, archive.k
    )
    return result.rows.drop("created_at")


def keyword_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each stored keyword's topic coverage and specificity to detect stale keywords."""
    archive = Archive.at(spark, source)
    return keywords.keyword_fit(
        eligible(archive.read(POSTS)), archive.keywords(), archive.k
    )


def keyword_coherence(spark: SparkSession, source: Source) -> DataFrame:
    """Score topic coherence from keyword co-occurrence, without ground-truth labels."""
    texts = Archive.at(spark, source).texts()
    return keywords.keyword_coherence(texts, cluster_keywords(spark, source))


def tfidf_representatives(spark: SparkSession, source: Source) -> DataFrame:
    """Find the three posts nearest each stored cluster's centroid in sparse TF-IDF space."""
    archive = Archive.at(spark, source)
    posts = eligible(archive.read(POSTS))
    corpus = fit_vocabulary(posts, archive.read(STOP_WORDS), SPARSE_VOCABULARY)
    vectors = checkpoint(corpus.weighed("cluster_id"))
    centroids = Centroids.of(vectors, archive.k, len(corpus.vocabulary))
    return representatives(
        vectors, centroids, select_previews(posts), NUM_REPRESENTATIVES
    )


def _build_vocabulary(archive: Archive, rule: VocabularyRule) -> DataFrame:
    statistics = terms.compute_term_statistics(
        archive.texts(), archive.read(STOP_WORDS)
    )
    return terms.select_vocabulary(statistics, archive.texts().count(), rule)
