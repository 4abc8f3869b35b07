"""Jobs for keyword extraction, projection, modelling and lookup of existing post topics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from topicloom.operators.classifier import Classifier, accuracy, fit_classifier, role
from topicloom.operators.keywords import cluster_term_weights, keyword_strings
from topicloom.operators.posts import eligible, has_valid_cluster_id
from topicloom.operators.projection import with_coordinates
from topicloom.operators.routing import get_distinct_questions
from topicloom.operators.scaling import broadcast_if_small
from topicloom.operators.text_models import (
    load_model,
    get_model_shape,
    filter_by_version,
)
from topicloom.operators.topic_mixtures import fit_topic_mixtures
from topicloom.plans.loading import (
    load_validated_vectors,
    compute_centroids,
    load_answerer,
    load_full_corpus,
)
from topicloom.plans.outcome import Outcome, job
from topicloom.plans.saving import save_centroids, save_keywords, save_newest_posts
from topicloom.settings import NUM_KEYWORDS, MODEL_VERSION, K, VocabularyRule
from topicloom.sources.results import (
    CLASSIFIER_LABELS,
    CLASSIFIER_TERMS,
    POST_MIXTURES,
    TOPIC_MAP,
    TOPIC_TERMS,
)
from topicloom.sources.scratch import Staging, checkpoint
from topicloom.sources.store import Release, Store
from topicloom.sources.tables import (
    CLUSTER_TOPICS,
    MODEL_TERMS,
    POST_EMBEDDINGS,
    POSTS,
    QUESTIONS,
    STOP_WORDS,
)


@job()
def extract_keywords(
    store: Store,
    model_version: str = MODEL_VERSION,
    k: int = K,
    n_terms: int = NUM_KEYWORDS,
) -> Outcome:
    """Extract each cluster's highest-weighted terms using a saved model and save them as keywords.

    Returns the full keyword table, with new rows flagged as ``refreshed``.
    """
    with store.update() as draft:
        model = load_model(draft.read(MODEL_TERMS), model_version)
        embeddings = filter_by_version(draft.read(POST_EMBEDDINGS), model_version)
        weights = cluster_term_weights(draft.read(POSTS), embeddings, model, k)
        save_keywords(draft, model_version, k, keyword_strings(weights, k, n_terms))
    is_refreshed = (
        (col("model_version") == model_version)
        & (col("k") == k)
        & has_valid_cluster_id(k)
    )
    return Outcome(
        draft.read(CLUSTER_TOPICS).withColumn("refreshed", is_refreshed),
        {"clusters": k},
    )


@job("id bigint, cluster_id int, pc1 double, pc2 double")
def map_topics(
    store: Store, model_version: str = MODEL_VERSION, dim: int | None = None
) -> Outcome:
    """Project a model version's labelled vectors to 2D for plotting the clusters."""
    with store.update() as draft:
        vectors, report = load_validated_vectors(draft, model_version, dim)
        points = with_coordinates(vectors.filter(col("cluster_id").isNotNull()))
        draft.replace_version(TOPIC_MAP, model_version, points)
    return Outcome(
        filter_by_version(draft.read(TOPIC_MAP), model_version).drop("model_version"),
        report,
    )


@job()
def publish_centroids(
    store: Store, model_version: str = MODEL_VERSION, k: int = K
) -> Outcome:
    """Save each topic's centroid and newest posts so lookups avoid scanning vectors or posts."""
    with store.update() as draft:
        _, dim = get_model_shape(draft.read(MODEL_TERMS), model_version)
        centroids = compute_centroids(draft, model_version, k, dim)
        save_centroids(draft, model_version, centroids)
        save_newest_posts(draft)
    return Outcome(
        centroids.to_frame(store.spark), {"cluster_sizes": centroids.sizes.tolist()}
    )


@job()
def answer_questions(
    store: Store,
    questions: DataFrame | None = None,
    model_version: str = MODEL_VERSION,
    k: int = K,
) -> Outcome:
    """Answer each question with its nearest topic and that topic's keywords and newest posts.

    ``questions`` must have ``query_id`` and ``text`` columns and defaults to the full questions
    table. This job is read-only.
    """
    release = store.latest()
    raw_questions = release.read(QUESTIONS) if questions is None else questions
    answers = load_answerer(release, model_version, k).answer(
        get_distinct_questions(raw_questions)
    )
    return Outcome(answers, {"release": release.number})


@job()
def train_classifier(store: Store, test_from: date, k: int = K) -> Outcome:
    """Train a text classifier on the stored topic labels, save it, and score all eligible posts.

    Posts created on or after ``test_from`` form the held-out test set used to report accuracy.
    """
    with store.update() as draft:
        posts = eligible(draft.read(POSTS)).select(
            "id", role(k, test_from).alias("role"), "cluster_id", "clean_text"
        )
        stop_words = draft.read(STOP_WORDS)
        fitted_model = fit_classifier(posts.filter(col("role") == "train"), stop_words)
        draft.replace(CLASSIFIER_LABELS, fitted_model.labels)
        draft.replace(CLASSIFIER_TERMS, fitted_model.terms)
    model = load_classifier(draft)
    predictions = checkpoint(model.predict(posts, stop_words))
    test_accuracy = accuracy(predictions.filter(col("role") == "test"))
    report = {"terms": model.terms.count(), "test_accuracy": test_accuracy}
    return Outcome(predictions.drop("cluster_id"), report)


def load_classifier(release: Release) -> Classifier:
    """Load the model saved by :func:`train_classifier`."""
    return Classifier(release.read(CLASSIFIER_LABELS), release.read(CLASSIFIER_TERMS))


@job("id bigint, topic int, top_terms string, mixture array<double>")
def learn_topic_mixtures(
    store: Store,
    k: int = K,
    n_terms: int = NUM_KEYWORDS,
    min_posts: int = VocabularyRule.min_posts,
) -> Outcome:
    """Fit a word distribution for each topic and a topic mixture for each eligible post.

    The vocabulary has no size limit: it includes every term found in at least ``min_posts`` posts,
    except terms found in most posts. Returns each post's ``mixture``, its dominant ``topic`` and
    that topic's most probable terms.
    """
    with store.update() as draft, Staging() as staging:
        corpus = load_full_corpus(draft, staging, min_posts)
        topics, mixtures = fit_topic_mixtures(corpus, k, staging)
        draft.replace(TOPIC_TERMS, topics)
        draft.replace(POST_MIXTURES, mixtures)
    weights = draft.read(TOPIC_TERMS).toDF("cluster_id", "term", "mean_weight")
    keywords = broadcast_if_small(
        keyword_strings(weights, k, n_terms).toDF("topic", "top_terms"), k
    )
    post_topics = draft.read(POST_MIXTURES).join(keywords, "topic", "left")
    return Outcome(
        post_topics.select("id", "topic", "top_terms", "mixture"), {"topics": k}
    )
