"""Queries on user questions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from topicloom.operators import diagnostics, routing, search
from topicloom.operators.posts import select_titles
from topicloom.plans import topics
from topicloom.queries.inputs import Archive, Source
from topicloom.settings import NUM_SIMILAR_POSTS
from topicloom.sources.tables import POSTS

POPULAR_QUESTIONS = 100


def answer_questions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each question's nearest topic with its size, keywords and five most recent posts."""
    archive = Archive.at(spark, source)
    store = archive.new_store()
    return topics.answer_questions(
        store, model_version=archive.model_version, k=archive.k
    ).rows


def embed_questions(spark: SparkSession, source: Source) -> DataFrame:
    """Embed each question with the saved model."""
    archive = Archive.at(spark, source)
    embedded = archive.model().embed(archive.questions(), "text")
    return embedded.select("query_id", "known_terms", "vector")


def nearest_cluster(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each question to its nearest topic."""
    archive = Archive.at(spark, source)
    return archive.router().route(archive.questions(), "text").drop("asked_at", "text")


def question_cluster_distances(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all topics by cosine distance for each question."""
    archive = Archive.at(spark, source)
    router = archive.router()
    embedded = router.model.embed(archive.questions(), "text")
    return embedded.select("query_id", inline(router.centroids.ranking("vector")))


def topic_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each topic's share of questions with its share of posts."""
    archive = Archive.at(spark, source)
    router = archive.router()
    return routing.topic_demand(
        router.route(archive.questions(), "text"), router.centroids
    )


def weakly_answered_questions(spark: SparkSession, source: Source) -> DataFrame:
    """Find questions that match their nearest topic poorly, indicating gaps in forum coverage."""
    archive = Archive.at(spark, source)
    vectors, centroids = archive.vectors_and_centroids()
    routed = routing.Router(archive.model(), centroids).route(
        archive.questions(), "text"
    )
    weak_matches = diagnostics.find_weak_matches(routed, vectors, centroids)
    return weak_matches.select(
        "query_id", "text", "known_terms", "cluster_id", "distance", "threshold"
    )


def popular_question_search(spark: SparkSession, source: Source) -> DataFrame:
    """Find the five most similar posts for each of the 100 most frequent questions."""
    archive = Archive.at(spark, source)
    popular = search.get_popular_questions(
        archive.questions(), archive.model(), POPULAR_QUESTIONS
    )
    return search.search_posts_exact(
        popular,
        archive.vectors(),
        select_titles(archive.read(POSTS)),
        NUM_SIMILAR_POSTS,
    )


def search_posts_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Find five similar posts per question, using approximate search to avoid a cross join."""
    archive = Archive.at(spark, source)
    questions = archive.questions()
    return search.search_posts_approximate(
        questions, archive.model(), archive.vectors(), NUM_SIMILAR_POSTS
    )
