"""End-to-end topic modelling on a corpus of long documents instead of forum posts."""

from pyspark.sql.functions import col, lit, size

from topicloom.operators.fitting import fit_topics
from topicloom.operators.routing import Router
from topicloom.operators.scaling import broadcast_if_small
from topicloom.operators.text_models import filter_by_version
from topicloom.plans.outcome import Outcome, job
from topicloom.settings import TopicSettings
from topicloom.sources.results import DOCUMENT_MODELS, DOCUMENT_TOPICS
from topicloom.sources.scratch import Staging, stage_to_parquet
from topicloom.sources.store import Store
from topicloom.sources.tables import BENCHMARK, DOCUMENTS, STOP_WORDS

DOCUMENT_SETTINGS = TopicSettings(model_version="documents_v1", k=12)


@job(
    "kind string, id bigint, known_terms int, cluster_id int, distance double, size bigint,"
    " top_terms string"
)
def fit_and_answer_documents(
    store: Store, settings: TopicSettings = DOCUMENT_SETTINGS
) -> Outcome:
    """Fit topics and keywords on the documents, save the model, and route the benchmark texts.

    The result has one row per document and per question, with the cosine distance to its topic.
    """
    version = settings.model_version
    with store.update() as draft, Staging() as staging:
        texts = draft.read(DOCUMENTS).filter(col("text") != "").toDF("id", "clean_text")
        topics = fit_topics(texts, draft.read(STOP_WORDS), settings, staging)
        topic_rows = topics.centroids.to_frame(store.spark).join(
            topics.keywords, "cluster_id"
        )
        draft.replace_version(
            DOCUMENT_MODELS, version, topics.model.to_frame(store.spark)
        )
        draft.replace_version(DOCUMENT_TOPICS, version, topic_rows)
        documents = topics.rows.select(
            lit("document").alias("kind"),
            "id",
            size("weights").alias("known_terms"),
            "cluster_id",
            topics.centroids.distance_to("cluster_id", "vector").alias("distance"),
            topics.centroids.size_of("cluster_id").alias("size"),
        )
        benchmark = (
            draft.read(BENCHMARK).toDF("id", "text").withColumn("kind", lit("question"))
        )
        questions = (
            Router(topics.model, topics.centroids).route(benchmark, "text").drop("text")
        )
        assignments = stage_to_parquet(documents.unionByName(questions))
    keywords = filter_by_version(draft.read(DOCUMENT_TOPICS), version).select(
        "cluster_id", "top_terms"
    )
    with_keywords = assignments.join(
        broadcast_if_small(keywords, settings.k), "cluster_id"
    )
    report = {"documents": int(topics.centroids.sizes.sum()), "dim": topics.model.dim}
    return Outcome(with_keywords.select(*documents.columns, "top_terms"), report)
