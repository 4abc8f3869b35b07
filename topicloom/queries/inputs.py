"""Inputs for the built-in queries: source tables, model version and number of topics."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession

from topicloom.errors import TooLittleData
from topicloom.operators.centroids import Centroids
from topicloom.operators.keywords import stored_keywords
from topicloom.operators.routing import Router, get_distinct_questions
from topicloom.operators.text_models import (
    TextModel,
    load_model,
    get_model_shape,
    filter_by_version,
)
from topicloom.plans.concurrency import run_concurrently
from topicloom.plans.loading import (
    compute_centroids,
    load_vectors,
    select_training_texts,
)
from topicloom.settings import DIM, MODEL_VERSION, K, TopicSettings
from topicloom.sources.scratch import checkpoint, new_scratch_path
from topicloom.sources.store import Store
from topicloom.sources.tables import (
    CLUSTER_TOPICS,
    MODEL_TERMS,
    POST_EMBEDDINGS,
    POSTS,
    QUESTIONS,
    InputSource,
    ParquetSource,
    TableSpec,
)

# Model version used to compare trial runs with different numbers of topics.
NEWEST_VERSION = "tfidf_svd_v3"


@dataclass(frozen=True)
class Archive:
    """Wrapper around input tables or a store release that provides views shared by many queries.

    A stored vector is valid if it has ``vector_length`` elements, which defaults to the saved
    model's embedding dimension.
    """

    tables: InputSource
    model_version: str = MODEL_VERSION
    k: int = K
    vector_length: int | None = None

    @classmethod
    def at(cls, spark: SparkSession, source: "Source") -> "Archive":
        """Return ``source`` if it is an archive, or open the directory with default settings."""
        if isinstance(source, cls):
            return source
        return cls(ParquetSource(spark, source), vector_length=DIM)

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    @property
    def settings(self) -> TopicSettings:
        return TopicSettings(self.model_version, self.k)

    @cached_property
    def dim(self) -> int:
        return (
            self.vector_length
            or get_model_shape(self.read(MODEL_TERMS), self.model_version)[1]
        )

    def read(self, table: TableSpec) -> DataFrame:
        return self.tables.read(table)

    def texts(self) -> DataFrame:
        return select_training_texts(self.read(POSTS))

    def questions(self) -> DataFrame:
        return get_distinct_questions(self.read(QUESTIONS))

    def keywords(self) -> DataFrame:
        return stored_keywords(self.read(CLUSTER_TOPICS), self.model_version, self.k)

    def saved_terms(self) -> DataFrame:
        return filter_by_version(self.read(MODEL_TERMS), self.model_version)

    def model(self) -> TextModel:
        return load_model(self.read(MODEL_TERMS), self.model_version)

    def embeddings(self) -> DataFrame:
        return filter_by_version(self.read(POST_EMBEDDINGS), self.model_version)

    def vectors(self, *post_columns: str) -> DataFrame:
        return load_vectors(self, self.model_version, self.dim, *post_columns)

    def centroids(self) -> Centroids:
        return compute_centroids(self, self.model_version, self.k, self.dim)

    def vectors_and_centroids(self) -> tuple[DataFrame, Centroids]:
        """Return valid vectors and their centroids, checkpointing to join and parse only once."""
        vectors = checkpoint(self.vectors())
        return vectors, Centroids.of(vectors, self.k, self.dim)

    def router(self) -> Router:
        return Router(*run_concurrently(self.spark, self.model, self.centroids))

    def new_store(self) -> Store:
        """Create an empty scratch store backed by these tables so jobs do not modify them."""
        return Store(self.tables, new_scratch_path(self.spark))


Source = str | Archive
Query = Callable[[SparkSession, Source], DataFrame]


def empty_on_insufficient_data(schema: str) -> Callable[[Query], Query]:
    """Decorate a query to return an empty DataFrame if there is too little data to fit a model."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, source: Source) -> DataFrame:
            try:
                return query(spark, source)
            except TooLittleData:
                return spark.createDataFrame([], schema)

        return wrapper

    return decorator
