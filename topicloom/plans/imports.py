"""Jobs that initialise a store, either empty or from existing tables, vectors and models."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size

from topicloom.errors import InvalidTableError, TopicloomError
from topicloom.operators.profiling import profile_columns, require_unique
from topicloom.operators.scaling import create_local_dataframe
from topicloom.operators.sequences import with_row_number
from topicloom.operators.stored_vectors import validate_vectors
from topicloom.operators.text_models import get_model_shape, filter_by_version
from topicloom.plans.concurrency import run_concurrently
from topicloom.plans.freshness import mark_current
from topicloom.plans.outcome import Outcome, job
from topicloom.sources.results import (
    CENTROIDS,
    QUARANTINED_VECTORS,
    VECTOR_ARRAYS,
    VECTORS,
)
from topicloom.sources.scratch import checkpoint
from topicloom.sources.store import Draft, Store
from topicloom.sources.tables import (
    CLUSTER_LABELS,
    CLUSTER_TOPICS,
    MODEL_TERMS,
    POST_EMBEDDINGS,
    POSTS,
    STOP_WORDS,
    TableSpec,
    TableSource,
)

STORED_TABLES = (POSTS, POST_EMBEDDINGS, CLUSTER_TOPICS)


@job()
def start_empty(store: Store, language: str = "english") -> Outcome:
    """Initialise a store with empty tables and Spark's default stop words for ``language``."""
    stop_words = StopWordsRemover.loadDefaultStopWords(language)
    with store.update() as draft:
        if draft.tables:
            raise TopicloomError(f"{store.root} is in use already")
        for table in (*STORED_TABLES, MODEL_TERMS, CLUSTER_LABELS):
            draft.clear(table)
        draft.replace(STOP_WORDS, create_local_dataframe(store.spark, word=stop_words))
    return Outcome(draft.read(STOP_WORDS), {"stop_words": len(stop_words)})


@job()
def import_stored_tables(store: Store) -> Outcome:
    """Copy posts, vectors and keywords from the store's inputs, overwriting any earlier copies.

    The result profiles every column of the imported tables. Nothing is published if a column is
    missing or a key is duplicated.
    """
    with store.update() as draft:
        run_concurrently(
            store.spark,
            *(partial(_copy_table, draft, table) for table in STORED_TABLES),
        )
    profiles = (
        profile_columns(draft.read(table)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in STORED_TABLES
    )
    return Outcome(reduce(DataFrame.union, profiles))


@job()
def import_posts_export(
    store: Store,
    export: str,
    column_names: Mapping[str, str] | None = None,
    file_format: str = "parquet",
) -> Outcome:
    """Import posts exported by another installation in a file format with named columns.

    ``column_names`` maps source column names to target names where they differ. Columns are
    matched by name and cast to the target schema, so a boolean may be 1 or 0; values are not
    cleaned and IDs are not reassigned. If a column is missing, or a row ID or post ID is
    duplicated, the job fails and leaves the existing posts unchanged.
    """
    try:
        exported = store.spark.read.load(export, format=file_format)
    except AnalysisException as error:
        raise InvalidTableError(f"the export cannot be read: {error}") from error
    with store.update() as draft:
        _write_and_validate(draft, POSTS, POSTS.adopt(exported, column_names or {}))
        draft.clear(CENTROIDS)
    return Outcome(draft.read(POSTS), {"posts": draft.read(POSTS).count()})


@job()
def import_vectors(store: Store) -> Outcome:
    """Parse and normalise the stored JSON vectors, quarantining those that are invalid for fitting.

    Each saved model's vectors are also cached as plain arrays, so downstream jobs do not have to
    parse the JSON again.
    """
    with store.update() as draft:
        validated = checkpoint(
            validate_vectors(
                draft.read(POST_EMBEDDINGS), draft.read(MODEL_TERMS), draft.read(POSTS)
            )
        )
        is_valid = col("status") == "ok"
        draft.replace(VECTORS, validated.filter(is_valid))
        draft.replace(QUARANTINED_VECTORS, validated.filter(~is_valid))
        arrays = validated.withColumn("vector", col("numbers")).dropna(subset="vector")
        for version in _list_model_versions(draft.read(MODEL_TERMS)):
            draft.replace_version(
                VECTOR_ARRAYS, version, filter_by_version(arrays, version)
            )
            mark_current(draft, VECTOR_ARRAYS, version)
    return Outcome(validated, dict(validated.groupBy("status").count().collect()))


@job()
def import_models(store: Store) -> Outcome:
    """Import every model version from the store's inputs and return the saved model terms."""
    source = store.inputs.read(MODEL_TERMS)
    versions = _list_model_versions(source)
    with store.update() as draft:
        if not draft.has(MODEL_TERMS):
            draft.clear(MODEL_TERMS)
        for version in versions:
            draft.replace_version(
                MODEL_TERMS, version, filter_by_version(source, version)
            )
    saved_models = [read_model(draft, version) for version in versions] or [
        _assign_term_ids(source)
    ]
    return Outcome(reduce(DataFrame.union, saved_models), {"models": len(versions)})


def read_model(tables: TableSource, model_version: str) -> DataFrame:
    """Return a saved model's terms with IDs in code point order. Raises on an unknown version."""
    model_terms = tables.read(MODEL_TERMS)
    get_model_shape(model_terms, model_version)
    return _assign_term_ids(filter_by_version(model_terms, model_version))


def _list_model_versions(model_terms: DataFrame) -> list[str]:
    return sorted(
        version
        for (version,) in model_terms.select("model_version").distinct().collect()
    )


def _copy_table(draft: Draft, table: TableSpec) -> None:
    source = draft.store.inputs
    table.require_columns(source.stored_columns(table))
    _write_and_validate(draft, table, source.read(table))


def _write_and_validate(draft: Draft, table: TableSpec, df: DataFrame) -> None:
    draft.replace(table, df)
    require_unique(draft.read(table), table.name, table.key)
    if "id" in table.columns:
        require_unique(draft.read(table), table.name, ("id",))


def _assign_term_ids(terms: DataFrame) -> DataFrame:
    term_id = (col("number") - 1).cast("int")
    dim = size("loadings")
    return with_row_number(terms, "number", ["term"]).select(
        "model_version",
        "term",
        term_id.alias("term_id"),
        dim.alias("dim"),
        "idf",
        "loadings",
    )
