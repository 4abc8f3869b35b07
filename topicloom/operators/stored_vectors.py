"""Parse, validate and build rows of the embeddings table, which stores vectors as JSON strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    lit,
    size,
    to_json,
    transform,
    when,
)

from topicloom.functions.times import utc_now
from topicloom.functions.vectors import (
    NORM_EPSILON,
    cosine_similarity,
    euclidean_distance,
    norm,
    parse_vector,
    parse_valid_vector,
)
from topicloom.operators.scaling import spread
from topicloom.operators.text_models import TextModel, filter_by_version

TFIDF_SVD = "tfidf+svd"


def usable_vectors(
    embeddings: DataFrame, posts: DataFrame, model_version: str, dim: int
) -> DataFrame:
    """Join posts to their ``vector`` for a version, keeping those with ``dim`` finite values."""
    serialized = filter_by_version(embeddings, model_version).select(
        col("post_row_id").alias("id"), "vector_json"
    )
    # Force a sort-merge join: Spark assumes strings are short and might broadcast all the vectors.
    # Streams skip the hint, as broadcasting a micro-batch avoids shuffling the posts each time.
    joined = posts.join(
        serialized if serialized.isStreaming else serialized.hint("merge"), "id"
    )
    vector = explode(parse_valid_vector(col("vector_json"), dim))
    return joined.select(*posts.columns, vector.alias("vector"))


def parse_valid_vectors(embeddings: DataFrame, dim: int | None = None) -> DataFrame:
    """Return the key and ``vector`` of rows with all-finite values, of length ``dim`` if given."""
    key_cols = ["post_row_id", "model_version"]
    vector = explode(parse_valid_vector(col("vector_json"), dim))
    return spread(embeddings.select(*key_cols, "vector_json")).select(
        *key_cols, vector.alias("vector")
    )


def to_embedding_rows(
    vectors: DataFrame, model_version: str, dim: int, method: str, *extra_cols: str
) -> DataFrame:
    """Build embedding rows with the current timestamp, keeping ``vector`` alongside its JSON."""
    return vectors.select(
        col("id").alias("post_row_id"),
        lit(model_version).alias("model_version"),
        lit(method).alias("method"),
        lit(dim).alias("dim"),
        "vector",
        to_json("vector").alias("vector_json"),
        utc_now().alias("created_at"),
        *extra_cols,
    )


def validate_vectors(
    embeddings: DataFrame, model_terms: DataFrame, posts: DataFrame
) -> DataFrame:
    """Add each stored vector's ``status``, length and norm, and its unit ``vector`` if valid.

    ``numbers`` holds the unnormalised vector if it can be parsed. ``vector_json`` is retained only
    for invalid rows.
    """
    model_dims = model_terms.groupBy("model_version").agg(
        F.max(size("loadings")).alias("width")
    )
    post_ids = posts.select(col("id").alias("post_row_id"), lit(True).alias("has_post"))
    status = (
        when(col("numbers").isNull(), "unreadable")
        .when(col("width").isNull(), "no_model")
        .when(col("n_values") != col("width"), "wrong_length")
        .when(col("has_post").isNull(), "no_post")
        .otherwise("ok")
    )
    unit_vector = transform("numbers", lambda x: x / (col("norm") + NORM_EPSILON))
    return (
        embeddings.join(post_ids.hint("merge"), "post_row_id", "left")
        .join(model_dims, "model_version", "left")
        .withColumn("numbers", parse_vector(col("vector_json")))
        .withColumns({"n_values": array_size("numbers"), "norm": norm("numbers")})
        .withColumn("status", status)
        .withColumn("vector", when(col("status") == "ok", unit_vector))
        .withColumn("vector_json", when(col("status") != "ok", col("vector_json")))
        .drop("width", "has_post")
    )


def compute_vector_drift(vectors: DataFrame, model: TextModel) -> DataFrame:
    """Compare each stored ``vector`` with a recomputed embedding of its ``clean_text``."""
    stored = vectors.select("id", "clean_text", col("vector").alias("stored"))
    return model.embed(stored, "clean_text").select(
        "id",
        "known_terms",
        cosine_similarity("stored", "vector").alias("similarity"),
        euclidean_distance("stored", "vector").alias("distance"),
    )
