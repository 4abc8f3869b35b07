"""Embed text using a model that holds an IDF weight and a row of loadings per term.

A typical model is serialised with the tasks, so embedding needs no shuffle and is unaffected by
term skew. A model too large for that is joined instead. Both strategies give the same results.
"""

from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    length,
    lit,
    pmod,
    sha2,
    size,
    sqrt,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.errors import InvalidTableError, ModelNotFoundError
from topicloom.functions.batches import arrow_batch_udf
from topicloom.functions.text import null_to_empty, tokens
from topicloom.functions.vectors import NORM_EPSILON
from topicloom.operators.matrices import (
    SPARSE_VECTOR,
    SparseRows,
    to_list_array,
    to_rows,
    to_struct,
)
from topicloom.operators.scaling import (
    broadcast_if_small,
    join_salted,
    create_local_dataframe,
)

# Maximum number of loadings to serialise with the tasks (64 MB).
MAX_INLINE_NUMBERS = 8_000_000

# A joined model embeds texts in blocks of about this many characters and vector elements.
BLOCK_SIZE = 4_000_000
MIN_BLOCKS = 32

_EMBEDDING_SCHEMA = "known_terms int, vector array<double>"


@dataclass(frozen=True)
class Vocabulary:
    """Terms and their IDF weights. A term's index is its ``term_id``."""

    terms: pa.StringArray
    idf: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "Vocabulary":
        return cls(table["term"].combine_chunks(), table["idf"].to_numpy())

    def __len__(self) -> int:
        return len(self.terms)

    def locate(self, token_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and ``term_id`` of every in-vocabulary token, in input order."""
        term_ids = pc.index_in(token_lists.flatten(), self.terms).cast(pa.int64())
        row_indices = pc.list_parent_indices(token_lists).filter(term_ids.is_valid())
        return row_indices.to_numpy(), term_ids.drop_null().to_numpy()

    def count(self, token_lists: pa.ListArray) -> SparseRows:
        """Count the occurrences of each vocabulary term in each token list."""
        row_indices, term_ids = self.locate(token_lists)
        flat_indices, counts = np.unique(
            row_indices * len(self) + term_ids, return_counts=True
        )
        return SparseRows.from_cells(
            *np.divmod(flat_indices, len(self)),
            counts.astype(float),
            len(token_lists),
            len(self),
        )

    def weigh(self, token_lists: pa.ListArray) -> SparseRows:
        """Compute L2-normalised TF-IDF weights for each token list."""
        counts = self.count(token_lists)
        tfidf = replace(counts, values=counts.values * self.idf[counts.columns])
        return replace(
            tfidf,
            values=tfidf.values / np.sqrt(tfidf.squared_norms())[tfidf.cell_rows()],
        )

    def counts(self, text_col: Column | str) -> Column:
        """Return a text's in-vocabulary term counts as a sparse vector."""

        @arrow_batch_udf(SPARSE_VECTOR)
        def count_terms(token_lists: pa.Array) -> pa.Array:
            return self.count(token_lists).to_arrow()

        return count_terms(tokens(text_col))

    def weights(self, text_col: Column | str) -> Column:
        """Return a text's L2-normalised TF-IDF weights as a sparse vector."""

        @arrow_batch_udf(SPARSE_VECTOR)
        def tfidf(token_lists: pa.Array) -> pa.Array:
            return self.weigh(token_lists).to_arrow()

        return tfidf(tokens(text_col))

    def spell_out(self, df: DataFrame, weights: Column | str) -> DataFrame:
        """Explode sparse ``weights`` into one row per entry, with its ``term`` and ``weight``."""
        term_lookup = create_local_dataframe(
            df.sparkSession,
            term_id=np.arange(len(self), dtype=np.int32),
            term=self.terms,
        )
        exploded = df.select("*", inline(weights))
        return exploded.join(
            broadcast_if_small(term_lookup, len(self)), "term_id"
        ).drop("term_id")


@dataclass(frozen=True)
class InlineModel:
    """An in-memory model that is serialised with the tasks."""

    vocabulary: Vocabulary
    loadings: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table, dim: int) -> "InlineModel":
        table = table.sort_by("term")
        loadings = table["loadings"].combine_chunks().flatten().to_numpy()
        return cls(Vocabulary.from_arrow(table), loadings.reshape(len(table), dim))

    @property
    def dim(self) -> int:
        return self.loadings.shape[1]

    def weigh(self, df: DataFrame, text_col: str) -> DataFrame:
        """Explode each text into one row per in-vocabulary ``term``, with its TF-IDF ``weight``."""
        return self.vocabulary.spell_out(df, self.vocabulary.weights(text_col))

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the text's ``known_terms`` count and unit ``vector`` (zeros if no term is known)."""

        @arrow_batch_udf(_EMBEDDING_SCHEMA)
        def embed_tokens(token_lists: pa.Array) -> pa.Array:
            known_terms, vectors = self.embed_batch(token_lists)
            return to_struct(known_terms=known_terms, vector=vectors)

        embedded = df.withColumn("_embedded", embed_tokens(tokens(text_col)))
        return embedded.select(*df.columns, "_embedded.*")

    def embed_for_saving(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the text's ``vector``, and the sparse ``weights`` that can be saved in its place."""
        weighted = df.withColumn("weights", self.vocabulary.weights(text_col))
        return weighted.withColumn("vector", self.project("weights"))

    def embed_batch(self, token_lists: pa.ListArray) -> tuple[np.ndarray, pa.ListArray]:
        """Compute the columns added by :meth:`embed` for one Arrow batch within a task."""
        weights = self.vocabulary.weigh(token_lists)
        return weights.lengths().astype(np.int32), self._unit_vectors(weights)

    def project(self, weights: Column | str) -> Column:
        """Project precomputed TF-IDF weights to a unit-length embedding."""

        @arrow_batch_udf("array<double>")
        def project_weights(vectors: pa.Array) -> pa.Array:
            return self.project_batch(vectors)

        return project_weights(weights)

    def project_batch(self, weights: pa.ListArray) -> pa.ListArray:
        """Compute the result of :meth:`project` for one Arrow batch within a task."""
        return self._unit_vectors(to_rows(weights, len(self.vocabulary)))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term``, with its ``idf`` and ``loadings``."""
        terms = self.vocabulary.terms
        idf = self.vocabulary.idf
        return create_local_dataframe(
            spark, term=terms, idf=idf, loadings=to_list_array(self.loadings)
        )

    def _unit_vectors(self, weights: SparseRows) -> pa.ListArray:
        vectors = weights @ self.loadings
        return to_list_array(
            vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + NORM_EPSILON)
        )


@dataclass(frozen=True)
class JoinedModel:
    """A DataFrame-backed model of any size, applied through joins.

    Both terms and whole texts can be heavily skewed, so joins on them are salted or deduplicated.
    """

    terms: DataFrame
    dim: int

    def weigh(self, df: DataFrame, text_col: str) -> DataFrame:
        """See :meth:`InlineModel.weigh`."""
        keyed = self._keyed(df, text_col)
        weights = self._weights(keyed, text_col).drop("loadings")
        return join_salted(keyed, weights, ["_text"], struct(*df.columns)).drop("_text")

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """See :meth:`InlineModel.embed`. Supports batch input only.

        Rows are hashed into blocks, and each block is cogrouped with the model rows for only its
        own terms. Loadings are shuffled once per block that uses them; vectors are never shuffled.
        """
        dim, columns = self.dim, df.columns
        total_size = (
            df.agg(F.sum(length(null_to_empty(text_col)) + dim)).first()[0] or 0
        )
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(MIN_BLOCKS, num_cores, ceil(total_size / BLOCK_SIZE))
        schema = StructType([*df.schema, *StructType.fromDDL(_EMBEDDING_SCHEMA)])
        arrow_schema = to_arrow_schema(schema)

        def embed_block(block: pa.Table, model_terms: pa.Table) -> pa.Table:
            model = InlineModel.from_arrow(model_terms, dim)
            embedding_cols = model.embed_batch(block["_tokens"].combine_chunks())
            return pa.table(
                [*block.select(columns).columns, *embedding_cols], schema=arrow_schema
            )

        blocks = df.withColumns(
            {
                "_block": pmod(xxhash64(*columns), lit(num_blocks)),
                "_tokens": tokens(text_col),
            }
        )
        block_terms = blocks.select(
            col("_block").alias("to"), explode("_tokens").alias("term")
        )
        block_models = block_terms.distinct().join(self.terms.hint("merge"), "term")
        return (
            blocks.groupBy("_block")
            .cogroup(block_models.groupBy("to"))
            .applyInArrow(embed_block, schema)
        )

    def embed_for_saving(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the text's ``vector``, to be saved directly since recomputing it requires a join."""
        return self.embed(df, text_col)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """See :meth:`InlineModel.to_frame`."""
        return self.terms

    @staticmethod
    def _keyed(df: DataFrame, text_col: str) -> DataFrame:
        return df.withColumn("_text", unhex(sha2(null_to_empty(text_col), 256)))

    def _weights(self, keyed: DataFrame, text_col: str) -> DataFrame:
        tfidf = col("count") * col("idf")
        l2_norm = sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("_text")))
        term_counts = (
            keyed.dropDuplicates(["_text"])
            .select("_text", explode(tokens(text_col)).alias("term"))
            .groupBy("_text", "term")
            .count()
        )
        known_terms = join_salted(term_counts, self.terms, ["term"], "_text")
        return known_terms.select(
            "_text", "term", (tfidf / l2_norm).alias("weight"), "loadings"
        )


TextModel = InlineModel | JoinedModel


def filter_by_version(df: DataFrame, model_version: str) -> DataFrame:
    """Return the rows for the given model version."""
    return df.where(col("model_version") == model_version)


def get_model_shape(model_terms: DataFrame, model_version: str) -> tuple[int, int]:
    """Return a saved model's vocabulary size and embedding dimension."""
    dim = size("loadings")
    num_terms, min_dim, max_dim = (
        filter_by_version(model_terms, model_version)
        .agg(F.count("*"), F.min(dim), F.max(dim))
        .first()
    )
    if num_terms == 0:
        raise ModelNotFoundError(
            f"no model is saved under the version {model_version!r}"
        )
    if min_dim != max_dim:
        raise InvalidTableError(
            f"terms of {model_version!r} have from {min_dim} to {max_dim} loadings"
        )
    return num_terms, max_dim


def load_model(
    model_terms: DataFrame,
    model_version: str,
    max_inline_numbers: int = MAX_INLINE_NUMBERS,
) -> TextModel:
    """Load a saved model version as an inline or joined model, depending on its size."""
    num_terms, dim = get_model_shape(model_terms, model_version)
    terms = filter_by_version(model_terms, model_version).select(
        "term", "idf", "loadings"
    )
    return build_text_model(terms, num_terms, dim, max_inline_numbers)


def build_text_model(
    terms: DataFrame,
    num_terms: int,
    dim: int,
    max_inline_numbers: int = MAX_INLINE_NUMBERS,
) -> TextModel:
    """Build an inline or joined model from a materialised term table, depending on its size."""
    if num_terms * dim > max_inline_numbers:
        return JoinedModel(terms, dim)
    return InlineModel.from_arrow(terms.toArrow(), dim)
