"""Cluster centroids and vector-to-centroid distances.

The centroid matrix is k by the model's dimension, regardless of the number of posts. It is captured
in task closures, so every distance computation is a narrow transformation rather than a join.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    inline,
    lit,
    posexplode,
    struct,
)

from topicloom.functions.batches import arrow_batch_udf
from topicloom.functions.vectors import NORM_EPSILON, TIE_DECIMALS, score_sort_key
from topicloom.operators.matrices import (
    euclidean_distances,
    argmin_per_row,
    is_sparse,
    take_per_row,
    row_products,
    to_list_array,
    to_matrix,
    to_rows,
    to_struct,
    normalize_rows,
)
from topicloom.operators.posts import has_valid_cluster_id
from topicloom.operators.scaling import (
    broadcast_if_small,
    create_local_dataframe,
    top_n,
)


def cluster_sums(
    vectors: DataFrame, k: int, num_features: int, weight: Column | float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's total ``weight`` and weighted sum of dense or sparse vectors."""
    members = vectors.filter(has_valid_cluster_id(k)).select(
        "cluster_id", lit(weight).alias("share"), "vector"
    )
    totals = np.zeros((k, num_features + 1))
    if is_sparse(vectors):
        # Append a constant feature so the same aggregation also sums the weights.
        bias = struct(lit(num_features).alias("term_id"), lit(1.0).alias("weight"))
        entries = members.select(
            "cluster_id", "share", inline(concat("vector", array(bias)))
        )
        sums = entries.groupBy("cluster_id", "term_id").agg(
            F.sum(col("share") * col("weight"))
        )
        cluster_id, term_id, total = (
            column.to_numpy() for column in sums.toArrow().columns
        )
        totals[cluster_id, term_id] = total
    else:
        vector_sum = Summarizer.sum(array_to_vector("vector"), col("share"))
        sums = (
            members.filter(col("share") > 0)
            .groupBy("cluster_id")
            .agg(vector_sum, F.sum("share"))
        )
        for cluster_id, total, weight_sum in sums.collect():
            totals[cluster_id] = np.append(total.toArray(), weight_sum)
    return totals[:, num_features], totals[:, :num_features]


@dataclass(frozen=True)
class Centroids:
    """Sizes and mean vectors of clusters 0 to k - 1. An empty cluster has a zero vector."""

    sizes: np.ndarray
    means: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, k: int, num_features: int) -> "Centroids":
        """Compute centroids from labelled vectors, ignoring labels outside 0 to k - 1."""
        sizes, totals = cluster_sums(vectors, k, num_features)
        return cls(sizes.astype(np.int64), totals / np.maximum(sizes, 1)[:, None])

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Centroids":
        """Load centroids from a DataFrame produced by :meth:`to_frame`."""
        table = (
            df.select("cluster_id", "size", "mean_vector")
            .toArrow()
            .sort_by("cluster_id")
        )
        return cls(
            table["size"].to_numpy(), to_matrix(table["mean_vector"].combine_chunks())
        )

    def exchanging(self, removed: "Centroids", added: "Centroids") -> "Centroids":
        """Return the centroids incrementally updated for removed and added members."""
        current_sum, removed_sum, added_sum = (
            c.sizes[:, None] * c.means for c in (self, removed, added)
        )
        sizes = self.sizes - removed.sizes + added.sizes
        means = (current_sum - removed_sum + added_sum) / np.maximum(sizes, 1)[:, None]
        return Centroids(sizes, means * (sizes > 0)[:, None])

    @property
    def k(self) -> int:
        return len(self.sizes)

    @property
    def filled(self) -> list[int]:
        """The IDs of the non-empty clusters."""
        return np.flatnonzero(self.sizes).tolist()

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return each cluster's ``size``, ``mean_vector`` and L2-normalised ``centroid``."""
        norms = np.linalg.norm(self.means, axis=1, keepdims=True)
        return create_local_dataframe(
            spark,
            cluster_id=np.arange(self.k, dtype=np.int32),
            size=self.sizes,
            mean_vector=to_list_array(self.means),
            centroid=to_list_array(self.means / (norms + NORM_EPSILON)),
        )

    def size_of(self, cluster_id: Column | str) -> Column:
        """Look up the size of each row's cluster."""
        return get(lit(self.sizes), cluster_id)

    def euclidean_distances(self, vector: Column | str) -> Column:
        """Return the distances from a dense or sparse vector to each mean, in cluster ID order."""

        @arrow_batch_udf("array<double>")
        def compute_distances(vectors: pa.Array) -> pa.Array:
            return to_list_array(
                euclidean_distances(to_rows(vectors, self.means.shape[1]), self.means)
            )

        return compute_distances(vector)

    def distance_to(self, cluster_id: Column | str, vector: Column | str) -> Column:
        """Return a vector's cosine distance to the given centroid, or 1 if either is all zeros."""

        @arrow_batch_udf("double")
        def cosine_distance(labels: pa.Array, vectors: pa.Array) -> pa.Array:
            return pa.array(
                take_per_row(self._cosine_distances(vectors), labels.to_numpy())
            )

        return cosine_distance(cluster_id, vector)

    def nearest(self, vector: Column | str) -> Column:
        """Return a struct of the nearest ``cluster_id``, its cosine ``distance`` and its ``size``.

        Ties go to the lowest cluster ID, so a zero vector is assigned to cluster 0. An empty
        cluster has distance 1 and is selected if all other cosine similarities are negative.
        """

        @arrow_batch_udf("cluster_id int, distance double, size bigint")
        def nearest_centroid(vectors: pa.Array) -> pa.Array:
            return to_struct(**self.nearest_batch(vectors))

        return nearest_centroid(vector)

    def nearest_batch(self, vectors: pa.ListArray) -> dict[str, np.ndarray]:
        """Compute the fields of :meth:`nearest` for one Arrow batch on an executor."""
        distances = self._cosine_distances(vectors)
        labels = argmin_per_row(distances)
        return {
            "cluster_id": labels,
            "distance": take_per_row(distances, labels),
            "size": self.sizes[labels],
        }

    def ranking(self, vector: Column | str) -> Column:
        """Return every ``cluster_id`` with its cosine ``distance`` and ``rank``, nearest first."""

        @arrow_batch_udf("array<struct<cluster_id: int, distance: double, rank: int>>")
        def rank_centroids(vectors: pa.Array) -> pa.Array:
            distances = self._cosine_distances(vectors)
            order = distances.round(TIE_DECIMALS).argsort(axis=1, kind="stable")
            entries = to_struct(
                cluster_id=order.astype(np.int32).ravel(),
                distance=np.take_along_axis(distances, order, axis=1).ravel(),
                rank=np.tile(np.arange(1, self.k + 1, dtype=np.int32), len(order)),
            )
            return pa.ListArray.from_arrays(to_list_array(order).offsets, entries)

        return rank_centroids(vector)

    def _cosine_distances(self, vectors: pa.ListArray) -> np.ndarray:
        similarities = row_products(
            normalize_rows(to_matrix(vectors)), normalize_rows(self.means)
        )
        return np.clip(1 - similarities, 0.0, 2.0)


def distances_to_means(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Return a row per vector and non-empty cluster with the Euclidean ``distance`` to its mean."""
    distances = posexplode(centroids.euclidean_distances("vector"))
    return (
        vectors.drop("cluster_id")
        .select("*", distances.alias("cluster_id", "distance"))
        .filter(col("cluster_id").isin(centroids.filled))
        .drop("vector")
    )


def representatives(
    vectors: DataFrame, centroids: Centroids, posts: DataFrame, n: int
) -> DataFrame:
    """Return the ``n`` rows of ``posts`` nearest each cluster's mean, regardless of membership.

    A post with no in-vocabulary terms has a zero vector, which is close to every mean but
    uninformative. Posts are therefore ranked twice: ``scope`` 'all' includes zero vectors and
    'nonzero' excludes them.
    """
    cluster_ids = np.int32(centroids.filled)
    means = centroids.means

    def select_top_n_per_batch(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            rows = to_rows(batch["vector"], means.shape[1])
            distances = euclidean_distances(rows, means)[:, cluster_ids]
            id_order = ids.argsort()
            scopes = {
                "all": id_order,
                "nonzero": id_order[rows.squared_norms()[id_order] > 0],
            }
            for scope, row_idx in scopes.items():
                top_idx = row_idx[
                    distances[row_idx].round(TIE_DECIMALS).argsort(0, kind="stable")[:n]
                ]
                yield pa.record_batch(
                    {
                        "cluster_id": np.tile(cluster_ids, len(top_idx)),
                        "scope": pa.repeat(scope, top_idx.size),
                        "id": ids[top_idx].ravel(),
                        "distance": np.take_along_axis(
                            distances, top_idx, axis=0
                        ).ravel(),
                    }
                )

    candidates = vectors.select("id", "vector").mapInArrow(
        select_top_n_per_batch,
        "cluster_id int, scope string, id bigint, distance double",
    )
    ranked = top_n(
        candidates, n, ["cluster_id", "scope"], [score_sort_key("distance"), "id"]
    )
    return posts.join(broadcast_if_small(ranked, 2 * n * centroids.k), "id").select(
        "cluster_id", "scope", "rank", "id", "distance", *posts.drop("id").columns
    )
