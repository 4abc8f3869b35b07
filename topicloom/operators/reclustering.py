"""Alternative clusterings of stored vectors. Each reads its input twice, so checkpoint it first."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from topicloom.errors import TooLittleData
from topicloom.functions.vectors import is_zero, l2_normalize
from topicloom.operators.centroids import Centroids
from topicloom.operators.kmeans import (
    fit_kmeans,
    fit_many,
    membership,
    membership_within,
    refine,
)
from topicloom.operators.matrices import to_list_array
from topicloom.operators.scaling import create_local_dataframe


def fit_warm_start_kmeans(vectors: DataFrame, k: int, dim: int) -> DataFrame:
    """Warm-start k-means from the centroids of the stored labels, keeping cluster ids stable."""
    initial = Centroids.of(vectors, k, dim)
    if not initial.filled:
        raise TooLittleData("no labelled vector to start from")
    fit = refine(vectors, initial.means[initial.filled])
    return vectors.withColumn("new", membership("vector", fit)).select(
        "id",
        col("cluster_id").alias("old_cluster_id"),
        get(lit(initial.filled), "new.cluster_id").alias("cluster_id"),
        "new.distance",
    )


def cluster_by_cosine(vectors: DataFrame, k: int, dim: int) -> DataFrame:
    """Run spherical k-means on the non-zero vectors. ``distance`` is the cosine distance."""
    unit_vectors = vectors.filter(~is_zero("vector")).withColumn(
        "vector", l2_normalize("vector", guard=0)
    )
    fit = fit_kmeans(unit_vectors, k, dim, spherical=True)
    # For unit vectors, cosine distance equals half the squared Euclidean distance.
    return unit_vectors.withColumn("new", membership("vector", fit)).select(
        "id", "new.cluster_id", (col("new.distance") ** 2 / 2).alias("distance")
    )


def compare_k_values(
    vectors: DataFrame, k_values: Sequence[int], dim: int
) -> DataFrame:
    """Return each cluster's size, inertia and centre for every k with enough distinct vectors."""
    fits = [
        fit
        for (_, k), fit in fit_many(vectors, k_values, dim).items()
        if len(fit.centres) == k
    ]
    if not fits:
        raise TooLittleData(f"fewer than {min(k_values)} distinct vectors to cluster")
    sizes = np.concatenate([fit.sizes for fit in fits])
    num_vectors = fits[0].sizes.sum()
    return create_local_dataframe(
        vectors.sparkSession,
        k=np.int32([len(fit.sizes) for fit in fits for _ in fit.sizes]),
        cluster_id=np.int32(
            [cluster for fit in fits for cluster in range(len(fit.sizes))]
        ),
        vectors=np.full(len(sizes), num_vectors),
        size=sizes,
        share=sizes / num_vectors,
        inertia=np.concatenate([fit.inertia for fit in fits]),
        centre=to_list_array(np.vstack([fit.centres for fit in fits])),
    )


def split_topics(members: DataFrame, num_subtopics: int, dim: int) -> DataFrame:
    """Cluster each topic's members into subtopics. All topics share each distributed pass."""
    fits = fit_many(members, [num_subtopics], dim, per="cluster_id")
    fits_by_topic = {topic: fit for (topic, _), fit in fits.items()}
    return members.withColumn(
        "new", membership_within("cluster_id", "vector", fits_by_topic)
    ).select(
        "id", "cluster_id", col("new.cluster_id").alias("subtopic"), "new.distance"
    )
