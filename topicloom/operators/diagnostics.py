"""Clustering diagnostics that measure how well stored labels fit their vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    percentile_approx,
    stddev_pop,
    transform,
    try_divide,
    when,
)

from topicloom.functions.vectors import score_sort_key, is_zero
from topicloom.operators.centroids import Centroids
from topicloom.operators.posts import has_valid_cluster_id
from topicloom.operators.scaling import broadcast_if_small
from topicloom.sources.scratch import checkpoint

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def cluster_quality(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Compute each cluster's ``inertia`` and ``silhouette`` using squared Euclidean distance.

    A vector's mean squared distance to a cluster's members equals its squared distance to their
    mean plus their variance, so the silhouette is exact without computing pairwise distances.
    """
    cluster_id = col("cluster_id")
    sq_distances = transform(centroids.euclidean_distances("vector"), lambda d: d * d)
    members = checkpoint(
        vectors.filter(has_valid_cluster_id(centroids.k)).select(
            cluster_id, sq_distances.alias("squared")
        )
    )
    sq_error = get("squared", cluster_id)
    variance_by_id = dict(members.groupBy(cluster_id).agg(avg(sq_error)).collect())
    variances = lit([variance_by_id.get(c) for c in range(centroids.k)]).cast(
        "array<double>"
    )

    size = centroids.size_of(cluster_id)
    intra_dist = try_divide((sq_error + get(variances, cluster_id)) * size, size - 1)
    inter_dist = array_min(
        transform("squared", lambda d, c: when(c != cluster_id, d + variances[c]))
    )
    score = coalesce(
        try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist)), lit(0.0)
    )
    return members.groupBy(cluster_id).agg(
        count("*").alias("size"),
        F.sum(sq_error).alias("inertia"),
        when(lit(len(variance_by_id) > 1), avg(score)).alias("silhouette"),
    )


def find_stale_labels(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Find posts whose label is not their nearest centroid, skipping uninformative zero vectors."""
    return (
        vectors.filter(col("cluster_id").isNotNull() & ~is_zero("vector"))
        .select("id", "cluster_id", centroids.nearest("vector").alias("nearest"))
        .select(
            "id",
            "cluster_id",
            col("nearest.cluster_id").alias("nearest_cluster_id"),
            "nearest.distance",
        )
        .filter(col("cluster_id") != col("nearest_cluster_id"))
    )


def distance_quantiles(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Compute approximate quantiles of member-to-centroid cosine distance for each cluster."""
    estimates = percentile_approx(
        "distance", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        vectors.filter(has_valid_cluster_id(centroids.k))
        .withColumn("distance", centroids.distance_to("cluster_id", "vector"))
        .groupBy("cluster_id")
        .agg(
            count("*").alias("size"),
            *(estimates[i].alias(q) for i, q in enumerate(QUANTILES))
        )
    )


def find_weak_matches(
    routed: DataFrame,
    vectors: DataFrame,
    centroids: Centroids,
    num_stddevs: float = 2.0,
) -> DataFrame:
    """Find routed rows that are distance outliers for their topic or have no in-vocabulary terms.

    A topic's ``threshold`` is the mean cosine distance of its posts plus ``num_stddevs`` standard
    deviations. An empty topic has a null threshold, and every match to it is considered weak.
    """
    threshold = avg("distance") + num_stddevs * stddev_pop("distance")
    thresholds = (
        vectors.filter(has_valid_cluster_id(centroids.k) & ~is_zero("vector"))
        .withColumn("distance", centroids.distance_to("cluster_id", "vector"))
        .groupBy("cluster_id")
        .agg(threshold.alias("threshold"))
    )
    is_close = (col("known_terms") > 0) & (
        score_sort_key("distance") <= score_sort_key("threshold")
    )
    matches = routed.join(
        broadcast_if_small(thresholds, centroids.k), "cluster_id", "left"
    )
    return matches.filter(~is_close.eqNullSafe(True))
