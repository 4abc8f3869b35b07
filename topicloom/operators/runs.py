"""Compare clustering runs, identified by ``model_version`` and ``k``, using only their labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    log,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from topicloom.operators.text_models import filter_by_version

RUN_PAIR_COLUMNS = ["version_a", "k_a", "version_b", "k_b"]


def get_run_labels(labels: DataFrame, model_version: str, k: int) -> DataFrame:
    """Return the ``id`` and ``cluster_id`` of every post labelled by the given run."""
    run_labels = filter_by_version(labels, model_version).filter(col("k") == k)
    return run_labels.select(col("post_row_id").alias("id"), "cluster_id")


def compute_cluster_balance(labels: DataFrame) -> DataFrame:
    """Compute cluster size statistics per run. ``evenness`` is 1 for equally sized clusters."""
    size, k = col("count"), col("k")
    sizes = labels.groupBy("model_version", "k", "cluster_id").count()
    shares = sizes.withColumn(
        "share", size / _sum_over_partition("count", "model_version", "k")
    )
    entropy = F.sum(col("share") * log(1 / col("share")))
    return shares.groupBy("model_version", "k").agg(
        F.sum(size).alias("posts"),
        (k - count("*")).cast("int").alias("empty_clusters"),
        when(count("*") < k, 0).otherwise(F.min(size)).alias("min_size"),
        F.max(size).alias("max_size"),
        F.max("share").alias("largest_share"),
        try_divide(entropy, log(k)).alias("evenness"),
    )


def compute_cluster_transitions(
    old_labels: DataFrame, new_labels: DataFrame
) -> DataFrame:
    """Count transitions from old clusters to new clusters for posts present in both runs."""
    posts = col("posts")
    largest_first = Window.partitionBy("new_cluster_id").orderBy(
        posts.desc(), "old_cluster_id"
    )
    return (
        old_labels.withColumnRenamed("cluster_id", "old_cluster_id")
        .join(new_labels.withColumnRenamed("cluster_id", "new_cluster_id"), "id")
        .groupBy("old_cluster_id", "new_cluster_id")
        .agg(count("*").alias("posts"))
        .withColumn(
            "share_of_old", posts / _sum_over_partition("posts", "old_cluster_id")
        )
        .withColumn(
            "share_of_new", posts / _sum_over_partition("posts", "new_cluster_id")
        )
        .withColumn("is_parent", row_number().over(largest_first) == 1)
    )


def compute_run_agreement(labels: DataFrame) -> DataFrame:
    """Compute adjusted Rand index and normalised mutual information per overlapping run pair."""
    n, size_a, size_b, total = map(col, ("n", "size_a", "size_b", "total"))
    contingency = _build_contingency_table(labels).withColumns(
        {
            "total": _sum_over_partition("n", *RUN_PAIR_COLUMNS),
            "size_a": _sum_over_partition("n", *RUN_PAIR_COLUMNS, "cluster_a"),
            "size_b": _sum_over_partition("n", *RUN_PAIR_COLUMNS, "cluster_b"),
        }
    )

    def count_pairs_within(size: Column) -> Column:
        return F.sum(n * (size - 1.0) / 2)

    def count_pairs_across(size: Column) -> Column:
        return F.sum(n * ((total - size) / 2))

    def weighted_mean_log(ratio: Column) -> Column:
        return F.sum(n / total * log(ratio))

    pairs_a = count_pairs_within(size_a)
    pairs_b = count_pairs_within(size_b)
    ari = try_divide(
        2 * (count_pairs_within(n) * count_pairs_within(total) - pairs_a * pairs_b),
        pairs_a * count_pairs_across(size_b) + pairs_b * count_pairs_across(size_a),
    )
    nmi = try_divide(
        2 * weighted_mean_log(n / size_a / (size_b / total)),
        weighted_mean_log(total / size_a) + weighted_mean_log(total / size_b),
    )
    return (
        contingency.filter(total >= 2)
        .groupBy(*RUN_PAIR_COLUMNS)
        .agg(
            F.sum(n).alias("posts"),
            ari.alias("adjusted_rand"),
            nmi.alias("mutual_info"),
        )
        .fillna(1.0, ["adjusted_rand", "mutual_info"])
    )


def _build_contingency_table(labels: DataFrame) -> DataFrame:
    """Count the posts shared by each pair of clusters from two different runs, as ``n``.

    Posts with identical labels in all runs are pre-aggregated, so run pairs are generated once per
    label combination rather than once per post. Assumes a post has at most one label per run.
    """
    label = struct("model_version", "k", "cluster_id")
    remaining_labels = F.slice("labels", col("place") + 2, F.size("labels"))
    return (
        labels.groupBy("post_row_id")
        .agg(sort_array(collect_list(label)).alias("labels"))
        .groupBy("labels")
        .count()
        .select("*", posexplode("labels").alias("place", "a"))
        .select(
            "count",
            col("a.model_version").alias("version_a"),
            col("a.k").alias("k_a"),
            col("a.cluster_id").alias("cluster_a"),
            inline(remaining_labels).alias("version_b", "k_b", "cluster_b"),
        )
        .groupBy(*RUN_PAIR_COLUMNS, "cluster_a", "cluster_b")
        .agg(F.sum("count").alias("n"))
    )


def _sum_over_partition(column: str, *keys: str) -> Column:
    return F.sum(column).over(Window.partitionBy(*keys))
