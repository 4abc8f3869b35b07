"""Broadcast, skew-handling and partitioning helpers that keep plans balanced at any scale."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
)
from pyspark.sql.types import BooleanType, NumericType

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 16 << 20
# A key is hot above this row count. Keys outside the top HOT_KEYS each hold under 0.01% of rows.
HOT_KEY_ROWS = 500
HOT_KEYS = 10_000
SMALL_SCAN_BYTES_PER_CORE = 32 << 20


def broadcast_if_small(rows: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint if ``at_most``, an upper bound on the row count, is within the limit."""
    return broadcast(rows) if at_most <= BROADCAST_ROWS else rows


def join_with_hot_key_broadcast(
    rows: DataFrame, lookup: DataFrame, key: str, is_hot: Column, at_most: int
) -> DataFrame:
    """Inner join with a lookup of any size, broadcasting its hot keys to avoid skew.

    Lookup rows matching ``is_hot`` are broadcast if ``at_most``, an upper bound on their count,
    allows it. Only rows with other keys are then shuffled. ``rows`` is read twice.
    """
    hot_lookup = broadcast_if_small(lookup.filter(is_hot), at_most)
    cold_joined = rows.join(hot_lookup, key, "left_anti").join(
        lookup.filter(~is_hot), key
    )
    return rows.join(hot_lookup, key).unionByName(cold_joined)


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a materialised table is within the broadcast row and byte limits."""
    if table.count() > BROADCAST_ROWS:
        return False
    if all(
        isinstance(field.dataType, NumericType | BooleanType) for field in table.schema
    ):
        return True
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_fits(table: DataFrame) -> DataFrame:
    """Measure a materialised table and add a broadcast hint if it is within the limits."""
    return broadcast(table) if fits_broadcast(table) else table


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join with a lookup of any size, salting hot keys to distribute them across partitions.

    ``spread_by`` is hashed to derive the salt, so it should vary within a key. ``how`` must be an
    inner join or any kind of left join. Detecting hot keys takes an extra pass over ``rows``
    unless ``counts`` provides each key's ``count``.
    """
    counts = rows.groupBy(*keys).count() if counts is None else counts
    # Each salt replicates the key's lookup rows, so use only as many salts as the key needs.
    required_salts = least(
        ceil(col("count") / HOT_KEY_ROWS),
        lit(get_shuffle_partitions(rows.sparkSession)),
    )
    hot_keys = broadcast(
        counts.filter(col("count") > HOT_KEY_ROWS)
        .orderBy(desc("count"), *keys)
        .limit(HOT_KEYS)
        .select(*keys, required_salts.cast("int").alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1))
    salted = rows.join(hot_keys, list(keys), "left").withColumn(
        "_salt", pmod(F.hash(spread_by), num_salts)
    )
    replicated = lookup.join(hot_keys, list(keys), "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join with a materialised table, using a broadcast join if it fits or else a salted join."""
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(keys), how)
    return join_salted(rows, table, keys, spread_by, how)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def is_small(scan: DataFrame) -> bool:
    """Check whether a scan is too small to use every core without repartitioning."""
    # Use plan statistics, since counting partitions would trigger any upstream shuffle.
    size_bytes = int(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (
        size_bytes
        < scan.sparkSession.sparkContext.defaultParallelism * SMALL_SCAN_BYTES_PER_CORE
    )


def spread(scan: DataFrame) -> DataFrame:
    """Rebalance a small scan across cores before expensive per-row processing.

    A few compressed row groups can require far more work than their size suggests. Large tables
    and streams are returned unchanged.
    """
    return scan.hint("rebalance") if not scan.isStreaming and is_small(scan) else scan


def top_n(
    rows: DataFrame, n: int, per: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Spark also applies the group limit before the shuffle, so even a very large group shuffles at
    most ``n`` rows from each input partition.
    """
    rank = row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(col("rank") <= n)


def create_local_dataframe(spark: SparkSession, **columns) -> DataFrame:
    """Create a DataFrame from model-sized arrays, with accurate size statistics for the planner."""
    return spark.createDataFrame(pa.table(columns))


def cluster_ids(spark: SparkSession, k: int) -> DataFrame:
    """Return one row for each ``cluster_id`` from 0 to ``k - 1``."""
    return spark.range(k, numPartitions=1).select(
        col("id").cast("int").alias("cluster_id")
    )
