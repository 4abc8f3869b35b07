"""Full-table passes that aggregate vectors into one model-sized summary."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from math import ceil
from operator import add
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, sequence, shiftrightunsigned, transform, xxhash64

from topicloom.operators.scaling import get_shuffle_partitions

Summary = TypeVar("Summary")

# Every task emits a full-size summary, so inputs with many partitions are coalesced to this many
# tasks per core, or to the number of shuffle partitions if that is larger.
TASKS_PER_CORE = 4


def add_each(left: tuple, right: tuple) -> tuple:
    """Add two tuples element-wise."""
    return tuple(map(add, left, right))


def merge_by_key(
    merge: Callable[[Summary, Summary], Summary],
) -> Callable[[dict, dict], dict]:
    """Return a function that combines two dicts of summaries, applying ``merge`` to shared keys."""
    return lambda left, right: (
        left
        | right
        | {key: merge(left[key], right[key]) for key in left.keys() & right.keys()}
    )


def tree_aggregate(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary] = add,
    fan_in: int = 32,
) -> Summary | None:
    """Summarise each batch of ``df`` and tree-reduce the results. Return None if ``df`` is empty.

    Neither a task nor the driver merges more than about ``fan_in`` partial summaries.
    ``df`` should be cached or checkpointed, as it is planned once to count its partitions.
    """

    def merge_and_serialise(summaries: Iterator[Summary]) -> Iterator[pa.RecordBatch]:
        for first in summaries:
            payload = pickle.dumps(reduce(merge, summaries, first))
            yield pa.record_batch({"summary": pa.array([payload], pa.binary())})

    def deserialise(batches: Iterable[pa.RecordBatch]) -> Iterator[Summary]:
        return (
            pickle.loads(value.as_buffer())
            for batch in batches
            for value in batch["summary"]
        )

    spark = df.sparkSession
    max_tasks = max(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        get_shuffle_partitions(spark),
    )
    num_partitions = min(df.rdd.getNumPartitions(), max_tasks)
    partials = df.coalesce(max_tasks).mapInArrow(
        lambda batches: merge_and_serialise(map(summarise, batches)), "summary binary"
    )
    while num_partitions > fan_in:
        num_partitions = ceil(num_partitions / fan_in)
        partials = partials.repartition(num_partitions).mapInArrow(
            lambda batches: merge_and_serialise(deserialise(batches)), "summary binary"
        )
    summaries = [pickle.loads(row.summary) for row in partials.collect()]
    return reduce(merge, summaries) if summaries else None


def hash_uniform(key: Column | str, salt: str, seed: int) -> Column:
    """Hash ``key`` to a uniform value in [0, 1) that is deterministic across task retries.

    Different salts give independent values, even for the same keys.
    """
    return shiftrightunsigned(xxhash64(lit(f"{salt} {seed}"), key), 11) / 2.0**53


def hash_uniform_array(key: str, count: int, salt: str, seed: int) -> Column:
    """Return an array of ``count`` independent :func:`hash_uniform` values."""
    indices = sequence(lit(1), lit(count))
    return transform(
        indices, lambda index: hash_uniform(xxhash64(key, index), salt, seed)
    )
