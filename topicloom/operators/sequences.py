"""Ordered window operations that stay parallel on skewed keys.

A standard window sends all rows of a key to one task. These operators first range-partition the
table into slices of roughly equal size. Windows then run within each slice, and one summary row
per slice propagates the result across slice boundaries. Keys must not be null.
"""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from topicloom.operators.scaling import (
    broadcast_if_small,
    create_local_dataframe,
    get_shuffle_partitions,
)
from topicloom.sources.scratch import checkpoint

SLICE_COLUMN = "_slice"


def assign_range_slices(df: DataFrame, *order_by: str) -> DataFrame:
    """Add a slice ID that is non-decreasing along ``order_by`` (keys first, then time)."""
    # Range bounds are sampled, so checkpoint to ensure all downstream plans see the same slices.
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def with_running_sum(
    sliced: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the running sum of ``value`` per key, including the current row."""
    prior_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(F.sum(value).alias("_sum"))
        .select(*keys, SLICE_COLUMN, F.sum("_sum").over(prior_slices).alias("_carried"))
        .dropna(subset="_carried")
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    running_sum = F.sum(value).over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _with_boundary_rows(sliced, offsets, keys)
        .withColumn(output_col, running_sum + coalesce("_carried", lit(0)))
        .drop("_carried")
    )


def with_total(
    sliced: DataFrame, output_col: str, value: Column, keys: Sequence[str]
) -> DataFrame:
    """Add the per-key total of ``value`` to each row."""
    key_window = Window.partitionBy(*keys)
    cross_slice_totals = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(F.sum(value).alias("_sum"))
        .withColumn("_slices", F.count("*").over(key_window))
        .withColumn("_carried", F.sum("_sum").over(key_window))
        .filter(col("_slices") > 1)
        .select(*keys, SLICE_COLUMN, "_carried")
    )
    slice_total = F.sum(value).over(Window.partitionBy(*keys, SLICE_COLUMN))
    return (
        _with_boundary_rows(sliced, cross_slice_totals, keys)
        .withColumn(output_col, coalesce("_carried", slice_total))
        .drop("_carried")
    )


def with_lag_and_lead(
    sliced: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``columns`` of the key's ``previous`` and ``next`` rows as structs, or null if absent."""
    row = struct(*columns)
    sort_key = struct(*keys, *order_by)
    keyed_row = struct(struct(*keys).alias("key"), row.alias("row"))
    cross_slice_window = Window.orderBy(SLICE_COLUMN)
    boundary_rows = (
        sliced.groupBy(SLICE_COLUMN)
        .agg(
            min_by(keyed_row, sort_key).alias("first"),
            max_by(keyed_row, sort_key).alias("last"),
        )
        .select(
            SLICE_COLUMN,
            lag("last").over(cross_slice_window).alias("previous"),
            lead("first").over(cross_slice_window).alias("next"),
        )
    )

    def get_boundary_row(side: str) -> Column:
        return when(col(side)["key"] == struct(*keys), col(side)["row"])

    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    return _with_boundary_rows(sliced, boundary_rows, []).withColumns(
        {
            "previous": coalesce(
                lag(row).over(slice_window), get_boundary_row("previous")
            ),
            "next": coalesce(lead(row).over(slice_window), get_boundary_row("next")),
        }
    )


def with_streaks(
    df: DataFrame,
    state_cols: Sequence[str],
    time_col: str,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add a 1-based ``streak`` number per key for consecutive rows with equal ``state_cols``.

    ``next_time`` is the ``time_col`` value of the key's next row. On a streak's last row, it marks
    the end of the streak.
    """
    sliced = assign_range_slices(df, *keys, *order_by).withColumn(
        "_state", struct(*state_cols)
    )
    with_adjacent = with_lag_and_lead(sliced, ["_state", time_col], keys, order_by)
    is_streak_start = ~col("previous._state").eqNullSafe(col("_state"))
    flagged = with_adjacent.select(
        *df.columns,
        SLICE_COLUMN,
        is_streak_start.cast("int").alias("_starts"),
        col("next")[time_col].alias("next_time"),
    )
    numbered = with_running_sum(flagged, "streak", col("_starts"), keys, order_by)
    return numbered.drop(SLICE_COLUMN, "_starts")


def with_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a global 1-based row number along ``order_by``, avoiding a single-partition window."""
    indexed = checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                SLICE_COLUMN: spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )
    # IDs are consecutive within a partition, so one offset per partition removes the gaps.
    slice_stats = sorted(
        indexed.groupBy(SLICE_COLUMN).agg(F.max("_place"), F.count("*")).collect()
    )
    last_row_numbers = accumulate(count for _, _, count in slice_stats)
    offsets = create_local_dataframe(
        df.sparkSession,
        **{SLICE_COLUMN: pa.array([row[0] for row in slice_stats], pa.int32())},
        _shift=pa.array(
            [last - row[1] for row, last in zip(slice_stats, last_row_numbers)],
            pa.int64(),
        ),
    )
    return (
        indexed.join(broadcast_if_small(offsets, len(slice_stats)), SLICE_COLUMN)
        .withColumn(output_col, col("_place") + col("_shift"))
        .drop(SLICE_COLUMN, "_place", "_shift")
    )


def _with_boundary_rows(
    sliced: DataFrame, boundary_rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join the boundary rows: at most two per slice, as only one key can span a boundary."""
    max_rows = 2 * get_shuffle_partitions(sliced.sparkSession)
    return sliced.join(
        broadcast_if_small(boundary_rows, max_rows), [*keys, SLICE_COLUMN], "left"
    )
