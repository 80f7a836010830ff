"""Running totals and row numbers for groups of any size.

A standard window function processes a whole group in one task. These operators range-partition the rows, compute
within each partition, and add offsets from earlier partitions, so skewed groups are spread across the cluster.
"""

from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from farelens.operators.joins import broadcast_if_small
from farelens.scratch import checkpoint, scratch_table
from farelens.session import create_local_df

# Inputs known to have at most this many rows are processed in a single partition.
ONE_SLICE_ROWS = 200_000
_HISTOGRAM_BITS = 12

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_POSITION_BITS = 33
_FRAME_ENDS = {
    "before": -1,
    "upto": Window.currentRow,
    "total": Window.unboundedFollowing,
}

Order = Sequence[str | Column]


def _build_window_sums(
    weights: Sequence[str], window: WindowSpec, *frames: str
) -> dict[str, Column]:
    return {
        f"{weight}_{frame}": F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, _FRAME_ENDS[frame])
        )
        for frame in frames
        for weight in weights
    }


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Order, weights: Sequence[str]
) -> DataFrame:
    """For each weight column `w`, add `w_upto` (the group's inclusive running total) and `w_total` (the group total).

    The input is checkpointed, so the result can be read repeatedly without rescanning the source.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    if partitioned_df.count() <= ONE_SLICE_ROWS:
        # Coalesce small inputs to one partition to avoid shuffles in the window and downstream aggregations.
        coalesced_df = partitioned_df.coalesce(1).withColumn("_slice", F.lit(0))
        return coalesced_df.withColumns(
            _build_window_sums(weights, partition_window, "upto", "total")
        ).drop("_slice")

    # A struct key makes the join null-safe. The offsets window sees only one row per partition for each group.
    join_key = F.struct(*keys, "_slice")
    offsets_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(*(F.sum(weight).alias(weight) for weight in weights))
        .withColumns(
            _build_window_sums(
                weights, Window.partitionBy(*keys).orderBy("_slice"), "before", "total"
            )
            | {"_part": join_key}
        )
        .drop(*keys, "_slice", *weights)
    )
    return (
        partitioned_df.withColumns(
            _build_window_sums(weights, partition_window, "upto") | {"_part": join_key}
        )
        .join(broadcast_if_small(offsets_df), "_part", "left")
        .select(
            *df.columns,
            *(
                F.expr(f"coalesce({weight}_before, 0) + {weight}_upto AS {weight}_upto")
                for weight in weights
            ),
            *(f"{weight}_total" for weight in weights),
        )
    )


def with_rank(df: DataFrame, keys: Sequence[str], order: Order, name: str) -> DataFrame:
    """Add a 1-based row number within each group as `name`, and the group size as `<name>_total`."""
    totals_df = with_running_totals(df.withColumn(name, F.lit(1)), keys, order, [name])
    return totals_df.withColumn(name, F.col(f"{name}_upto")).drop(f"{name}_upto")


def with_position(df: DataFrame, order: Order, name: str) -> DataFrame:
    """Add a global 1-based row number to a large table with a single shuffle. The ordering must have no ties."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    materialized_df = scratch_table(
        sorted_df.withColumn("_id", F.monotonically_increasing_id())
    )
    partitioned_df = materialized_df.withColumn(
        "_slice", F.shiftright("_id", _POSITION_BITS)
    )
    offsets, n_preceding = [], 0
    # Collects one row per shuffle partition, regardless of table size.
    for partition_id, n_rows in sorted(
        partitioned_df.groupBy("_slice").count().collect()
    ):
        offsets.append(
            (partition_id, n_preceding + 1 - (partition_id << _POSITION_BITS))
        )
        n_preceding += n_rows
    offsets_df = broadcast_if_small(
        create_local_df(df.sparkSession, offsets, "_slice bigint, _shift bigint")
    )
    return partitioned_df.join(offsets_df, "_slice").select(
        *df.columns, F.expr("_id + _shift").alias(name)
    )


def take_first_rows(df: DataFrame, order: Order, count: int) -> DataFrame:
    """Return the first `count` rows, even if they don't fit in one task. The ordering must have no ties."""
    if count <= ONE_SLICE_ROWS:
        return df.orderBy(*order).limit(count)
    return (
        with_position(df, order, "_position")
        .filter(F.col("_position") <= count)
        .drop("_position")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, count: int, name: str
) -> DataFrame:
    """Return each group's top `count` rows with their rank. Spark also applies the per-group limit map-side."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, rank).filter(F.col(name) <= count)


def _find_rank_range(
    ranges: Sequence[tuple[int, int, int]], start: int, rank: int
) -> tuple[int, int, int]:
    """Return the bounds of the range containing the `rank`th value from `start`, and its rank within that range."""
    for low, high, n_rows in ranges[bisect_left(ranges, (start,)) :]:
        if rank <= n_rows:
            break
        rank -= n_rows
    return low, high, rank


def values_at_ranks(df: DataFrame, column: str, ranks: Sequence[int]) -> list[int]:
    """Return the values at the given 1-based ranks of an integer column, without sorting or shuffling the rows.

    Each pass builds a coarse histogram, and the next pass reads only the buckets that contain a requested rank.
    """
    value = F.col(column)
    min_value, max_value = df.agg(F.min(value), F.max(value)).first()
    search_ranges = [(min_value, max_value, rank) for rank in ranks]
    while max_width := max(high - low for low, high, _ in search_ranges):
        in_search_range = reduce(
            or_, (value.between(low, high) for low, high, _ in search_ranges)
        )
        bucket = F.shiftright(value, max(0, max_width.bit_length() - _HISTOGRAM_BITS))
        histogram_df = (
            df.filter(in_search_range)
            .groupBy(bucket)
            .agg(F.min(value), F.max(value), F.count("*"))
        )
        ranges = sorted(row[1:] for row in histogram_df.collect())
        search_ranges = [
            _find_rank_range(ranges, low, rank) for low, _, rank in search_ranges
        ]
    return [low for low, _, _ in search_ranges]
