"""Partition rows into equal-weight shards that co-locate similar metadata, using the leaves of a k-d tree.

A node that exceeds the target weight is split at the weighted median of its widest dimension. For an odd number of
leaves, the split point shifts so that each side gets a whole number of them. All nodes at a level share the same
scans, and exact medians are found by iterative histogram refinement, so the rows are never sorted or shuffled.
Only one row per node is collected to the driver, which is bounded by the number of shards.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from farelens.llm.frames import join_lookup, quoted_col
from farelens.operators.joins import broadcast_if_small
from farelens.operators.ordering import with_rank
from farelens.scratch import scratch_table
from farelens.session import create_local_df

HISTOGRAM_BINS = 1024

# A coordinate has the scaled value in its high bits and an ID hash in its low bits, so equal values can be split.
_VALUE_BITS, _TIE_BITS = 26, 36


@dataclass(frozen=True)
class _Scale:
    """Min-max scaler for one dimension. Non-numeric values are encoded by their rank among the distinct values."""

    least: float
    most: float
    ranks: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, name: str) -> "_Scale":
        values = df.select(quoted_col(name).alias("value")).dropna()
        if isinstance(values.schema["value"].dataType, NumericType):
            finite = values.selectExpr("double(value) AS value").filter(
                F.abs("value") < math.inf
            )
            return cls(
                *(
                    bound or 0.0
                    for bound in finite.agg(F.min("value"), F.max("value")).first()
                )
            )
        ranks = scratch_table(
            with_rank(values.distinct(), [], ["value"], "rank").select("value", "rank")
        )
        return cls(1, ranks.count(), ranks)

    def place(self, points: DataFrame, value: Column, axis: int) -> DataFrame:
        """Add the coordinate column for `axis`. Missing and unseen values map to the minimum."""
        points = points.withColumn("value", value)
        numeric_value = F.col("value").cast("double")
        if self.ranks is not None:
            points = join_lookup(points, self.ranks, "value", "tie")
            numeric_value = F.col("rank")
        normalised = F.nanvl(
            (numeric_value - self.least) / (self.most - self.least or 1.0), F.lit(0.0)
        )
        scaled = F.floor(
            F.least(F.greatest(normalised, F.lit(0.0)), F.lit(1.0))
            * ((1 << _VALUE_BITS) - 1)
        )
        return points.withColumn(
            f"x{axis}", F.shiftleft(scaled, _TIE_BITS) + F.col("tie")
        ).drop("value", "rank")


@dataclass
class KdTree:
    """A k-d tree with one DataFrame of `axis`, `cut` and `upper` child per level. A node's ID is its lowest shard."""

    key: str
    scales: dict[str, _Scale]
    n_shards: int = 1
    levels: list[DataFrame] = field(default_factory=list)

    @property
    def coordinate(self) -> Column:
        """A point's coordinate on the axis given by the `axis` column."""
        return F.get(F.array(*(f"x{axis}" for axis in range(len(self.scales)))), "axis")

    def points(self, df: DataFrame) -> DataFrame:
        """Return each input row as a `row` struct, with one coordinate column per dimension."""
        tiebreaker = F.shiftrightunsigned(
            F.xxhash64(quoted_col(self.key)), 64 - _TIE_BITS
        )
        points = df.select(F.struct("*").alias("row"), tiebreaker.alias("tie"))
        for axis, (name, scale) in enumerate(self.scales.items()):
            points = scale.place(points, F.col("row")[name], axis)
        return points.drop("tie")

    def route(self, points: DataFrame) -> DataFrame:
        routed = points.withColumn("shard", F.lit(0))
        for level in self.levels:
            child = F.when(self.coordinate > F.col("cut"), F.col("upper")).otherwise(
                F.col("shard")
            )
            routed = (
                routed.join(level, "shard", "left")
                .withColumn("shard", child)
                .drop("axis", "cut", "upper")
            )
        return routed

    def assign(self, df: DataFrame) -> DataFrame:
        """Add or replace the `shard` column. Also accepts rows that the tree was not fitted on."""
        packed = self.route(self.points(df)).select(
            F.col("row").withField("shard", F.col("shard")).alias("row")
        )
        return packed.select("row.*")


class _SplitSearch(NamedTuple):
    """Search state for a node's split: where cumulative weight within [`low`, `high`] on `axis` reaches `wanted`."""

    shard: int
    axis: int
    low: int
    high: int
    wanted: int


def _init_split_searches(
    routed: DataFrame, n_axes: int, leaf_counts: dict[int, int]
) -> list[_SplitSearch]:
    mins, maxes = (
        F.array(*(agg_fn(f"x{axis}") for axis in range(n_axes)))
        for agg_fn in (F.min, F.max)
    )
    searches = []
    for shard, weight, low, high in (
        routed.groupBy("shard").agg(F.sum("weight"), mins, maxes).collect()
    ):
        if leaf_counts[shard] > 1:
            axis = max(
                range(n_axes),
                key=lambda axis: (high[axis] >> _TIE_BITS) - (low[axis] >> _TIE_BITS),
            )
            target_weight = max(
                1, weight * (leaf_counts[shard] // 2) // leaf_counts[shard]
            )
            searches.append(
                _SplitSearch(shard, axis, low[axis], high[axis], target_weight)
            )
    return searches


def _cuts(
    routed: DataFrame, coordinate: Column, searches: list[_SplitSearch]
) -> list[tuple[int, int, int]]:
    """Return (node, axis, split point) tuples. A row straddling the median goes to the side with most of its weight."""
    splits = []
    while searches:
        ranges = create_local_df(
            routed.sparkSession,
            searches,
            "shard int, axis int, low long, high long, wanted long",
        )
        bins = (
            routed.join(broadcast_if_small(ranges), "shard")
            .withColumn("x", coordinate)
            .filter("x BETWEEN low AND high")
            .groupBy(
                "shard",
                "axis",
                "wanted",
                F.expr(f"(x - low) DIV ((high - low) DIV {HISTOGRAM_BINS} + 1)"),
            )
            .agg(
                F.min("x").alias("low"),
                F.max("x").alias("high"),
                F.sum("weight").alias("weight"),
            )
        )
        weight_before = F.sum("weight").over(
            Window.partitionBy("shard").orderBy("low")
        ) - F.col("weight")
        target_bins = bins.withColumn("wanted", F.col("wanted") - weight_before).filter(
            "wanted BETWEEN 1 AND weight"
        )
        searches = []
        for row in target_bins.select(*_SplitSearch._fields, "weight").collect():
            if row.low < row.high:
                searches.append(_SplitSearch(*row[:-1]))
            else:
                splits.append(
                    (row.shard, row.axis, row.low - (2 * row.wanted < row.weight))
                )
    return splits


def fit_kd_tree(
    df: DataFrame,
    dimensions: Sequence[str],
    *,
    key: str = "doc_id",
    weight: str = "size",
    target_bytes: int | None = None,
    n_shards: int | None = None,
) -> KdTree:
    """Fit a k-d tree whose leaves each weigh `target_bytes`, or 1/`n_shards` of the total, to within one row.

    `df` is scanned once per dimension plus once more, so it should be materialised. Width is relative to a dimension's
    full range, and ties go to the earlier dimension. Null and NaN are treated as the minimum. Equal values are split
    by ID, so a hot value spreads across shards; rows with the same ID and dimension values stay together. Null weights
    and weights below 1 count as 1. Empty or very small inputs leave some shards empty. Other columns are ignored.
    """
    if (
        (target_bytes is None) == (n_shards is None)
        or (target_bytes or n_shards or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension, and a positive target_bytes or n_shards but not both"
        )
    tree = KdTree(key, {name: _Scale.of(df, name) for name in dimensions})
    row_weight = F.greatest(F.col("row")[weight].cast("bigint"), F.lit(1))
    points = scratch_table(tree.points(df).withColumn("weight", row_weight).drop("row"))
    tree.n_shards = n_shards or math.ceil(
        (points.agg(F.sum("weight")).first()[0] or 1) / target_bytes
    )

    leaf_counts = {0: tree.n_shards}
    for _ in range((tree.n_shards - 1).bit_length()):
        routed, level_splits = tree.route(points), []
        for shard, axis, split in _cuts(
            routed,
            tree.coordinate,
            _init_split_searches(routed, len(tree.scales), leaf_counts),
        ):
            n_lower = leaf_counts[shard] // 2
            leaf_counts |= {
                shard: n_lower,
                shard + n_lower: leaf_counts[shard] - n_lower,
            }
            level_splits.append((shard, axis, split, shard + n_lower))
        nodes = create_local_df(
            df.sparkSession, level_splits, "shard int, axis int, cut long, upper int"
        )
        tree.levels.append(broadcast_if_small(nodes))
    return tree


def with_slots(sharded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add `slot`, a consecutive zero-based row number within each shard, ordered by ascending key with nulls first.

    Intended for narrow rows. Ties on the key are broken by a hash of the row's content.
    """
    packed = sharded.select(
        "shard", quoted_col(key).alias("key"), F.struct("*").alias("row")
    )
    ranked = with_rank(
        packed.withColumn("tie", F.xxhash64(F.to_json("row"))),
        ["shard"],
        ["key", "tie"],
        "slot",
    )
    return ranked.select(
        F.col("row").withField("slot", F.col("slot") - 1).alias("row")
    ).select("row.*")


def write_shards(
    df: DataFrame, tree: KdTree, output_dir: str, key: str = "doc_id"
) -> None:
    """Write full rows to a new directory as one Parquet file per shard, sorted by ascending key."""
    sharded = tree.assign(df).repartitionById(tree.n_shards, "shard")
    sharded.sortWithinPartitions("shard", quoted_col(key)).write.partitionBy(
        "shard"
    ).parquet(output_dir)
