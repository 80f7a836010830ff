"""Bin the features of training rows into compact blocks that are cheap to scan hundreds of times.

Correlated features, such as a zone and its borough flags, are grouped into a bundle. Bundles are dictionary-encoded:
a block stores each distinct bin combination once, and each row stores one code per bundle. No rows or bins are lost.

A tree cannot separate rows with identical bins, so they are aggregated into one row with their count and sums. The
savings grow with the dataset, as more trips share a route, an hour and a distance bin.
"""

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from farelens.functions.codegen import end_compiled_stage
from farelens.models.packing import FeaturePacking, pack
from farelens.models.specs import SEED
from farelens.models.trees import SPLIT_CANDIDATES
from farelens.schema import ROW_ID, TARGET

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 4_000_000
# Task startup costs as much as scanning the lower bound, so smaller tasks aren't worthwhile.
FEWEST_BLOCKS_PER_TASK = 1 / 8
MOST_BLOCKS_PER_TASK = 2
# A feature is added to a bundle only if the result has at most this many distinct bin combinations in the sample.
BUNDLE_COMBINATIONS = 768
# Number of batches pre-aggregated before the shuffle, so that a very common trip doesn't cause partition skew.
BATCHES_PER_MERGE = 32

# (feature indices, the features' bins for each combination, each row's combination code)
Bundle = tuple[list[int], np.ndarray, np.ndarray]
# (bundles, then per aggregated row: weighted target sum, weight, row count). Weights are None if all equal the counts.
Block = tuple[list[Bundle], np.ndarray, np.ndarray | None, np.ndarray]
# A partial block. Each bundle is (code per row, mixed-radix key of bins per code). Weights are never None.
BinnedBatch = tuple[
    list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray, np.ndarray
]


@dataclass(frozen=True)
class BinnedRows:
    """Binned training data. A value's bin index is the number of its feature's `thresholds` below it."""

    thresholds: list[np.ndarray]
    blocks: RDD


def _sample_for_thresholds(
    rows: DataFrame, ids: DataFrame, fraction: float
) -> np.ndarray:
    """Collect the rows that MLlib would sample to find thresholds, given the partitioning and order of `ids`."""
    spark = rows.sparkSession
    # Sample the JVM RDD directly, because Python RDDs and DataFrames each produce a different sample.
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(SEED).nextInt()
    ids_jdf = spark._jsparkSession.createDataFrame(
        ids._jdf.javaRDD().sample(False, fraction, seed), ids._jdf.schema()
    )
    sample_df = rows.join(
        F.broadcast(DataFrame(ids_jdf, spark)), ROW_ID, "left_semi"
    ).dropDuplicates([ROW_ID])
    return np.stack(sample_df.toArrow().sort_by(ROW_ID)["cells"].to_numpy())


def _compute_thresholds(
    values: np.ndarray, weights: np.ndarray, expected_weight: float
) -> np.ndarray:
    """Return midpoints that split a sample into equal-weight bins. As in MLlib, the value 0 gets any leftover weight."""
    distinct, inverse = np.unique(values[values != 0], return_inverse=True)
    value_weights = np.bincount(inverse, weights[values != 0])
    if (zero_weight := expected_weight - value_weights.sum()) > 100 * np.finfo(
        float
    ).eps * len(inverse):
        zero_idx = np.searchsorted(distinct, 0.0)
        distinct = np.insert(distinct, zero_idx, 0.0)
        value_weights = np.insert(value_weights, zero_idx, zero_weight)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < SPLIT_CANDIDATES:
        return midpoints
    thresholds = []
    cumulative_weights = np.cumsum(value_weights)
    target_weight = stride = expected_weight / SPLIT_CANDIDATES
    for midpoint, current_weight, next_weight in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        if abs(current_weight - target_weight) < abs(next_weight - target_weight):
            thresholds.append(midpoint)
            target_weight += stride
    return np.array(thresholds)


def _bundle_features(bins: Sequence[np.ndarray], sizes: np.ndarray) -> list[list[int]]:
    """Greedily add each feature to the bundle whose cardinality grows by the smallest factor. Affects only speed."""
    bundles, codes = [], []
    for feature in np.argsort(-sizes, kind="stable").tolist():
        combined = [
            pd.factorize(bundle_codes * sizes[feature] + bins[feature])[0]
            for bundle_codes in codes
        ]
        growth_factors = {
            i: (combined[i].max() + 1) / (codes[i].max() + 1)
            for i, bundle in enumerate(bundles)
            if combined[i].max() < BUNDLE_COMBINATIONS
            and math.prod(sizes[[*bundle, feature]].tolist()) < 2**63
        }
        if growth_factors:
            best = min(growth_factors, key=growth_factors.get)
            bundles[best].append(feature)
            codes[best] = combined[best]
        else:
            bundles.append([feature])
            codes.append(pd.factorize(bins[feature])[0])
    return bundles


def _dictionary_encode(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's dictionary code, in the smallest dtype that fits, and the distinct keys."""
    codes, distinct = pd.factorize(keys)
    return codes.astype(np.min_scalar_type(len(distinct) - 1)), distinct


def _bin_batch(
    packing: FeaturePacking, bundles: Sequence[list[int]], batch: pa.RecordBatch
) -> BinnedBatch:
    matrix = (
        batch["cells"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
    )
    if not np.isfinite(matrix).all() or (matrix[:, -1] < 0).any():
        raise ValueError(
            "Features, targets and weights must be finite, and weights not negative"
        )
    masks, *columns, targets, weights = np.ascontiguousarray(matrix.T)
    bins = packing.flag_bins(masks) | packing.plain_bins(columns)
    keys = np.zeros((len(bundles), len(matrix)), np.int64)
    for key, bundle in zip(keys, bundles):
        for feature in reversed(bundle):
            key *= len(packing.thresholds[feature]) + 1
            key += bins.get(feature, 0)
    int_weights = np.minimum(weights, np.iinfo(np.uint8).max).astype(np.uint8)
    counts = np.ones(len(matrix), np.uint8)
    return (
        list(map(_dictionary_encode, keys)),
        targets * weights,
        int_weights if (int_weights == weights).all() else weights.copy(),
        counts,
    )


def _sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the segments of `values` that start at `offsets`. Integer sums use the smallest dtype that fits."""
    if not np.issubdtype(values.dtype, np.integer):
        return np.add.reduceat(values, offsets)
    sums = np.add.reduceat(values.astype(np.int64), offsets)
    return sums.astype(np.min_scalar_type(sums.max()))


def _merge_batches(batches: Iterable[BinnedBatch]) -> BinnedBatch:
    """Merge batches into one, aggregating rows that have identical bins."""
    batch_bundles, *measures = zip(*batches)
    encoded = []
    group_keys = np.zeros(sum(map(len, measures[0])), np.int64)
    for bundle_parts in zip(*batch_bundles):
        batch_codes, batch_keys = zip(*bundle_parts)
        merged_codes, distinct = _dictionary_encode(np.concatenate(batch_keys))
        code_mappings = np.split(merged_codes, np.cumsum(list(map(len, batch_keys))))
        codes = np.concatenate(list(map(np.take, code_mappings, batch_codes)))
        encoded.append((codes, distinct))
        if (int(group_keys.max()) + 1) * len(distinct) >= 2**63:
            group_keys = pd.factorize(group_keys)[0]
        group_keys *= len(distinct)
        group_keys += codes
    order = np.argsort(group_keys)
    offsets = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
    unique_rows = order[offsets]
    sums = (
        _sum_segments(np.concatenate(arrays)[order], offsets) for arrays in measures
    )
    return [(codes[unique_rows], distinct) for codes, distinct in encoded], *sums


def _hash_partition(
    piece: BinnedBatch, n_tasks: int
) -> Iterator[tuple[int, BinnedBatch]]:
    """Hash-partition a batch on its bins alone, yielding (partition ID, sub-batch) for each non-empty partition."""
    encoded, *measures = piece
    hashes = np.zeros(len(measures[0]), np.uint64)
    for codes, distinct in encoded:
        hashes = pd.util.hash_array(hashes + distinct.view(np.uint64)[codes])
    partition_ids = (hashes % n_tasks).astype(np.min_scalar_type(n_tasks))
    for partition_id, rows in enumerate(
        np.split(
            np.argsort(partition_ids, kind="stable"),
            np.bincount(partition_ids).cumsum(),
        )
    ):
        if len(rows):
            yield partition_id, (
                [
                    _dictionary_encode(distinct[codes[rows]])
                    for codes, distinct in encoded
                ],
                *(measure[rows] for measure in measures),
            )


def _to_partitioned_batches(
    read: Callable[[pa.RecordBatch], BinnedBatch],
    n_tasks: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(map(read, filter(len, batches)), BATCHES_PER_MERGE):
        partition_ids, sub_batches = zip(
            *_hash_partition(_merge_batches(batch_group), n_tasks)
        )
        yield pa.record_batch(
            {
                "task": pa.array(partition_ids, pa.int32()),
                "piece": list(map(pickle.dumps, sub_batches)),
            }
        )


def _build_block(
    sizes: np.ndarray, bundles: Sequence[list[int]], piece: BinnedBatch
) -> Block:
    encoded, targets, weights, counts = piece
    block_bundles = []
    for (codes, distinct), bundle in zip(encoded, bundles):
        radices = sizes[bundle, None]
        bins = distinct // (np.cumprod(radices, axis=0) // radices) % radices
        block_bundles.append((bundle, bins.astype(np.int16), codes))
    return (
        block_bundles,
        targets,
        None if (weights == counts).all() else weights,
        counts,
    )


def _to_blocks(
    sizes: np.ndarray, bundles: Sequence[list[int]], rows: Iterable[Row]
) -> Iterator[Block]:
    """Merge a partition's batches into blocks, buffering more rows if a block is under half full after merging."""
    buffer, n_rows = [], 0
    for row in rows:
        buffer.append(pickle.loads(row.piece))
        if (n_rows := n_rows + len(buffer[-1][-1])) >= BLOCK_ROWS:
            buffer = [_merge_batches(buffer)]
            if (n_rows := len(buffer[0][-1])) >= BLOCK_ROWS / 2:
                yield _build_block(sizes, bundles, buffer.pop())
                n_rows = 0
    if n_rows:
        yield _build_block(sizes, bundles, _merge_batches(buffer))


def bin_rows(
    rows: DataFrame, ids: DataFrame, features: Sequence[str], weight: str
) -> BinnedRows:
    """Bin all rows, using thresholds computed from a sample of about 16,000.

    `ids` must hold the row IDs with deterministic partitioning and order.
    """

    def build_cells_expr(feature_exprs: Iterable[str]) -> str:
        exprs = (*feature_exprs, f"double({TARGET})", f"double({weight})")
        return f"array({', '.join(exprs)}) AS cells"

    unpacked_df = rows.selectExpr(
        ROW_ID, build_cells_expr(f"coalesce({name}, 0D)" for name in features)
    )
    n_rows, total_weight = rows.selectExpr("count(*)", f"sum(double({weight}))").first()
    if not n_rows:
        raise ValueError("There are no rows to bin")
    fraction = min(1.0, SPLIT_CANDIDATES**2 / n_rows)
    *columns, _, weights = _sample_for_thresholds(unpacked_df, ids, fraction).T
    thresholds = [
        _compute_thresholds(values, weights, fraction * total_weight)
        for values in columns
    ]
    sizes = np.array([len(feature_thresholds) + 1 for feature_thresholds in thresholds])
    bundles = _bundle_features(list(map(np.searchsorted, thresholds, columns)), sizes)

    # Keep the task count low, and cap it at a multiple of the core count so that tasks run in full waves.
    n_blocks = n_rows / BLOCK_ROWS
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_blocks / (cores * MOST_BLOCKS_PER_TASK))
    n_tasks = min(math.ceil(n_blocks / FEWEST_BLOCKS_PER_TASK), cores * n_waves)
    packing, packed_exprs = pack(rows, features, thresholds)
    bin_and_partition = partial(
        _to_partitioned_batches, partial(_bin_batch, packing, bundles), n_tasks
    )
    packed_df = end_compiled_stage(rows).selectExpr(build_cells_expr(packed_exprs))
    partitioned_df = packed_df.mapInArrow(
        bin_and_partition, "task int, piece binary"
    ).repartitionById(n_tasks, "task")
    return BinnedRows(
        thresholds,
        partitioned_df.rdd.mapPartitions(partial(_to_blocks, sizes, bundles)),
    )
