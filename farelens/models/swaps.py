"""Compute gradient-boosted tree predictions and the effect of single-feature swaps without tree traversal.

Each leaf is one bit in a word. A feature value maps to a bitmask of reachable leaves, and ANDing the masks of all features
gives the row's leaf in each tree. A swap therefore needs one lookup, and only in the trees that split on that feature.
"""

import math
import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.regression import GBTRegressionModel

from farelens.models.packing import FeaturePacking

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD_BITS = 32
# Rows are processed in chunks of about this many words per feature.
CHUNK_WORDS = 150_000
# Above this average node count, traversing the trees is cheaper than evaluating all their leaves.
MAX_NODES_PER_TREE = 512

_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
_UNBOUNDED = (-math.inf, math.inf)

# Maps each feature index to the (low, high] interval of values that can reach a leaf.
Ranges = dict[int, tuple[float, float]]


def _parse_leaves(
    nodes: Iterator[tuple[str, str, str]], ranges: Ranges
) -> Iterator[tuple[Ranges, float]]:
    """Yield the feature ranges and value of each leaf of the next tree in a pre-order node sequence."""
    feature, threshold, value = next(nodes)
    if value:
        yield ranges, float(value)
        return
    low, high = ranges.get(int(feature), _UNBOUNDED)
    yield from _parse_leaves(
        nodes, ranges | {int(feature): (low, min(high, float(threshold)))}
    )
    yield from _parse_leaves(
        nodes, ranges | {int(feature): (max(low, float(threshold)), high)}
    )


def has_few_leaves(ensemble: object) -> bool:
    return (
        isinstance(ensemble, GBTRegressionModel)
        and ensemble.totalNumNodes <= MAX_NODES_PER_TREE * ensemble.getNumTrees
    )


@dataclass(frozen=True)
class LeafIndex:
    """Bitmask index over the leaves of a tree ensemble.

    `admitted` holds the reachable-leaf mask (all words) for each feature and each bin defined by its `thresholds`.
    `values` holds, per word, each leaf's contribution to the fare, followed by a 0 for words with no bit set.
    """

    thresholds: list[np.ndarray]
    admitted: list[np.ndarray]
    values: np.ndarray

    @classmethod
    def of(
        cls, ensemble: GBTRegressionModel, split_features: Sequence[int]
    ) -> "LeafIndex":
        """Build the index. `split_features` must hold the indices of all features that the trees split on."""
        nodes = iter(_NODE.findall(ensemble.toDebugString))
        words = [
            (weight, chunk)
            for weight in ensemble.treeWeights
            for chunk in batched(_parse_leaves(nodes, {}), WORD_BITS)
        ]
        values = np.zeros((len(words), WORD_BITS + 1))
        bounds = np.full((len(split_features), 2, len(words), WORD_BITS), math.inf)
        for word, (weight, leaves) in enumerate(words):
            for bit, (ranges, value) in enumerate(leaves):
                values[word, bit] = weight * value
                bounds[:, :, word, bit] = [
                    ranges.get(feature, _UNBOUNDED) for feature in split_features
                ]
        thresholds = [
            np.unique(feature_bounds[np.isfinite(feature_bounds)])
            for feature_bounds in bounds
        ]
        bin_ends = [
            np.append(feature_thresholds, math.inf)[:, None, None]
            for feature_thresholds in thresholds
        ]
        bits = 1 << np.arange(WORD_BITS, dtype=np.uint32)
        return cls(
            thresholds,
            [
                ((low < end) & (end <= high)) @ bits
                for (low, high), end in zip(bounds, bin_ends)
            ],
            values,
        )

    @property
    def missing(self) -> np.unsignedinteger:
        """Sentinel bin index for missing values, in the smallest dtype that fits all bin indices."""
        sentinel = max(map(len, self.thresholds)) + 1
        return np.min_scalar_type(sentinel).type(sentinel)

    def places(self, values: np.ndarray, is_missing: np.ndarray) -> np.ndarray:
        """Map values to bin indices, which fully determine the predictions. Expects one column per split feature."""
        bins = np.column_stack(list(map(np.searchsorted, self.thresholds, values.T)))
        return np.where(is_missing, self.missing, bins).astype(
            self.missing.dtype, order="C"
        )

    def predict(self, packing: FeaturePacking, packed: np.ndarray) -> np.ndarray:
        """Predict fares for packed rows, evaluating each distinct flag combination only once."""
        flag_masks, *columns = np.ascontiguousarray(packed.T)
        unique_flags, inverse = np.unique(flag_masks, return_inverse=True)
        leaves_by_flags = np.tile(
            np.bitwise_or.reduce(self.admitted[0]), (len(unique_flags), 1)
        )
        for feature, bins in packing.flag_bins(unique_flags).items():
            leaves_by_flags &= self.admitted[feature].take(bins, axis=0)
        binned = {
            feature: bins
            for feature, bins in packing.plain_bins(columns).items()
            if len(self.thresholds[feature])
        }
        fares = np.empty(len(packed))
        words = np.arange(len(self.values))
        size = max(1, CHUNK_WORDS // len(self.values))
        for start in range(0, len(packed), size):
            chunk = slice(start, start + size)
            reachable = leaves_by_flags.take(inverse[chunk], axis=0)
            for feature, bins in binned.items():
                reachable &= self.admitted[feature].take(bins[chunk], axis=0)
            fares[chunk] = self._fares(reachable, words)
        return fares

    def changes(
        self, original_bins: np.ndarray, donor_bins: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (feature, row indices, prediction deltas) for replacing one feature at a time with its donor value.

        Both matrices hold bin indices from `places`. Swaps within a bin or with a missing donor value are skipped as no-ops.
        Consecutive duplicate rows in `original_bins` share the computation that doesn't depend on the donor.
        """
        words_by_feature = [
            np.flatnonzero((table != table[0]).any(axis=0)) for table in self.admitted
        ]
        pruned_tables = [
            table.take(words, axis=1)
            for table, words in zip(self.admitted, words_by_feature)
        ]
        swapped_bins = np.where(donor_bins == self.missing, original_bins, donor_bins)
        size = max(1, CHUNK_WORDS // len(self.values))
        for start in range(0, len(original_bins), size):
            old_bins = original_bins[start : start + size].T
            new_bins = swapped_bins[start : start + size].T
            is_run_start = np.append(
                True, (old_bins[:, 1:] != old_bins[:, :-1]).any(axis=0)
            )
            run_bins = old_bins[:, is_run_start]
            run_ids = is_run_start.cumsum() - 1
            # Bitmasks of the leaves that match all of a row's features, and of those with at most one mismatch.
            reachable, near_matches = np.full(
                (2, run_bins.shape[1], len(self.values)), 2**WORD_BITS - 1, np.uint32
            )
            for table, bins in zip(self.admitted, run_bins):
                leaf_masks = table.take(bins, axis=0)
                near_matches &= leaf_masks
                near_matches |= reachable
                reachable &= leaf_masks
            for feature, (table, words) in enumerate(
                zip(pruned_tables, words_by_feature)
            ):
                rows = np.flatnonzero(old_bins[feature] != new_bins[feature])
                before, candidates = (
                    masks.take(words, axis=1) for masks in (reachable, near_matches)
                )
                other_features_mask = before | (
                    candidates & ~table.take(run_bins[feature], axis=0)
                )
                after = other_features_mask.take(run_ids[rows], axis=0) & table.take(
                    new_bins[feature, rows], axis=0
                )
                yield feature, start + rows, self._fares(after, words) - self._fares(
                    before, words
                )[run_ids[rows]]

    def _fares(self, leaf_masks: np.ndarray, words: np.ndarray) -> np.ndarray:
        return self.values.take(
            np.bitwise_count(leaf_masks - 1) + words * (WORD_BITS + 1)
        ).sum(axis=1)
