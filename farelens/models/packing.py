"""Compact feature encoding for tasks that only need each value's bin index."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from farelens.functions.missing import INTEGER_TYPES
from farelens.functions.numeric import sql_double

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A bitmask of this width can be stored in a double without loss of precision.
MAX_FLAGS = 52


@dataclass(frozen=True)
class FeaturePacking:
    """Packed row layout: a bitmask of the `flags`, followed by the `plain` features. Both lists hold feature indices.

    A value's bin index is the number of its feature's `thresholds` below it. Features in neither list have a single bin.
    """

    thresholds: Sequence[np.ndarray]
    flags: list[int]
    plain: list[int]

    def flag_bins(self, masks: np.ndarray) -> dict[int, np.ndarray]:
        bits = masks.astype(np.int64)
        return {feature: bits >> bit & 1 for bit, feature in enumerate(self.flags)}

    def plain_bins(self, columns: Sequence[np.ndarray]) -> dict[int, np.ndarray]:
        return {
            feature: np.searchsorted(self.thresholds[feature], values)
            for feature, values in zip(self.plain, columns)
        }


def pack(
    df: DataFrame, features: Sequence[str], thresholds: Sequence[np.ndarray]
) -> tuple[FeaturePacking, list[str]]:
    """Return the packing and its SQL expressions. Integer features with one threshold become flags; nulls become 0."""
    dtypes = [dtype for _, dtype in df.selectExpr(*features).dtypes]
    integer_features = [
        feature for feature, dtype in enumerate(dtypes) if dtype in INTEGER_TYPES
    ]
    flags = [feature for feature in integer_features if len(thresholds[feature]) == 1][
        :MAX_FLAGS
    ]
    unused = [feature for feature in integer_features if not len(thresholds[feature])]
    plain = [
        feature for feature in range(len(features)) if feature not in flags + unused
    ]
    exprs = [f"coalesce({name}, 0D)" for name in features]
    bit_exprs = (
        f"shiftleft(bigint({exprs[feature]} > {sql_double(thresholds[feature][0])}), {bit})"
        for bit, feature in enumerate(flags)
    )
    return FeaturePacking(thresholds, flags, plain), [
        f"double({' | '.join(bit_exprs) or 0})",
        *(exprs[i] for i in plain),
    ]
