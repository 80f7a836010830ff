"""NumPy statistics over wide numeric tables, computed per partition and summed by Spark."""

import pickle
import sys
from collections import defaultdict
from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import batched, chain, zip_longest

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.scratch import cached

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Blocks = Iterable[tuple[int, np.ndarray]]
Task = Callable[[Blocks], Blocks]
Sums = Callable[[Task], dict[int, np.ndarray]]

BATCHES_PER_COUNT = 16


def _pack_columns(columns: Sequence[str]) -> Column:
    """Pack the columns into one array column, which transfers to Python several times faster than separate columns."""
    return F.expr(
        f"array({', '.join(f'CAST({column} AS DOUBLE)' for column in columns)}) AS cells"
    )


def _pack_with_group(
    rows: DataFrame, columns: Sequence[str], group: Column | None
) -> DataFrame:
    return rows.select(
        (F.lit(0) if group is None else group).cast("long").alias("group"),
        _pack_columns(columns),
    )


def _iter_blocks(width: int, batches: Iterator[pa.RecordBatch]) -> Blocks:
    for batch in batches:
        groups = batch["group"].to_numpy()
        matrix = (
            batch["cells"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        )
        unique_groups = np.unique(groups)
        for group_id in unique_groups:
            yield int(group_id), (
                matrix if len(unique_groups) == 1 else matrix[groups == group_id]
            )


def _sum_by_group(
    inputs: DataFrame, read: Callable[[Iterator[pa.RecordBatch]], Blocks], task: Task
) -> dict[int, np.ndarray]:
    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group_id, array in task(read(batches)):
            indices = np.arange(array.size)
            yield pa.record_batch(
                {
                    "group": np.full_like(indices, group_id),
                    "cell": indices,
                    "total": array.ravel(),
                }
            )

    sums_df = (
        inputs.mapInArrow(emit_partial_sums, "group long, cell long, total double")
        .groupBy("group", "cell")
        .sum("total")
    )
    groups, _, totals = (
        column.to_numpy() for column in sums_df.toArrow().sort_by("cell").columns
    )
    return {int(group_id): totals[groups == group_id] for group_id in np.unique(groups)}


def sum_over_tasks(
    rows: DataFrame, columns: Sequence[str], task: Task, group: Column | None = None
) -> dict[int, np.ndarray]:
    """Run `task` on every partition and sum the arrays it yields by group.

    The task iterates over (group, matrix) blocks of at most one Arrow batch; the matrix holds `columns`,
    which may be SQL expressions. `group` is a low-cardinality integer key, such as a fold or month; without it
    all rows are in group 0. Partial sums are shuffled by element, so no task receives every partition's array.
    The returned arrays are flattened.
    """
    return _sum_by_group(
        _pack_with_group(rows, columns, group),
        partial(_iter_blocks, len(columns)),
        task,
    )


def _interleave_groups(
    blocks: Iterable[tuple[int, bytes]],
) -> Iterator[tuple[int, bytes]]:
    """Return the blocks in round-robin order across groups."""
    queues = defaultdict(list)
    for block in blocks:
        queues[block[0]].append(block)
    return filter(None, chain.from_iterable(zip_longest(*queues.values())))


@contextmanager
def repeated_sums(
    rows: DataFrame,
    columns: Sequence[str],
    prepare: Callable[[np.ndarray], np.ndarray] = np.asarray,
    group: Column | None = None,
    n_tasks: int | None = None,
) -> Iterator[Sums]:
    """Yield a function that runs a task like `sum_over_tasks`, caching the rows for repeated passes.

    Each matrix is read and passed to `prepare` only once, then cached with its columns dictionary-encoded.
    With `n_tasks`, the cached partitions are coalesced and each task receives its blocks round-robin by group.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_id, matrix in _iter_blocks(len(columns), batches):
            factorized = (
                pd.factorize(column, use_na_sentinel=False)
                for column in prepare(matrix).T.copy()
            )
            downcast = [
                (codes.astype(np.min_scalar_type(len(values))), values)
                for codes, values in factorized
            ]
            yield pa.record_batch(
                {"group": [group_id], "block": [pickle.dumps(downcast)]}
            )

    def decode(batches: Iterator[pa.RecordBatch]) -> Blocks:
        encoded_blocks = (
            pair for batch in batches for pair in zip(*batch.to_pydict().values())
        )
        for group_id, block in (
            _interleave_groups(encoded_blocks) if n_tasks else encoded_blocks
        ):
            yield group_id, np.array(
                [values.take(codes) for codes, values in pickle.loads(block)]
            ).T.copy()

    with cached(
        _pack_with_group(rows, columns, group).mapInArrow(
            encode, "group long, block binary"
        )
    ) as encoded_df:
        yield partial(
            _sum_by_group,
            encoded_df.coalesce(n_tasks) if n_tasks else encoded_df,
            decode,
        )


def total_per_group(
    statistic: Callable[[int, np.ndarray], np.ndarray], blocks: Blocks
) -> Blocks:
    """Sum an additive `statistic(group, matrix)` over the blocks by group. Bind `statistic` to use this as a task."""
    totals = {}
    for group_id, matrix in blocks:
        totals[group_id] = totals.get(group_id, 0.0) + statistic(group_id, matrix)
    return totals.items()


def sum_over_blocks(
    rows: DataFrame,
    columns: Sequence[str],
    statistic: Callable[[int, np.ndarray], np.ndarray],
    group: Column | None = None,
) -> dict[int, np.ndarray]:
    """Sum an additive `statistic(group, matrix)` over all rows by group in a single pass."""
    return sum_over_tasks(rows, columns, partial(total_per_group, statistic), group)


def count_wide_columns(
    rows: DataFrame, columns: Sequence[str], flag_columns: Container[str] = ()
) -> DataFrame:
    """Return value counts for dozens of columns as `position`, `value` and `n`, excluding null and NaN.

    Unpivoting that many columns would send every value through a hash aggregation. Sorting each column a few
    batches at a time is several times cheaper, and Spark only has to merge the distinct values. Up to 52
    `flag_columns`, which must always be 0 or 1, are packed into one bitmask to be transferred and sorted together.
    """
    value_positions = [
        position for position, name in enumerate(columns) if name not in flag_columns
    ]
    flag_positions = [
        position for position, name in enumerate(columns) if name in flag_columns
    ]
    mask_expr = " + ".join(
        [
            "0L",
            *(
                f"{1 << bit}L * {columns[position]}"
                for bit, position in enumerate(flag_positions)
            ),
        ]
    )

    def build_counts_batch(
        position: int, values: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        batch = pa.record_batch(
            {"position": np.full(len(values), position), "value": values, "n": counts}
        )
        return batch.filter(~np.isnan(values) & (counts > 0))

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_COUNT):
            cells = np.concatenate(
                [
                    batch["cells"].flatten().to_numpy(zero_copy_only=False)
                    for batch in chunk
                ]
            )
            *histograms, (masks, mask_counts) = (
                np.unique(column, return_counts=True)
                for column in cells.reshape(-1, len(value_positions) + 1).T
            )
            for position, histogram in zip(value_positions, histograms):
                yield build_counts_batch(position, *histogram)
            for bit, position in enumerate(flag_positions):
                n_set = mask_counts @ (masks.astype(np.int64) >> bit & 1)
                yield build_counts_batch(
                    position,
                    np.array([0.0, 1.0]),
                    np.array([mask_counts.sum() - n_set, n_set]),
                )

    packed_df = rows.select(
        _pack_columns([*(columns[position] for position in value_positions), mask_expr])
    )
    counts_df = packed_df.mapInArrow(
        count_values, "position long, value double, n long"
    )
    return counts_df.groupBy(
        F.col("position").cast("int").alias("position"), "value"
    ).agg(F.expr("sum(n) AS n"))
