"""Single and boosted trees for large tables, grown from histograms that Spark adds up.

The trees are MLlib's, except that of equally good splits the first is taken, where MLlib leaves it to rounding. A
level is still one pass, but counts bundles instead of features, and only the smaller side of each split: the
larger side is what remains of the parent.

Storing residuals copies every row, so it is done only every few trees. In between, a pass takes the newer trees off
just the rows that it counts, and a root's histogram is the previous root's less what that tree's leaves have fitted.

A node whose targets are all equal never draws a subset of features. In MLlib rounding decides that too, so after such
a node the two may draw different subsets.
"""

import gc
import json
import math
import operator
import sys
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, groupby, islice, repeat

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import SparkSession

from farelens.files import FileSystemClient
from farelens.models.binning import BinnedRows, Block
from farelens.models.specs import SEED, ModelSpec
from farelens.models.trees import Ensemble
from farelens.scratch import new_scratch_path
from farelens.session import create_local_df

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this many rows, a pass costs little more than starting its tasks, which MLlib does faster.
FEW_ROWS = 500_000
# A row's node is one bit of a word, which suffices for the smaller sides of any level of a tree this deep.
NODES_PER_WORD, DEEPEST = 64, 8
# Rows are cached, sent to Python and worked on in chunks within these limits, which stay in the processor's cache.
CHUNK_ROWS, CHUNK_BYTES = 65_536, 1_000_000
# A row's leaves are the bits of shorter words, so many of which NumPy fetches in one move.
LEAVES_PER_WORD, WORDS_PER_LOOKUP = 32, 8
# Residuals are stored after the first tree, which takes most of their size away, and then after every so many.
TREES_PER_STORE = 8
# Stored residuals derive from the previous ones. After this many they start from the rows again, to end that chain.
LONGEST_CHAIN = 20
# The histograms of more tasks than this are added up in two steps.
MAX_SUMMANDS = 64
# A worker has more objects than this only through the modules that it has imported.
MAX_TRACKED_OBJECTS = 20_000
# Relative differences below this are rounding.
ROUNDING_TOLERANCE = 1e-9

# A tree, as its leaves' boxes and what each adds to the fare.
Step = tuple[np.ndarray, np.ndarray]
# Per bundle of a block, the positions of its features and their bins in each combination.
Combinations = list[tuple[list[int], np.ndarray]]
# Some leaves: per bundle, the words of those that admit each combination, and per word what each bit adds to the fare.
LeafTable = tuple[list[np.ndarray], np.ndarray]
# Some rows of a block: their codes per bundle and weighted residuals per fit, then their weights and any counts.
Chunk = tuple[list[np.ndarray], dict[int, np.ndarray], *tuple[np.ndarray | None, ...]]

_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


def benefits_from_binning(spec: ModelSpec, n_rows: int) -> bool:
    """Whether this fit is one for `boost`. Deep, penalised and early-stopping ones are left to MLlib."""
    is_plain = spec.family == "gradient_boosting" and not (
        spec.penalises_leaves or spec["early_stopping"]
    )
    return (
        (is_plain or spec.family == "decision_tree")
        and spec["max_depth"] <= DEEPEST
        and n_rows > FEW_ROWS
    )


def _in_chunks(n_fits: int, block: Block) -> Iterator[tuple]:
    """The block as it is cached: its combinations with the number of its chunks, and then those."""
    bundles, targets, weights, counts = block
    codes = [own for *_, own in bundles]
    row_bytes = sum(
        each.itemsize
        for each in (*codes, *[targets] * n_fits, weights, counts)
        if each is not None
    )
    size = min(CHUNK_ROWS, math.ceil(CHUNK_BYTES / row_bytes))
    yield [(features, bins) for features, bins, _ in bundles], math.ceil(
        len(targets) / size
    )
    for start in range(0, len(targets), size):
        rows = slice(start, start + size)
        residuals = dict.fromkeys(range(n_fits), targets[rows])
        yield [own[rows] for own in codes], residuals, (
            None if weights is None else weights[rows]
        ), counts[rows]


def _iter_blocks(
    parts: Iterable[tuple],
) -> Iterator[tuple[Combinations, int, Iterator[Chunk]]]:
    """The blocks of a partition that `_in_chunks` filled."""
    parts = iter(parts)
    for combinations, n_chunks in parts:
        yield combinations, n_chunks, islice(parts, n_chunks)


def _build_bitmask_lookups(
    combinations: Combinations, boxes: np.ndarray
) -> dict[int, np.ndarray]:
    """For each bundle on which it depends, which of these disjoint boxes admit each combination, as a word's bits."""
    bits = np.array(
        [1 << number for number in range(len(boxes))],
        np.min_scalar_type(2 ** len(boxes) - 1),
    )
    lookups = {}
    for bundle, (features, bins) in enumerate(combinations):
        admitted = (
            (boxes[:, 0, features, None] <= bins)
            & (bins <= boxes[:, 1, features, None])
        ).all(axis=1)
        if not admitted.all():
            lookups[bundle] = bits @ admitted
    return lookups


def _words(
    lookups: Mapping[int, np.ndarray], codes: Sequence[np.ndarray]
) -> np.ndarray:
    """Per row, the bit of the box that it lies in, or 0."""
    if not lookups:
        return np.ones(len(codes[0]), np.uint8)
    return reduce(
        operator.iand,
        (words.take(codes[bundle], mode="wrap") for bundle, words in lookups.items()),
    )


def _build_leaf_tables(
    combinations: Combinations, steps: Iterable[Step]
) -> list[LeafTable]:
    """All leaves of these trees. A word without a bit counts as the place after its last, which adds nothing."""
    words = (
        (
            boxes[first : first + LEAVES_PER_WORD],
            values[first : first + LEAVES_PER_WORD],
        )
        for boxes, values in steps
        for first in range(0, len(boxes), LEAVES_PER_WORD)
    )
    tables = []
    for together in batched(words, WORDS_PER_LOOKUP):
        all_bits = np.array([2 ** len(boxes) - 1 for boxes, _ in together], np.uint32)
        admitted = [np.tile(all_bits, (bins.shape[1], 1)) for _, bins in combinations]
        amounts = np.zeros((len(together), LEAVES_PER_WORD + 1))
        for word, (boxes, values) in enumerate(together):
            amounts[word, : len(values)] = values
            for bundle, bits in _build_bitmask_lookups(combinations, boxes).items():
                admitted[bundle][:, word] = bits
        tables.append((admitted, amounts))
    return tables


def _compute_residuals(
    tables: Iterable[LeafTable],
    codes: Sequence[np.ndarray],
    residuals: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """What these leaves don't explain of the rows' weighted residuals."""
    for admitted, amounts in tables:
        words = reduce(
            operator.iand,
            (bits.take(own, axis=0, mode="wrap") for bits, own in zip(admitted, codes)),
        )
        words -= 1
        fitted = (
            values.take(leaves, mode="wrap")
            for values, leaves in zip(amounts, np.bitwise_count(words).T)
        )
        residuals = residuals - reduce(operator.iadd, fitted) * weights
    return residuals


class _HistogramAccumulator:
    """One fit's sums over a block, per box and combination of each bundle, after the trees that are still `owed`."""

    def __init__(
        self, boxes: np.ndarray, combinations: Combinations, owed: Iterable[Step] = ()
    ):
        self.n_boxes = len(boxes)
        self.combinations = combinations
        self.lookups = _build_bitmask_lookups(combinations, boxes)
        self.owed = _build_leaf_tables(combinations, owed)
        # Rows are counted in the imaginary part, so that one addition serves both sums.
        self.sums = [
            np.zeros(bins.shape[1] * len(boxes), complex) for _, bins in combinations
        ]
        # A cell's weight is `base_weight` for each of its rows, plus its surplus.
        self.base_weight, self.surpluses = 1, [
            np.zeros(len(sums)) for sums in self.sums
        ]

    def add(
        self,
        codes: Sequence[np.ndarray],
        residuals: np.ndarray,
        weights: np.ndarray | None,
        counts: np.ndarray | int = 1,
    ) -> None:
        rows, places = slice(None), codes
        if self.lookups:
            words = _words(self.lookups, codes)
            rows = np.flatnonzero(words != 0)
            box = np.bitwise_count(words.take(rows) - 1).astype(np.uint32)
            codes = [own.take(rows) for own in codes]
            places = [box + own * np.uint32(self.n_boxes) for own in codes]
        counts = np.broadcast_to(counts, len(residuals))[rows]
        own_weights = counts if weights is None else weights[rows]
        amounts = _compute_residuals(
            self.owed, codes, residuals[rows], own_weights
        ).astype(complex)
        amounts.imag = counts
        for sums, cells in zip(self.sums, places):
            np.add.at(sums, cells.astype(np.intp), amounts)
        if weights is not None:
            self._add_weights(places, own_weights, counts)

    def _add_weights(
        self, places: Sequence[np.ndarray], weights: np.ndarray, counts: np.ndarray
    ) -> None:
        """Whole weights are added only where they aren't 1 a row. Others might lose digits that way."""
        self.base_weight = int(np.issubdtype(weights.dtype, np.integer))
        rows = np.flatnonzero(weights != counts) if self.base_weight else slice(None)
        amounts = weights[rows].astype(float) - self.base_weight * counts[rows]
        for surplus, cells in zip(self.surpluses, places):
            np.add.at(surplus, cells[rows].astype(np.intp), amounts)

    def histograms(self, starts: np.ndarray) -> np.ndarray:
        """Per box, the rows, weight and weighted residuals in every bin. `starts` has each feature's first bin."""
        by_bin = np.zeros((3, self.n_boxes * starts[-1]))
        for sums, surplus, (features, bins) in zip(
            self.sums, self.surpluses, self.combinations
        ):
            filled = np.flatnonzero(sums.imag)
            code, box = np.divmod(filled, self.n_boxes)
            cells = (
                bins.take(code, axis=1) + starts[features, None] + box * starts[-1]
            ).ravel()
            for total, amount in zip(
                by_bin, (sums.imag, self.base_weight * sums.imag + surplus, sums.real)
            ):
                total += np.bincount(
                    cells, np.tile(amount[filled], len(features)), len(total)
                )
        return by_bin.reshape(3, self.n_boxes, -1).swapaxes(0, 1)


def _exclude_imports_from_gc() -> None:
    """A worker collects garbage after each task, and searching pandas and PySpark for it can take as long as a pass."""
    if len(gc.get_objects()) > MAX_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()


def _all_histograms(
    boxes: Mapping[int, np.ndarray],
    starts: np.ndarray,
    parts: Iterable,
    owed: Mapping[int, list[Step]] | None = None,
) -> Iterator[np.ndarray]:
    """Every fit counts a chunk as it arrives, so a task never holds a whole block."""
    _exclude_imports_from_gc()
    for combinations, _, chunks in _iter_blocks(parts):
        tallies = {
            fit: _HistogramAccumulator(own, combinations, (owed or {}).get(fit, ()))
            for fit, own in boxes.items()
        }
        for codes, residuals, *amounts in chunks:
            for fit, tally in tallies.items():
                tally.add(codes, residuals[fit], *amounts)
        yield np.concatenate([tally.histograms(starts) for tally in tallies.values()])


def _corrected(
    steps: Mapping[int, Sequence[Step]], parts: Iterable[tuple]
) -> Iterator[tuple]:
    """A partition with what remains of these fits' residuals after their trees."""
    for combinations, n_chunks, chunks in _iter_blocks(parts):
        yield combinations, n_chunks
        owed = {
            fit: _build_leaf_tables(combinations, own) for fit, own in steps.items()
        }
        for codes, residuals, weights, counts in chunks:
            own_weights = counts if weights is None else weights
            remaining = {
                fit: _compute_residuals(tables, codes, residuals[fit], own_weights)
                for fit, tables in owed.items()
            }
            yield codes, remaining, weights, counts


def _sample_feature_masks(spec: ModelSpec, n_features: int) -> Iterator[np.ndarray]:
    """For one node after another, a mask of the features that it may split on: those that MLlib would draw."""
    amount = spec.config.get("max_features", "all")
    named = {
        "all": n_features,
        "sqrt": n_features**0.5,
        "log2": math.log2(n_features),
        "onethird": n_features / 3,
    }
    size = max(
        1,
        math.ceil(
            named[amount]
            if amount in named
            else float(amount) * (n_features if "." in amount else 1)
        ),
    )
    if size >= n_features:
        yield from repeat(np.ones(n_features, bool))
    jvm = SparkSession.active()._jvm
    seeds = jvm.java.util.Random(SEED)
    seeded = jvm.org.apache.spark.util.random.XORShiftRandom
    while True:
        random = seeded(seeds.nextLong())
        drawn = list(range(size))
        for feature in range(size, n_features):
            if (place := int(random.nextDouble() * (feature + 1))) < size:
                drawn[place] = feature
        yield np.isin(np.arange(n_features), drawn)


@dataclass(eq=False)
class _Node:
    """`box` holds every feature's first bin, then its last. `totals` are the rows, weight and weighted residuals."""

    box: np.ndarray
    totals: np.ndarray
    feature: int = -1
    last_left_bin: int = -1
    gain: float = -1.0
    children: tuple["_Node", ...] = ()

    @property
    def mean(self) -> float:
        return float(self.totals[2] / self.totals[1])

    def walk(self) -> Iterator["_Node"]:
        yield self
        for child in self.children:
            yield from child.walk()

    def step(self, rate: float) -> Step:
        leaves = [node for node in self.walk() if not node.children]
        return np.array([leaf.box for leaf in leaves]), np.array(
            [rate * leaf.mean for leaf in leaves]
        )

    def split(
        self,
        histogram: np.ndarray,
        starts: np.ndarray,
        smallest_leaf: int,
        draws: Iterator[np.ndarray],
    ) -> None:
        """Take the split that lowers the variance most, if any does. A node that is alike in all bins takes no draw."""
        if np.abs(
            histogram[2] - self.mean * histogram[1]
        ).max() <= ROUNDING_TOLERANCE * abs(self.totals[2]):
            return
        allowed = np.repeat(next(draws), np.diff(starts))
        left = np.hstack(
            [own.cumsum(axis=1) for own in np.split(histogram, starts[1:-1], axis=1)]
        )
        right = self.totals[:, None] - left
        least = np.minimum(left, right)
        places = np.flatnonzero(allowed & (least[0] >= smallest_leaf) & (least[1] > 0))
        (_, left_weight, left_sum), (_, right_weight, right_sum) = (
            left[:, places],
            right[:, places],
        )
        gaps = left_sum / left_weight - right_sum / right_weight
        gains = left_weight * right_weight * (gaps / self.totals[1]) ** 2
        if (gain := gains.max(initial=0.0)) <= (ROUNDING_TOLERANCE * self.mean) ** 2:
            return
        best = places[np.argmax(gains >= gain * (1 - ROUNDING_TOLERANCE))]
        self.feature = int(np.searchsorted(starts, best, "right")) - 1
        self.last_left_bin, self.gain = int(best - starts[self.feature]), float(gain)
        lower, upper = self.box.copy(), self.box.copy()
        lower[1, self.feature], upper[0, self.feature] = (
            self.last_left_bin,
            self.last_left_bin + 1,
        )
        self.children = (
            _Node(lower, left[:, best].copy()),
            _Node(upper, right[:, best].copy()),
        )


def _grow(
    specs: Mapping[int, ModelSpec],
    residuals: RDD,
    sizes: np.ndarray,
    owed: Mapping[int, list[Step]],
    known: dict[int, np.ndarray],
    looking_ahead: Iterable[int],
) -> tuple[dict[int, _Node], dict[int, np.ndarray]]:
    """The next tree of every fit, from one shared pass per level, and the following root's histogram for some.

    The `owed` trees are not yet taken off the `residuals`. A fit that is `looking_ahead` also weighs its leaves, which
    takes fewer rows than counting a root. That gives the histogram which its next round gets as `known`.
    """
    starts = np.append(0, np.cumsum(sizes))
    stages = 1 + (residuals.getNumPartitions() > MAX_SUMMANDS)

    def count(
        wanted: Sequence[tuple[int, np.ndarray]], depth: int
    ) -> Sequence[np.ndarray]:
        if not wanted:
            return []
        boxes = {
            fit: np.array([box for _, box in own])
            for fit, own in groupby(wanted, operator.itemgetter(0))
        }
        # Of a tree's last level only the weights are read.
        due = {fit: owed[fit] for fit in boxes if depth < specs[fit]["max_depth"]}
        histograms = residuals.mapPartitions(
            partial(_all_histograms, boxes, starts, owed=due)
        )
        return histograms.treeReduce(operator.add, stages)

    everything = np.array([np.zeros_like(sizes), sizes - 1], np.int16)
    unknown = [fit for fit in specs if fit not in known]
    counted = known | dict(
        zip(unknown, count([(fit, everything) for fit in unknown], 0))
    )
    following = {fit: counted[fit].copy() for fit in looking_ahead}
    roots = {
        fit: _Node(everything, histogram[:, : sizes[0]].sum(axis=1))
        for fit, histogram in counted.items()
    }
    level, depth = [
        (fit, roots[fit], histogram) for fit, histogram in counted.items()
    ], 1
    draws = {
        fit: _sample_feature_masks(spec, len(sizes)) for fit, spec in specs.items()
    }
    while level:
        parents = []
        for fit, node, histogram in level:
            if depth <= specs[fit]["max_depth"]:
                node.split(
                    histogram, starts, specs[fit]["min_samples_leaf"], draws[fit]
                )
            if node.children and (depth < specs[fit]["max_depth"] or fit in following):
                parents.append(
                    (
                        fit,
                        min(node.children, key=lambda child: child.totals[0]),
                        node,
                        histogram,
                    )
                )
            elif fit in following:
                following[fit][2] -= (
                    specs[fit]["learning_rate"] * node.mean * histogram[1]
                )
        parts = count([(fit, smaller.box) for fit, smaller, *_ in parents], depth)
        level, depth = [], depth + 1
        for (fit, smaller, node, whole), part in zip(parents, parts):
            level += [
                (fit, child, part if child is smaller else whole - part)
                for child in node.children
            ]
        # As in MLlib, the node made last draws its features first.
        level.reverse()
    return roots, following


def _to_node_rows(
    root: _Node, thresholds: Sequence[np.ndarray], scale: float
) -> Iterator[tuple]:
    """The tree as if fitted to `scale` times its residuals. Squares were never summed, so impurities are NaN."""
    ids = {node: number for number, node in enumerate(root.walk())}
    for node, number in ids.items():
        n_rows, weight, total = node.totals.tolist()
        own = (
            number,
            scale * node.mean,
            math.nan,
            [weight, scale * total, math.nan],
            round(n_rows),
        )
        if node.children:
            split = (
                node.feature,
                [float(thresholds[node.feature][node.last_left_bin])],
                -1,
            )
            yield *own, scale**2 * node.gain, *map(ids.get, node.children), split
        else:
            yield *own, -1.0, -1, -1, (-1, [], -1)


def _as_mllib_model(
    roots: Sequence[_Node], thresholds: Sequence[np.ndarray], spec: ModelSpec
) -> Ensemble:
    """MLlib takes trees only in its saved form, in which all but the first are fitted to twice the residuals."""
    spark = SparkSession.active()
    about = {
        "timestamp": int(1000 * time.time()),
        "sparkVersion": spark.version,
        "defaultParamMap": {},
    }

    def metadata(kind: str, settings: Mapping[str, int], **sizes: int) -> str:
        own = {
            "class": f"org.apache.spark.ml.regression.{kind}",
            "uid": uuid.uuid4().hex,
        }
        return json.dumps(
            about | own | sizes | {"paramMap": {"impurity": "variance", **settings}}
        )

    trees, nodes = [], []
    for number, root in enumerate(roots):
        weight = spec["learning_rate"] / 2 if number else 1.0
        trees.append((number, metadata("DecisionTreeRegressionModel", {}), weight))
        nodes += [
            (number, row)
            for row in _to_node_rows(root, thresholds, 2.0 if number else 1.0)
        ]
    folder = new_scratch_path(spark, "trees")
    files = FileSystemClient(spark, folder)
    files.make_temporary_folder(folder)
    is_boosted = spec.family == "gradient_boosting"
    kind, settings = (
        (GBTRegressionModel, {})
        if is_boosted
        else (RandomForestRegressionModel, {"numTrees": 1})
    )
    card = metadata(
        kind.__name__, settings, numFeatures=len(thresholds), numTrees=len(roots)
    )
    files.write_text(f"{folder}/metadata/part-00000", card)
    create_local_df(
        spark, trees, "treeID int, metadata string, weights double"
    ).write.parquet(f"{folder}/treesMetadata")
    create_local_df(spark, nodes, _NODE_SCHEMA).write.parquet(f"{folder}/data")
    return kind.load(folder)


def boost(specs: Sequence[ModelSpec], rows: BinnedRows) -> list[Ensemble]:
    """Run all rounds of every spec on all rows, in shared passes.

    As in MLlib, the first tree is not shrunk, so a single decision tree is a fit of one round.
    """
    rounds = [spec.config.get("n_estimators", 1) for spec in specs]
    sizes = np.array([len(own) + 1 for own in rows.thresholds])
    targets = rows.blocks.flatMap(partial(_in_chunks, len(specs))).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    roots = [[] for _ in specs]
    steps = [[] for _ in specs]
    kept = [targets]
    stores, n_applied, known = range(1, max(rounds), TREES_PER_STORE), 0, {}
    try:
        for number in range(max(rounds)):
            running = {
                fit: spec for fit, spec in enumerate(specs) if number < rounds[fit]
            }
            if number in stores:
                source, first_owed = (
                    (kept[-1], n_applied)
                    if stores.index(number) % LONGEST_CHAIN
                    else (targets, 0)
                )
                correct = partial(
                    _corrected, {fit: steps[fit][first_owed:] for fit in running}
                )
                kept.append(
                    source.mapPartitions(correct).persist(
                        StorageLevel.MEMORY_AND_DISK_DESER
                    )
                )
                n_applied = number
            owed = {fit: steps[fit][n_applied:] for fit in running}
            # The deepest trees have too many leaves for one pass. A store counts roots anew, so rounding can't add up.
            going_on = [
                fit
                for fit in running
                if number + 1 < rounds[fit] and specs[fit]["max_depth"] < DEEPEST
            ]
            grown, known = _grow(
                running,
                kept[-1],
                sizes,
                owed,
                known,
                [] if number + 1 in stores else going_on,
            )
            for fit, root in grown.items():
                roots[fit].append(root)
                steps[fit].append(
                    root.step(specs[fit]["learning_rate"] if number else 1.0)
                )
            if len(kept) > 2:
                kept.pop(1).unpersist()
    finally:
        for residuals in kept:
            residuals.unpersist()
    return [
        _as_mllib_model(own, rows.thresholds, spec) for own, spec in zip(roots, specs)
    ]
