"""Regression trees, random forests and gradient-boosted trees trained with Spark MLlib."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import accumulate

import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.numeric import sql_double, uniform_draw
from farelens.models.base import FareModel, is_validation_row
from farelens.models.packing import pack
from farelens.models.resources import get_max_concurrent_fits, choose_partition_count
from farelens.models.specs import SEED, ModelSpec
from farelens.models.swaps import LeafIndex, has_few_leaves
from farelens.schema import ROW_ID, TARGET
from farelens.scratch import cached, scratch_table
from farelens.session import run_concurrently

SPLIT_CANDIDATES = 128
# Expected number of times each row appears in a tree's bootstrap sample.
FOREST_SAMPLE_RATE = 0.01
# Trees deeper than SHALLOW_DEPTH cache node IDs and get extra memory to split more nodes per pass.
SHALLOW_DEPTH, DEEP_TREE_MEMORY_MB = 10, 512

_VECTOR = "_vector"
_WEIGHT = "_weight"
_HELD_BACK = "_held_back"
_LEAVES = "_leaves"

Ensemble = GBTRegressionModel | RandomForestRegressionModel


def _assemble_vector(features: Sequence[str]) -> Column:
    return array_to_vector(
        F.expr(f"array({', '.join(f'coalesce({name}, 0D)' for name in features)})")
    )


def _predict_from_index(
    index: LeafIndex, df: DataFrame, features: Sequence[str]
) -> Column:
    """Return a column of boosted-tree fare predictions, computed by a vectorized Arrow UDF."""
    packing, inputs = pack(df, features, index.thresholds)

    @F.arrow_udf("double")
    def predict_fare(batch: pa.Array) -> pa.Array:
        return pa.array(
            index.predict(
                packing,
                batch.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(inputs)),
            )
        )

    return predict_fare(F.expr(f"array({', '.join(inputs)})"))


def _weighted_mean() -> Column:
    return F.expr(f"sum({TARGET} * {_WEIGHT}) / sum({_WEIGHT})")


def prepare_tree_input(
    df: DataFrame, features: Sequence[str], weight: str
) -> DataFrame:
    """Select the row ID, target, feature vector and sample weight that `fit_trees` expects."""
    return df.select(
        ROW_ID,
        TARGET,
        _assemble_vector(features).alias(_VECTOR),
        F.expr(weight).cast("double").alias(_WEIGHT),
    )


def _combine_trees(ensembles: Sequence[Ensemble], n_trees: int) -> Ensemble | None:
    """Build one model from the first `n_trees` trees across `ensembles`. MLlib's constructors for this are JVM-only."""
    if not n_trees:
        return None
    template = ensembles[0]._java_obj
    gateway = SparkSession.active().sparkContext._gateway
    regression = gateway.jvm.org.apache.spark.ml.regression
    trees = gateway.new_array(regression.DecisionTreeRegressionModel, n_trees)
    trees[:] = [tree for ensemble in ensembles for tree in ensemble._java_obj.trees()][
        :n_trees
    ]
    if isinstance(ensembles[0], GBTRegressionModel):
        weights = template.treeWeights()[:n_trees]
        model = GBTRegressionModel(
            regression.GBTRegressionModel(
                template.uid(), trees, weights, template.numFeatures()
            )
        )
    else:
        forest = regression.RandomForestRegressionModel(
            template.uid(), trees, template.numFeatures()
        )
        model = RandomForestRegressionModel(forest)
        model.set(model.numTrees, n_trees)
    return model.setFeaturesCol(_VECTOR)


@dataclass(frozen=True, eq=False)
class TreeModel(FareModel):
    """A single decision tree or a gradient-boosted ensemble."""

    ensemble: Ensemble | None

    @staticmethod
    def of(
        spec: ModelSpec, features: tuple[str, ...], ensemble: Ensemble
    ) -> "TreeModel":
        """Wrap an ensemble that was trained outside `fit_trees`."""
        return TreeModel(spec, features, ensemble.setFeaturesCol(_VECTOR))

    @cached_property
    def _leaf_index(self) -> LeafIndex | None:
        return (
            LeafIndex.of(self.ensemble, range(len(self.features)))
            if has_few_leaves(self.ensemble)
            else None
        )

    def predict(
        self, df: DataFrame, output: str = "predicted", leaves: str = ""
    ) -> DataFrame:
        """Add predictions as `output`. If `leaves` is set, also add that column with each tree's leaf index."""
        if leaves or self._leaf_index is None:
            scored_df = self._transform(
                df.withColumn(_VECTOR, _assemble_vector(self.features)), output, leaves
            )
        else:
            scored_df = df.withColumn(
                output, _predict_from_index(self._leaf_index, df, self.features)
            )
        has_all_features = " AND ".join(f"{name} IS NOT NULL" for name in self.features)
        return scored_df.withColumn(
            output, F.expr(f"IF({has_all_features}, {output}, NULL)")
        ).drop(_VECTOR)

    def _transform(self, vectors: DataFrame, output: str, leaves: str) -> DataFrame:
        return self.ensemble.transform(
            vectors,
            {self.ensemble.predictionCol: output, self.ensemble.leafCol: leaves},
        )

    def shortened(self, spec: ModelSpec) -> "TreeModel":
        """Truncate the ensemble. Equivalent to fitting a spec that differs only in having fewer `n_estimators`."""
        n_trees = min(spec["n_estimators"], self.ensemble.getNumTrees)
        return replace(
            self, spec=spec, ensemble=_combine_trees([self.ensemble], n_trees)
        )

    def importances(self) -> dict[str, float]:
        scores = (
            self.ensemble.featureImportances.toArray().tolist()
            if self.ensemble
            else [0.0] * len(self.features)
        )
        return dict(zip(self.features, scores))

    def export(self, folder: str) -> dict:
        self.ensemble.write().overwrite().save(f"{folder}/ensemble")
        return {}

    @classmethod
    def restore(
        cls, spec: ModelSpec, features: tuple[str, ...], parameters: dict, folder: str
    ) -> "TreeModel":
        model_class = (
            GBTRegressionModel
            if spec.family == "gradient_boosting"
            else RandomForestRegressionModel
        )
        return cls(spec, features, model_class.load(f"{folder}/ensemble"))


@dataclass(frozen=True, eq=False)
class ForestModel(TreeModel):
    """A random forest.

    `roots` has one entry per tree: the constant prediction of a root-only tree, or None for the next `ensemble` tree.
    """

    roots: tuple[float | None, ...]

    def _transform(self, vectors: DataFrame, output: str, leaves: str) -> DataFrame:
        scored_df = (
            super()._transform(vectors, output, leaves)
            if self.ensemble
            else vectors.withColumn(output, F.lit(0.0))
        )
        sum_expr = f"{self.roots.count(None)} * {output} + {sql_double(sum(filter(None, self.roots)))}"
        return scored_df.withColumn(output, F.expr(f"({sum_expr}) / {len(self.roots)}"))

    def shortened(self, spec: ModelSpec) -> "ForestModel":
        roots = self.roots[: spec["n_estimators"]]
        return ForestModel(
            spec,
            self.features,
            _combine_trees([self.ensemble], roots.count(None)),
            roots,
        )

    def export(self, folder: str) -> dict:
        return (super().export(folder) if self.ensemble else {}) | {"roots": self.roots}

    @classmethod
    def restore(
        cls, spec: ModelSpec, features: tuple[str, ...], parameters: dict, folder: str
    ) -> "ForestModel":
        roots = tuple(parameters["roots"])
        ensemble = (
            RandomForestRegressionModel.load(f"{folder}/ensemble")
            if None in roots
            else None
        )
        return cls(spec, features, ensemble, roots)


@dataclass(frozen=True, eq=False)
class PenalisedModel(TreeModel):
    """Gradient-boosted trees with L2-regularized leaf values.

    The trees only assign rows to leaves. The predicted fare is `start` plus each tree's entry in `leaf_values`.
    """

    start: float
    leaf_values: Sequence[Sequence[float]]

    def _transform(self, vectors: DataFrame, output: str, leaves: str) -> DataFrame:
        if not self.leaf_values:
            return vectors.withColumn(output, F.lit(self.start))
        # Pass all leaf values as a single literal to avoid one JVM call per leaf.
        lookup = F.from_json(
            F.lit(json.dumps(self.leaf_values)), "array<array<double>>"
        )
        leaf_indices = vector_to_array(F.col(leaves or _LEAVES)).cast("array<int>")
        fare = F.aggregate(
            F.zip_with(lookup, leaf_indices, F.get),
            F.lit(self.start),
            lambda acc, value: acc + value,
        )
        return (
            super()
            ._transform(vectors, "", leaves or _LEAVES)
            .withColumn(output, fare)
            .drop(_LEAVES)
        )

    def shortened(self, spec: ModelSpec) -> "PenalisedModel":
        values = self.leaf_values[: spec["n_estimators"]]
        return replace(
            self,
            spec=spec,
            ensemble=_combine_trees([self.ensemble], len(values)),
            leaf_values=values,
        )

    def extended(
        self, tree: RandomForestRegressionModel, values: Sequence[float]
    ) -> "PenalisedModel":
        ensemble = (
            _combine_trees([self.ensemble, tree], len(self.leaf_values) + 1)
            if self.leaf_values
            else tree
        )
        return replace(self, ensemble=ensemble, leaf_values=[*self.leaf_values, values])

    def residuals(self, vectors: DataFrame) -> DataFrame:
        """Replace the target column with this model's residuals."""
        scored_df = self._transform(vectors, "_fitted", "")
        return scored_df.withColumn(TARGET, F.col(TARGET) - F.col("_fitted")).drop(
            "_fitted"
        )

    def export(self, folder: str) -> dict:
        parameters = {"start": self.start, "leaf_values": self.leaf_values}
        return (super().export(folder) if self.leaf_values else {}) | parameters

    @classmethod
    def restore(
        cls, spec: ModelSpec, features: tuple[str, ...], parameters: dict, folder: str
    ) -> "PenalisedModel":
        ensemble = (
            RandomForestRegressionModel.load(f"{folder}/ensemble")
            if parameters["leaf_values"]
            else None
        )
        return cls(spec, features, ensemble, **parameters)


def _build_tree_params(spec: ModelSpec) -> dict:
    deep_tree_params = {"cacheNodeIds": True, "maxMemoryInMB": DEEP_TREE_MEMORY_MB}
    return (deep_tree_params if spec["max_depth"] > SHALLOW_DEPTH else {}) | {
        "featuresCol": _VECTOR,
        "labelCol": TARGET,
        "weightCol": _WEIGHT,
        "maxDepth": spec["max_depth"],
        "minInstancesPerNode": spec["min_samples_leaf"],
        "maxBins": SPLIT_CANDIDATES,
    }


def _boost(spec: ModelSpec, vectors: DataFrame) -> GBTRegressionModel:
    """Fit gradient-boosted trees. With `early_stopping`, stop at the first tree that increases validation error."""
    # MLlib fits each tree to twice the residuals, so halve the step size to match `learning_rate`.
    boosting_params = {
        "maxIter": spec["n_estimators"],
        "stepSize": spec["learning_rate"] / 2,
    }
    booster = GBTRegressor(seed=SEED, **boosting_params, **_build_tree_params(spec))
    if spec["early_stopping"]:
        booster.setParams(validationIndicatorCol=_HELD_BACK, validationTol=0.0)
        vectors = vectors.withColumn(_HELD_BACK, is_validation_row(vectors))
    return booster.fit(vectors)


def _grow(
    spec: ModelSpec, vectors: DataFrame, seed: int
) -> RandomForestRegressionModel:
    """Fit one tree on all rows, as a single-tree forest because MLlib's decision tree can't subsample features."""
    forest = RandomForestRegressor(
        numTrees=1, bootstrap=False, seed=seed, **_build_tree_params(spec)
    )
    return forest.setFeatureSubsetStrategy(spec.config.get("max_features", "all")).fit(
        vectors
    )


def _compute_leaf_values(
    spec: ModelSpec, tree: RandomForestRegressionModel, residuals_df: DataFrame
) -> tuple[list[float], float]:
    """Return the regularized leaf values and the resulting change in squared error on the validation rows."""
    leaves_df = tree.transform(
        residuals_df, {tree.predictionCol: "", tree.leafCol: _LEAVES}
    )
    by_leaf = leaves_df.groupBy(
        _HELD_BACK, F.get(vector_to_array(F.col(_LEAVES)), 0).cast("int")
    )
    values, error_delta = {}, 0.0
    # Collects at most two rows per leaf. Sorting puts the training aggregates before the validation ones.
    for is_validation, leaf, residual_sum, weight_sum in sorted(
        by_leaf.agg(F.sum(F.col(TARGET) * F.col(_WEIGHT)), F.sum(_WEIGHT)).collect()
    ):
        if is_validation:
            error_delta += values[leaf] * (values[leaf] * weight_sum - 2 * residual_sum)
        else:
            values[leaf] = (
                spec["learning_rate"]
                * residual_sum
                / (weight_sum + spec["l2_regularization"])
            )
    return [values[leaf] for leaf in range(len(values))], error_delta


def _boost_with_penalty(
    spec: ModelSpec, vectors: DataFrame, features: tuple[str, ...]
) -> PenalisedModel:
    """Boost from the target mean, dividing each leaf's residual sum by its weight plus `l2_regularization`.

    MLlib's GBTRegressor has no L2 term, so each round is a separate fit. The penalty doesn't affect split
    selection. With `early_stopping`, training stops at the first tree that would increase validation error.
    """
    vectors = vectors.withColumn(
        _HELD_BACK,
        is_validation_row(vectors) if spec["early_stopping"] else F.lit(False),
    )
    is_training = ~F.col(_HELD_BACK)
    model = PenalisedModel(
        spec,
        features,
        None,
        vectors.filter(is_training).agg(_weighted_mean()).first()[0],
        [],
    )
    for iteration in range(spec["n_estimators"]):
        with cached(model.residuals(vectors)) as residuals_df:
            tree = _grow(spec, residuals_df.filter(is_training), SEED + iteration)
            values, error_delta = _compute_leaf_values(spec, tree, residuals_df)
        if error_delta > 0:
            break
        model = model.extended(tree, values)
    return model


def _bootstrap_sample(vectors: DataFrame, n_trees: int) -> DataFrame:
    """Return a Poisson bootstrap sample per `tree`, deriving each row's count from a hash of its ID and the tree."""
    rate = FOREST_SAMPLE_RATE
    # The probability of sampling a row eight or more times is below double precision.
    cdf = list(
        accumulate(
            math.exp(-rate) * rate**count / math.factorial(count) for count in range(8)
        )
    )
    tree_ids = F.lit(list(range(n_trees)))
    draw = partial(uniform_draw, SEED, ROW_ID, purpose="forest")
    # Spark pushes the first filter down to the scan, so unsampled rows are never shuffled or converted to vectors.
    return (
        vectors.filter(F.exists(tree_ids, lambda tree_id: draw(tree_id) >= cdf[0]))
        .withColumn("tree", F.explode(tree_ids))
        .withColumn("draw", draw("tree"))
        .filter(F.col("draw") >= cdf[0])
        .withColumn(
            "copy",
            F.explode(
                F.filter(F.lit(cdf), lambda threshold: F.col("draw") >= threshold)
            ),
        )
        .select(TARGET, _VECTOR, _WEIGHT, "tree")
    )


def _fit_forest(
    spec: ModelSpec, vectors: DataFrame, features: tuple[str, ...]
) -> ForestModel:
    """Fit a random forest. One scan produces all bootstrap samples, and each tree reads only its own partition.

    A sample too small to split gives a root-only tree that predicts its mean; an empty sample uses the global mean.
    """
    spark = vectors.sparkSession
    mean = _weighted_mean()
    samples_df = scratch_table(
        _bootstrap_sample(vectors, spec["n_estimators"]), partition_by="tree"
    )
    sample_stats = sorted(samples_df.groupBy("tree").agg(F.count("*"), mean).collect())
    roots = [
        (
            vectors.agg(mean).first()[0]
            if len(sample_stats) < spec["n_estimators"]
            else None
        )
    ] * spec["n_estimators"]
    fit_tasks = []
    for tree_id, n_rows, sample_mean in sample_stats:
        roots[tree_id] = sample_mean if n_rows < 2 * spec["min_samples_leaf"] else None
        if roots[tree_id] is None:
            train_df = samples_df.filter(F.col("tree") == tree_id).coalesce(
                choose_partition_count(spark, n_rows)
            )
            fit_tasks.append(partial(_grow, spec, train_df, SEED + tree_id))
    trees = run_concurrently(spark, fit_tasks, get_max_concurrent_fits(spark))
    return ForestModel(spec, features, _combine_trees(trees, len(trees)), tuple(roots))


def fit_trees(
    spec: ModelSpec, vectors: DataFrame, features: Sequence[str]
) -> TreeModel:
    if spec.family == "random_forest":
        return _fit_forest(spec, vectors, tuple(features))
    if spec.penalises_leaves:
        return _boost_with_penalty(spec, vectors, tuple(features))
    ensemble = (
        _boost(spec, vectors)
        if spec.family == "gradient_boosting"
        else _grow(spec, vectors, SEED)
    )
    return TreeModel(spec, tuple(features), ensemble)
