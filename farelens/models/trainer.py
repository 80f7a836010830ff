"""Train and cross-validate models of any family on a single feature DataFrame."""

import logging
import math
import threading
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property, partial
from itertools import accumulate
from statistics import fmean

import numpy as np
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.models.base import FareModel, Scores, score_models
from farelens.models.binning import BinnedRows, bin_rows
from farelens.models.boosting import boost, benefits_from_binning
from farelens.models.linear import fit_linear_models, score_by_group
from farelens.models.network import fit_network
from farelens.models.resources import get_max_concurrent_fits, choose_partition_count
from farelens.models.specs import LINEAR_FAMILIES, TREE_FAMILIES, ModelSpec
from farelens.models.trees import TreeModel, fit_trees, prepare_tree_input
from farelens.operators.ordering import values_at_ranks
from farelens.schema import ROW_ID
from farelens.scratch import checkpoint
from farelens.session import run_concurrently

logger = logging.getLogger(__name__)

FOLDS = 3

FoldScores = dict[tuple[ModelSpec, int], Scores]


def _group_by_shared_fit(specs: Iterable[ModelSpec]) -> list[list[ModelSpec]]:
    """Group specs that differ only in `n_estimators`, largest first, so the rest can reuse its leading trees."""
    groups = defaultdict(list)
    for spec in sorted(specs, key=lambda spec: -spec.config.get("n_estimators", 0)):
        groups[ModelSpec.from_config(spec.config | {"n_estimators": 1})].append(spec)
    return list(groups.values())


def _mean_over_folds(fold_scores: Sequence[Scores]) -> Scores:
    if any(fold.mae is None or not math.isfinite(fold.rmse) for fold in fold_scores):
        return Scores()
    return Scores(
        n_trips=sum(fold.n_trips for fold in fold_scores),
        rmse=math.sqrt(fmean(fold.rmse**2 for fold in fold_scores)),
        mae=fmean(fold.mae for fold in fold_scores),
        mape=fmean(fold.mape or 0.0 for fold in fold_scores),
    )


class Trainer:
    """Fits models on scaled features, preparing each input format once and reusing it across models.

    `weight` is a column name or SQL expression giving each row's sample weight in the loss.
    """

    def __init__(self, df: DataFrame, features: Sequence[str], weight: str = "1"):
        self.rows = df
        self.features = tuple(features)
        self.weight = weight
        self._stored: DataFrame | None = None
        self._stored_lock = threading.Lock()
        self._bins: dict[int | None, BinnedRows] = {}
        self._bins_locks = {
            holdout_fold: threading.Lock() for holdout_fold in (None, *range(FOLDS))
        }

    @cached_property
    def n_rows(self) -> int:
        return self.rows.count()

    @cached_property
    def fold(self) -> Column:
        """Each row's fold index. Folds are contiguous row ID ranges; any remainder adds a row to the first folds."""
        end_ranks = accumulate(
            self.n_rows // FOLDS + (fold_id < self.n_rows % FOLDS)
            for fold_id in range(FOLDS - 1)
        )
        last_ids = values_at_ranks(self.rows, ROW_ID, list(end_ranks))
        return F.expr(
            " + ".join(f"IF({ROW_ID} > {last_id}, 1, 0)" for last_id in last_ids)
        )

    def fit(self, spec: ModelSpec) -> FareModel:
        if spec.family in LINEAR_FAMILIES:
            return self.fit_linear([spec])[0]
        return self._fit_iteratively(spec, None)

    def fit_linear(self, specs: Sequence[ModelSpec]) -> list[FareModel]:
        """Fit several linear models in a single scan of the data."""
        return fit_linear_models(
            [(spec, None) for spec in specs], self.rows, self.features, self.weight
        )

    def cross_validate(self, specs: Iterable[ModelSpec]) -> dict[ModelSpec, Scores]:
        """Return the mean holdout errors for each distinct spec.

        A spec that can't be fitted gets empty scores. Cluster failures are raised rather than attributed to a spec.
        """
        spark = self.rows.sparkSession
        unique_specs = list(dict.fromkeys(specs))
        if self.n_rows < FOLDS:
            return dict.fromkeys(unique_specs, Scores())
        linear_specs = [spec for spec in unique_specs if spec.family in LINEAR_FAMILIES]
        groups = _group_by_shared_fit(
            spec for spec in unique_specs if spec not in linear_specs
        )
        # Schedule gradient boosting first because it takes the longest.
        groups.sort(key=lambda group: group[0].family != "gradient_boosting")
        tasks = [partial(self._hold_out_linear, linear_specs, self.fold)]
        if binned_groups := [
            group for group in groups if benefits_from_binning(group[0], self.n_rows)
        ]:
            tasks += [
                partial(self._hold_out_binned, binned_groups, fold_id)
                for fold_id in range(FOLDS)
            ]
        unbinned_groups = [group for group in groups if group not in binned_groups]
        tasks += [
            partial(self._hold_out, group, fold_id)
            for group in unbinned_groups
            for fold_id in range(FOLDS)
        ]
        scores = defaultdict(Scores)
        for task_scores in run_concurrently(
            spark, tasks, get_max_concurrent_fits(spark)
        ):
            scores |= task_scores
        return {
            spec: _mean_over_folds([scores[spec, fold_id] for fold_id in range(FOLDS)])
            for spec in unique_specs
        }

    def _hold_out_linear(self, specs: Sequence[ModelSpec], fold: Column) -> FoldScores:
        """Cross-validate linear specs in shared passes. If the solver fails, retry each spec to isolate the failure."""
        if not (
            fits := [(spec, fold_id) for spec in specs for fold_id in range(FOLDS)]
        ):
            return {}
        try:
            models = fit_linear_models(
                fits, self.rows, self.features, self.weight, fold
            )
        except np.linalg.LinAlgError as error:
            if len(specs) > 1:
                return {
                    fit: scores
                    for spec in specs
                    for fit, scores in self._hold_out_linear([spec], fold).items()
                }
            logger.warning("Could not fit %s: %s", specs[0].config, error)
            return {}
        scores = score_by_group(models, self.rows, fold)
        return {
            (spec, holdout_fold): scores[holdout_fold][index]
            for index, (spec, holdout_fold) in enumerate(fits)
        }

    def _hold_out(self, group: Sequence[ModelSpec], fold_id: int) -> FoldScores:
        try:
            largest_model = self._fit_iteratively(group[0], fold_id)
        except (IllegalArgumentException, ValueError) as error:
            logger.warning("Could not fit %s: %s", group[0].config, error)
            return {}
        return self._score_on_fold(largest_model, group, fold_id)

    def _hold_out_binned(
        self, groups: Sequence[Sequence[ModelSpec]], fold_id: int
    ) -> FoldScores:
        """Fit all groups in shared passes over the binned data and score them on the holdout fold."""
        models = self._boost_binned([group[0] for group in groups], fold_id)
        scores = {}
        for largest_model, group in zip(models, groups):
            scores |= self._score_on_fold(largest_model, group, fold_id)
        return scores

    def _score_on_fold(
        self, largest_model: FareModel, group: Sequence[ModelSpec], fold_id: int
    ) -> FoldScores:
        models = [largest_model, *(largest_model.shortened(spec) for spec in group[1:])]
        scores = score_models(models, self.rows.filter(self.fold == fold_id))
        return {
            (spec, fold_id): spec_scores for spec, spec_scores in zip(group, scores)
        }

    def _fit_iteratively(self, spec: ModelSpec, holdout_fold: int | None) -> FareModel:
        if not self.n_rows:
            raise ValueError(f"There are no rows to fit {spec.family} on")
        if benefits_from_binning(spec, self.n_rows):
            return self._boost_binned([spec], holdout_fold)[0]
        is_training = self._outside(holdout_fold)
        if spec.family in TREE_FAMILIES:
            # A random forest scans its input once and materializes only its bootstrap samples.
            vectors = (
                self._vectors()
                if spec.family == "random_forest"
                else self._stored_vectors()
            )
            return fit_trees(spec, vectors.filter(is_training), self.features)
        return fit_network(
            spec,
            self.rows.filter(is_training),
            self._in_random_layout,
            self.features,
            self.weight,
        )

    def _outside(self, holdout_fold: int | None) -> Column:
        return F.lit(True) if holdout_fold is None else self.fold != holdout_fold

    def _boost_binned(
        self, specs: Sequence[ModelSpec], holdout_fold: int | None
    ) -> list[TreeModel]:
        ensembles = boost(specs, self._binned(holdout_fold))
        return [
            TreeModel.of(spec, self.features, ensemble)
            for spec, ensemble in zip(specs, ensembles)
        ]

    def _binned(self, holdout_fold: int | None) -> BinnedRows:
        """Return the binned training rows, cached per holdout fold.

        Sums don't depend on partitioning or row order, so only the IDs are shuffled, to sample the bin edges.
        """
        with self._bins_locks[holdout_fold]:
            if holdout_fold not in self._bins:
                train_df = self.rows.filter(self._outside(holdout_fold))
                ids_df = self._in_random_layout(train_df.select(ROW_ID))
                self._bins[holdout_fold] = bin_rows(
                    train_df, ids_df, self.features, self.weight
                )
            return self._bins[holdout_fold]

    def _in_random_layout(self, df: DataFrame) -> DataFrame:
        repartitioned_df = df.repartition(
            choose_partition_count(df.sparkSession, self.n_rows), ROW_ID
        )
        return repartitioned_df.sortWithinPartitions(F.xxhash64(ROW_ID), ROW_ID)

    def _vectors(self) -> DataFrame:
        return prepare_tree_input(
            self._in_random_layout(self.rows), self.features, self.weight
        )

    def _stored_vectors(self) -> DataFrame:
        """Return the checkpointed feature vectors, shuffled deterministically by row ID.

        Seeded sampling depends on partitioning and row order, so this makes fits reproducible regardless of the
        input file layout. The checkpoint avoids recomputation during the many training passes if an executor is lost.
        """
        with self._stored_lock:
            if self._stored is None:
                self._stored = checkpoint(self._vectors())
            return self._stored
