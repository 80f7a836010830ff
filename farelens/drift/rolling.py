"""Backtesting of monthly model evaluation, with retraining triggered by performance degradation."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.drift.remedies import RECENCY_WEIGHT
from farelens.models.linear import (
    LinearModel,
    compute_cross_products,
    score_by_group,
    solve,
)
from farelens.models.specs import ModelSpec
from farelens.schema import FILE_MONTH

MAX_ERROR_RATIO = 1.1


@dataclass(frozen=True)
class MonthlyResult:
    """The active model's performance for one month, and whether it triggered retraining."""

    file_month: str
    n_trips: int
    model_version: int
    ref_mae: float
    mae: float
    retrained: bool


def _fit_candidate_models(
    monthly_cross_products: Iterable[np.ndarray], features: Sequence[str]
) -> list[LinearModel]:
    """Fit one ridge model per month on an expanding window, upweighting the latest month."""
    spec = ModelSpec.of("ridge")
    models = []
    running_total = 0.0
    for cross_products in monthly_cross_products:
        weighted_total = (
            running_total + RECENCY_WEIGHT * cross_products
            if models
            else cross_products
        )
        models.append(
            LinearModel(spec, tuple(features), solve(weighted_total, spec["alpha"]))
        )
        running_total = running_total + cross_products
    return models


def backtest_retraining(
    df: DataFrame, features: Sequence[str], months: Sequence[str]
) -> tuple[list[MonthlyResult], list[LinearModel]]:
    """Backtest a ridge model over sorted `months`. Return results after the first month, and the model versions.

    A month's candidate model doesn't depend on earlier retraining decisions. One pass therefore computes the
    cross products for all candidates, and a second scores every candidate on every month. Decisions are made
    from those scores, which avoids two passes per month.
    """
    month_index = (
        F.array_position(F.lit(list(months)).cast("array<string>"), F.col(FILE_MONTH))
        - 1
    )
    cross_products_by_month = dict(
        sorted(compute_cross_products(df, features, group=month_index).items())
    )
    if not cross_products_by_month:
        return [], []
    candidates = _fit_candidate_models(cross_products_by_month.values(), features)
    scores = score_by_group(candidates, df, month_index)

    first_month, *later_months = cross_products_by_month
    promoted_indices = [0]
    ref_mae = scores[first_month][0].mae
    results = []
    for candidate_index, month in enumerate(later_months, 1):
        version = len(promoted_indices) - 1
        metrics = scores[month][promoted_indices[-1]]
        retrained = metrics.mae > MAX_ERROR_RATIO * ref_mae
        results.append(
            MonthlyResult(
                months[month], metrics.n_trips, version, ref_mae, metrics.mae, retrained
            )
        )
        if retrained:
            promoted_indices.append(candidate_index)
            ref_mae = scores[month][candidate_index].mae
    return results, [candidates[index] for index in promoted_indices]
