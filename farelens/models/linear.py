"""Linear fare models, fitted from cross-product (Gram) matrices aggregated by Spark.

Each matrix has one row and column for every feature, the intercept and the target. Its size is independent of
the number of trips, and matrices are additive across folds or months, so a single pass supports any number of
penalties, folds and recency weights.
"""

import math
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.errors import MIN_PERCENT_ERROR_DENOMINATOR
from farelens.functions.numeric import sql_double
from farelens.models.base import FareModel, Scores
from farelens.models.specs import ModelSpec
from farelens.operators.array_sums import (
    Sums,
    repeated_sums,
    sum_over_blocks,
    sum_over_tasks,
    total_per_group,
)
from farelens.schema import TARGET

# Without regularisation, singular values below this fraction of the largest are treated as exact collinearity.
DEPENDENCY_CUTOFF = 1e-13
MAX_NEWTON_STEPS = 2000
# Newton's method converges when the expected relative decrease in the objective falls below this value.
NEWTON_TOLERANCE = 1e-7


@dataclass(frozen=True, eq=False)
class LinearModel(FareModel):
    """Linear model whose `weights` hold one coefficient per feature, followed by the intercept."""

    weights: np.ndarray

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        terms = (
            f"{sql_double(weight)} * {name}"
            for weight, name in zip(self.weights, (*self.features, "1"))
        )
        return df.withColumn(output_col, F.expr(" + ".join(terms)))

    def importances(self) -> dict[str, float]:
        return dict(zip(self.features, np.abs(self.weights).tolist()))

    def export(self, model_dir: str) -> dict:
        return {"weights": self.weights.tolist()}

    @classmethod
    def restore(
        cls,
        spec: ModelSpec,
        features: tuple[str, ...],
        parameters: dict,
        model_dir: str,
    ) -> "LinearModel":
        return cls(spec, features, np.array(parameters["weights"]))


def _sum_cross_products(aggregate: Sums, n_features: int) -> dict[int, np.ndarray]:
    def compute_gram(_: int, block: np.ndarray) -> np.ndarray:
        weighted = block[:, :-1] * np.sqrt(block[:, -1:])
        return weighted.T @ weighted

    sums = aggregate(partial(total_per_group, compute_gram))
    return {
        group_id: flat_gram.reshape(n_features + 2, -1)
        for group_id, flat_gram in sums.items()
    }


def compute_cross_products(
    df: DataFrame,
    features: Sequence[str],
    weight: str = "1",
    group: Column | None = None,
) -> dict[int, np.ndarray]:
    """Return the weighted cross-product matrix for each group."""
    return _sum_cross_products(
        partial(sum_over_tasks, df, [*features, "1", TARGET, weight], group=group),
        len(features),
    )


def solve(
    gram: np.ndarray, penalty: float = 0.0, intercept_penalty: float | None = 0.0
) -> np.ndarray:
    """Return the weights that minimise the sum of squared errors plus an L2 penalty.

    An `intercept_penalty` of None fixes the intercept at 0.
    """
    n_features = len(gram) - 2
    penalties = [penalty] * n_features + (
        [] if intercept_penalty is None else [intercept_penalty]
    )
    size = len(penalties)
    hessian = gram[:size, :size] + np.diag(penalties)
    if not np.isfinite(hessian).all():
        raise np.linalg.LinAlgError(
            "The penalty or the features are too large to solve for"
        )
    norms = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1.0))
    cutoff = np.finfo(float).eps if penalty else DEPENDENCY_CUTOFF
    scaled_weights, *_ = np.linalg.lstsq(
        hessian / np.outer(norms, norms), gram[:size, -1] / norms, rcond=cutoff
    )
    return np.pad(scaled_weights / norms, (0, n_features + 1 - size))


def _solve_for_spec(spec: ModelSpec, gram: np.ndarray) -> np.ndarray:
    if spec.family == "svm":
        penalty = 1 / (2 * spec["svm_c"])
        return solve(gram, penalty, penalty)
    if spec.family == "ridge":
        return solve(gram, spec["alpha"])
    return solve(gram, intercept_penalty=0.0 if spec["fit_intercept"] else None)


class _SupportVectorSolver:
    """Newton solver for linear SVR, minimising ||w||^2 / 2 plus C times the squared epsilon-insensitive loss.

    For a fixed active set (the rows outside the epsilon tube), this is ridge regression on targets shifted by
    epsilon. Each iteration solves that problem for the current set, halving the step if the objective increases.
    """

    def __init__(self, spec: ModelSpec, held_out: int | None, start: np.ndarray):
        self.spec, self.held_out = spec, held_out
        self.best = self.trial = start
        self.objective = math.inf
        self.done = False

    def advance(self, gram: np.ndarray, loss: float) -> None:
        objective = self.trial @ self.trial / 2 + self.spec["svm_c"] * loss
        if objective > self.objective:
            self.trial = (self.trial + self.best) / 2
            self.done = objective - self.objective <= NEWTON_TOLERANCE**2 * objective
            return
        self.best, self.objective = self.trial, objective
        self.trial = _solve_for_spec(self.spec, gram)
        step = self.trial - self.best
        expected_decrease = (
            step @ step / 2 + self.spec["svm_c"] * step @ gram[:-1, :-1] @ step
        )
        self.done = expected_decrease <= NEWTON_TOLERANCE * objective


def _step_solvers(
    solvers: Sequence[_SupportVectorSolver], aggregate: Sums, n_features: int
) -> None:
    """Advance every solver by one Newton step in a single pass over the data."""
    size = n_features + 2
    trials = [
        (solver.trial, solver.spec["svm_epsilon"], solver.held_out)
        for solver in solvers
    ]

    def compute_active_set_sums(group: int, block: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(trials), size * size + 1))
        for index, (weights, epsilon, held_out) in enumerate(trials):
            if group != held_out:
                residuals = block[:, -2] - block[:, :-2] @ weights
                slack = np.maximum(np.abs(residuals) - epsilon, 0)
                sqrt_sample_weights = np.sqrt(block[:, -1]) * (slack > 0)
                weighted = block[:, :-1] * sqrt_sample_weights[:, None]
                weighted[:, -1] -= epsilon * np.sign(residuals) * sqrt_sample_weights
                sums[index] = np.append(weighted.T @ weighted, block[:, -1] @ slack**2)
        return sums

    totals = sum(aggregate(partial(total_per_group, compute_active_set_sums)).values())
    for solver, solver_sums in zip(solvers, totals.reshape(len(solvers), -1)):
        solver.advance(solver_sums[:-1].reshape(size, size), solver_sums[-1])


def _solve_all(
    spec_folds: Sequence[tuple[ModelSpec, int | None]], aggregate: Sums, n_features: int
) -> list[np.ndarray]:
    gram_by_fold = _sum_cross_products(aggregate, n_features)
    zero_gram = np.zeros((n_features + 2,) * 2)
    solutions = [
        _solve_for_spec(
            spec,
            sum(
                (gram for fold_id, gram in gram_by_fold.items() if fold_id != held_out),
                zero_gram,
            ),
        )
        for spec, held_out in spec_folds
    ]
    solvers = {
        index: _SupportVectorSolver(spec, held_out, solutions[index])
        for index, (spec, held_out) in enumerate(spec_folds)
        if spec.family == "svm" and gram_by_fold
    }
    for _ in range(MAX_NEWTON_STEPS):
        unconverged = [solver for solver in solvers.values() if not solver.done]
        if not unconverged:
            break
        _step_solvers(unconverged, aggregate, n_features)
    for index, solver in solvers.items():
        solutions[index] = solver.best
    return solutions


def fit_linear_models(
    spec_folds: Sequence[tuple[ModelSpec, int | None]],
    df: DataFrame,
    features: Sequence[str],
    weight: str = "1",
    fold: Column | None = None,
) -> list[LinearModel]:
    """Fit one model per (spec, held-out fold) pair, using all rows when the held-out fold is None.

    All fits share each pass, and the input is read once regardless of how many iterations an SVR model needs.
    """
    columns = [*features, "1", TARGET, weight]
    if any(spec.family == "svm" for spec, _ in spec_folds):
        aggregation_context = repeated_sums(df, columns, group=fold)
    else:
        aggregation_context = nullcontext(
            partial(sum_over_tasks, df, columns, group=fold)
        )
    with aggregation_context as aggregate:
        solutions = _solve_all(spec_folds, aggregate, len(features))
    return [
        LinearModel(spec, tuple(features), weights)
        for (spec, _), weights in zip(spec_folds, solutions)
    ]


def support_vector_objective(model: LinearModel, df: DataFrame) -> tuple[int, float]:
    """Return the row count and the model's SVR objective evaluated on `df`."""
    slack_expr = f"greatest(abs({TARGET} - predicted) - {sql_double(model.spec['svm_epsilon'])}, 0)"
    n_rows, loss = (
        model.predict(df)
        .selectExpr("count(*)", f"coalesce(sum(pow({slack_expr}, 2)), 0)")
        .first()
    )
    return n_rows, float(model.weights @ model.weights / 2 + model.spec["svm_c"] * loss)


def score_by_group(
    models: Sequence[LinearModel], df: DataFrame, group: Column
) -> dict[int, list[Scores]]:
    """Compute error metrics for each model and group, using one matrix multiplication per batch."""
    weights = np.column_stack([model.weights for model in models])

    def sum_errors(_: int, block: np.ndarray) -> np.ndarray:
        actual = block[:, -1:]
        errors = np.abs(block[:, :-1] @ weights - actual)
        pct_mask = actual[:, 0] >= MIN_PERCENT_ERROR_DENOMINATOR
        pct_errors = 100 * errors[pct_mask] / actual[pct_mask]
        sums = (
            len(block),
            (errors**2).sum(axis=0),
            errors.sum(axis=0),
            pct_mask.sum(),
            pct_errors.sum(axis=0),
        )
        return np.column_stack(np.broadcast_arrays(*sums))

    sums = sum_over_blocks(df, [*models[0].features, "1", TARGET], sum_errors, group)
    return {
        group_id: [
            Scores(
                int(n),
                math.sqrt(squared_sum / n),
                abs_sum / n,
                pct_sum / n_pct if n_pct else None,
            )
            for n, squared_sum, abs_sum, n_pct, pct_sum in group_sums.reshape(
                len(models), -1
            ).tolist()
        ]
        for group_id, group_sums in sums.items()
    }
