"""Jobs that fit, tune and explain individual fare models. Test rows are never used for training."""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens import layout
from farelens.features.sets import (
    BASELINE_FEATURES,
    ENGINEERED_FEATURES,
    baseline_set,
    filter_trainable,
    read_features,
    filter_scorable,
)
from farelens.files import FileSystemClient
from farelens.functions.numeric import double_literal
from farelens.models import importance, tuning
from farelens.models.base import FareModel
from farelens.models.linear import support_vector_objective
from farelens.models.prerequisites import ensure_default_model, ensure_features
from farelens.models.specs import CANDIDATES, SEED, ModelSpec
from farelens.models.store import DEFAULT_MODEL, require_unseen_months, save_trained
from farelens.models.trainer import Trainer
from farelens.operators.sampling import stratified_sample
from farelens.operators.stacking import stack_tables
from farelens.quality.cleaning import clean_train
from farelens.schema import ROW_ID, TARGET
from farelens.session import create_local_df, run_concurrently
from farelens.sources.tables import open_workspace, read_table
from farelens.workspace import Workspace

RIDGE_PENALTIES = (0.1, 1.0, 10.0, 100.0)
_ACTUAL = f"{TARGET} AS actual"


def _fit_and_save(
    workspace: Workspace, spec: ModelSpec, train_df: DataFrame
) -> FareModel:
    model = Trainer(train_df, ENGINEERED_FEATURES).fit(spec)
    save_trained(workspace, f"{layout.CANDIDATE_MODELS}/{spec.family}", model)
    return model


def _fit_and_predict(workspace: Workspace, data_dir: str, spec: ModelSpec) -> DataFrame:
    train_df, test_df = ensure_features(workspace, data_dir)
    return (
        _fit_and_save(workspace, spec, train_df)
        .predict(filter_scorable(test_df))
        .selectExpr(ROW_ID, _ACTUAL, "predicted")
    )


def fit_linear_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save least-squares models on baseline and engineered features, and return their errors for comparison."""
    workspace = open_workspace(spark, data_dir, output_dir)

    def fit_and_evaluate(feature_set: str, features: Sequence[str]) -> tuple:
        train_df, test_df = ensure_features(workspace, data_dir, name=feature_set)
        model = Trainer(train_df, features).fit(CANDIDATES["linear_regression"])
        save_trained(
            workspace,
            f"{layout.candidate_models(feature_set)}/{model.spec.family}",
            model,
            feature_set,
        )
        train_scores, test_scores = run_concurrently(
            spark,
            [
                partial(model.score, train_df),
                partial(model.score, filter_scorable(test_df)),
            ],
        )
        return (
            feature_set,
            train_scores.n_trips,
            train_scores.mae,
            train_scores.rmse,
            test_scores.n_trips,
            test_scores.mae,
            test_scores.rmse,
        )

    fit_tasks = [
        partial(fit_and_evaluate, layout.BASELINE, BASELINE_FEATURES),
        partial(fit_and_evaluate, layout.ENGINEERED, ENGINEERED_FEATURES),
    ]
    schema = """feature_set string, n_train bigint, train_mae double, train_rmse double,
                n_test bigint, test_mae double, test_rmse double"""
    return create_local_df(spark, run_concurrently(spark, fit_tasks), schema)


def fit_ridge_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a ridge model with penalty 1, and return predictions for all scorable test trips."""
    return _fit_and_predict(
        open_workspace(spark, data_dir, output_dir), data_dir, ModelSpec.of("ridge")
    )


def fit_linear_svr(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a linear support vector regressor with an epsilon of ten cents, and return its coefficients."""
    workspace = open_workspace(spark, data_dir, output_dir)
    (train_df,) = ensure_features(workspace, data_dir, ["train"])
    model = _fit_and_save(workspace, CANDIDATES["svm"], train_df)
    n_train, objective = support_vector_objective(model, train_df)
    terms = zip((*model.features, "intercept"), model.weights.tolist())
    rows = [(term, coefficient, n_train, objective) for term, coefficient in terms]
    return create_local_df(
        spark, rows, "term string, coefficient double, n_train bigint, objective double"
    )


def fit_decision_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a regression tree, and return the leaf ID and prediction of each training and scorable test trip."""
    workspace = open_workspace(spark, data_dir, output_dir)
    train_df, test_df = ensure_features(workspace, data_dir)
    model = _fit_and_save(workspace, CANDIDATES["decision_tree"], train_df)
    predictions_df = model.predict(
        stack_tables(
            {"train": train_df, "test": filter_scorable(test_df)}, "split_name"
        ),
        leaves="leaves",
    )
    leaf_id = F.get(vector_to_array(F.col("leaves")), 0).cast("int").alias("leaf_id")
    return predictions_df.select(
        ROW_ID, "split_name", F.expr(_ACTUAL), leaf_id, "predicted"
    )


def fit_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a random forest of 20 trees, and return predictions for all scorable test trips."""
    return _fit_and_predict(
        open_workspace(spark, data_dir, output_dir),
        data_dir,
        CANDIDATES["random_forest"],
    )


def fit_gradient_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config_path: str | None = None,
) -> DataFrame:
    """Fit and save gradient-boosted trees (the default serving model), and return predictions for scorable test trips.

    `config_path` points to a JSON file of hyperparameter overrides, such as the best config from a search.
    """
    overrides = (
        json.loads(FileSystemClient(spark, config_path).read_text(config_path))
        if config_path
        else {}
    )
    spec = ModelSpec.of("gradient_boosting", **overrides)
    return _fit_and_predict(open_workspace(spark, data_dir, output_dir), data_dir, spec)


def fit_neural_network(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a network with one hidden layer of 32 ReLU units, and return predictions for scorable test trips."""
    return _fit_and_predict(
        open_workspace(spark, data_dir, output_dir),
        data_dir,
        ModelSpec.of("neural_network"),
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank features by the drop in the boosted model's test R-squared when each is permuted across all test trips."""
    workspace = open_workspace(spark, data_dir, output_dir)
    ensure_features(workspace, data_dir)
    default_model = ensure_default_model(workspace, data_dir)
    require_unseen_months(workspace, DEFAULT_MODEL)
    test_df = filter_scorable(
        read_features(workspace, "test", under=default_model.scaler)
    )
    result = importance.permute_features(default_model.model, test_df)
    return importance.rank_features(spark, result.importances).select(
        "feature",
        F.lit(result.n_trips).cast("long").alias("n_trips"),
        double_literal(result.base_r2).alias("base_r2"),
        "importance",
        "importance_rank",
        (F.col("importance_rank") <= importance.TOP_FEATURES).alias("in_top"),
    )


def stratified_tuning_sample(
    spark: SparkSession, data_dir: str, size: int | None = 2000, seed: int = SEED
) -> DataFrame:
    """Return a reproducible tuning sample of an exact size, stratified by hour and weekday."""
    trips_df = filter_trainable(
        baseline_set().derive(clean_train(read_table(spark, data_dir, "trips")))
    )
    return stratified_sample(
        trips_df.select(ROW_ID, *tuning.TUNING_STRATA),
        tuning.TUNING_STRATA,
        size,
        seed,
        ROW_ID,
    )


def expand_search_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand every search space into its hyperparameter combinations and flag those selected for tuning."""
    return tuning.expand_spaces(read_table(spark, data_dir, "param_space")).drop(
        "settings"
    )


def cross_validate_ridge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alphas: Sequence[float] = RIDGE_PENALTIES,
) -> DataFrame:
    """Choose the ridge penalty by three-fold cross-validation on the whole training set."""
    (train_df,) = ensure_features(
        open_workspace(spark, data_dir, output_dir), data_dir, ["train"]
    )
    trainer = Trainer(train_df, ENGINEERED_FEATURES)
    trials = tuning.run_trials(
        trainer, [{"model_type": "ridge", "alpha": float(alpha)} for alpha in alphas]
    )
    best = tuning.best_trial(trials)
    rows = [
        (
            trial_number,
            trial.config["alpha"],
            trainer.n_rows,
            *trial.scores.metrics.values(),
            trial is best,
        )
        for trial_number, trial in enumerate(trials, 1)
    ]
    schema = "trial int, alpha double, n_rows bigint, mae double, rmse double, mape double, is_best boolean"
    return create_local_df(spark, rows, schema)
