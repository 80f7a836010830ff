"""Test linear models against dense NumPy solutions, and tree models and the neural network on held-out accuracy."""

import itertools
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelens import layout
from farelens.features.sets import ENGINEERED_FEATURES, engineered_set, filter_scorable
from farelens.models import jobs, trees
from farelens.models.linear import LinearModel
from farelens.models.prerequisites import ensure_features
from farelens.models.specs import FAMILY_DEFAULTS, ModelSpec
from farelens.models.store import (
    DEFAULT_MODEL,
    Predictor,
    load_model,
    save_model,
    resolve_served_model,
)
from farelens.models.trainer import Trainer
from farelens.schema import TARGET
from farelens.session import create_local_df
from farelens.sources.tables import DRIFT_MONTH_SETTING
from farelens.sources.zones import ZoneTables
from farelens.workspace import MissingInputError, Workspace
from tests.support import (
    assert_same_rows,
    collect_by_key,
    data_folder,
    make_input_df,
    make_trip,
)

FAST_PARAMS = {"n_estimators": 3, "max_depth": 3, "min_samples_leaf": 2, "nn_epochs": 3}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return Workspace(spark, tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def splits(store, medium):
    """Return the scorable rows of the saved train and test splits as pandas DataFrames sorted by row_id."""
    return [
        filter_scorable(df).toPandas().sort_values("row_id")
        for df in ensure_features(store, medium)
    ]


@pytest.fixture
def toy(spark):
    """Return synthetic data whose fare depends on x, with extra noise, constant and collinear features."""
    columns = (
        "id AS row_id",
        "id % 50 / 10 AS x",
        "hash(id) / 2e9 AS noise",
        "1D AS constant",
        "id % 50 / 5 AS twice",
    )
    return spark.range(601).selectExpr(
        *columns, f"3 + id % 50 / 5 + hash(id, 1) / 4e9 AS {TARGET}"
    )


def build_design_matrix(pdf, features=ENGINEERED_FEATURES):
    return (
        np.column_stack([pdf[list(features)].to_numpy(float), np.ones(len(pdf))]),
        pdf[TARGET].to_numpy(),
    )


def ridge_weights(inputs, targets, alpha):
    penalty = np.sqrt(alpha) * np.eye(inputs.shape[1])[:-1]
    return np.linalg.lstsq(
        np.vstack([inputs, penalty]), np.append(targets, np.zeros(len(penalty)))
    )[0]


def error_ratios(predictions, train_pdf):
    """Return the mean and median absolute error relative to a baseline that predicts the training mean."""
    pdf = predictions.toPandas()
    errors = (pdf.actual - pdf.predicted).abs()
    baseline_errors = (pdf.actual - train_pdf[TARGET].mean()).abs()
    return (
        errors.mean() / baseline_errors.mean(),
        errors.median() / baseline_errors.median(),
    )


def test_least_squares_matches_numpy_with_collinear_features(
    spark, medium, store, splits
):
    fits = collect_by_key(
        jobs.fit_linear_regression(spark, medium, store.root), "feature_set"
    )
    inputs, targets = build_design_matrix(splits[0])
    errors = inputs @ np.linalg.lstsq(inputs, targets)[0] - targets
    assert fits["engineered"][1:5] == pytest.approx(
        (len(errors), np.abs(errors).mean(), errors.std(), len(splits[1]))
    )
    assert fits["engineered"].train_rmse < fits["baseline"].train_rmse


def test_ridge_matches_numpy(spark, medium, store, splits):
    predictions = (
        jobs.fit_ridge_regression(spark, medium, store.root)
        .toPandas()
        .sort_values("row_id")
    )
    expected = build_design_matrix(splits[1])[0] @ ridge_weights(
        *build_design_matrix(splits[0]), alpha=1
    )
    assert predictions.predicted.to_numpy() == pytest.approx(expected, rel=1e-8)


def test_cross_validation_matches_numpy(spark, medium, store, splits):
    trials = jobs.cross_validate_ridge(spark, medium, store.root).collect()
    inputs, targets = build_design_matrix(splits[0])
    for trial in trials:
        fold_metrics = []
        for val_idx in np.array_split(np.arange(len(targets)), 3):
            weights = ridge_weights(
                np.delete(inputs, val_idx, axis=0),
                np.delete(targets, val_idx),
                trial.alpha,
            )
            errors = np.abs(inputs[val_idx] @ weights - targets[val_idx])
            fold_metrics.append(
                (
                    errors.mean(),
                    (errors**2).mean(),
                    (100 * errors / targets[val_idx])[targets[val_idx] >= 1].mean(),
                )
            )
        assert (trial.mae, trial.rmse**2, trial.mape) == pytest.approx(
            np.mean(fold_metrics, axis=0), rel=1e-7
        )
    assert [trial.is_best for trial in trials] == [
        trial.mae == min(other.mae for other in trials) for trial in trials
    ]


def svr_duality_gap(weights, inputs, targets, c, epsilon):
    """Return the SVR objective and an upper bound on its optimality gap."""
    residuals = inputs @ weights - targets
    slack = np.sign(residuals) * np.maximum(np.abs(residuals) - epsilon, 0)
    gradient = weights + 2 * c * inputs.T @ slack
    active_inputs = inputs[np.abs(residuals) > 2 * epsilon]
    hessian = np.eye(len(weights)) + 2 * c * active_inputs.T @ active_inputs
    return (
        weights @ weights / 2 + c * slack @ slack,
        gradient @ np.linalg.solve(hessian, gradient) / 2,
    )


def test_svr_converges_to_optimum(spark, medium, store, splits):
    terms = jobs.fit_linear_svr(spark, medium, store.root).collect()
    assert [term.term for term in terms] == [*ENGINEERED_FEATURES, "intercept"]
    objective, gap = svr_duality_gap(
        np.array([term.coefficient for term in terms]),
        *build_design_matrix(splits[0]),
        1,
        0.1,
    )
    assert (terms[0].n_train, terms[0].objective) == (
        len(splits[0]),
        pytest.approx(objective),
    )
    assert gap < 1e-6 * objective


def test_svr_converges_when_most_rows_are_inside_epsilon_tube(toy):
    model = Trainer(toy, ["x", "noise"]).fit(
        ModelSpec.of("svm", svm_c=50, svm_epsilon=0.6)
    )
    objective, gap = svr_duality_gap(
        model.weights, *build_design_matrix(toy.toPandas(), model.features), 50, 0.6
    )
    assert gap < 1e-4 * objective


def test_decision_tree_predicts_leaf_means_and_respects_min_leaf_size(
    spark, medium, store, splits
):
    predictions = jobs.fit_decision_tree(spark, medium, store.root).toPandas()
    train_pdf = predictions[predictions.split_name == "train"]
    leaf_stats = train_pdf.groupby("leaf_id").actual.agg(["size", "mean"])
    assert (
        len(predictions) == sum(map(len, splits)) and leaf_stats["size"].min() >= 1000
    )
    assert predictions.predicted.to_numpy() == pytest.approx(
        leaf_stats["mean"][predictions.leaf_id].to_numpy()
    )
    assert (
        train_pdf.actual - train_pdf.predicted
    ).std() < 0.85 * train_pdf.actual.std()


def test_random_forest_predictions_stay_within_training_range(
    spark, medium, store, splits
):
    predictions = jobs.fit_random_forest(spark, medium, store.root)
    assert (
        predictions.toPandas()
        .predicted.between(splits[0][TARGET].min(), splits[0][TARGET].max())
        .all()
    )
    assert error_ratios(predictions, splits[0])[0] < 0.8


def test_boosting_beats_mean_baseline_and_ranks_distance_feature_first(
    spark, medium, store, splits
):
    predictions = jobs.fit_gradient_boosting(spark, medium, store.root)
    mean_ratio, median_ratio = error_ratios(predictions, splits[0])
    assert mean_ratio < 0.3 and median_ratio < 0.2

    importances = collect_by_key(
        jobs.permutation_importance(spark, medium, store.root), "feature"
    )
    top_ranked = min(importances.values(), key=lambda row: row.importance_rank)
    assert top_ranked.feature in (
        "trip_distance",
        "haversine_distance",
        "est_base_fare",
        "est_total_fare_without_tolls",
    )
    assert top_ranked.base_r2 == pytest.approx(
        predictions.selectExpr(
            "1 - avg(pow(actual - predicted, 2)) / var_pop(actual)"
        ).first()[0]
    )
    assert (
        len(importances),
        sum(row.in_top for row in importances.values()),
        importances["est_mta_tax"].importance,
    ) == (43, 20, 0)


def test_boosting_reads_hyperparameters_from_config_file(
    spark, medium, store, tmp_path
):
    config_path = tmp_path / "config.json"
    config_path.write_text(
        json.dumps(
            {
                "model_type": "gradient_boosting",
                "n_estimators": 2,
                "max_depth": 1,
                "run_name": "x",
            }
        )
    )
    predictions = jobs.fit_gradient_boosting(
        spark, medium, store.root, str(config_path)
    )
    assert predictions.select("predicted").distinct().count() <= 4


def test_neural_network_beats_mean_baseline_and_predicts_higher_fares_for_longer_trips(
    spark, medium, store, splits
):
    mean_ratio, median_ratio = error_ratios(
        jobs.fit_neural_network(spark, medium, store.root), splits[0]
    )
    assert mean_ratio < 0.3 and median_ratio < 0.2
    trips_df = make_input_df(
        spark,
        "trips",
        [make_trip(miles, trip_distance=float(miles)) for miles in (40, 60, 100)],
    )
    predictor = Predictor.load(store, f"{layout.CANDIDATE_MODELS}/neural_network")
    fares_df = predictor.predict(
        engineered_set(ZoneTables.read(spark, medium)).derive(trips_df)
    ).select("row_id", "predicted")
    assert (np.diff([fare for _, fare in sorted(fares_df.collect())]) > 10).all()


@pytest.mark.parametrize(
    "change",
    [{"nn_activation": "tanh"}, {"nn_batch_size": 8}, {"early_stopping": True}],
)
def test_neural_network_hyperparameter_takes_effect(toy, change):
    default_model, modified_model = (
        Trainer(toy, ["x"]).fit(ModelSpec.of("neural_network", **params))
        for params in ({}, change)
    )
    assert default_model.score(toy).mae != modified_model.score(toy).mae < 0.5


@pytest.mark.parametrize(
    ("family", "setting"),
    [
        ("gradient_boosting", {"l2_regularization": -1}),
        ("gradient_boosting", {"n_estimators": float("inf")}),
        ("neural_network", {"nn_activation": "step"}),
        ("random_forest", {"max_features": "many"}),
        ("ridge", {"alpha": float("nan")}),
    ],
)
def test_model_spec_rejects_invalid_hyperparameter(family, setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        ModelSpec.of(family, **setting)


def test_reused_workspace_reflects_changed_split_boundary(
    spark, small, workspace, configure
):
    jobs.fit_ridge_regression(spark, small, workspace.root)
    configure(DRIFT_MONTH_SETTING, "2025-06")
    assert_same_rows(
        *(
            jobs.fit_ridge_regression(spark, small, workspace_dir)
            for workspace_dir in (workspace.root, None)
        ),
        1e-6,
    )


@pytest.mark.parametrize("family", FAMILY_DEFAULTS)
def test_predictions_are_unchanged_by_repartitioning_and_model_reload(
    toy, workspace, family
):
    spec = ModelSpec.of(family, **FAST_PARAMS)
    features = ["x", "noise", "constant", "twice"]
    model = Trainer(toy, features).fit(spec)
    save_model(workspace, "model", Trainer(toy.repartition(3), features).fit(spec))
    df = toy.withColumn("noise", F.expr("IF(row_id = 0, NULL, noise)"))
    assert_same_rows(load_model(workspace, "model").predict(df), model.predict(df))
    assert [
        row.row_id for row in model.predict(df).where("predicted IS NULL").collect()
    ] == [0]


@pytest.mark.parametrize(
    "family", ["linear_regression", "svm", "decision_tree", "gradient_boosting"]
)
def test_fit_applies_sample_weights(spark, family):
    df = spark.range(400).selectExpr(
        "id AS row_id",
        "1D AS x",
        f"id % 2 * 8D AS {TARGET}",
        "1 + id % 2 * 2 AS weight",
    )
    model = Trainer(df, ["x"], "weight").fit(ModelSpec.of(family, **FAST_PARAMS))
    assert model.predict(df).first().predicted == pytest.approx(6, abs=0.1)


@pytest.mark.parametrize("n_rows", [999, 1001])
def test_boosting_stops_early_only_when_enabled_and_not_improving(spark, n_rows):
    def count_trees(target_expr: str, **params) -> int:
        df = spark.range(n_rows).selectExpr(
            "id AS row_id", "id / 1 AS x", f"{target_expr} AS {TARGET}"
        )
        spec = ModelSpec.of(
            "gradient_boosting",
            n_estimators=6,
            max_depth=2,
            min_samples_leaf=1,
            **params,
        )
        return Trainer(df, ["x"]).fit(spec).ensemble.getNumTrees

    assert (
        count_trees("hash(id) / 1e9", learning_rate=1, early_stopping=True)
        < count_trees("hash(id) / 1e9")
        == 6
    )
    # Each tree reduces the loss by far less than 0.1% here, which still counts as an improvement.
    assert count_trees("id / 1", learning_rate=1e-5, early_stopping=True) == 6


def test_l2_regularization_shrinks_leaf_values_based_on_leaf_weight(spark, workspace):
    df = spark.range(40).selectExpr(
        "id AS row_id", "double(id < 10) AS x", f"IF(id < 10, 8D, 0D) AS {TARGET}"
    )
    spec = ModelSpec.of(
        "gradient_boosting", l2_regularization=20, learning_rate=0.5, **FAST_PARAMS
    )
    save_model(workspace, "penalised", Trainer(df, ["x"], "2").fit(spec))
    model = load_model(workspace, "penalised")
    # The target mean is 2. Leaf weights are 20 and 60, so each round removes 0.5 * 20 / 40 and 0.5 * 60 / 80 of the residuals.
    for n_trees in (3, 1):
        truncated_model = model.shortened(
            ModelSpec.from_config(spec.config | {"n_estimators": n_trees})
        )
        fares = dict(truncated_model.predict(df).select("x", "predicted").collect())
        assert fares == pytest.approx(
            {1.0: 8 - 6 * 0.75**n_trees, 0.0: 2 * 0.625**n_trees}
        )
    assert model.importances() == {"x": 1.0}
    assert ModelSpec.of("gradient_boosting", l2_regularization=0) == ModelSpec.of(
        "gradient_boosting"
    )


def test_regularized_boosting_stops_early_only_when_not_improving(toy):
    def count_trees(feature: str) -> int:
        params = FAST_PARAMS | {
            "max_depth": 8,
            "learning_rate": 0.5,
            "l2_regularization": 1,
            "early_stopping": True,
        }
        return len(
            Trainer(toy, [feature])
            .fit(ModelSpec.of("gradient_boosting", **params))
            .leaf_values
        )

    assert count_trees("noise") < count_trees("x") == 3


@pytest.mark.parametrize("n_rows", [100, 100_000])
def test_bootstrap_samples_one_percent_per_tree_with_replacement(spark, n_rows):
    df = trees.prepare_tree_input(
        spark.range(n_rows).selectExpr("id AS row_id", f"id AS {TARGET}"), [TARGET], "1"
    )
    sample_counts_df = (
        trees._bootstrap_sample(df, 2_000_000 // n_rows).groupBy("tree", TARGET).count()
    )
    n_samples, n_duplicates = sample_counts_df.selectExpr(
        "sum(count)", "count_if(count > 1)"
    ).first()
    assert (n_samples, n_duplicates) == (
        pytest.approx(20_000, rel=0.03),
        pytest.approx(100, rel=0.4),
    )


def test_tree_with_empty_bootstrap_sample_predicts_global_mean(spark):
    df = spark.range(2).selectExpr("id AS row_id", "1D AS x", f"id * 8D AS {TARGET}")
    assert (
        Trainer(df, ["x"])
        .fit(ModelSpec.of("random_forest", **FAST_PARAMS))
        .predict(df)
        .first()
        .predicted
        == 4
    )


def test_random_forest_halves_baseline_error_on_large_dataset(spark, workspace):
    predictions = jobs.fit_random_forest(spark, data_folder("sf0.1"), workspace.root)
    train_pdf = (
        workspace.read(layout.feature_table(layout.ENGINEERED, "train"))
        .select(TARGET)
        .toPandas()
    )
    assert len(train_pdf) >= 200_000 and error_ratios(predictions, train_pdf)[0] < 0.5


@pytest.mark.parametrize("family", ["random_forest", "gradient_boosting"])
def test_shared_fit_scores_match_independent_fit(toy, family):
    trainer = Trainer(toy, ["x", "noise"])
    small_spec, large_spec = (
        ModelSpec.of(family, **FAST_PARAMS | {"n_estimators": n_trees, "max_depth": 2})
        for n_trees in (2, 4)
    )
    shared_scores = trainer.cross_validate([small_spec, large_spec])
    assert (
        shared_scores[large_spec].mae
        != shared_scores[small_spec].mae
        == pytest.approx(trainer.cross_validate([small_spec])[small_spec].mae)
    )


def test_expand_search_spaces_flags_selected_trials(spark, small):
    selected_counts_df = (
        jobs.expand_search_spaces(spark, small)
        .where("selected")
        .groupBy("space_name")
        .count()
    )
    assert (
        dict(selected_counts_df.collect()).items()
        >= {"wide": 20, "ridge": 3, "gradient_boosting": 4}.items()
    )


def test_served_model_falls_back_from_configured_to_tuned_to_default(workspace):
    model = LinearModel(ModelSpec.of("ridge"), ("x",), np.ones(2))
    assert resolve_served_model(workspace) == DEFAULT_MODEL
    with pytest.raises(MissingInputError):
        load_model(workspace, DEFAULT_MODEL)
    for name in ("tuned_svm", "tuned_ridge"):
        save_model(workspace, f"{layout.TUNED_MODELS}/{name}", model)
    workspace.write_json(f"{layout.TUNED_MODELS}/tuned_half_saved/model.json", {})
    workspace.files.write_text(workspace.path(layout.BEST_CONFIG), '{"model_type": "sv')
    assert resolve_served_model(workspace).endswith("tuned_ridge")
    workspace.write_json(layout.BEST_CONFIG, {"model_type": "svm"})
    assert resolve_served_model(workspace).endswith("tuned_svm")


def test_first_folds_get_the_remainder_rows(spark):
    trainer = Trainer(
        create_local_df(
            spark, [(n,) for n in (70, -5, 10**12, 3, 9, 11, 12, 8)], "row_id long"
        ),
        [],
    )
    fold_assignments = sorted(trainer.rows.select("row_id", trainer.fold).collect())
    assert [fold for _, fold in fold_assignments] == [0, 0, 0, 1, 1, 1, 2, 2]


def test_tuning_sample_has_requested_size_and_one_quota_per_stratum(spark, small):
    sample = jobs.stratified_tuning_sample(spark, small, size=500).toPandas()
    assert sample.row_id.nunique() == len(sample) == 500
    assert (sample.groupby(["pickup_hour", "day_of_week"]).quota.nunique() == 1).all()
