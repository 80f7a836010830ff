"""Drift detection and mitigation jobs."""

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens import layout
from farelens.drift import monthly, raw_features, remedies, rolling
from farelens.drift.decision import (
    DROP_FEATURES,
    REWEIGHT_RETRAIN,
    Thresholds,
    decide,
    score_columns,
)
from farelens.drift.monthly import REFERENCE_MONTH
from farelens.evaluation.prediction_log import (
    CHAMPION,
    logged_errors,
    filter_to_trip_id_range,
)
from farelens.evaluation.summaries import compare_periods
from farelens.features import sets
from farelens.features.sets import ENGINEERED_FEATURES
from farelens.functions.errors import absolute_error
from farelens.models.specs import CANDIDATES, DEFAULT_FAMILY
from farelens.models.store import (
    DEFAULT_MODEL,
    Predictor,
    has_model,
    require_unseen_months,
    save_model,
)
from farelens.models.trainer import Trainer
from farelens.operators.stacking import stack_tables
from farelens.operators.two_sample import sketched_ks
from farelens.quality.cleaning import (
    clean_for_training,
    clean_test,
    clean_train,
    drift_slices,
)
from farelens.schema import DISTANCE, FILE_MONTH, PICKUP_ZONE, ROW_ID, TARGET
from farelens.scratch import scratch_table
from farelens.serving.scoring import TripScorer
from farelens.session import create_local_df, run_concurrently
from farelens.sources.tables import open_workspace, read_table, filter_drift_month
from farelens.sources.zones import ZoneTables
from farelens.tracking.run_log import log_runs
from farelens.workspace import Workspace

_ACTUAL = f"{TARGET} AS actual"


def _train_and_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    trips = read_table(spark, data_dir, "trips")
    return clean_train(trips), clean_test(trips)


def _unscaled_splits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return unscaled engineered features for the valid training trips, the adapt slice and the eval slice."""
    trips = read_table(spark, data_dir, "trips")
    feature_set = sets.engineered_set(ZoneTables.read(spark, data_dir))
    return sets.filter_trainable(feature_set.derive(clean_train(trips))), *map(
        feature_set.derive, drift_slices(trips)
    )


def _materialized_splits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the unscaled splits, materializing train and adapt because retraining reads them repeatedly."""
    train, adapt, eval_df = _unscaled_splits(spark, data_dir)
    return (
        *run_concurrently(
            spark, [partial(scratch_table, train), partial(scratch_table, adapt)]
        ),
        eval_df,
    )


def _monthly_analysis(
    spark: SparkSession,
    data_dir: str,
    reference_month: str,
    period: str = monthly.MONTH_NUMBER,
) -> monthly.MonthlyAnalysis:
    with_errors = partial(
        logged_errors,
        predictions=read_table(spark, data_dir, "predictions"),
        model_name=CHAMPION,
    )
    return monthly.MonthlyAnalysis.run(
        read_table(spark, data_dir, "trips"), with_errors, reference_month, period
    )


def _write_monthly_reports(
    workspace: Workspace, topic: str, analysis: monthly.MonthlyAnalysis
) -> None:
    workspace.write_all(
        {
            layout.report(topic, "feature_drift"): analysis.features,
            layout.report(
                topic, "worst_month_histograms"
            ): analysis.worst_month_histograms,
        }
    )


def _load_or_train_original_model(workspace: Workspace, train: DataFrame) -> Predictor:
    """Load the saved boosted candidate, or fit and save one if it is missing. `train` must be unscaled."""
    if has_model(workspace, DEFAULT_MODEL):
        require_unseen_months(workspace, DEFAULT_MODEL)
        return Predictor.load(workspace, DEFAULT_MODEL)
    scaler = sets.stored_or_fitted_scaler(
        workspace, layout.scaler_file(layout.ENGINEERED), train
    )
    original = Predictor(
        Trainer(scaler.transform(train), ENGINEERED_FEATURES).fit(
            CANDIDATES[DEFAULT_FAMILY]
        ),
        scaler,
    )
    original.save(workspace, DEFAULT_MODEL)
    return original


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure train-to-test drift in distance and zones using PSI and the Kolmogorov-Smirnov test."""
    drift_stats = raw_features.measure_drift(
        *_train_and_test(spark, data_dir), raw_features.WATCHED_FEATURES
    )
    return raw_features.feature_report(drift_stats)


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure train-to-test drift in the fare distribution."""
    drift_stats = raw_features.measure_drift(
        *_train_and_test(spark, data_dir), [raw_features.LABEL]
    )
    return raw_features.label_report(drift_stats)


def distance_drift_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of trip distance for the training and test sets."""
    return raw_features.side_histograms(*_train_and_test(spark, data_dir), DISTANCE)


def label_drift_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay the training and test fare distributions on shared bins, with outliers clipped."""
    return raw_features.fare_overlay(*_train_and_test(spark, data_dir))


def approx_zone_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distance and fare drift per pickup zone using a sketch-based Kolmogorov-Smirnov statistic."""
    trips = read_table(spark, data_dir, "trips")
    samples = map(
        raw_features.with_label,
        (clean_train(trips), clean_for_training(filter_drift_month(trips))),
    )
    return sketched_ks(*samples, [DISTANCE, raw_features.LABEL], [PICKUP_ZONE])


def monthly_feature_drift(
    spark: SparkSession, data_dir: str, reference_month: str = REFERENCE_MONTH
) -> DataFrame:
    """Report feature drift per pickup month against the reference month (by default, the first training month)."""
    samples = monthly.get_reference_and_current_trips(
        read_table(spark, data_dir, "trips"), reference_month
    )
    drift_stats = raw_features.measure_drift(
        *samples, raw_features.WATCHED_FEATURES, month="month_num"
    )
    return raw_features.feature_report(drift_stats, ["month_num"])


def monthly_drift_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reference_month: str = REFERENCE_MONTH,
    by_year: bool = False,
) -> DataFrame:
    """Compare each pickup month with the reference month on logged error, feature drift and label drift.

    Also writes each month's feature report and histograms of the worst month's top two drifted features. The same
    month is aggregated across years unless `by_year` is set.
    """
    period = monthly.CALENDAR_MONTH if by_year else monthly.MONTH_NUMBER
    analysis = _monthly_analysis(spark, data_dir, reference_month, period)
    _write_monthly_reports(
        open_workspace(spark, data_dir, output_dir), "monthly", analysis
    )
    return analysis.summary()


def monitor_served_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reference_month: str = REFERENCE_MONTH,
) -> DataFrame:
    """Score each calendar month with the served model and track its error alongside feature and label drift.

    Writes the same reports as `monthly_drift_analysis` and logs one run per month.
    """
    workspace = open_workspace(spark, data_dir, output_dir)
    period = monthly.CALENDAR_MONTH
    scorer = TripScorer(workspace, data_dir)

    def with_errors(trips: DataFrame) -> DataFrame:
        return scorer.predict(trips, period).withColumn("abs_error", absolute_error())

    analysis = monthly.MonthlyAnalysis.run(
        read_table(spark, data_dir, "trips"), with_errors, reference_month, period
    )
    _write_monthly_reports(workspace, "served_model", analysis)
    monthly_metrics = workspace.write(
        layout.report("served_model", "months"), analysis.monitoring_table()
    )
    log_runs(workspace, analysis.as_runs(monthly_metrics.collect()))
    return monthly_metrics


def monthly_error_curve(
    spark: SparkSession, data_dir: str, reference_month: str = REFERENCE_MONTH
) -> DataFrame:
    """Compare the champion's logged monthly MAE with January's, and list the worst month's top drifted features."""
    return _monthly_analysis(spark, data_dir, reference_month).error_curve()


def monthly_drift_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reference_month: str = REFERENCE_MONTH,
) -> DataFrame:
    """Log one tracking record per monthly file, with each feature's drift metrics pivoted into columns."""
    records = monthly.build_monthly_drift_records(
        read_table(spark, data_dir, "trips"), reference_month
    )
    rows = records.collect()
    log_runs(
        open_workspace(spark, data_dir, output_dir),
        [monthly.record_to_run(row) for row in rows],
    )
    return create_local_df(spark, rows, records.schema)


def engineered_drift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score drift in all 43 engineered features and the target between training and the adapt slice."""
    train, adapt, _ = _unscaled_splits(spark, data_dir)
    return score_columns(train, adapt, ENGINEERED_FEATURES)


def select_mitigation_strategy(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Select a mitigation strategy for the drift month based on feature drift and the champion's logged performance."""
    trips = read_table(spark, data_dir, "trips")
    periods = stack_tables(
        {"test": clean_test(trips), "drift": drift_slices(trips)[1]}, "period"
    )
    errors = logged_errors(
        periods,
        filter_to_trip_id_range(read_table(spark, data_dir, "predictions"), periods),
        CHAMPION,
    )
    performance = compare_periods(
        errors, {"test_vs_drift": ("test", "drift")}, thresholds.error_percent
    )
    train, adapt, _ = _unscaled_splits(spark, data_dir)
    score_drift = partial(score_columns, train, adapt, ENGINEERED_FEATURES, thresholds)
    scores, performance_row = run_concurrently(spark, [score_drift, performance.first])
    drifted_features, *decision_fields = astuple(
        decide(scores, performance_row.concept_drift, thresholds)
    )
    schema = """n_drifted int, drifted_features string, share_drifted double, overall_drift boolean,
                n_severe int, target_drift boolean, concept_drift boolean, strategy string"""
    return create_local_df(
        spark,
        [(len(drifted_features), ",".join(drifted_features), *decision_fields)],
        schema,
    )


def recalibrate_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the scaler on the adapt slice, save it separately from the training scaler and report feature shifts."""
    workspace = open_workspace(spark, data_dir, output_dir)
    train, adapt, _ = _unscaled_splits(spark, data_dir)
    old_scaler, new_scaler = run_concurrently(
        spark,
        [
            partial(
                sets.stored_or_fitted_scaler,
                workspace,
                layout.scaler_file(layout.ENGINEERED),
                train,
            ),
            partial(sets.fit_scaler, adapt, ENGINEERED_FEATURES),
        ],
    )
    new_scaler.save(workspace, f"{layout.MITIGATED_MODELS}/recalibrated_scaler.json")
    rows = [
        (
            name,
            new_scaler.n_rows,
            mean,
            old_scaler.scales[name],
            new_scaler.means[name],
            new_scaler.scales[name],
        )
        for name, mean in old_scaler.means.items()
        if old_scaler.n_rows and new_scaler.n_rows
    ]
    schema = "feature string, n_rows bigint, old_mean double, old_scale double, new_mean double, new_scale double"
    return create_local_df(spark, rows, schema).selectExpr(
        "*", "(new_mean - old_mean) / old_scale AS mean_shift"
    )


def reweight_retrain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the boosted model with 3x sample weight on recent trips, and score the eval slice before and after."""
    workspace = open_workspace(spark, data_dir, output_dir)
    train, adapt, eval_df = _materialized_splits(spark, data_dir)
    combined = remedies.combine(train, adapt, remedies.RECENCY_WEIGHT)
    original, retrained, (weight_sum,) = run_concurrently(
        spark,
        [
            partial(_load_or_train_original_model, workspace, train),
            partial(
                remedies.refit,
                CANDIDATES[DEFAULT_FAMILY],
                combined,
                ENGINEERED_FEATURES,
            ),
            combined.agg(F.sum(remedies.WEIGHT)).first,
        ],
    )
    retrained.save(
        workspace, remedies.remedy_location(DEFAULT_FAMILY, REWEIGHT_RETRAIN)
    )
    baseline_predictions = original.predict(eval_df, "predicted_before")
    predictions = retrained.predict(baseline_predictions, "predicted_after")
    metadata_exprs = (
        f"{retrained.scaler.n_rows}L AS n_fit",
        f"{weight_sum}L AS weight_sum",
    )
    return predictions.selectExpr(
        ROW_ID, _ACTUAL, "predicted_before", "predicted_after", *metadata_exprs
    )


def drop_drifted_retrain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the boosted model on historical and recent trips without drifted features, and score the eval slice."""
    train, adapt, eval_df = _materialized_splits(spark, data_dir)
    dropped_features = decide(
        score_columns(train, adapt, ENGINEERED_FEATURES), concept_drift=False
    ).drifted_features
    stable_features = [
        name for name in ENGINEERED_FEATURES if name not in dropped_features
    ]
    retrained = remedies.refit(
        CANDIDATES[DEFAULT_FAMILY], remedies.combine(train, adapt, 1), stable_features
    )
    retrained.save(
        open_workspace(spark, data_dir, output_dir),
        remedies.remedy_location(DEFAULT_FAMILY, DROP_FEATURES),
    )
    metadata_exprs = (
        f"{retrained.scaler.n_rows}L AS n_fit",
        f"{len(stable_features)} AS n_features",
    )
    predictions = retrained.predict(eval_df).selectExpr(
        ROW_ID, _ACTUAL, "predicted", *metadata_exprs
    )
    return predictions.withColumn("dropped_features", F.lit(",".join(dropped_features)))


def rolling_drift_retraining(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate a ridge model monthly and save a new recency-weighted version whenever its performance degrades."""
    workspace = open_workspace(spark, data_dir, output_dir)
    trips = read_table(spark, data_dir, "trips")
    feature_set = sets.engineered_set(ZoneTables.read(spark, data_dir))
    df = sets.filter_trainable(
        feature_set.derive(
            clean_for_training(trips, keep=[FILE_MONTH]), keep=[FILE_MONTH]
        )
    )
    months = sorted(
        row[FILE_MONTH] for row in trips.select(FILE_MONTH).distinct().collect()
    )
    results, versions = rolling.backtest_retraining(df, feature_set.features, months)
    for version, model in enumerate(versions):
        save_model(workspace, f"{layout.ROLLING_MODELS}/version_{version}", model)
    schema = "file_month string, n_trips bigint, model_version int, ref_mae double, mae double, retrained boolean"
    return create_local_df(spark, map(astuple, results), schema)
