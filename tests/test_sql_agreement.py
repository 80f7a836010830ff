"""Compare every job that can be expressed in SQL with its DuckDB reference query on dirty data."""

import pytest

from farelens.drift import jobs as drift
from farelens.drift import sql as drift_sql
from farelens.evaluation import jobs as evaluation
from farelens.evaluation import sql as evaluation_sql
from farelens.exploration import jobs as exploration
from farelens.exploration import sql as exploration_sql
from farelens.features import jobs as features
from farelens.features import sql as features_sql
from farelens.quality import jobs as quality
from farelens.quality import sql as quality_sql
from farelens.serving import jobs as serving
from farelens.serving import sql as serving_sql
from farelens.sources import jobs as sources
from farelens.sources import sql as sources_sql
from farelens.streaming import jobs as streaming
from farelens.streaming import sql as streaming_sql
from farelens.tracking import jobs as tracking
from farelens.tracking import sql as tracking_sql
from tests.support import assert_same_rows, run_sql

STATEMENTS = {
    sources.sync_monthly_files: sources_sql.MONTHLY_FILE_INVENTORY,
    sources.load_zone_pick_list: sources_sql.ZONE_PICK_LIST,
    quality.profile_raw_trips: quality_sql.COLUMN_PROFILES,
    quality.gate_monthly_files: quality_sql.MONTHLY_FILE_CHECK_RESULTS,
    quality.clean_train_trips: quality_sql.CLEANED_TRAIN_TRIPS,
    quality.clean_test_trips: quality_sql.CLEANED_TEST_TRIPS,
    quality.split_drift_month: quality_sql.DRIFT_MONTH_SLICES,
    quality.load_monthly_eval: quality_sql.TRIPS_IN_PICKUP_ORDER,
    quality.monthly_eval_coverage: quality_sql.MONITORED_COVERAGE,
    quality.narrow_column_types: quality_sql.NARROWEST_TYPES,
    quality.first_rows_preview: quality_sql.FIRST_ROWS,
    features.calendar_features: features_sql.CALENDAR_FEATURES,
    features.zone_distance_feature: features_sql.ZONE_DISTANCES,
    features.zone_one_hot_features: features_sql.ZONE_INDICATORS,
    features.tariff_estimate: features_sql.TARIFF_ESTIMATES,
    features.interaction_features: features_sql.INTERACTION_FEATURES,
    features.fit_feature_scaler: features_sql.TRAINING_SCALER,
    features.engineered_train_features: features_sql.TRAIN_FEATURES,
    features.engineered_test_features: features_sql.TEST_FEATURES,
    features.baseline_features: features_sql.BASELINE_FEATURES,
    exploration.dataset_sizes: exploration_sql.DATASET_SIZES,
    exploration.fare_histogram: exploration_sql.FARE_HISTOGRAM,
    exploration.trimmed_distance_histogram: exploration_sql.TRIMMED_DISTANCE_HISTOGRAM,
    exploration.short_trip_fare_floor: exploration_sql.SHORT_TRIP_FARES,
    exploration.fare_and_tip_by_payment: exploration_sql.FARE_AND_TIP_BY_PAYMENT,
    exploration.fare_by_rate_code: exploration_sql.FARE_BY_RATE_CODE,
    exploration.fare_by_distance_bucket: exploration_sql.FARE_BY_DISTANCE_BUCKET,
    exploration.fare_by_ride_condition: exploration_sql.FARE_BY_RIDE_CONDITION,
    exploration.speed_by_hour: exploration_sql.SPEED_BY_HOUR,
    exploration.fare_per_mile_by_hour: exploration_sql.FARE_PER_MILE_BY_HOUR,
    exploration.fare_by_pickup_area: exploration_sql.FARE_BY_PICKUP_AREA,
    exploration.exploratory_fare_report: exploration_sql.FARE_BY_TIME,
    evaluation.model_leaderboard: evaluation_sql.MODEL_LEADERBOARD,
    evaluation.error_summary: evaluation_sql.ERROR_SUMMARY,
    evaluation.largest_errors: evaluation_sql.LARGEST_ERRORS,
    evaluation.per_trip_errors: evaluation_sql.PER_TRIP_ERRORS,
    evaluation.error_by_segment: evaluation_sql.ERROR_BY_SEGMENT,
    evaluation.error_histograms_by_segment: evaluation_sql.ERROR_HISTOGRAMS_BY_SEGMENT,
    evaluation.performance_drift: evaluation_sql.PERFORMANCE_DRIFT,
    evaluation.mitigation_comparison: evaluation_sql.MITIGATION_COMPARISON,
    evaluation.tariff_error_by_route: evaluation_sql.TARIFF_ERROR_BY_ROUTE,
    drift.feature_drift_report: drift_sql.FEATURE_DRIFT,
    drift.label_drift: drift_sql.LABEL_DRIFT,
    drift.distance_drift_histograms: drift_sql.DISTANCE_HISTOGRAMS,
    drift.label_drift_histograms: drift_sql.FARE_OVERLAY,
    drift.monthly_feature_drift: drift_sql.MONTHLY_FEATURE_DRIFT,
    drift.monthly_drift_analysis: drift_sql.MONTHLY_DRIFT,
    drift.monthly_error_curve: drift_sql.MONTHLY_ERROR_CURVE,
    drift.monthly_drift_records: drift_sql.MONTHLY_DRIFT_RECORDS,
    drift.engineered_drift_scores: drift_sql.ENGINEERED_DRIFT_SCORES,
    drift.select_mitigation_strategy: drift_sql.MITIGATION_STRATEGY,
    drift.recalibrate_scaler: drift_sql.RECALIBRATED_SCALER,
    tracking.best_trial_per_sweep: tracking_sql.BEST_TRIALS,
    tracking.feature_set_comparison: tracking_sql.FEATURE_SET_GAINS,
    tracking.metric_alerts: tracking_sql.METRIC_ALERTS,
    tracking.artifact_versions: tracking_sql.ARTIFACT_VERSIONS,
    tracking.artifact_lineage: tracking_sql.ARTIFACT_LINEAGE,
    serving.verify_deployment_assets: serving_sql.DEPLOYMENT_READINESS,
    streaming.stream_serve_features: features_sql.SCALED_FEATURES,
    streaming.stream_clean_trips: streaming_sql.CLEANING_OUTCOMES,
    streaming.stream_daily_label_monitor: streaming_sql.DAILY_FARES,
    streaming.stream_monthly_psi: streaming_sql.MONTHLY_STABILITY,
    streaming.stream_prediction_errors: streaming_sql.MONTHLY_PREDICTION_ERRORS,
}


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, rough, job):
    expected = run_sql(rough, STATEMENTS[job])
    assert expected.num_rows > 0
    assert_same_rows(job(spark, rough), expected)


def test_validation_matches_reference_sql(spark, rough):
    check_results_df = quality.validate_raw_trips(spark, rough).drop("description")
    assert_same_rows(check_results_df, run_sql(rough, quality_sql.CHECK_RESULTS))
