"""Jobs that evaluate released models' logged predictions and tariff-based fare estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.evaluation import segments, summaries
from farelens.evaluation.prediction_log import (
    CHAMPION,
    logged_errors,
    filter_to_trip_id_range,
)
from farelens.features.geography import area_step
from farelens.features.tariff import ESTIMATE, add_tariff
from farelens.functions.errors import error_metrics
from farelens.operators.ordering import top_per_group
from farelens.operators.stacking import stack_tables
from farelens.quality.cleaning import clean_test, clean_train, drift_slices
from farelens.schema import DROPOFF_ZONE, FARE, PICKUP_ZONE, ROW_ID
from farelens.sources.tables import read_table


def _test_errors(
    spark: SparkSession, data_dir: str, model_name: str | None = None
) -> DataFrame:
    trips = clean_test(read_table(spark, data_dir, "trips"))
    return logged_errors(
        trips,
        filter_to_trip_id_range(read_table(spark, data_dir, "predictions"), trips),
        model_name,
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank released models by their logged error on the test months and flag the best."""
    return summaries.rank_models(
        _test_errors(spark, data_dir).groupBy("model_name").agg(*error_metrics()),
        "is_best",
    )


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each released model's error distribution on the test months, including tail statistics."""
    return summaries.summarise_errors(_test_errors(spark, data_dir), ["model_name"])


def largest_errors(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the `count` test trips with the largest absolute error for each released model."""
    errors = _test_errors(spark, data_dir)
    top_errors = top_per_group(
        errors, ["model_name"], [F.desc("abs_error"), ROW_ID], count, "error_rank"
    )
    output_cols = (
        ROW_ID,
        "actual",
        "predicted",
        "abs_error",
        PICKUP_ZONE,
        DROPOFF_ZONE,
    )
    return top_errors.select("model_name", "error_rank", *output_cols)


def per_trip_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's error and the segment labels for each scored test trip."""
    return segments.label_errors(_test_errors(spark, data_dir, CHAMPION))


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the champion's MAE by rush hour, time of day, distance, airport and weekday."""
    return segments.mean_by_segment(per_trip_errors(spark, data_dir))


def error_histograms_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-segment histograms of the champion's errors using shared bins."""
    return segments.histograms_by_segment(per_trip_errors(spark, data_dir))


def performance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect concept drift from the increase in the champion's logged error between periods."""
    trips = read_table(spark, data_dir, "trips")
    periods = {
        "train": clean_train(trips),
        "test": clean_test(trips),
        "drift": drift_slices(trips)[1],
    }
    errors = logged_errors(
        stack_tables(periods, "period"),
        read_table(spark, data_dir, "predictions"),
        CHAMPION,
    )
    return summaries.compare_periods(
        errors, {"train_vs_test": ("train", "test"), "test_vs_drift": ("test", "drift")}
    )


def mitigation_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged error distributions before drift, under drift and after retraining."""
    trips = read_table(spark, data_dir, "trips")
    predictions = read_table(spark, data_dir, "predictions")
    _, eval_df = drift_slices(trips)
    combined_trips = stack_tables(
        {"champion_test": clean_test(trips), "champion_drift": eval_df}, "variant_name"
    )
    predictions = filter_to_trip_id_range(predictions, combined_trips)
    champion = logged_errors(combined_trips, predictions, CHAMPION)
    retrained = logged_errors(
        eval_df.withColumn("variant_name", F.lit("retrained_drift")),
        predictions,
        "retrained",
    )
    return summaries.compare_variants(
        champion.unionByName(retrained), first="champion_test"
    )


def tariff_error_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate tariff estimates against actual fares per route to find where the tariff rules are inaccurate."""
    add_areas = area_step(read_table(spark, data_dir, "zones"))
    estimates = add_tariff(add_areas(clean_train(read_table(spark, data_dir, "trips"))))
    # Round to six decimals to remove floating-point noise, so routes that match the tariff exactly have zero error.
    error_cols = {
        "actual": F.expr(FARE),
        "abs_error": F.expr(f"rint(abs({FARE} - {ESTIMATE}) * 1e6) / 1e6"),
    }
    return (
        estimates.withColumns(error_cols)
        .groupBy(PICKUP_ZONE, DROPOFF_ZONE)
        .agg(
            F.avg("actual").alias("mean_fare"),
            F.avg(ESTIMATE).alias("mean_estimate"),
            *error_metrics(),
        )
        .select(
            PICKUP_ZONE,
            DROPOFF_ZONE,
            "n_trips",
            "mean_fare",
            "mean_estimate",
            "mae",
            "rmse",
            "mape",
        )
    )
