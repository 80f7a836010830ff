"""Exploratory fare analysis jobs, run on the cleaned training trips without sampling."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farelens import layout
from farelens.drift.raw_features import clip_fares, fares_by_side
from farelens.exploration import reports
from farelens.operators.histograms import kernel_density
from farelens.operators.stacking import union_all
from farelens.quality.cleaning import clean_test, clean_train
from farelens.schema import ROW_ID
from farelens.scratch import scratch_table
from farelens.session import run_concurrently
from farelens.sources.tables import read_table
from farelens.workspace import Workspace


def _load_train_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.with_fare(clean_train(read_table(spark, data_dir, "trips")))


def dataset_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's trip counts before and after cleaning, and its retention rate."""
    return reports.dataset_sizes(read_table(spark, data_dir, "trips"))


def fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the target fare with 50 equal-width bins."""
    return reports.fare_histogram(_load_train_trips(spark, data_dir))


def trimmed_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a distance histogram with 50 equal-width bins, excluding the longest 0.5% of trips."""
    return reports.trimmed_distance_histogram(_load_train_trips(spark, data_dir))


def short_trip_fare_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effective minimum fare from trips of up to half a mile."""
    return reports.short_trip_fares(_load_train_trips(spark, data_dir))


def fare_and_tip_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean fare across payment types, and recorded tips between card and cash."""
    return reports.fare_and_tip_by_payment(_load_train_trips(spark, data_dir))


def fare_by_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and mean fare by rate code."""
    return reports.fare_by_rate_code(_load_train_trips(spark, data_dir))


def fare_by_distance_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median fare per one-mile distance bucket, up to 50 miles."""
    return reports.fare_by_distance_bucket(_load_train_trips(spark, data_dir))


def fare_by_ride_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare overnight, weekday rush-hour, holiday and airport rides with all other rides."""
    return reports.fare_by_ride_condition(_load_train_trips(spark, data_dir))


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean speed by pickup hour as a measure of congestion, excluding outliers."""
    return reports.speed_by_hour(_load_train_trips(spark, data_dir))


def fare_per_mile_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean fare per mile by pickup hour."""
    return reports.fare_per_mile_by_hour(_load_train_trips(spark, data_dir))


def fare_by_pickup_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and mean fare by pickup borough and by service zone."""
    return reports.fare_by_pickup_area(
        _load_train_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of training fares and distances, and of both splits' clipped fares."""
    train = _load_train_trips(spark, data_dir)
    test = clean_test(read_table(spark, data_dir, "trips"))
    fare_counts, (distance_counts, _) = run_concurrently(
        spark,
        [
            partial(fares_by_side, train, test),
            partial(reports.trimmed_distances, train),
        ],
    )
    clipped_fare_counts, _ = clip_fares(fare_counts)
    curve_inputs = [
        fare_counts.filter("side = 'reference'").selectExpr(
            "'train_fare' AS curve", "value", "n"
        ),
        distance_counts.selectExpr("'train_distance' AS curve", "value", "n"),
        clipped_fare_counts.selectExpr("side || '_fare' AS curve", "value", "n"),
    ]
    return kernel_density(union_all(curve_inputs), ["curve"])


def exploratory_fare_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all exploratory report tables, and return trip count and mean fare by hour and day.

    The cleaned trips are materialized once; each report then reads only the two or three columns it needs.
    """
    trips = scratch_table(
        _load_train_trips(spark, data_dir).drop(ROW_ID, "fare_amount", "total_amount")
    )
    zones = read_table(spark, data_dir, "zones")
    trip_report_builders = (
        reports.fare_by_ride_condition,
        reports.fare_by_distance_bucket,
        reports.fare_histogram,
        reports.trimmed_distance_histogram,
        reports.short_trip_fares,
        reports.fare_by_time,
        reports.fare_and_tip_by_payment,
        reports.fare_by_rate_code,
        reports.speed_by_hour,
        reports.fare_per_mile_by_hour,
    )
    builders = {
        builder.__name__: partial(builder, trips) for builder in trip_report_builders
    } | {
        "fare_by_pickup_area": partial(reports.fare_by_pickup_area, trips, zones),
        "dataset_sizes": partial(dataset_sizes, spark, data_dir),
    }
    report_path = partial(layout.report, "exploration")
    written_tables = Workspace(spark, output_dir).write_all(
        {report_path(name): builder for name, builder in builders.items()}
    )
    return written_tables[report_path("fare_by_time")]
