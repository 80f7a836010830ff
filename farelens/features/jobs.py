"""Jobs that compute individual feature groups or write complete feature sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farelens.features import sets
from farelens.features.geography import (
    INDICATORS,
    add_area_indicators,
    area_step,
    coordinates_step,
)
from farelens.features.steps import OPTIONAL_STEPS, Step, add_calendar, apply_steps
from farelens.features.tariff import add_tariff
from farelens.operators.stacking import stack_tables
from farelens.quality.cleaning import clean_test, clean_train
from farelens.schema import ROW_ID
from farelens.sources.tables import open_workspace, read_table
from farelens.sources.zones import ZoneTables


def _select_added_columns(steps: Sequence[Step], trips: DataFrame) -> DataFrame:
    """Apply the steps and select only the row id and the columns they add."""
    features_df = apply_steps(trips, steps)
    return features_df.selectExpr(
        ROW_ID, *(name for name in features_df.columns if name not in trips.columns)
    )


def _trips_with_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips").transform(
        area_step(read_table(spark, data_dir, "zones"))
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hour, weekday, rush-hour, holiday and cyclical features from every trip's pickup time."""
    return _select_added_columns([add_calendar], read_table(spark, data_dir, "trips"))


def zone_distance_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each trip's pickup and dropoff coordinates and compute the haversine distance between them."""
    return _select_added_columns(
        [coordinates_step(ZoneTables.read(spark, data_dir))],
        read_table(spark, data_dir, "trips"),
    )


def zone_one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each trip's pickup and dropoff borough and service zone into 24 columns."""
    return add_area_indicators(_trips_with_areas(spark, data_dir)).selectExpr(
        ROW_ID, *INDICATORS
    )


def tariff_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every trip's charges from the tariff, using only data available at pickup."""
    return _select_added_columns([add_tariff], _trips_with_areas(spark, data_dir))


def interaction_features(
    spark: SparkSession, data_dir: str, steps: Sequence[Step] = OPTIONAL_STEPS
) -> DataFrame:
    """Apply feature steps to the cleaned training trips. Defaults to duration and three interaction terms."""
    return _select_added_columns(
        steps, clean_train(read_table(spark, data_dir, "trips"))
    )


def fit_feature_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the scaler on the training rows, save it, and return each scaled feature's mean and scale."""
    feature_set = sets.engineered_set(ZoneTables.read(spark, data_dir))
    train = clean_train(read_table(spark, data_dir, "trips"))
    return sets.fit_and_save_scaler(
        open_workspace(spark, data_dir, output_dir), feature_set, train
    ).to_frame(spark)


def engineered_train_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the scaler, then write the scaled 43-feature training table with its target."""
    workspace = open_workspace(spark, data_dir, output_dir)
    feature_set = sets.engineered_set(ZoneTables.read(spark, data_dir))
    train = clean_train(read_table(spark, data_dir, "trips"))
    sets.fit_and_save_scaler(workspace, feature_set, train)
    return sets.store_train_features(workspace, feature_set, train)


def engineered_test_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the engineered features for every held-out trip, scaled with the saved training scaler.

    Fails if `output_dir` contains no scaler. If `output_dir` is omitted, first fits one in a new workspace.
    """
    workspace = open_workspace(spark, data_dir, output_dir)
    feature_set = sets.engineered_set(ZoneTables.read(spark, data_dir))
    trips = read_table(spark, data_dir, "trips")
    if output_dir is None:
        sets.fit_and_save_scaler(workspace, feature_set, clean_train(trips))
    return sets.store_test_features(workspace, feature_set, clean_test(trips))


def baseline_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five-feature train and test tables used as the baseline for feature engineering."""
    workspace = open_workspace(spark, data_dir, output_dir)
    trips = read_table(spark, data_dir, "trips")
    train, test = sets.write_features(
        workspace, sets.baseline_set(), clean_train(trips), clean_test(trips)
    )
    return stack_tables({"train": train, "test": test}, "split_name").select(
        ROW_ID, "split_name", *train.columns[1:]
    )
