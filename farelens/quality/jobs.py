"""Jobs that profile, validate, sample and clean raw trips."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens import layout
from farelens.functions.missing import nan_to_null
from farelens.operators import profiling
from farelens.operators.ordering import take_first_rows, with_position
from farelens.operators.sampling import exact_sample
from farelens.operators.stacking import stack_tables
from farelens.quality import cleaning, validation
from farelens.schema import (
    DISTANCE,
    DROPOFF_ZONE,
    FARE,
    FILE_MONTH,
    PICKUP,
    PICKUP_ZONE,
    ROW_ID,
)
from farelens.session import run_concurrently
from farelens.sources.layouts import read_grouped_by_schema
from farelens.sources.tables import (
    held_out_months,
    open_workspace,
    read_table,
    table_path,
    train_months,
)

logger = logging.getLogger(__name__)

SKETCHED_MEASURES = (DISTANCE, "fare_amount", "tip_amount", "total_amount", "fare")
SKETCHED_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p995": 0.995}


def profile_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, counts and exact summary statistics of each raw training column."""
    return profiling.profile_columns(
        train_months(read_table(spark, data_dir, "trips")).drop(ROW_ID, FILE_MONTH)
    )


def approx_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile distances and amounts per monthly file and overall with sketches, in one pass and without sorting."""
    trips = nan_to_null(
        read_table(spark, data_dir, "trips").withColumn("fare", F.expr(FARE))
    )
    return profiling.sketch_profile(
        trips, SKETCHED_MEASURES, FILE_MONTH, SKETCHED_PERCENTILES
    )


def validate_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twelve data quality checks on the raw training trips and report pass/fail per check and overall."""
    return validation.validate(train_months(read_table(spark, data_dir, "trips")))


def gate_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag monthly files that fail the column, type, row count or data quality checks.

    Each file is read with its own schema, because applying the declared schema would mask missing columns.
    """
    schema_groups = read_grouped_by_schema(spark, table_path(data_dir, "trips"))
    return validation.gate_files(
        *schema_groups or [read_table(spark, data_dir, "trips")]
    )


def clean_train_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and write the training trips, dropping rows that fail any training rule."""
    cleaned_df = cleaning.clean_train(read_table(spark, data_dir, "trips"))
    return open_workspace(spark, data_dir, output_dir).write(
        layout.CLEAN_TRAIN, cleaned_df
    )


def clean_test_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the held-out trips with the same cleaning as serving: defaults are filled and no rows are dropped."""
    cleaned_df = cleaning.clean_test(read_table(spark, data_dir, "trips"))
    return open_workspace(spark, data_dir, output_dir).write(
        layout.CLEAN_TEST, cleaned_df
    )


def cleaning_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many training rows each cleaning step drops or fills."""
    return cleaning.build_cleaning_waterfall(
        train_months(read_table(spark, data_dir, "trips"))
    )


def split_drift_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the drift month, split it by day into adaptation and evaluation slices, and write the evaluation slice."""
    adapt_df, eval_df = cleaning.drift_slices(read_table(spark, data_dir, "trips"))
    saved_eval_df = open_workspace(spark, data_dir, output_dir).write(
        layout.DRIFT_EVAL, eval_df
    )
    slices_df = stack_tables({"adapt": adapt_df, "eval": saved_eval_df}, "slice_name")
    return slices_df.select(ROW_ID, "slice_name", *cleaning.RETAINED_COLUMNS)


def load_monthly_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all trips with minimal cleaning, add row numbers in pickup order, and log the month coverage."""
    trips = cleaning.clean_for_monitoring(read_table(spark, data_dir, "trips"))
    ordered_df = with_position(trips, [PICKUP, ROW_ID], "pickup_order")
    logger.info(
        "Loaded %s trips in %s month numbers, from %s to %s",
        *cleaning.summarise_month_coverage(ordered_df).first()
    )
    return ordered_df.select(ROW_ID, "pickup_order", *cleaning.RETAINED_COLUMNS)


def monthly_eval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trip count and month coverage for drift evaluation, without sorting the trips."""
    return cleaning.summarise_month_coverage(
        cleaning.clean_for_monitoring(read_table(spark, data_dir, "trips"))
    )


def narrow_column_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Downcast the raw training trips to the smallest numeric types that fit, write them, and report the types."""
    trips = nan_to_null(train_months(read_table(spark, data_dir, "trips")))
    downcast_df, type_report_df = profiling.narrow_types(
        trips, profiling.numeric_columns(trips.drop(ROW_ID))
    )
    open_workspace(spark, data_dir, output_dir).write(
        "processed/narrow_train", downcast_df
    )
    return type_report_df


def random_trip_sample(
    spark: SparkSession, data_dir: str, size: int | None = 2000, seed: int = 42
) -> DataFrame:
    """Draw a reproducible sample of exactly `size` raw trips from each split; None keeps every trip."""
    trips = read_table(spark, data_dir, "trips").select(
        ROW_ID, FILE_MONTH, PICKUP, PICKUP_ZONE, DROPOFF_ZONE
    )
    sample_tasks = [
        partial(exact_sample, split(trips), size, seed, ROW_ID)
        for split in (train_months, held_out_months)
    ]
    train_df, test_df = run_concurrently(spark, sample_tasks)
    return stack_tables({"train": train_df, "test": test_df}, "split_name").select(
        ROW_ID, "split_name", *trips.columns[1:]
    )


def first_rows_preview(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Preview cleaning on the first `count` rows of each split's earliest file, without the cost of a full run."""
    trips = read_table(spark, data_dir, "trips")

    def get_preview_rows(split_df: DataFrame) -> DataFrame:
        first_month = split_df.agg(F.min(FILE_MONTH)).first()[0]
        return take_first_rows(
            split_df.filter(F.col(FILE_MONTH) == F.lit(first_month)), [ROW_ID], count
        )

    previews = {
        "train": cleaning.clean_for_training(get_preview_rows(train_months(trips))),
        "test": cleaning.clean_for_serving(get_preview_rows(held_out_months(trips))),
    }
    return stack_tables(previews, "split_name").select(
        ROW_ID, "split_name", *cleaning.RETAINED_COLUMNS
    )
