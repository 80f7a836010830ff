"""Tests for the per-row cost of drift monitoring."""

from datetime import datetime

from pyspark.sql import functions as F

from farelens.drift.monthly import CALENDAR_MONTH, MonthlyAnalysis
from farelens.sources.tables import read_table
from tests.support import make_data_dir, make_trip


def test_groups_by_integer_month_key_and_formats_labels_after_aggregation(
    spark, tmp_path
):
    pickups = [
        datetime(1969, 12, 31, 23),
        datetime(2024, 1, 31, 23, 59),
        datetime(2024, 2, 1),
        datetime(2025, 1, 1),
    ]
    trips = [
        make_trip(row_id, pickup=pickup, file_month="2024-01")
        for row_id, pickup in enumerate(pickups)
    ]
    trips_df = read_table(spark, make_data_dir(tmp_path, trips=trips), "trips")
    key_dtypes = []

    def with_errors(df):
        key_dtypes.append(dict(df.dtypes)[CALENDAR_MONTH])
        return df.withColumn("abs_error", F.lit(2.0))

    analysis = MonthlyAnalysis.run(trips_df, with_errors, period=CALENDAR_MONTH)
    months = ["1969-12", "2024-01", "2024-02", "2025-01"]
    assert key_dtypes == ["int"]
    assert (analysis.reference_mae, analysis.maes) == (2.0, dict.fromkeys(months, 2.0))
    assert dict(
        analysis.summary().select(CALENDAR_MONTH, "n_trips").collect()
    ) == dict.fromkeys(months, 1)
