from datetime import datetime
from pathlib import Path

import pytest

from farelens.quality import cleaning, jobs, refresh
from farelens.quality.sql import TRIPS
from farelens.sources.tables import read_table
from tests.support import NAN, assert_same_rows, run_sql, make_input_df, make_trip


def test_waterfall_attributes_dropped_rows_to_first_failed_rule(spark):
    trips = [
        make_trip(1, tip_amount=NAN, ratecodeid=None),
        make_trip(2, pickup=datetime(2009, 1, 1), ratecodeid=None, trip_distance=-1.0),
        make_trip(3, payment_type=None, ratecodeid=None, airport_fee=NAN),
        make_trip(4, tpep_dropoff_datetime=datetime(2024, 1, 1), trip_distance=-1.0),
        make_trip(5, trip_distance=-1.0, total_amount=-1.0),
        make_trip(6, fare_amount=500.0, store_and_fwd_flag=None),
        make_trip(7, airport_fee=None),
        make_trip(8),
    ]
    assert cleaning.build_cleaning_waterfall(
        make_input_df(spark, "trips", trips)
    ).collect() == [
        (1, "critical_nulls", 8, 1, 0, 7),
        (2, "date_floor", 7, 1, 0, 6),
        (3, "fill_ratecodeid", 6, 0, 1, 6),
        (4, "fill_store_and_fwd_flag", 6, 0, 1, 6),
        (5, "fill_airport_fee", 6, 0, 2, 6),
        (6, "remaining_nulls", 6, 1, 0, 5),
        (7, "temporal", 5, 1, 0, 4),
        (8, "spatial", 4, 1, 0, 3),
        (9, "monetary", 3, 1, 0, 2),
    ]
    assert [
        row[2:]
        for row in cleaning.build_cleaning_waterfall(
            make_input_df(spark, "trips", [])
        ).collect()
    ] == [(0, 0, 0, 0)] * 9


def test_cleaning_matches_waterfall_count_and_is_idempotent(spark, rough, workspace):
    jobs.clean_train_trips(spark, rough, workspace.root)
    cleaned_df = jobs.clean_train_trips(spark, rough, workspace.root)
    assert (
        jobs.cleaning_waterfall(spark, rough).collect()[-1].rows_out
        == cleaned_df.count()
    )
    assert_same_rows(cleaning.clean_for_training(cleaned_df), cleaned_df)


def test_delivery_overwrites_only_its_month_partitions(spark, workspace):
    def apply_and_collect(delivery_number, *trips):
        refresh.apply_delivery(
            workspace, make_input_df(spark, "trips", list(trips)), delivery_number
        )
        return sorted(
            refresh.read_cleaned_months(workspace)
            .select("row_id", "file_month", "delivery")
            .collect()
        )

    apply_and_collect(
        1,
        make_trip(1),
        make_trip(2, file_month="2024-02"),
        make_trip(3, file_month="2024-03"),
    )
    january_files = list(
        Path(workspace.path(refresh.TABLE)).glob("file_month=2024-01/*.parquet")
    )
    second_delivery = (
        make_trip(4, file_month="2024-02"),
        make_trip(5, file_month="2024-03", total_amount=-1.0),
        make_trip(6, file_month="2026-01"),
    )
    assert (
        apply_and_collect(2, *second_delivery)
        == apply_and_collect(2, *second_delivery)
        == [(1, "2024-01", 1), (4, "2024-02", 2)]
    )
    assert january_files and all(path.exists() for path in january_files)
    assert sorted(refresh.summarise_cleaned_months(workspace).collect()) == [
        ("2024-01", 1, 12, 1),
        ("2024-02", 1, 12, 2),
    ]
    with pytest.raises(ValueError, match="YYYY-MM"):
        apply_and_collect(3, make_trip(7, file_month="../2024"))


def test_sample_has_exact_size_per_split(spark, small):
    sample_df = jobs.random_trip_sample(spark, small)
    n_test = read_table(spark, small, "trips").filter("file_month > '2025-12'").count()
    assert dict(sample_df.groupBy("split_name").count().collect()) == {
        "train": 2000,
        "test": n_test,
    }
    sampled_trips_df = sample_df.drop("split_name")
    assert sampled_trips_df.exceptAll(
        read_table(spark, small, "trips").select(sampled_trips_df.columns)
    ).isEmpty()


def test_approx_profile_has_exact_count_min_and_max(spark, rough):
    exact_query = f"""
        SELECT coalesce(file_month, 'all') AS file_month, measure_name, count(*) AS n_values,
               min(x) AS min_value, max(x) AS max_value
        FROM (UNPIVOT {TRIPS} ON {", ".join(jobs.SKETCHED_MEASURES)} INTO NAME measure_name VALUE x)
        GROUP BY measure_name, ROLLUP (file_month)"""
    expected = run_sql(rough, exact_query)
    assert_same_rows(
        jobs.approx_trip_profile(spark, rough).select(expected.column_names), expected
    )
