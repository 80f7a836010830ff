"""Check jobs against hand-computed results using synthetic trips at rule boundaries.

Unless a test says otherwise, a trip is a 2-mile, 10-minute card ride from zone 10 to zone 20, on a Wednesday at noon,
with a fare of 12 and a tip of 2.
"""

from datetime import datetime, timedelta

import pytest

from farelens.drift import jobs as drift
from farelens.evaluation import jobs as evaluation
from farelens.exploration import jobs as exploration
from farelens.features import jobs as features
from farelens.quality import jobs as quality
from tests.support import NAN, NOON, make_data_dir, make_trip

TEST = {"file_month": "2026-01"}
DRIFT = {"file_month": "2025-12"}
LAST_ADAPT_MOMENT = datetime(2025, 12, 21, 23, 59, 59)
FIRST_EVAL_MOMENT = datetime(2025, 12, 22)
ZONES = [
    (10, "Manhattan", "A", "Yellow Zone"),
    (11, "manhattan", "B", "N/A"),
    (12, "Unknown", "C", ""),
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that builds trips from overrides (IDs from 0), runs a job and returns its sorted rows."""

    def run_job(
        job, *trip_overrides: dict, options: dict | None = None, **tables
    ) -> list:
        data_dir = make_data_dir(
            tmp_path,
            trips=[
                make_trip(row_id, **overrides)
                for row_id, overrides in enumerate(trip_overrides)
            ],
            **tables,
        )
        return sorted(job(spark, data_dir, **options or {}).collect())

    return run_job


def fare_overrides(amount: float, **overrides) -> dict:
    return {"total_amount": amount + 2.0, **overrides}


def make_champion_predictions(*predicted_fares: float) -> list[tuple]:
    return [
        (row_id, "champion", float(fare), NOON)
        for row_id, fare in enumerate(predicted_fares)
    ]


def test_null_rate_code_defaults_to_standard_and_unmapped_code_uses_numeric_label(run):
    rows = run(
        exploration.fare_by_rate_code,
        {},
        fare_overrides(20, ratecodeid=None),
        {"ratecodeid": 8},
        {"ratecodeid": 99},
    )
    assert rows == [
        (1, "Standard Rate", 2, 16),
        (8, "8", 1, 12),
        (99, "Unknown", 1, 12),
    ]


def test_mean_tip_includes_zeros_and_covers_only_card_and_cash(run):
    rows = run(
        exploration.fare_and_tip_by_payment,
        {},
        {"tip_amount": 0.0},
        {"payment_type": 2},
        {"payment_type": 0},
    )
    assert rows == [
        (0, "0", 1, 12, None),
        (1, "Credit Card", 2, 13, 1),
        (2, "Cash", 1, 12, 2),
    ]


def test_distance_buckets_are_left_closed_and_exclude_0_and_50_miles(run):
    fares = {
        0.0: 5,
        0.99: 6,
        1.0: 10,
        1.2: 11,
        1.5: 15,
        1.99: 44,
        49.99: 200,
        50.0: 201,
    }
    rows = run(
        exploration.fare_by_distance_bucket,
        *(fare_overrides(fare, trip_distance=miles) for miles, fare in fares.items()),
    )
    assert rows == [(0, 0.5, 1, 6, 6), (1, 1.5, 4, 20, 13), (49, 49.5, 1, 200, 200)]


def test_ride_conditions_change_at_hour_boundaries(run):
    # Wednesday, June 19, 2024 is not treated as a holiday in this report. June 22 is a Saturday.
    times = [
        (19, 5, 59),
        (19, 6, 0),
        (19, 15, 59),
        (19, 16, 0),
        (19, 19, 59),
        (19, 20, 0),
        (22, 17, 0),
    ]
    trips = [
        fare_overrides(10 * i, pickup=datetime(2024, 6, *time))
        for i, time in enumerate(times, 1)
    ]
    rows = run(
        exploration.fare_by_ride_condition,
        *trips,
        fare_overrides(80, pickup=datetime(2024, 7, 4, 12), dolocationid=138),
    )
    assert [row for row in rows if row.applies] == [
        ("airport", True, 1, 0.125, 80, 80, 2),
        ("holiday", True, 1, 0.125, 80, 80, 2),
        ("overnight", True, 2, 0.25, 35, 35, 2),
        ("weekday_rush", True, 2, 0.25, 45, 45, 2),
    ]


def test_pickup_areas_are_case_sensitive_and_exclude_missing_values(run):
    rows = run(
        exploration.fare_by_pickup_area,
        *(fare_overrides(zone, pulocationid=zone) for zone in range(10, 14)),
        zones=ZONES,
    )
    boroughs = [
        ("borough", "Manhattan", 1, 10),
        ("borough", "Unknown", 1, 12),
        ("borough", "manhattan", 1, 11),
    ]
    assert rows == [*boroughs, ("service_zone", "Yellow Zone", 1, 10)]


def test_speed_includes_only_trips_over_two_minutes_over_half_a_mile_and_under_80_mph(
    run,
):
    rides = [(1.0, 0), (1.0, 2), (0.5, 30), (40.0, 30), (39.0, 30), (0.75, 15)]
    trips = [
        {
            "trip_distance": miles,
            "tpep_dropoff_datetime": NOON + timedelta(minutes=minutes),
        }
        for miles, minutes in rides
    ]
    assert run(exploration.speed_by_hour, *trips) == [(12, 2, (78 + 3) / 2)]


def test_fare_per_mile_has_only_an_upper_bound(run):
    trips = [
        {"trip_distance": 0.0},
        fare_overrides(5, trip_distance=0.5),
        fare_overrides(40),
        fare_overrides(39),
        {"tip_amount": 17.0},
    ]
    assert run(exploration.fare_per_mile_by_hour, *trips) == [(12, 2, (19.5 - 1.5) / 2)]


def test_one_hot_encodes_unmatched_zone_as_unknown_and_unrecognized_category_as_zeros(
    run,
):
    rows = run(
        features.zone_one_hot_features,
        {},
        {"pulocationid": 11, "dolocationid": None},
        zones=ZONES,
    )
    unknown_dropoff = {"dropoff_boro_unknown", "dropoff_sz_unknown"}
    assert [{name for name in row.__fields__[1:] if row[name]} for row in rows] == [
        {"pickup_boro_manhattan", "pickup_sz_yellow_zone", *unknown_dropoff},
        {"pickup_sz_unknown", *unknown_dropoff},
    ]


def test_drift_month_is_split_by_day_of_month_only(run):
    pickups = [
        LAST_ADAPT_MOMENT,
        FIRST_EVAL_MOMENT,
        datetime(2025, 11, 30),
        datetime(2009, 1, 1),
    ]
    rows = run(
        quality.split_drift_month,
        *(DRIFT | {"pickup": pickup} for pickup in pickups),
        TEST,
    )
    assert [row[:2] for row in rows] == [(0, "adapt"), (1, "eval"), (2, "eval")]


def test_preview_applies_limit_before_cleaning(run):
    refund = {"total_amount": -14.0}
    trips = [
        {"file_month": "2024-02"},
        refund,
        {},
        {},
        {"file_month": "2026-02"},
        TEST | refund,
    ]
    rows = run(quality.first_rows_preview, *trips, options={"count": 2})
    assert [row[:2] for row in rows] == [(2, "train"), (5, "test")]


def test_largest_errors_uses_latest_valid_prediction_and_breaks_ties_by_id(run):
    later_predictions = [
        (0, "champion", 12.0, NOON + timedelta(1)),
        (1, "champion", NAN, NOON + timedelta(1)),
    ]
    predictions = make_champion_predictions(90, 9, 15, 20, 500) + later_predictions
    rows = run(
        evaluation.largest_errors,
        *[TEST] * 4,
        {},
        predictions=predictions,
        options={"count": 2},
    )
    assert rows == [
        ("champion", 1, 3, 12, 20, 8, 10, 20),
        ("champion", 2, 1, 12, 9, 3, 10, 20),
    ]


def test_error_by_segment_ranks_labels_and_uses_right_closed_distance_buckets(run):
    trips = [
        TEST | {"trip_distance": float(miles), "pulocationid": miles}
        for miles in range(1, 6)
    ]
    rows = run(
        evaluation.error_by_segment,
        *trips,
        predictions=make_champion_predictions(13, 15, 14, 16, 11),
    )
    assert [
        row[1:] for row in rows if row.segment in ("distance_bucket", "trip_type")
    ] == [
        ("Q1 (short)", 2, 2, 2),
        ("Q2", 1, 2, 3),
        ("Q3", 1, 4, 1),
        ("Q4 (long)", 1, 1, 4),
        ("Airport", 1, 1, 2),
        ("Non-Airport", 4, 2.5, 1),
    ]


def test_mitigation_comparison_clips_errors_for_bins_but_not_means(run):
    eval_trip = DRIFT | {"pickup": FIRST_EVAL_MOMENT}
    predictions = [
        *make_champion_predictions(12, 112, 87),
        (2, "retrained", 22.0, NOON),
    ]
    rows = run(
        evaluation.mitigation_comparison, TEST, TEST, eval_trip, predictions=predictions
    )
    assert len(rows) == 3 * 60 and [row for row in rows if row.n_trips] == [
        ("champion_drift", 30, 30, 1, 60, 75, -50),
        ("champion_test", 0, 0, 1, 1, 50, 0),
        ("champion_test", 59, 29.5, 1, 1, 50, 0),
        ("retrained_drift", 30, 10, 1, 60, 10, 80),
    ]


def test_tariff_error_is_aggregated_per_route_direction(run):
    # Expected tariff: 3 base fare + 7 distance + 2.5 Manhattan yellow zone + 1.5 fixed charges = 14.
    return_trip = fare_overrides(0.5, pulocationid=20, dolocationid=10)
    rows = run(
        evaluation.tariff_error_by_route,
        fare_overrides(14),
        fare_overrides(10),
        return_trip,
        zones=ZONES,
    )
    assert rows == [
        (10, 20, 2, 12, 14, 2, 8**0.5, 20),
        (20, 10, 1, 0.5, 14, 13.5, 13.5, None),
    ]


@pytest.fixture
def three_months():
    """Return overrides for ten trips each in January 2024, February 2024 (shifted distances) and March 2025."""
    shifts = {NOON: 0, datetime(2024, 2, 7): 100, datetime(2025, 3, 5): 0}
    return [
        {
            "file_month": f"{pickup:%Y-%m}",
            "pickup": pickup,
            "trip_distance": 1.0 + miles + shift,
        }
        for pickup, shift in shifts.items()
        for miles in range(10)
    ]


def test_error_curve_uses_january_baseline_and_flags_earliest_tied_month_as_worst(
    run, three_months
):
    rows = run(
        drift.monthly_error_curve,
        *three_months,
        predictions=make_champion_predictions(*[13] * 10, *[16] * 10, *[8] * 10),
    )
    assert rows == [
        (1, "Jan", 1, 0, 1, 0, False, None, None),
        (2, "Feb", 4, 1, 1, 3, True, "trip_distance", None),
        (3, "Mar", 4, 0, 1, 3, False, None, None),
    ]


def test_drift_is_detected_only_for_shifted_feature_and_month(run, three_months):
    rows = run(drift.monthly_feature_drift, *three_months)
    drifted = [
        (row.month_num, row.feature, row.ks_statistic, row.psi_rank)
        for row in rows
        if row.drifted or row.psi
    ]
    assert len(rows) == 9 and drifted == [(2, "trip_distance", 1, 1)]


def test_recalibrated_scaler_is_fit_on_adapt_slice_only(run):
    adapt_trips = [
        DRIFT | {"pickup": LAST_ADAPT_MOMENT, "trip_distance": miles}
        for miles in (5.0, 11.0)
    ]
    eval_trip = DRIFT | {"pickup": FIRST_EVAL_MOMENT, "trip_distance": 99.0}
    rows = run(
        drift.recalibrate_scaler, {}, {"trip_distance": 6.0}, *adapt_trips, eval_trip
    )
    assert {
        ("trip_distance", 2, 4, 2, 8, 3, 2),
        ("pickup_hour", 2, 12, 1, 23, 1, 11),
    } < set(rows)


def test_cleaning_drops_only_training_trips(run):
    refund = {"total_amount": -14.0}
    rows = run(exploration.dataset_sizes, {}, {}, {}, refund, DRIFT, TEST | refund)
    assert rows == [("test", 1, 1, 1), ("train", 4, 3, 0.75)]


def test_coverage_groups_months_across_years_and_keeps_misdated_trips(run):
    pickups = [datetime(2009, 1, 1), NOON, datetime(2025, 12, 31, 23, 59), None]
    incomplete_trip = {"pickup": datetime(2027, 5, 1), "passenger_count": None}
    rows = run(
        quality.monthly_eval_coverage,
        *({"pickup": pickup} for pickup in pickups),
        incomplete_trip,
    )
    assert rows == [(3, 2, "2009-01", "2025-12")]
