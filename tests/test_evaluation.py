from datetime import timedelta

from farelens.evaluation import jobs
from farelens.evaluation.prediction_log import latest_predictions
from tests.support import (
    NAN,
    NOON,
    collect_by_key,
    make_data_dir,
    make_input_df,
    make_trip,
)

LATER = NOON + timedelta(days=1)


def held_out(row_id, **overrides):
    return make_trip(row_id, file_month="2026-01", **overrides)


def test_latest_predictions_skips_invalid_values_and_breaks_ties_by_max(spark):
    predictions = [
        (1, "a", 9.0, NOON),
        (1, "a", 2.0, LATER),
        (1, "a", 3.0, LATER),
        (1, "A", 1.0, NOON),
    ]
    predictions += [
        (2, "a", 5.0, NOON),
        (2, "a", NAN, LATER),
        (2, "a", None, LATER),
        (3, "a", NAN, NOON),
    ]
    latest_df = latest_predictions(
        make_input_df(spark, "predictions", predictions * 2)
    ).drop("scored_at")
    assert sorted(latest_df.collect()) == [(1, "A", 1), (1, "a", 3), (2, "a", 5)]


def test_leaderboard_breaks_ties_by_name_and_excludes_refunds_from_mape(
    spark, tmp_path
):
    trips = [
        held_out(1),
        held_out(2, total_amount=-8.0),
        held_out(3, tip_amount=NAN),
        make_trip(4),
    ]
    predictions = [
        (1, "b", 13.0, NOON),
        (2, "a", -9.0, NOON),
        (3, "c", 1.0, NOON),
        (4, "d", 1.0, NOON),
        (5, "e", 1.0, NOON),
    ]
    leaderboard_df = jobs.model_leaderboard(
        spark, make_data_dir(tmp_path, trips=trips, predictions=predictions)
    )
    assert sorted(leaderboard_df.collect()) == [
        ("a", 1, 1, 1, None, 1, True),
        ("b", 1, 1, 1, 8.3333, 2, False),
    ]


def test_distance_quartiles_are_right_inclusive_and_null_for_duplicate_edges(
    spark, tmp_path
):
    def get_distance_buckets(path, distances):
        trips = [
            held_out(row_id, trip_distance=distance)
            for row_id, distance in enumerate(distances)
        ]
        data_dir = make_data_dir(
            path,
            trips=trips,
            predictions=[(row["row_id"], "champion", 1.0, NOON) for row in trips],
        )
        return [
            row.distance_bucket
            for row in sorted(jobs.per_trip_errors(spark, data_dir).collect())
        ]

    assert get_distance_buckets(tmp_path / "a", [1.0, 2.0, 3.0, 4.0, 5.0, None]) == [
        "Q1 (short)"
    ] * 2 + [
        "Q2",
        "Q3",
        "Q4 (long)",
        None,
    ]
    assert get_distance_buckets(tmp_path / "b", [1.0, 1.0, 3.0, 4.0, 5.0]) == [None] * 5


def test_performance_drift_handles_zero_error_and_empty_splits(spark, tmp_path):
    data_dir = make_data_dir(
        tmp_path,
        trips=[make_trip(1), held_out(2)],
        predictions=[(1, "champion", 12.0, NOON), (2, "champion", 15.0, NOON)],
    )
    rows = collect_by_key(jobs.performance_drift(spark, data_dir), "comparison")
    assert rows["train_vs_test"][1:] == (1, 1, 0, 3, 3, 0, False)
    assert rows["test_vs_drift"][1:] == (1, 0, 3, None, None, None, False)
