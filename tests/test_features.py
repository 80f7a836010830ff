import pytest
from pyspark.sql import functions as F

from farelens.features import jobs, sets
from farelens.features.steps import OPTIONAL_STEPS, add_target
from farelens.features.tariff import add_tariff
from farelens.functions.codegen import end_compiled_stage
from farelens.quality.cleaning import clean_for_serving
from farelens.sources.zones import ZoneTables
from farelens.workspace import MissingInputError
from tests.support import (
    NOON,
    assert_same_rows,
    collect_by_key,
    make_data_dir,
    make_input_df,
    make_trip,
)

ZONES = [
    (1, "EWR", "a", "EWR"),
    (10, "Manhattan", "b", "Yellow Zone"),
    (20, "manhattan", "c", "N/A"),
    (132, "Queens", "d", "Airports"),
    (138, "Queens", "e", "Airports"),
]


def test_tariff_matches_hand_computed_charges(spark, tmp_path):
    peak = NOON.replace(hour=19, minute=59)
    night = NOON.replace(hour=20)
    cases = [
        (
            dict(pulocationid=132, dolocationid=10, pickup=peak, trip_distance=None),
            (70, 2.5, 5, 2.5, 1, 0.5, 81.5),
        ),
        (
            dict(pulocationid=132, dolocationid=20, pickup=peak),
            (10, 0, 2.5, 2.5, 1, 0.5, 16.5),
        ),
        (
            dict(pulocationid=138, dolocationid=1, pickup=night),
            (10, 0, 1, 27.5, 1, 0.5, 40),
        ),
        (
            dict(pulocationid=None, dolocationid=132, pickup=None, trip_distance=None),
            (None, 0, 0, 0, 1, 0.5, None),
        ),
    ]
    data_dir = make_data_dir(
        tmp_path,
        zones=ZONES,
        trips=[
            make_trip(row_id, **overrides)
            for row_id, (overrides, _) in enumerate(cases)
        ],
    )
    assert [
        row[1:] for row in sorted(jobs.tariff_estimate(spark, data_dir).collect())
    ] == [charges for _, charges in cases]


def test_coordinates_fall_back_from_zone_point_to_borough_to_unknown(
    spark, tmp_path, either_size
):
    expected_lat_by_zone = {
        1: 1.0,
        10: 2.0,
        20: 9.0,
        11: 9.0,
        -4: 9.0,
        999: 3.0,
        None: 9.0,
    }
    data_dir = make_data_dir(
        tmp_path,
        zones=ZONES,
        zone_points=[(1, 1.0, 0.0), (11, 5.0, 0.0)],
        borough_centroids=[
            ("Manhattan", 2.0, 0.0),
            ("Queens", 3.0, 0.0),
            ("Unknown", 9.0, 0.0),
        ],
        trips=[
            make_trip(row_id, pulocationid=zone)
            for row_id, zone in enumerate(expected_lat_by_zone)
        ],
    )
    assert [
        row.pickup_lat
        for row in sorted(jobs.zone_distance_feature(spark, data_dir).collect())
    ] == list(expected_lat_by_zone.values())


def test_distance_is_zero_without_zones_and_null_without_coordinates(spark, tmp_path):
    no_zones_dir = make_data_dir(tmp_path / "a", zones=[], trips=[make_trip(1)])
    no_centroids_dir = make_data_dir(
        tmp_path / "b",
        zones=ZONES,
        zone_points=[],
        borough_centroids=[],
        trips=[make_trip(1)],
    )
    assert jobs.zone_distance_feature(spark, no_zones_dir).collect() == [
        (1, None, None, None, None, 0)
    ]
    assert jobs.zone_distance_feature(spark, no_centroids_dir).collect() == [
        (1, None, None, None, None, None)
    ]


def test_features_do_not_leak_post_trip_data(spark, small):
    post_trip_fields = dict(
        tpep_dropoff_datetime=None,
        total_amount=90.0,
        tip_amount=1.0,
        fare_amount=3.0,
        payment_type=2,
        ratecodeid=5,
    )
    trips_df = clean_for_serving(
        make_input_df(spark, "trips", [make_trip(1), make_trip(2, **post_trip_fields)])
    )
    feature_set = sets.engineered_set(ZoneTables.read(spark, small))
    assert len(feature_set.features) == 43
    assert (
        feature_set.derive(trips_df).select(*feature_set.features).distinct().count()
        == 1
    )


def test_held_out_features_require_saved_scaler(spark, small, workspace):
    with pytest.raises(MissingInputError, match="scaler"):
        jobs.engineered_test_features(spark, small, workspace.root)
    jobs.fit_feature_scaler(spark, small, workspace.root)
    assert_same_rows(
        jobs.engineered_test_features(spark, small, workspace.root),
        jobs.engineered_test_features(spark, small),
    )


def test_interaction_features_accepts_custom_steps(spark, tmp_path):
    steps = [
        lambda df: df.withColumn("km", F.expr("trip_distance * 1.5")),
        lambda df: df.withColumn("m", F.expr("km * 1000")),
    ]
    features_df = jobs.interaction_features(
        spark, make_data_dir(tmp_path, trips=[make_trip(1)]), steps
    )
    assert collect_by_key(features_df, "row_id")[1].asDict() == {
        "row_id": 1,
        "km": 3,
        "m": 3000,
    }


def test_steps_match_declared_input_and_output_columns(spark, small):
    df = trips_df = make_input_df(spark, "trips", [make_trip(1)])
    engineered_steps = sets.engineered_set(ZoneTables.read(spark, small)).steps
    for step in (
        *(step for step in engineered_steps if step is not end_compiled_stage),
        *OPTIONAL_STEPS,
        add_target,
    ):
        assert step(df.select(*step.needs)).columns == [*step.needs, *step.adds]
        df = step(df)
    with pytest.raises(
        ValueError, match="add_tariff needs pickup_areas, dropoff_areas"
    ):
        add_tariff(trips_df)
