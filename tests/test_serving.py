from datetime import datetime

import numpy as np
import pytest

from farelens.models.linear import LinearModel
from farelens.models.specs import ModelSpec
from farelens.models.store import Predictor
from farelens.operators.scaling import Scaler
from farelens.serving import jobs
from farelens.serving.quotes import Quoter
from farelens.sources.zones import ZoneTables
from tests.support import (
    NAN,
    NOON,
    assert_same_rows,
    collect_by_key,
    make_data_dir,
    make_input_df,
)


def test_quoter_applies_minimum_fare_rounds_to_cents_and_flags_invalid_requests(
    spark, small
):
    per_mile_model = LinearModel(
        ModelSpec.of("ridge"), ("trip_distance",), np.array([1 / 3, 0.0])
    )
    quoter = Quoter(
        Predictor(per_mile_model, Scaler(0, {}, {})), ZoneTables.read(spark, small)
    )
    valid = [(0, 0, 1, 1, 0.1), (6, 23, 1, 1, 40.0)]
    invalid = [
        (7, 0, 1, 1, 1.0),
        (0, 2**31 - 1, 1, 1, 1.0),
        (None, 0, 1, 1, 1.0),
        (0, 0, 0, 1, 1.0),
        (0, 0, 1, None, 1.0),
    ]
    invalid += [(0, 0, 1, 1, distance) for distance in (0.09, 40.01, NAN, None)]
    requests_df = make_input_df(
        spark,
        "scoring_requests",
        [(n, NOON, *fields) for n, fields in enumerate(valid + invalid)],
    )
    assert [row[2:] for row in sorted(quoter.quote(requests_df).collect())] == [
        (True, datetime(2026, 6, 1), pytest.approx(25.85), 3.0),
        (True, datetime(2026, 6, 7, 23), 165.5, 13.33),
        *[(False, None, None, None)] * len(invalid),
    ]


def test_route_map_zone_coordinates_are_deterministic_and_near_centroid(
    spark, tmp_path
):
    zone_pairs = [(1, 2), (1, 2), (2, 3), (3, 4), (4, 9), (None, 1)]
    data_dir = make_data_dir(
        tmp_path,
        zones=[
            (1, "Queens", "Pier", None),
            (2, "Queens", "N/A", None),
            (3, "Queens", "", None),
            (4, "Elsewhere", "Far", None),
        ],
        zone_points=[(1, 5.0, 6.0)],
        borough_centroids=[("Queens", 10.0, 20.0), ("Unknown", 30.0, 40.0)],
        scoring_requests=[
            (n, NOON, None, None, *pair, None) for n, pair in enumerate(zone_pairs)
        ]
        * 2,
    )
    routes = collect_by_key(
        jobs.route_map_table(spark, data_dir), "pulocationid", "dolocationid"
    )
    assert set(routes) == {(1, 2), (2, 3), (3, 4)}
    first, second = routes[1, 2], routes[2, 3]
    assert first[2:9] == (2, "Pier", "Unknown", True, False, 5, 6)
    assert (first.dropoff_lat, first.dropoff_lon) == (
        second.pickup_lat,
        second.pickup_lon,
    )
    assert (first.dropoff_lat, first.dropoff_lon) == pytest.approx((10, 20), abs=0.015)
    assert (
        second.pickup_lat != second.dropoff_lat
        and first.mid_lat == (5 + first.dropoff_lat) / 2
    )
    assert routes[3, 4].dropoff_lon == pytest.approx(40, abs=0.015)
    assert_same_rows(
        jobs.route_map_table(spark, data_dir),
        jobs.route_map_table(spark, data_dir),
        tolerance=0,
    )
