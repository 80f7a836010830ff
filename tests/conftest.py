import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from farelens.operators import joins, ordering
from farelens.schema import TABLES
from farelens.session import build_session
from farelens.workspace import Workspace
from tests.support import NAN, data_folder, make_data_dir, make_trip

# Per table: the nullable columns, and whether duplicate rows are allowed.
NULL_INJECTION_COLUMNS = {
    "trips": (list(TABLES["trips"])[2:], False),
    "predictions": (["predicted"], True),
    "zones": (["borough", "zone_name", "service_zone"], False),
    "runs": (
        ["run_name", "job_type", "run_group", "sweep_id", "run_tags", "config"],
        False,
    ),
    "run_metrics": (["metric_value"], True),
    "artifact_log": (["metadata"], True),
    "asset_files": (["file_text"], False),
}

# Synthetic trips with boundary values for the cleaning rules and reports.
BOUNDARY_CASES = [
    {"total_amount": 500.0},
    {"total_amount": 499.99, "fare_amount": 3.0},
    {"total_amount": 0.0},
    {"fare_amount": 2.99},
    {"tip_amount": 14.0},
    {"tip_amount": 13.0},
    {"tip_amount": 20.0},
    {"trip_distance": -0.0},
    {"trip_distance": 0.5},
    {"trip_distance": 50.0},
    {"pickup": datetime(2023, 12, 1)},
    {"pickup": datetime(2023, 11, 30, 23, 59, 59, 999999)},
    {"pickup": datetime(2024, 3, 10, 1, 55, 0, 500)},
    {"pickup": datetime(2024, 3, 10, 2, 30)},
    {"pickup": datetime(2024, 6, 19, 20)},
    {"pulocationid": -5, "dolocationid": 10**12},
    {"pulocationid": 138, "dolocationid": 1},
]


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to verify that no result depends on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def rough(spark, small, tmp_path_factory):
    """Build a shuffled copy of the small dataset with injected nulls, NaNs, duplicates and boundary-value trips."""
    rng, tables = random.Random(7), {}
    for name, (columns, allows_duplicates) in NULL_INJECTION_COLUMNS.items():
        rows = pq.read_table(f"{small}/{name}.parquet").to_pylist()
        for row in rows:
            for column in (column for column in columns if rng.random() < 0.02):
                row[column] = (
                    rng.choice([None, NAN])
                    if TABLES[name][column] == "double"
                    else None
                )
        rows += rng.sample(rows, len(rows) // 10) if allows_duplicates else []
        tables[name] = rng.sample(rows, len(rows))
    cases = [
        case | {"file_month": month}
        for month in ("2024-01", "2025-12", "2026-01")
        for case in BOUNDARY_CASES
    ]
    tables["trips"] += [
        make_trip(trip_id, **case) for trip_id, case in enumerate(cases)
    ]
    tables["predictions"] += [
        (trip_id, "champion", 11.0, datetime(2026, 3, 1))
        for trip_id in range(len(cases))
    ]
    return make_data_dir(tmp_path_factory.mktemp("rough"), **tables)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, tmp_path / "workspace")


@pytest.fixture(params=["within limits", "beyond limits"])
def either_size(request, monkeypatch):
    """Run a test twice, the second time lowering the single-slice and broadcast thresholds to force the large-input paths."""
    if request.param == "beyond limits":
        monkeypatch.setattr(ordering, "ONE_SLICE_ROWS", 1)
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)
