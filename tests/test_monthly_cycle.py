"""End-to-end tests from monthly file ingestion to monitoring the served model. All trips are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelens import layout
from farelens.drift.jobs import monitor_served_model, monthly_drift_analysis
from farelens.quality.jobs import gate_monthly_files
from farelens.serving.jobs import score_trips
from farelens.sources.jobs import import_monthly_files
from farelens.sources.tables import read_table
from farelens.workspace import Workspace
from tests.support import (
    NAN,
    assert_same_rows,
    collect_by_key,
    make_data_dir,
    save_flat_rate_model,
    make_trip,
    write_rows,
)

SERVED_MODEL_PATH = f"{layout.TUNED_MODELS}/tuned_ridge"


def write_monthly_file(
    path: Path, trips: list[dict], without=("row_id", "file_month"), **column_overrides
) -> None:
    write_rows(path, "trips", trips)
    table = pq.read_table(path, partitioning=None).drop_columns(
        [*without, *map(str.lower, column_overrides)]
    )
    pq.write_table(
        pa.table({name: table[name] for name in table.column_names} | column_overrides),
        path,
        row_group_size=2,
    )


def make_trips_with_distances(*distances: float, **overrides) -> list[dict]:
    return [make_trip(0, trip_distance=distance, **overrides) for distance in distances]


def test_quality_gate_validates_each_month_using_its_own_files(spark, tmp_path):
    trips_dir = tmp_path / "trips.parquet"
    write_monthly_file(
        trips_dir / "a.parquet",
        make_trips_with_distances(1, 2)
        + make_trips_with_distances(3, file_month="2024-04"),
        without=(),
    )
    write_monthly_file(
        trips_dir / "b.parquet",
        make_trips_with_distances(1, 2, file_month="2024-02")
        + make_trips_with_distances(3, file_month="2024-04"),
        ["tip_amount"],
    )
    write_monthly_file(
        trips_dir / "c c.parquet",
        make_trips_with_distances(1, 2, file_month="2024-03"),
        without=(),
        tpep_pickup_datetime=["soon"] * 2,
    )
    assert sorted(gate_monthly_files(spark, str(tmp_path)).collect()) == [
        ("2024-01", 2, True, True, True, 12, "", True),
        ("2024-02", 2, False, True, True, 11, "9", False),
        ("2024-03", 2, True, False, True, 11, "3", False),
        ("2024-04", 2, False, True, True, 11, "9", False),
    ]


def test_row_ids_depend_only_on_month_and_row_position(spark, tmp_path, workspace):
    landing_dir = tmp_path / "inbox"
    write_monthly_file(
        landing_dir / "yellow_tripdata_2025-01.parquet" / "b.parquet",
        make_trips_with_distances(4, 4, 5),
    )
    write_monthly_file(
        landing_dir / "yellow_tripdata_2025-01.parquet" / "a.parquet",
        make_trips_with_distances(3),
    )
    write_monthly_file(
        landing_dir / "yellow_tripdata_2025-13.parquet", make_trips_with_distances(9)
    )
    import_monthly_files(spark, str(landing_dir), workspace.root)
    write_monthly_file(
        landing_dir / "yellow_tripdata_2024-12.parquet",
        make_trips_with_distances(NAN, 2),
        RatecodeID=[NAN, 2.0],
    )
    imported_df = import_monthly_files(spark, str(landing_dir), workspace.root)
    actual_df = imported_df.orderBy("row_id").select(
        "file_month", "file_row", "import_run", "trip_distance", "ratecodeid"
    )
    assert actual_df.collect() == [
        ("2024-12", 1, 2, None, None),
        ("2024-12", 2, 2, 2, 2),
        *(
            ("2025-01", file_row, 1, distance, 1)
            for file_row, distance in enumerate([3, 4, 4, 5], 1)
        ),
    ]
    assert_same_rows(
        imported_df.drop("import_run"),
        import_monthly_files(spark, str(landing_dir)).drop("import_run"),
    )


def test_month_without_commit_marker_is_reimported(
    spark, tmp_path, workspace, monkeypatch
):
    original_write_json = Workspace.write_json

    def fail_on_commit_marker(self, name, content):
        if "import_run" in content:
            raise OSError("The machine went away")
        original_write_json(self, name, content)

    write_monthly_file(
        tmp_path / "inbox" / "2025-01.parquet", make_trips_with_distances(1, 2, 3)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(Workspace, "write_json", fail_on_commit_marker)
        import_monthly_files(spark, str(tmp_path / "inbox"), workspace.root)
    assert import_monthly_files(
        spark, str(tmp_path / "empty"), workspace.root
    ).isEmpty()
    imported_df = import_monthly_files(spark, str(tmp_path / "inbox"), workspace.root)
    assert sorted(imported_df.select("file_row", "import_run").collect()) == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_scoring_appends_only_trips_not_yet_scored_by_current_model(
    spark, tmp_path, workspace
):
    def run_scoring(*trips) -> tuple[dict, int]:
        predictions = score_trips(
            spark, make_data_dir(tmp_path / "data", trips=trips), workspace.root
        )
        n_logged = read_table(spark, workspace.path(layout.DATA), "predictions").count()
        return {
            row_id: row.predicted
            for row_id, row in collect_by_key(predictions, "row_id").items()
        }, n_logged

    trips = [
        make_trip(1, total_amount=None),
        make_trip(2, trip_distance=-1.0),
        make_trip(3, trip_distance=NAN),
        make_trip(4, pickup=None),
    ]
    save_flat_rate_model(workspace, SERVED_MODEL_PATH, 5.0)
    assert run_scoring(*trips) == run_scoring(*trips) == ({1: 10, 2: -5}, 2)
    assert run_scoring(*trips, make_trip(5)) == ({1: 10, 2: -5, 5: 10}, 3)
    save_flat_rate_model(workspace, SERVED_MODEL_PATH, 6.0)
    assert run_scoring(*trips) == ({1: 12, 2: -6}, 5)


def test_files_without_ids_are_imported_scored_and_monitored_by_year(
    spark, small, tmp_path, workspace
):
    # Every actual fare is 12 and the model predicts 5 per mile.
    for year, distances in {2024: (2, 2), 2025: (3, 5), 2026: (4,)}.items():
        write_monthly_file(
            tmp_path / "inbox" / f"{year}-01.parquet",
            make_trips_with_distances(*distances, pickup=datetime(year, 1, 10, 12)),
        )
    import_monthly_files(spark, str(tmp_path / "inbox"), workspace.root)
    data_dir = workspace.path(layout.DATA)
    for name in ("zones", "zone_points", "borough_centroids"):
        workspace.files.copy(f"{small}/{name}.parquet", f"{data_dir}/{name}.parquet")
    assert all(
        month.accepted for month in gate_monthly_files(spark, data_dir).collect()
    )
    save_flat_rate_model(workspace, SERVED_MODEL_PATH, 5.0)
    score_trips(spark, data_dir, workspace.root)

    monitoring_df = monitor_served_model(spark, data_dir, workspace.root)
    assert sorted(row[:7] for row in monitoring_df.collect()) == [
        ("2024-01", 2, 2, 2, 0, 0, False),
        ("2025-01", 2, 8, 2, 6, 300, True),
        ("2026-01", 1, 8, 2, 6, 300, False),
    ]
    assert_same_rows(
        monthly_drift_analysis(spark, data_dir, by_year=True),
        monitoring_df.drop("is_worst"),
    )
    assert [row[:4] for row in monthly_drift_analysis(spark, data_dir).collect()] == [
        (1, "Jan", 5, 5.6)
    ]
    tracking_dir = workspace.path(layout.TRACKING)
    runs_df = read_table(spark, tracking_dir, "runs").filter(
        "array_contains(run_tags, 'drift-monitoring')"
    )
    metric_counts_df = (
        runs_df.join(read_table(spark, tracking_dir, "run_metrics"), "run_id")
        .groupBy("metric")
        .count()
    )
    assert (
        dict(metric_counts_df.collect()).items()
        >= dict.fromkeys(["mae", "psi_trip_distance", "label_psi"], 3).items()
    )
