from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from farelens.sources import jobs
from farelens.sources.tables import DRIFT_MONTH_SETTING, read_table, train_months
from tests.support import (
    NAN,
    assert_same_rows,
    collect_by_key,
    make_data_dir,
    make_trip,
)


@pytest.fixture
def deliveries(spark, tmp_path):
    trips = [
        make_trip(1),
        make_trip(2, trip_distance=NAN),
        make_trip(3, file_month="2024-02"),
        make_trip(4, file_month="2030-01"),
    ]
    targets = [
        ("train", 2024, [1, 2, 2, None, 8]),
        ("train", 2024, [1]),
        ("../odd name", 2024, [2]),
        ("test", 2027, []),
    ]
    return make_data_dir(tmp_path / "data", trips=trips, file_targets=targets)


def get_file_mtimes(workspace):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(workspace.root).glob("raw/*/*/*.parquet")
    }


def test_monthly_file_sync_is_idempotent_and_preserves_rows(
    spark, deliveries, workspace
):
    assert not any(
        row.present
        for row in jobs.sync_monthly_files(
            spark, deliveries, workspace.root, dry_run=True
        ).collect()
    )
    assert not get_file_mtimes(workspace)

    report = collect_by_key(
        jobs.sync_monthly_files(spark, deliveries, workspace.root),
        "split_name",
        "month_num",
    )
    expected_counts = {
        ("train", 1): 2,
        ("train", 2): 1,
        ("train", 8): 0,
        ("../odd name", 2): 1,
    }
    assert {key: row[4:] for key, row in report.items()} == {
        key: (n > 0, n, 3, 4) for key, n in expected_counts.items()
    }
    january_df = spark.read.parquet(
        workspace.path("raw/train/yellow_tripdata_2024-01.parquet")
    )
    assert_same_rows(
        january_df, read_table(spark, deliveries, "trips").filter("row_id < 3")
    )

    mtimes_before = get_file_mtimes(workspace)
    assert (
        collect_by_key(
            jobs.sync_monthly_files(spark, deliveries, workspace.root),
            "split_name",
            "month_num",
        )
        == report
    )
    assert get_file_mtimes(workspace) == mtimes_before and len(mtimes_before) == 3


def test_zone_names_round_trip_through_csv(spark, tmp_path):
    # Synthetic names that CSV writers tend to mangle.
    names = [
        'Old "Docks", East',
        "  spaced  ",
        "two\nlines",
        "cr\r\nlf\rend",
        "back\\slash\\",
        "Våld 😀",
        "ﬁ",
        "#1",
        '""',
        "n/a",
        " ",
    ]
    zones = [
        (zone_id, "Queens", name, "Airports") for zone_id, name in enumerate(names)
    ]
    zones += [(20, None, "N/A", ""), (21, "", None, "N/A")]
    zones_by_id = collect_by_key(
        jobs.load_zone_pick_list(spark, make_data_dir(tmp_path, zones=zones)),
        "locationid",
    )
    assert [zones_by_id[zone_id].zone_name for zone_id in range(len(names))] == names
    assert {
        (zones_by_id[zone_id].display_name, zones_by_id[zone_id].service_zone)
        for zone_id in (20, 21)
    } == {("Unknown - Unknown", None)}
    sorted_rows = sorted(
        zones_by_id.values(), key=lambda row: (row.display_name, row.locationid)
    )
    assert [row.list_position for row in sorted_rows] == list(range(1, len(zones) + 1))


def test_drift_month_is_read_from_session_config(spark, deliveries):
    spark.conf.set(DRIFT_MONTH_SETTING, "2024-02")
    try:
        assert train_months(read_table(spark, deliveries, "trips")).count() == 2
    finally:
        spark.conf.unset(DRIFT_MONTH_SETTING)
