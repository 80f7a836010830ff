import numpy as np
import pytest

from farelens import layout
from farelens.drift import jobs
from farelens.drift.sql import ENGINEERED_DRIFT_SCORES
from farelens.features.sets import ENGINEERED_FEATURES, fit_scaler, load_scaler
from farelens.features.sql import UNSCALED_FEATURES
from farelens.models.store import list_saved_models
from farelens.operators.sql import distribution_gaps
from farelens.quality.sql import CLEAN_DRIFT, CLEAN_TRAIN, CLEAN_TRIPS
from farelens.schema import TARGET
from farelens.sources.tables import read_table
from tests.support import collect_by_key, make_data_dir, run_sql, make_trip


def test_rolling_retraining_matches_numpy_reference(spark, medium, workspace):
    months_sql = f"SELECT row_id, file_month FROM {CLEAN_TRIPS} WHERE fare > 0"
    pdf = run_sql(
        medium, f"FROM {UNSCALED_FEATURES} JOIN ({months_sql}) USING (row_id)"
    ).to_pandas()
    inputs = np.column_stack([pdf[list(ENGINEERED_FEATURES)], np.ones(len(pdf))])
    targets = pdf[TARGET].to_numpy()

    def fit_ridge(month, month_weight):
        sqrt_weights = np.sqrt(
            (pdf.file_month < month) + month_weight * (pdf.file_month == month)
        ).to_numpy()
        augmented_inputs = np.vstack([inputs * sqrt_weights[:, None], np.eye(44)[:-1]])
        return np.linalg.lstsq(
            augmented_inputs, np.append(targets * sqrt_weights, np.zeros(43))
        )[0]

    def compute_mae(coefficients, month):
        return np.abs(inputs @ coefficients - targets)[pdf.file_month == month].mean()

    first_month, *later_months = sorted(set(pdf.file_month))
    coefficients, version, expected = fit_ridge(first_month, 1), 0, []
    ref_mae = compute_mae(coefficients, first_month)
    for month in later_months:
        mae = compute_mae(coefficients, month)
        expected.append(
            (
                month,
                (pdf.file_month == month).sum(),
                version,
                pytest.approx(ref_mae),
                pytest.approx(mae),
                mae > 1.1 * ref_mae,
            )
        )
        if mae > 1.1 * ref_mae:
            coefficients, version = fit_ridge(month, 3), version + 1
            ref_mae = compute_mae(coefficients, month)
    assert (
        jobs.rolling_drift_retraining(spark, medium, workspace.root).collect()
        == expected
    )
    assert len(list_saved_models(workspace, layout.ROLLING_MODELS)) == version + 1 > 1


def test_approx_zone_drift_is_close_to_exact_ks_statistic(spark, rough):
    values_sql = " UNION ALL ".join(
        f"SELECT pulocationid AS g, {is_ref} AS is_ref, fare AS x FROM {trips}"
        for is_ref, trips in ((True, CLEAN_TRAIN), (False, CLEAN_DRIFT))
    )
    exact_ks = run_sql(
        rough,
        f"SELECT g, max(gap) AS gap FROM {distribution_gaps(values_sql)} WHERE NOT isnan(gap) GROUP BY g",
    )
    actual = collect_by_key(
        jobs.approx_zone_drift(spark, rough).where("feature = 'fare'"), "pulocationid"
    )
    expected = {
        row["g"]: pytest.approx(row["gap"], abs=0.012) for row in exact_ks.to_pylist()
    }
    assert {zone: row.ks_estimate for zone, row in actual.items()} == expected


def test_monthly_records_are_appended_to_the_run_log(spark, tmp_path, workspace):
    data_dir = make_data_dir(
        tmp_path / "data", trips=[make_trip(1), make_trip(2, file_month="2025-01")]
    )
    for _ in range(2):
        jobs.monthly_drift_records(spark, data_dir, workspace.root)
    runs = read_table(spark, workspace.path(layout.TRACKING), "runs").collect()
    assert (
        sorted(run.run_name for run in runs)
        == ["drift-eval-2024-01"] * 2 + ["drift-eval-2025-01"] * 2
    )
    assert all("drift-monitoring" in run.run_tags for run in runs)


def test_monthly_analysis_writes_worst_month_histograms(spark, tmp_path, workspace):
    march = make_trip(0)["tpep_pickup_datetime"].replace(month=3)
    trips = [make_trip(n, trip_distance=n / 10) for n in range(40)]
    trips += [
        make_trip(n, file_month="2024-03", pickup=march, trip_distance=n / 10)
        for n in range(40, 80)
    ]
    data_dir = make_data_dir(
        tmp_path / "data",
        trips=trips,
        predictions=[(0, "champion", 12.0, march), (40, "champion", 15.0, march)],
    )
    months = collect_by_key(
        jobs.monthly_drift_analysis(spark, data_dir, workspace.root), "month_label"
    )
    assert months["Mar"][2:8] == (40, 3, 0, 3, 0, 1)
    histograms_df = workspace.read(layout.report("monthly", "worst_month_histograms"))
    totals_df = histograms_df.groupBy("month_num", "feature", "side").sum("n_trips")
    assert sorted(totals_df.collect()) == [
        (3, "trip_distance", "current", 40),
        (3, "trip_distance", "reference", 40),
    ]
