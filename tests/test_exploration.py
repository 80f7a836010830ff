import numpy as np
import pytest

from farelens import layout
from farelens.drift.sql import CLIPPED_FARES
from farelens.exploration import jobs, sql
from farelens.quality.sql import CLEAN_TRAIN
from tests.support import assert_same_rows, make_data_dir, run_sql


def test_fare_report_writes_all_tables(spark, rough, workspace):
    jobs.exploratory_fare_report(spark, rough, workspace.root)
    assert len(workspace.files.children(workspace.path("reports/exploration"))) == 12
    for name, query in (
        ("dataset_sizes", sql.DATASET_SIZES),
        ("short_trip_fares", sql.SHORT_TRIP_FARES),
    ):
        assert_same_rows(
            workspace.read(layout.report("exploration", name)), run_sql(rough, query)
        )


def test_density_curves_match_exact_kde(spark, rough):
    queries = {
        "train_fare": f"SELECT fare AS x FROM {CLEAN_TRAIN}",
        "train_distance": sql.TRIMMED_DISTANCES,
        "reference_fare": f"FROM ({CLIPPED_FARES}) WHERE g = 'reference'",
        "current_fare": f"FROM ({CLIPPED_FARES}) WHERE g = 'current'",
    }
    curves = dict(list(jobs.density_curves(spark, rough).toPandas().groupby("curve")))
    assert set(curves) == set(queries)
    for name, curve in curves.items():
        values = run_sql(rough, queries[name])["x"].to_numpy()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(
            -(((curve.x_value.to_numpy()[:, None] - values) / bandwidth) ** 2) / 2
        )
        exact_density = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        assert set(curve.n_values) == {len(values)}
        assert curve.density.to_numpy() == pytest.approx(
            exact_density, abs=1e-3 * exact_density.max()
        )


def test_empty_input_produces_empty_reports(spark, tmp_path):
    data_dir = make_data_dir(tmp_path, trips=[])
    assert jobs.exploratory_fare_report(spark, data_dir).isEmpty()
    assert jobs.density_curves(spark, data_dir).isEmpty()
