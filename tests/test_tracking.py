from datetime import timedelta

import pytest
from farelens.tracking import artifacts, jobs, metrics, sql
from farelens.tracking.summary_store import FINAL_METRICS_PATH, SummaryStore
from farelens.workspace import Workspace
from tests.support import NAN, NOON, assert_same_rows, run_sql, make_input_df

LATER = NOON + timedelta(days=40)


def make_runs_df(spark, *runs):
    return make_input_df(
        spark, "runs", [{"workspace_id": 1, "started_at": NOON, **run} for run in runs]
    )


def test_best_trials_includes_sweeps_without_completed_trials(spark):
    runs_df = make_runs_df(
        spark,
        *(
            {"run_id": n, "sweep_id": n // 3, "config": '{"model_type": "ridge"}'}
            for n in range(4)
        ),
    )
    metric_rows = [
        (0, "mae", 1.0, 0, LATER),
        (0, "mae", 5.0, 1, NOON),
        (1, "mae", 2.0, 0, NOON),
        (2, "mae", 2.0, 0, NOON),
    ]
    metric_rows += [(3, "mae", NAN, 0, NOON), (3, "mape", 1.0, 0, NOON)]
    best_trials_df = metrics.find_best_trials(
        runs_df, make_input_df(spark, "run_metrics", metric_rows)
    )
    assert sorted(best_trials_df.collect()) == [
        (0, 3, 3, 1, None, 2, None, "ridge"),
        (1, 1, 0, None, None, None, None, None),
    ]


def test_feature_set_gain_rounds_half_to_even_and_is_null_for_zero_baseline(spark):
    maes = {"a": (16.0, 15.0), "b-x": (16.0, 15.0), "c": (0.0, 1.0)}
    run_specs = [
        (group, model, mae_pair[group_index])
        for model, mae_pair in maes.items()
        for group_index, group in enumerate(("baseline", "engineered"))
    ]
    runs_df = make_runs_df(
        spark,
        *(
            {"run_id": n, "run_group": group, "run_name": f"{group}-{model}"}
            for n, (group, model, _) in enumerate(run_specs)
        ),
    )
    metrics_df = make_input_df(
        spark,
        "run_metrics",
        [(n, "mae", mae, 0, NOON) for n, (_, _, mae) in enumerate(run_specs)],
    )
    gains_df = metrics.compare_feature_sets(runs_df, metrics_df).select(
        "model_name", "improvement_pct", "is_largest_gain"
    )
    assert sorted(gains_df.collect()) == [
        ("a", 6.2, True),
        ("b-x", 6.2, False),
        ("c", None, False),
    ]


def test_alerts_evaluate_final_values_at_threshold_boundaries(spark):
    final_values = {
        "psi_a": 0.1,
        "psi_b": 0.2,
        "label_psi": 0.21,
        "psi_c": 0.09,
        "PSI_d": 1.0,
        "psix": 1.0,
        "mae_pct_increase": 10.0,
    }
    metric_rows = [
        (1, name, value, 1, NOON) for name, value in final_values.items()
    ] + [
        (1, "psi_c", 9.0, 0, LATER),
        (2, "psi_a", 9.0, 0, NOON),
    ]
    alerts_df = metrics.find_alerts(
        make_runs_df(spark, {"run_id": 1}),
        make_input_df(spark, "run_metrics", metric_rows * 2),
    )
    expected = [
        ("label_psi", 0.2, "ERROR"),
        ("psi_a", 0.1, "WARN"),
        ("psi_b", 0.1, "WARN"),
    ]
    assert (
        sorted(alerts_df.select("metric", "threshold", "alert_level").collect())
        == expected
    )


@pytest.fixture
def summaries(spark, workspace):
    store = SummaryStore(workspace)
    store.store_runs(
        make_runs_df(
            spark,
            {"run_id": 1, "run_tags": ["a", None]},
            {"run_id": 2, "started_at": LATER},
        )
    )
    store.merge(
        make_input_df(
            spark,
            "run_metrics",
            [
                (1, "mae", 5.0, 2, NOON),
                (2, "mae", 7.0, 0, NOON),
                (9, "mae", 1.0, 0, NOON),
            ],
        )
    )
    return store


def collect_final_metrics(store):
    return sorted(
        store.read().select("run_id", "metric", "metric_value", "n_tags").collect()
    )


def test_merge_upserts_metrics_and_ignores_stale_updates(spark, summaries):
    def get_metric_files():
        return {
            path for path in summaries.read().inputFiles() if FINAL_METRICS_PATH in path
        }

    files_before = get_metric_files()
    batch_df = make_input_df(
        spark,
        "run_metrics",
        [
            (1, "mae", 9.0, 1, LATER),
            (2, "mae", 6.0, 1, NOON),
            (2, "rmse", 8.0, 0, NOON),
        ],
    )
    summaries.merge(batch_df)
    files_after = get_metric_files()
    summaries.merge(batch_df)
    assert collect_final_metrics(summaries) == [
        (1, "mae", 5, 2),
        (2, "mae", 6, 0),
        (2, "rmse", 8, 0),
    ]
    assert len(files_before & files_after) == 1 and get_metric_files() == files_after


def test_interrupted_merge_can_be_retried(spark, summaries, monkeypatch):
    batch_df = make_input_df(spark, "run_metrics", [(1, "rmse", 3.0, 0, NOON)])

    def interrupt_index_write(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Workspace, "write_json", interrupt_index_write)
        summaries.merge(batch_df)
    assert collect_final_metrics(summaries) == [(1, "mae", 5, 2), (2, "mae", 7, 0)]
    summaries.merge(batch_df)
    assert collect_final_metrics(summaries) == [
        (1, "mae", 5, 2),
        (1, "rmse", 3, 2),
        (2, "mae", 7, 0),
    ]


def test_versions_and_lineage_match_sql_when_series_span_partitions(
    spark, rough, either_size
):
    assert_same_rows(
        jobs.artifact_versions(spark, rough), run_sql(rough, sql.ARTIFACT_VERSIONS)
    )
    assert_same_rows(
        jobs.artifact_lineage(spark, rough), run_sql(rough, sql.ARTIFACT_LINEAGE)
    )


def test_lineage_uses_latest_entries_from_same_workspace_and_run(spark):
    # The metadata is synthetic; the last feature entry's JSON is intentionally truncated.
    entries = [
        (1, 1, 7, "m", "model", None, NOON),
        (2, 1, 7, "f", "feature", '{"active_steps": [1, 2]}', LATER),
        (3, 1, 7, "f", "feature", '{"active_steps": [1', LATER),
        (4, 2, 7, "d", "dataset", None, NOON),
    ]
    lineage_df = artifacts.build_lineage(
        make_input_df(spark, "artifact_log", entries * 2), make_runs_df(spark)
    )
    assert lineage_df.collect() == [
        (1, 1, 7, None, "m", "v0", None, None, "f", "v1", None)
    ]
