"""DuckDB reference queries that the tests use to verify the output of the tracking jobs."""


def model_type_expr(json_column: str) -> str:
    parsed = f"try_cast({json_column} AS JSON)"
    return f"if(json_type({parsed}, '$.model_type') = 'VARCHAR', json_extract_string({parsed}, '$.model_type'), NULL)"


MODEL_TYPE = model_type_expr("config")

FINAL_METRICS = """(
SELECT * FROM run_metrics WHERE NOT isnan(metric_value)
QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY step DESC, logged_at DESC, metric_value DESC) = 1)"""

_RUNS_WITH_ERRORS = "runs " + " ".join(
    f"LEFT JOIN (SELECT run_id, metric_value AS {name} FROM {FINAL_METRICS} WHERE metric = '{name}') USING (run_id)"
    for name in ("mae", "rmse", "mape")
)

BEST_TRIALS = f"""
WITH trials AS (SELECT * FROM {_RUNS_WITH_ERRORS} WHERE sweep_id IS NOT NULL)
SELECT * FROM (SELECT sweep_id, count(*) AS n_trials, count(mae) AS n_completed FROM trials GROUP BY ALL)
LEFT JOIN (
    SELECT sweep_id, run_id AS best_run_id, run_name AS best_run_name, mae AS best_mae, mape AS best_mape,
           {MODEL_TYPE} AS model_type
    FROM trials WHERE mae IS NOT NULL QUALIFY row_number() OVER (PARTITION BY sweep_id ORDER BY mae, run_id) = 1
) USING (sweep_id)
"""

FEATURE_SET_GAINS = f"""
WITH evaluations AS (
    SELECT *, substr(run_name, length(run_group) + 2) AS model_name FROM {_RUNS_WITH_ERRORS}
    WHERE mae IS NOT NULL AND starts_with(run_name, run_group || '-')
    QUALIFY row_number() OVER (PARTITION BY workspace_id, run_group, run_name ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT workspace_id, model_name, b.mae AS mae_baseline, e.mae AS mae_engineered,
       b.rmse AS rmse_baseline, e.rmse AS rmse_engineered,
       round_even((b.mae - e.mae) / nullif(b.mae, 0) * 100 * 10, 0) / 10 AS improvement_pct,
       improvement_pct IS NOT NULL
       AND row_number() OVER (PARTITION BY workspace_id ORDER BY improvement_pct DESC NULLS LAST, model_name) = 1
           AS is_largest_gain
FROM evaluations b JOIN evaluations e USING (workspace_id, model_name)
WHERE b.run_group = 'baseline' AND e.run_group = 'engineered'
"""

METRIC_ALERTS = f"""
SELECT run_id, metric, workspace_id, metric_value,
       CASE WHEN metric = 'mae_pct_increase' THEN 10 WHEN metric_value > 0.2 THEN 0.2 ELSE 0.1 END::DOUBLE AS threshold,
       if(metric_value > 0.2, 'ERROR', 'WARN') AS alert_level
FROM {FINAL_METRICS} JOIN runs USING (run_id)
WHERE (metric = 'mae_pct_increase' AND metric_value > 10)
   OR ((metric = 'label_psi' OR starts_with(metric, 'psi_')) AND metric_value >= 0.1)
"""

_VERSIONED_ARTIFACTS = """(
SELECT *, 'v' || (row_number() OVER series - 1) AS version_label, lag(log_id) OVER series AS previous_log_id,
       lead(log_id) OVER series IS NULL AS is_latest
FROM (SELECT DISTINCT * FROM artifact_log)
WINDOW series AS (PARTITION BY workspace_id, artifact_name ORDER BY logged_at, log_id))"""

ARTIFACT_VERSIONS = (
    f"SELECT * EXCLUDE (metadata, logged_at) FROM {_VERSIONED_ARTIFACTS}"
)

ARTIFACT_LINEAGE = f"""
WITH last_of_type AS (
    SELECT *, json_extract(try_cast(metadata AS JSON), '$.active_steps') AS steps FROM {_VERSIONED_ARTIFACTS}
    QUALIFY row_number() OVER (PARTITION BY workspace_id, run_id, artifact_type
                               ORDER BY logged_at DESC, log_id DESC) = 1
)
SELECT m.log_id, m.workspace_id, m.run_id, run_name, m.artifact_name AS model_name, m.version_label AS model_version,
       d.artifact_name AS dataset_name, d.version_label AS dataset_version,
       f.artifact_name AS feature_name, f.version_label AS feature_version,
       if(json_type(f.steps) = 'ARRAY', json_array_length(f.steps), NULL)::INT AS n_active_features
FROM {_VERSIONED_ARTIFACTS} m
LEFT JOIN (FROM last_of_type WHERE artifact_type = 'dataset') d USING (workspace_id, run_id)
LEFT JOIN (FROM last_of_type WHERE artifact_type = 'feature') f USING (workspace_id, run_id)
LEFT JOIN (SELECT run_id, run_name FROM runs) USING (run_id)
WHERE m.artifact_type = 'model'
"""
