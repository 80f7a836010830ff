"""DuckDB reference queries used by the tests to verify the output of the evaluation jobs."""

from farelens.features.sql import RUSH_HOUR, TARIFF_ESTIMATES
from farelens.operators.sql import histogram, percentile
from farelens.quality.sql import CLEAN_TEST, CLEAN_TRAIN, EVAL_SLICE


def logged_errors(trips: str, condition: str = "true") -> str:
    return f"""(
    SELECT *, fare AS actual, abs(fare - predicted) AS abs_error,
           if(fare >= 1, 100 * abs_error / fare, NULL) AS pct_error
    FROM {trips} JOIN (
        SELECT * FROM predictions WHERE NOT isnan(predicted)
        QUALIFY row_number() OVER (PARTITION BY row_id, model_name ORDER BY scored_at DESC, predicted DESC) = 1
    ) USING (row_id)
    WHERE fare IS NOT NULL AND {condition})"""


def champion_errors(trips: str) -> str:
    return logged_errors(trips, "model_name = 'champion'")


MODEL_LEADERBOARD = f"""
SELECT model_name, count(*) AS n_trips, round(sqrt(avg(abs_error ** 2)), 4) AS rmse, round(avg(abs_error), 4) AS mae,
       round(avg(pct_error), 4) AS mape, row_number() OVER (ORDER BY mae, model_name)::INT AS mae_rank,
       mae_rank = 1 AS is_best
FROM {logged_errors(CLEAN_TEST)} GROUP BY model_name
"""

ERROR_SUMMARY = f"""
SELECT model_name, count(*) AS n_trips, avg(abs_error) AS mean_abs_error, median(abs_error) AS median_abs_error,
       quantile_cont(abs_error, 0.9) AS p90_abs_error, max(abs_error) AS max_abs_error, avg(pct_error) AS mean_pct_error
FROM {logged_errors(CLEAN_TEST)} GROUP BY model_name
"""

LARGEST_ERRORS = f"""
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY abs_error DESC, row_id)::INT AS error_rank,
       row_id, actual, predicted, abs_error, pulocationid, dolocationid
FROM {logged_errors(CLEAN_TEST)} QUALIFY error_rank <= 20
"""

_QUARTILES = ", ".join(
    percentile("trip_distance", quantile) for quantile in (0, 0.25, 0.5, 0.75, 1)
)
PER_TRIP_ERRORS = f"""
WITH errors AS MATERIALIZED {champion_errors(CLEAN_TEST)}
SELECT row_id, actual, predicted, abs_error, pct_error,
       if({RUSH_HOUR}, 'Rush Hour', 'Off-Peak') AS rush_hour_label,
       if(hour(pickup) < 6, 'Overnight', rush_hour_label) AS time_of_day,
       coalesce(strftime(pickup, '%a'), 'Unknown') AS day_name,
       if(pulocationid IN (1, 132, 138), 'Airport', 'Non-Airport') AS trip_type,
       CASE WHEN list_unique(edges) < 5 THEN NULL WHEN trip_distance <= edges[2] THEN 'Q1 (short)'
            WHEN trip_distance <= edges[3] THEN 'Q2' WHEN trip_distance <= edges[4] THEN 'Q3'
            WHEN trip_distance > edges[4] THEN 'Q4 (long)' END AS distance_bucket
FROM (SELECT *, (SELECT [{_QUARTILES}] FROM errors) AS edges FROM errors)
"""

_BY_SEGMENT = f"""(
UNPIVOT ({PER_TRIP_ERRORS}) ON rush_hour_label, time_of_day, distance_bucket, trip_type, day_name
INTO NAME segment VALUE label)"""

ERROR_BY_SEGMENT = f"""
SELECT segment, label, count(*) AS n_trips, avg(abs_error) AS mae,
       row_number() OVER (PARTITION BY segment ORDER BY mae DESC, label)::INT AS error_rank
FROM {_BY_SEGMENT} GROUP BY segment, label
"""

_CAPPED_BY_SEGMENT = (
    f"SELECT [segment, label] AS g, least(abs_error, 100) AS x FROM {_BY_SEGMENT}"
)
ERROR_HISTOGRAMS_BY_SEGMENT = f"""
SELECT g[1] AS segment, g[2] AS label, bin_no, bin_left, n_trips, density
FROM {histogram(_CAPPED_BY_SEGMENT, 40, low="min(x) OVER ()", high="max(x) OVER ()")}
"""

_PERIODS = " UNION ALL ".join(
    f"""SELECT '{name}' AS comparison, count(*) FILTER (is_ref) AS n_ref, count(*) FILTER (NOT is_ref) AS n_cur,
               avg(abs_error) FILTER (is_ref) AS ref_mae, avg(abs_error) FILTER (NOT is_ref) AS cur_mae
        FROM (SELECT true AS is_ref, abs_error FROM {champion_errors(ref)}
              UNION ALL SELECT false, abs_error FROM {champion_errors(cur)})"""
    for name, ref, cur in (
        ("train_vs_test", CLEAN_TRAIN, CLEAN_TEST),
        ("test_vs_drift", CLEAN_TEST, EVAL_SLICE),
    )
)
PERFORMANCE_DRIFT = f"""
SELECT *, cur_mae - ref_mae AS mae_delta, if(ref_mae = 0, 0 * cur_mae, 100 * mae_delta / ref_mae) AS mae_pct_increase,
       coalesce(mae_pct_increase > 10, false) AS concept_drift
FROM ({_PERIODS})
"""

MITIGATION_COMPARISON = f"""
WITH errors AS MATERIALIZED (
    SELECT 'champion_test' AS g, abs_error FROM {champion_errors(CLEAN_TEST)}
    UNION ALL SELECT 'champion_drift', abs_error FROM {champion_errors(EVAL_SLICE)}
    UNION ALL SELECT 'retrained_drift', abs_error FROM {logged_errors(EVAL_SLICE, "model_name = 'retrained'")}
), means AS (
    SELECT g, avg(abs_error) AS mae, max(if(g = 'champion_test', mae, NULL)) OVER () AS first_mae FROM errors GROUP BY g
)
SELECT g AS variant_name, bin_no, bin_left, n_trips, density, mae,
       if(first_mae = 0, 0, 100 * (first_mae - mae) / first_mae) AS gain_vs_first_pct
FROM {histogram("SELECT g, least(abs_error, 30) AS x FROM errors", 60)} JOIN means USING (g)
"""

TARIFF_ERROR_BY_ROUTE = f"""
SELECT pulocationid, dolocationid, count(*) AS n_trips, avg(fare) AS mean_fare, avg(estimate) AS mean_estimate,
       avg(miss) AS mae, sqrt(avg(miss ** 2)) AS rmse, avg(100 * miss / fare) FILTER (fare >= 1) AS mape
FROM (SELECT *, est_total_fare_without_tolls AS estimate, round(abs(fare - estimate), 6) AS miss
      FROM {CLEAN_TRAIN} JOIN ({TARIFF_ESTIMATES}) USING (row_id))
GROUP BY ALL
"""
