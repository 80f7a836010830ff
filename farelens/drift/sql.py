"""DuckDB reference queries used by the tests to verify the output of the drift jobs."""

from farelens.evaluation.sql import PERFORMANCE_DRIFT, champion_errors
from farelens.features.sql import (
    IS_TRAINING_ROW,
    SCALED_FEATURES,
    TRAINING_SCALER,
    scaler_stats_sql,
)
from farelens.operators.sql import (
    distribution_gaps,
    histogram,
    percentile,
    stability_tests,
)
from farelens.quality.sql import ADAPT_SLICE, CLEAN_TEST, CLEAN_TRAIN, MONITORED

_FEATURES = ("trip_distance", "pulocationid", "dolocationid")
_UNPIVOTED_FEATURES = f"unnest({[*_FEATURES, 'fare']}) AS feature, unnest([{', '.join(_FEATURES)}, fare]) AS x"
_FIRST_MONTH = f"(SELECT * FROM {CLEAN_TRAIN} WHERE file_month = '2024-01')"
_IS_ADAPT_ROW = f"row_id IN (SELECT row_id FROM {ADAPT_SLICE})"
_REPORT_COLUMNS = """feature, n_ref, n_cur, round(psi, 4) AS psi, round(ks, 4) AS ks_statistic, round(pvalue, 6) AS ks_pvalue,
    drifted, row_number() OVER (PARTITION BY period ORDER BY round(psi, 4) DESC, feature)::INT AS psi_rank"""


def stability_by_period(reference: str, current: str, period: str) -> str:
    """Build SQL that runs PSI and KS tests on the three features and the fare for each `period` value in `current`."""
    values_sql = f"""
    SELECT {{'period': period, 'feature': feature}} AS g, is_ref, x FROM (
        SELECT period, true AS is_ref, {_UNPIVOTED_FEATURES}
        FROM (SELECT *, unnest((SELECT list(DISTINCT {period}) FROM {current})) AS period FROM {reference})
        UNION ALL SELECT {period}, false, {_UNPIVOTED_FEATURES} FROM {current})"""
    return f"(SELECT g.period AS period, g.feature AS feature, * FROM {stability_tests(values_sql)})"


_TRAIN_VS_TEST = stability_by_period(CLEAN_TRAIN, CLEAN_TEST, "0")
_BY_PICKUP_MONTH = stability_by_period(_FIRST_MONTH, MONITORED, "month(pickup)::INT")

FEATURE_DRIFT = (
    f"SELECT {_REPORT_COLUMNS} FROM {_TRAIN_VS_TEST} WHERE feature != 'fare'"
)
MONTHLY_FEATURE_DRIFT = f"SELECT period AS month_num, {_REPORT_COLUMNS} FROM {_BY_PICKUP_MONTH} WHERE feature != 'fare'"

LABEL_DRIFT = f"""
SELECT n_ref, n_cur, round(psi, 6) AS psi, round(ks, 4) AS ks_statistic, round(pvalue, 6) AS ks_pvalue, drifted,
       ref_mean, cur_mean
FROM {_TRAIN_VS_TEST} WHERE feature = 'fare'
"""

MONTHLY_DRIFT = f"""
SELECT period AS month_num, strftime(make_date(2000, period, 1), '%b') AS month_label, n_cur AS n_trips, mae,
       reference_mae, mae - reference_mae AS mae_delta,
       if(reference_mae = 0, 0, 100 * mae_delta / reference_mae) AS mae_pct_increase,
       sum((drifted AND feature != 'fare')::INT) OVER (PARTITION BY period)::INT AS n_drifted_features,
       round(psi, 6) AS label_psi, round(pvalue, 6) AS label_ks_pvalue, drifted AS label_drifted,
       ref_mean AS label_ref_mean, cur_mean AS label_cur_mean
FROM (SELECT *, (SELECT avg(abs_error) FROM {champion_errors(_FIRST_MONTH)}) AS reference_mae FROM {_BY_PICKUP_MONTH})
LEFT JOIN (SELECT month(pickup) AS period, avg(abs_error) AS mae FROM {champion_errors(MONITORED)} GROUP BY ALL)
USING (period)
QUALIFY feature = 'fare'
"""

MONTHLY_ERROR_CURVE = f"""
SELECT month_num, month_label, mae, n_drifted_features, max(if(month_num = 1, mae, NULL)) OVER () AS baseline_mae,
       mae - baseline_mae AS mae_vs_baseline,
       mae IS NOT NULL AND row_number() OVER (ORDER BY mae DESC NULLS LAST, month_num) = 1 AS is_worst,
       if(is_worst, features[1], NULL) AS first_drifted, if(is_worst, features[2], NULL) AS second_drifted
FROM ({MONTHLY_DRIFT}) LEFT JOIN (
    SELECT month_num, list(feature ORDER BY psi_rank) AS features
    FROM ({MONTHLY_FEATURE_DRIFT}) WHERE drifted GROUP BY ALL
) USING (month_num)
"""

_PIVOTED_METRICS = ", ".join(
    f"max({expr}) FILTER (feature = '{feature}') AS {metric}_{feature}"
    for feature in _FEATURES
    for metric, expr in (
        ("psi", "round(psi, 4)"),
        ("ks_pvalue", "round(pvalue, 6)"),
        ("drifted", "drifted"),
    )
)
MONTHLY_DRIFT_RECORDS = f"""
SELECT period AS file_month, 'drift-eval-' || period AS run_name, period[6:7]::INT AS month_num, max(n_cur) AS n_trips,
       {_PIVOTED_METRICS}, count(*) FILTER (drifted)::INT AS n_drifted_features
FROM {stability_by_period(_FIRST_MONTH, MONITORED, "file_month")} WHERE feature != 'fare' GROUP BY period
"""

_REFERENCE_AND_CURRENT = f"(SELECT 'reference' AS g, * FROM {CLEAN_TRAIN} UNION ALL SELECT 'current', * FROM {CLEAN_TEST})"
DISTANCE_HISTOGRAMS = f"""
SELECT g AS side, bin_no, bin_left, bin_width, n_trips, density
FROM {histogram(f"SELECT g, trip_distance AS x FROM {_REFERENCE_AND_CURRENT}", 40)}
"""

_CLIP_LIMIT = f"(SELECT {percentile('fare', 0.99)} FROM {CLEAN_TRAIN})"
CLIPPED_FARES = f"""
SELECT g, least(fare, clip_limit) AS x, clip_limit
FROM (SELECT *, {_CLIP_LIMIT} AS clip_limit FROM {_REFERENCE_AND_CURRENT}) WHERE fare IS NOT NULL
"""
FARE_OVERLAY = f"""
WITH clipped AS MATERIALIZED ({CLIPPED_FARES})
SELECT g AS side, bin_no, bin_left, n_trips, density, side_mean, clip_limit
FROM {histogram("FROM clipped WHERE x >= 0 AND clip_limit > 0", 59, low="0::DOUBLE", high="clip_limit")}
JOIN (SELECT g, clip_limit, avg(x) AS side_mean FROM clipped GROUP BY ALL) USING (g)
"""

ENGINEERED_DRIFT_SCORES = f"""
WITH observed AS MATERIALIZED (
    UNPIVOT (SELECT {IS_TRAINING_ROW} AS is_ref, COLUMNS(* EXCLUDE row_id)::DOUBLE FROM ({SCALED_FEATURES})
             WHERE {IS_TRAINING_ROW} OR {_IS_ADAPT_ROW})
    ON COLUMNS(* EXCLUDE is_ref) INTO NAME g VALUE x
), spreads AS (
    SELECT g, stddev_pop(x) FILTER (is_ref) AS spread FROM observed GROUP BY g HAVING count(DISTINCT is_ref) = 2
)
SELECT g AS column_name, g = 'total_fare_amount' AS is_target,
       if(count(*) > 5, 'wasserstein', 'jensen_shannon') AS test_name,
       if(count(*) > 5, sum(gap * step) / greatest(spread, 0.001),
          sqrt(sum(if(p > 0, p * ln(2 * p / (p + q)), 0) + if(q > 0, q * ln(2 * q / (p + q)), 0)) / 2)) AS drift_score,
       drift_score >= 0.1 AS drifted
FROM {distribution_gaps("FROM observed")} JOIN spreads USING (g) GROUP BY g, spread
"""

MITIGATION_STRATEGY = f"""
SELECT *, CASE WHEN concept_drift THEN 'reweight_retrain' WHEN NOT overall_drift THEN 'none'
               WHEN share_drifted <= 0.3 THEN 'recalibrate' WHEN n_severe >= 2 THEN 'drop_features'
               ELSE 'reweight_retrain' END AS strategy
FROM (
    SELECT count(*) FILTER (drifted AND NOT is_target)::INT AS n_drifted,
           coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (drifted AND NOT is_target), '')
               AS drifted_features,
           n_drifted / 43 AS share_drifted, share_drifted >= 0.5 AS overall_drift,
           count(*) FILTER (drift_score > 0.3 AND NOT is_target)::INT AS n_severe,
           count(*) FILTER (drifted AND is_target) > 0 AS target_drift,
           (SELECT concept_drift FROM ({PERFORMANCE_DRIFT}) WHERE comparison = 'test_vs_drift') AS concept_drift
    FROM ({ENGINEERED_DRIFT_SCORES}))
"""

RECALIBRATED_SCALER = f"""
SELECT feature, recent.n_rows, trained.mean_value AS old_mean, trained.scale_value AS old_scale,
       recent.mean_value AS new_mean, recent.scale_value AS new_scale, (new_mean - old_mean) / old_scale AS mean_shift
FROM ({TRAINING_SCALER}) trained JOIN ({scaler_stats_sql(_IS_ADAPT_ROW)}) recent USING (feature)
"""
