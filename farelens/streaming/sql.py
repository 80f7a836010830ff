"""DuckDB reference queries that tests use to verify the output of the streaming jobs once all rows have arrived."""

from farelens.drift.sql import stability_by_period
from farelens.evaluation.sql import logged_errors
from farelens.quality.sql import CLEAN_TRAIN, CLEANING_OUTCOME, TRIPS

CLEANING_OUTCOMES = f"""
SELECT file_month, outcome, count(*) AS n_trips, n_trips / sum(n_trips) OVER (PARTITION BY file_month) AS month_share
FROM (SELECT file_month, {CLEANING_OUTCOME} AS outcome FROM {TRIPS}) GROUP BY file_month, outcome
"""

DAILY_FARES = f"""
SELECT *, mean_fare - ref_mean AS mean_delta FROM (
    SELECT pickup::DATE AS pickup_date, count(*) AS n_trips, avg(fare) AS mean_fare, min(fare) AS min_fare,
           max(fare) AS max_fare, (SELECT avg(fare) FROM {CLEAN_TRAIN}) AS ref_mean
    FROM {TRIPS} WHERE pickup IS NOT NULL AND fare IS NOT NULL GROUP BY pickup_date)
"""

MONTHLY_STABILITY = f"""
SELECT period AS file_month, feature, n_cur AS n_values, n_outside, round(psi, 6) AS psi,
       CASE WHEN round(psi, 6) < 0.1 THEN 'none' WHEN round(psi, 6) > 0.2 THEN 'significant' ELSE 'moderate' END
           AS drift_level
FROM {stability_by_period(CLEAN_TRAIN, TRIPS, "file_month")}
"""

MONTHLY_PREDICTION_ERRORS = f"""
SELECT model_name, file_month, count(*) AS n_trips, avg(abs_error) AS mae, sqrt(avg(abs_error ** 2)) AS rmse
FROM {logged_errors(TRIPS)} GROUP BY ALL
"""
