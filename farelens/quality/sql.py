"""DuckDB reference queries used by the tests to verify the output of the quality jobs."""

from farelens.schema import TRIP_COLUMNS

_DATA_COLUMNS = {
    name: dtype
    for name, dtype in TRIP_COLUMNS.items()
    if name not in ("row_id", "file_month")
}
_NUMERIC_COLUMNS = {
    name: dtype
    for name, dtype in _DATA_COLUMNS.items()
    if dtype in ("int", "bigint", "double")
}
_DOUBLE_COLUMNS = [
    name for name, dtype in _NUMERIC_COLUMNS.items() if dtype == "double"
]
_NAN_TO_NULL = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in _DOUBLE_COLUMNS
)

TRIPS = f"""(
SELECT *, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, total_amount - tip_amount AS fare
FROM (SELECT * REPLACE ({_NAN_TO_NULL}) FROM trips))"""

_IS_CLEAN = """pickup >= '2023-12-01' AND dropoff >= pickup AND trip_distance >= 0
    AND total_amount > 0 AND total_amount < 500 AND fare_amount >= 3 AND fare_amount < 500
    AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND payment_type IS NOT NULL AND tip_amount IS NOT NULL"""
_IS_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL"
    for name in _DATA_COLUMNS
    if name not in ("ratecodeid", "store_and_fwd_flag", "airport_fee")
)
_RETAINED_COLUMNS = """tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, pulocationid, dolocationid,
    coalesce(ratecodeid, 1) AS ratecodeid, payment_type, fare_amount, total_amount, tip_amount"""

RAW_TRAIN = f"(SELECT * FROM {TRIPS} WHERE file_month < '2025-12')"
CLEAN_TRIPS = f"(SELECT * FROM {TRIPS} WHERE {_IS_CLEAN})"
CLEAN_TRAIN = f"(SELECT * FROM {CLEAN_TRIPS} WHERE file_month < '2025-12')"
CLEAN_TEST = f"(SELECT * FROM {TRIPS} WHERE file_month > '2025-12')"
CLEAN_DRIFT = f"(SELECT * FROM {CLEAN_TRIPS} WHERE file_month = '2025-12')"
ADAPT_SLICE = f"(SELECT * FROM {CLEAN_DRIFT} WHERE day(pickup) <= 21)"
EVAL_SLICE = f"(SELECT * FROM {CLEAN_DRIFT} WHERE day(pickup) > 21)"
MONITORED = f"(SELECT * FROM {TRIPS} WHERE {_IS_COMPLETE})"

CLEANING_OUTCOME = """CASE
    WHEN pickup IS NULL OR dropoff IS NULL OR trip_distance IS NULL OR pulocationid IS NULL OR dolocationid IS NULL
         OR total_amount IS NULL OR tip_amount IS NULL THEN 'critical_nulls'
    WHEN pickup < '2023-12-01' THEN 'date_floor'
    WHEN payment_type IS NULL OR fare_amount IS NULL THEN 'remaining_nulls'
    WHEN dropoff < pickup THEN 'temporal'
    WHEN trip_distance < 0 THEN 'spatial'
    WHEN total_amount <= 0 OR total_amount >= 500 OR fare_amount < 3 OR fare_amount >= 500 THEN 'monetary'
    ELSE 'kept' END"""

CLEANED_TRAIN_TRIPS = f"SELECT row_id, {_RETAINED_COLUMNS} FROM {CLEAN_TRAIN}"
CLEANED_TEST_TRIPS = f"SELECT row_id, {_RETAINED_COLUMNS} FROM {CLEAN_TEST}"
DRIFT_MONTH_SLICES = f"SELECT row_id, if(day(pickup) <= 21, 'adapt', 'eval') AS slice_name, {_RETAINED_COLUMNS} FROM {CLEAN_DRIFT}"

TRIPS_IN_PICKUP_ORDER = f"""
SELECT row_id, row_number() OVER (ORDER BY pickup, row_id) AS pickup_order, {_RETAINED_COLUMNS} FROM {MONITORED}
"""

MONITORED_COVERAGE = f"""
SELECT count(*) AS n_rows, count(DISTINCT month(pickup)) AS n_month_numbers,
       strftime(min(pickup), '%Y-%m') AS first_month, strftime(max(pickup), '%Y-%m') AS last_month
FROM {MONITORED}
"""

_FIRST_ROWS_CLAUSE = (
    "QUALIFY file_month = min(file_month) OVER () ORDER BY row_id LIMIT 100"
)
FIRST_ROWS = f"""
SELECT row_id, 'train' AS split_name, {_RETAINED_COLUMNS} FROM (SELECT * FROM {RAW_TRAIN} {_FIRST_ROWS_CLAUSE}) WHERE {_IS_CLEAN}
UNION ALL SELECT row_id, 'test', {_RETAINED_COLUMNS} FROM (SELECT * FROM {CLEAN_TEST} {_FIRST_ROWS_CLAUSE})
"""

COLUMN_PROFILES = f"WITH raw AS MATERIALIZED {RAW_TRAIN} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{dtype}' AS data_type, count({name}) AS n_values,
               count(*) - count({name}) AS n_missing, count(DISTINCT {name}) AS n_distinct,
               avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
               quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
        FROM (SELECT *, {name if name in _NUMERIC_COLUMNS else "NULL"}::DOUBLE AS x FROM raw)"""
    for name, dtype in _DATA_COLUMNS.items()
)

NARROWEST_TYPES = f"WITH raw AS MATERIALIZED {RAW_TRAIN} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value,
               CASE WHEN '{dtype}' = 'double' THEN 'float'
                    WHEN count({name}) = count(try_cast({name} AS TINYINT)) THEN 'tinyint'
                    WHEN count({name}) = count(try_cast({name} AS SMALLINT)) THEN 'smallint'
                    WHEN count({name}) = count(try_cast({name} AS INT)) THEN 'int'
                    ELSE 'bigint' END AS narrow_type,
               coalesce(max(abs({name} - {name}::FLOAT::DOUBLE)) FILTER ('{dtype}' = 'double'), 0) AS max_abs_change
        FROM raw"""
    for name, dtype in _NUMERIC_COLUMNS.items()
)

_CHECK_FAILURES = """unnest(range(1, 13))::INT AS check_no, unnest([
    pickup IS NULL, dropoff IS NULL, coalesce(dropoff < pickup, false),
    pulocationid IS NULL, coalesce(pulocationid NOT BETWEEN 1 AND 265, true),
    dolocationid IS NULL, coalesce(dolocationid NOT BETWEEN 1 AND 265, true),
    coalesce(trip_distance < 0, true), coalesce(payment_type = 2 AND tip_amount > 0, false),
    total_amount IS NULL, coalesce(total_amount < 0, true), coalesce(fare_amount < 3, true)]) AS fails"""
_CHECK_PASSED = "count(*) FILTER (fails) <= count(*) * CASE check_no WHEN 9 THEN 0.005 WHEN 12 THEN 0.05 ELSE 0 END"

CHECK_RESULTS = f"""
SELECT check_no, count(*) FILTER (fails) AS n_failed, 1 - n_failed / count(*) AS valid_ratio, {_CHECK_PASSED} AS passed,
       bool_and(passed) OVER () AS suite_passed
FROM (SELECT {_CHECK_FAILURES} FROM {RAW_TRAIN}) GROUP BY check_no
"""

MONTHLY_FILE_CHECK_RESULTS = f"""
WITH checks AS (
    SELECT file_month, check_no, count(*) AS n_rows, {_CHECK_PASSED} AS passed
    FROM (SELECT file_month, {_CHECK_FAILURES} FROM {TRIPS}) GROUP BY file_month, check_no
)
SELECT file_month, n_rows, true AS columns_ok, true AS types_ok,
       n_rows BETWEEN median(n_rows) OVER () / 2 AND median(n_rows) OVER () * 2 AS row_count_ok,
       count(*) FILTER (passed)::INT AS n_checks_passed,
       coalesce(string_agg(check_no, ',' ORDER BY check_no) FILTER (NOT passed), '') AS failed_checks,
       row_count_ok AND n_checks_passed = 12 AS accepted
FROM checks GROUP BY file_month, n_rows
"""
