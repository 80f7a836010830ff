"""DuckDB reference queries that the tests use to verify the exploration jobs."""

from farelens.features.sql import CALENDAR_FEATURES
from farelens.operators.sql import histogram, percentile
from farelens.quality.sql import CLEAN_TEST, CLEAN_TRAIN, RAW_TRAIN
from farelens.sources.sql import NAMED_ZONES

_COUNT_AND_MEAN_FARE = "count(*) AS n_trips, avg(fare) AS mean_fare"

DATASET_SIZES = f"""
SELECT *, n_clean / nullif(n_raw, 0) AS retention FROM (
    SELECT 'train' AS split_name, count(*) AS n_raw, (SELECT count(*) FROM {CLEAN_TRAIN}) AS n_clean FROM {RAW_TRAIN}
    UNION ALL SELECT 'test', count(*), count(*) FROM {CLEAN_TEST})
"""

FARE_BY_TIME = f"""
SELECT breakdown, label, {_COUNT_AND_MEAN_FARE}
FROM (SELECT fare, unnest(['hour', 'weekday', 'day_type', 'all']) AS breakdown,
             unnest([hour(pickup)::TEXT, dayname(pickup), if(isodow(pickup) > 5, 'Weekend', 'Weekday'), 'all']) AS label
      FROM {CLEAN_TRAIN})
GROUP BY ALL
"""

FARE_HISTOGRAM = f"""
SELECT bin_no, bin_left, n_trips, density, (SELECT quantile_cont(fare, 0.995) FROM {CLEAN_TRAIN}) AS display_limit
FROM {histogram(f"SELECT 0 AS g, fare AS x FROM {CLEAN_TRAIN}", 50)}
"""

_DISTANCE_LIMIT = f"(SELECT {percentile('trip_distance', 0.995)} FROM {CLEAN_TRAIN})"
TRIMMED_DISTANCES = f"SELECT 0 AS g, trip_distance AS x FROM {CLEAN_TRAIN} WHERE trip_distance <= {_DISTANCE_LIMIT}"
TRIMMED_DISTANCE_HISTOGRAM = f"""
SELECT bin_no, bin_left, n_trips, density, {_DISTANCE_LIMIT} AS distance_limit FROM {histogram(TRIMMED_DISTANCES, 50)}
"""

SHORT_TRIP_FARES = f"""
WITH short AS (SELECT 0 AS g, fare AS x FROM {CLEAN_TRAIN} WHERE trip_distance > 0 AND trip_distance <= 0.5)
SELECT bin_no, bin_left, n_trips, (SELECT quantile_cont(x, 0.05) FROM short) AS p5_fare,
       (SELECT median(x) FROM short) AS median_fare
FROM {histogram("FROM short", 40)}
"""

FARE_AND_TIP_BY_PAYMENT = f"""
SELECT payment_type,
       coalesce(MAP {{1: 'Credit Card', 2: 'Cash', 3: 'No Charge', 4: 'Dispute', 5: 'Unknown', 6: 'Voided Trip'}}
                [payment_type], payment_type::TEXT) AS payment_name,
       {_COUNT_AND_MEAN_FARE}, if(payment_type IN (1, 2), avg(tip_amount), NULL) AS mean_tip
FROM {CLEAN_TRAIN} GROUP BY payment_type
"""

FARE_BY_RATE_CODE = f"""
SELECT code AS ratecodeid,
       coalesce(MAP {{1: 'Standard Rate', 2: 'JFK', 3: 'Newark', 4: 'Nassau/Westchester', 5: 'Negotiated',
                      6: 'Group Ride', 99: 'Unknown'}}[code], code::TEXT) AS rate_name,
       {_COUNT_AND_MEAN_FARE}
FROM (SELECT coalesce(ratecodeid, 1) AS code, fare FROM {CLEAN_TRAIN}) GROUP BY code
"""

FARE_BY_DISTANCE_BUCKET = f"""
SELECT floor(trip_distance)::INT AS bucket_start, floor(trip_distance) + 0.5 AS bucket_mid, {_COUNT_AND_MEAN_FARE},
       median(fare) AS median_fare
FROM {CLEAN_TRAIN} WHERE trip_distance > 0 AND trip_distance < 50 GROUP BY ALL
"""

FARE_BY_RIDE_CONDITION = f"""
SELECT ride_condition, applies, {_COUNT_AND_MEAN_FARE}, count(*) / (SELECT count(*) FROM {CLEAN_TRAIN}) AS trip_share,
       median(fare) AS median_fare, avg(trip_distance) AS mean_distance
FROM (SELECT fare, trip_distance, unnest(['overnight', 'weekday_rush', 'airport', 'holiday']) AS ride_condition,
             unnest([pickup_hour NOT BETWEEN 6 AND 19, is_weekend = 0 AND pickup_hour BETWEEN 16 AND 19,
                     pulocationid IN (1, 132, 138) OR dolocationid IN (1, 132, 138),
                     is_holiday = 1 AND year(pickup) IN (2024, 2025) AND month(pickup) != 6]) AS applies
      FROM {CLEAN_TRAIN} JOIN ({CALENDAR_FEATURES}) USING (row_id))
GROUP BY ride_condition, applies
"""

SPEED_BY_HOUR = f"""
SELECT hour(pickup)::INT AS pickup_hour, count(*) AS n_trips, avg(speed) AS mean_speed_mph
FROM (SELECT *, (epoch_us(dropoff) - epoch_us(pickup)) / 1e6 / 60 AS duration, trip_distance / (duration / 60) AS speed
      FROM {CLEAN_TRAIN})
WHERE duration > 2 AND trip_distance > 0.5 AND speed < 80 GROUP BY ALL
"""

FARE_PER_MILE_BY_HOUR = f"""
SELECT hour(pickup)::INT AS pickup_hour, count(*) AS n_trips, avg(fare / trip_distance) AS mean_fare_per_mile
FROM {CLEAN_TRAIN} WHERE trip_distance > 0.5 AND fare / trip_distance < 20 GROUP BY ALL
"""

FARE_BY_PICKUP_AREA = f"""
SELECT area_kind, area_name, {_COUNT_AND_MEAN_FARE}
FROM (SELECT fare, unnest(['borough', 'service_zone']) AS area_kind, unnest([borough, service_zone]) AS area_name
      FROM {CLEAN_TRAIN} JOIN {NAMED_ZONES} ON locationid = pulocationid)
WHERE area_name IS NOT NULL GROUP BY ALL
"""
