"""DuckDB reference queries that the tests use to verify the feature jobs."""

from farelens.quality.sql import CLEAN_TEST, CLEAN_TRAIN, TRIPS
from farelens.sources.sql import NAMED_ZONES

SCALED_COLUMNS = """trip_distance pickup_hour day_of_week is_weekend is_holiday time_of_day_bucket pickup_hour_sin
    pickup_hour_cos haversine_distance est_base_fare est_congestion_surcharge est_extra est_airport_fee
    est_total_fare_without_tolls""".split()
RUSH_HOUR = "(hour(pickup) BETWEEN 7 AND 9 OR hour(pickup) BETWEEN 16 AND 19)"

CALENDAR_FEATURES = f"""
SELECT row_id, hour(pickup)::INT AS pickup_hour, (isodow(pickup) - 1)::INT AS day_of_week,
       if(isodow(pickup) > 5, 1, 0) AS is_weekend,
       if(strftime(pickup, '%m-%d') IN ('01-01', '06-19', '07-04', '11-11', '12-25')
          OR strftime(pickup, '%b %a ') || ((day(pickup) + 6) // 7)
             IN ('Jan Mon 3', 'Feb Mon 3', 'Sep Mon 1', 'Oct Mon 2', 'Nov Thu 4')
          OR (strftime(pickup, '%b %a') = 'May Mon' AND month(pickup + INTERVAL 7 DAY) = 6), 1, 0) AS is_holiday,
       if({RUSH_HOUR}, 1, 0) AS is_rush_hour,
       CASE WHEN hour(pickup) < 6 THEN 0 WHEN {RUSH_HOUR} THEN 2 ELSE 1 END AS time_of_day_bucket,
       round(sin(2 * pi() * hour(pickup) / 24), 12) AS pickup_hour_sin,
       round(cos(2 * pi() * hour(pickup) / 24), 12) AS pickup_hour_cos
FROM {TRIPS}
"""

ZONE_DISTANCES = """
WITH placed AS (
    SELECT locationid, coalesce(p.lat, c.lat) AS lat, coalesce(p.lon, c.lon) AS lon
    FROM zones LEFT JOIN zone_points p USING (locationid) LEFT JOIN borough_centroids c USING (borough)
), fallback AS (SELECT * FROM borough_centroids WHERE borough = 'Unknown'),
clipped AS (
    SELECT row_id,
           if(pulocationid IS NULL, NULL, least(greatest(pulocationid, 0), last_id)) AS start_id,
           if(dolocationid IS NULL, NULL, least(greatest(dolocationid, 0), last_id)) AS end_id
    FROM (SELECT *, (SELECT max(locationid) FROM zones) AS last_id FROM trips)
), ends AS (
    SELECT row_id,
           coalesce(a.lat, (SELECT lat FROM fallback)) AS pickup_lat,
           coalesce(a.lon, (SELECT lon FROM fallback)) AS pickup_lon,
           coalesce(b.lat, (SELECT lat FROM fallback)) AS dropoff_lat,
           coalesce(b.lon, (SELECT lon FROM fallback)) AS dropoff_lon
    FROM clipped LEFT JOIN placed a ON a.locationid = start_id LEFT JOIN placed b ON b.locationid = end_id
)
SELECT *, 2 * 3956 * asin(sqrt(sin(radians(dropoff_lat - pickup_lat) / 2) ** 2
          + cos(radians(pickup_lat)) * cos(radians(dropoff_lat)) * sin(radians(dropoff_lon - pickup_lon) / 2) ** 2))
          AS haversine_distance
FROM ends
"""

_WITH_ZONES = f"""{TRIPS} LEFT JOIN {NAMED_ZONES} pickup_zone ON pickup_zone.locationid = pulocationid
    LEFT JOIN {NAMED_ZONES} dropoff_zone ON dropoff_zone.locationid = dolocationid"""
_VOCABULARIES = {
    ("boro", "borough"): (
        "Manhattan",
        "Brooklyn",
        "Queens",
        "Bronx",
        "Staten Island",
        "EWR",
        "Unknown",
    ),
    ("sz", "service_zone"): ("Yellow Zone", "Boro Zone", "Airports", "EWR", "Unknown"),
}
_INDICATORS = ", ".join(
    f"(coalesce({endpoint}_zone.{column}, 'Unknown') = '{category}')::TINYINT AS {endpoint}_{area_type}_{category.lower().replace(' ', '_')}"
    for endpoint in ("pickup", "dropoff")
    for (area_type, column), categories in _VOCABULARIES.items()
    for category in categories
)
ZONE_INDICATORS = f"SELECT row_id, {_INDICATORS} FROM {_WITH_ZONES}"

_IS_FLAT_FARE = """((pulocationid = 132 AND dropoff_zone.borough = 'Manhattan')
    OR (dolocationid = 132 AND pickup_zone.borough = 'Manhattan'))"""
TARIFF_ESTIMATES = f"""
SELECT row_id, if({_IS_FLAT_FARE}, 70, 3 + 3.5 * trip_distance) AS est_base_fare,
       if((pickup_zone.borough = 'Manhattan' AND pickup_zone.service_zone = 'Yellow Zone')
          OR (dropoff_zone.borough = 'Manhattan' AND dropoff_zone.service_zone = 'Yellow Zone'), 2.5, 0)::DOUBLE
          AS est_congestion_surcharge,
       CASE WHEN hour(pickup) NOT BETWEEN 6 AND 19 THEN 1
            WHEN isodow(pickup) <= 5 AND hour(pickup) >= 16 THEN if({_IS_FLAT_FARE}, 5, 2.5) ELSE 0 END::DOUBLE AS est_extra,
       (if(pulocationid IN (132, 138), 2.5, 0) + if(pulocationid = 138 OR dolocationid = 138, 5, 0)
          + if(pulocationid = 1 OR dolocationid = 1, 20, 0))::DOUBLE AS est_airport_fee,
       1::DOUBLE AS est_improvement_surcharge, 0.5::DOUBLE AS est_mta_tax,
       est_base_fare + est_congestion_surcharge + est_extra + est_airport_fee + 1 + 0.5 AS est_total_fare_without_tolls
FROM {_WITH_ZONES}
"""

INTERACTION_FEATURES = f"""
SELECT row_id, (epoch_us(dropoff) - epoch_us(pickup)) / 6e7 AS trip_duration_minutes,
       trip_distance * time_of_day_bucket AS distance_x_time_of_day, pulocationid * pickup_hour AS pickup_zone_x_hour,
       trip_distance * is_rush_hour AS distance_x_rush_hour
FROM {CLEAN_TRAIN} JOIN ({CALENDAR_FEATURES}) USING (row_id)
"""

UNSCALED_FEATURES = f"""(
SELECT * FROM (SELECT row_id, trip_distance, pulocationid, dolocationid, fare AS total_fare_amount FROM {TRIPS})
JOIN ({CALENDAR_FEATURES}) USING (row_id) JOIN ({TARIFF_ESTIMATES}) USING (row_id)
JOIN (SELECT row_id, haversine_distance FROM ({ZONE_DISTANCES})) USING (row_id)
JOIN ({ZONE_INDICATORS}) USING (row_id))"""

IS_TRAINING_ROW = f"row_id IN (SELECT row_id FROM {CLEAN_TRAIN} WHERE fare > 0)"
_IS_TEST_ROW = f"row_id IN (SELECT row_id FROM {CLEAN_TEST})"


def scaler_stats_sql(condition: str) -> str:
    return f"""
    SELECT feature, count(*) AS n_rows, avg(x) AS mean_value, if(min(x) = max(x), 1, stddev_pop(x)) AS scale_value
    FROM (SELECT unnest({SCALED_COLUMNS}) AS feature, unnest([{", ".join(SCALED_COLUMNS)}]) AS x
          FROM {UNSCALED_FEATURES} WHERE {condition})
    GROUP BY feature"""


TRAINING_SCALER = scaler_stats_sql(IS_TRAINING_ROW)

_STANDARDISED = ", ".join(
    f"""({name} - (SELECT mean_value FROM scaler WHERE feature = '{name}'))
        / (SELECT scale_value FROM scaler WHERE feature = '{name}') AS {name}"""
    for name in SCALED_COLUMNS
)
SCALED_FEATURES = f"""
WITH scaler AS MATERIALIZED ({TRAINING_SCALER}) SELECT * REPLACE ({_STANDARDISED}) FROM {UNSCALED_FEATURES}
"""
TRAIN_FEATURES = f"SELECT * FROM ({SCALED_FEATURES}) WHERE {IS_TRAINING_ROW}"
TEST_FEATURES = f"SELECT * FROM ({SCALED_FEATURES}) WHERE {_IS_TEST_ROW}"

BASELINE_FEATURES = f"""
SELECT row_id, if({_IS_TEST_ROW}, 'test', 'train') AS split_name,
       trip_distance, pulocationid, dolocationid, pickup_hour, day_of_week, total_fare_amount
FROM ({SCALED_FEATURES}) WHERE {IS_TRAINING_ROW} OR {_IS_TEST_ROW}
"""
