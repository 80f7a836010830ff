"""DuckDB reference queries that tests use to verify the output of the source jobs."""

MONTHLY_FILE_INVENTORY = """
WITH targets AS (
    SELECT DISTINCT *, printf('%04d-%02d', file_year, month_num) AS file_month
    FROM (SELECT split_name, file_year, unnest(month_numbers) AS month_num FROM file_targets)
    WHERE month_num IS NOT NULL
), sizes AS (SELECT file_month, count(*) AS n FROM trips GROUP BY file_month)
SELECT split_name, file_year, month_num, 'yellow_tripdata_' || file_month || '.parquet' AS file_name,
       n IS NOT NULL AS present, coalesce(n, 0) AS n_rows,
       count(n) OVER () AS n_verified, count(*) OVER () AS n_expected
FROM targets LEFT JOIN sizes USING (file_month)
"""

NAMED_ZONES = """(
SELECT locationid, nullif(nullif(borough, ''), 'N/A') AS borough, nullif(nullif(zone_name, ''), 'N/A') AS zone_name,
       nullif(nullif(service_zone, ''), 'N/A') AS service_zone
FROM zones)"""

ZONE_PICK_LIST = f"""
WITH shown AS (
    SELECT * REPLACE (coalesce(borough, 'Unknown') AS borough, coalesce(zone_name, 'Unknown') AS zone_name)
    FROM {NAMED_ZONES}
)
SELECT *, borough || ' - ' || zone_name AS display_name,
       row_number() OVER (ORDER BY display_name, locationid)::INT AS list_position
FROM shown
"""
