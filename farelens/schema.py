"""Column names and the declared schemas of the input tables."""

ROW_ID = "row_id"
FILE_MONTH = "file_month"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
DISTANCE = "trip_distance"
PICKUP_ZONE = "pulocationid"
DROPOFF_ZONE = "dolocationid"

# The prediction target is the total amount excluding the tip, not the metered fare_amount.
FARE = "total_amount - tip_amount"
TARGET = "total_fare_amount"

# Zone IDs of the three airports.
NEWARK, JFK, LAGUARDIA = 1, 132, 138
AIRPORT_ZONES = (NEWARK, JFK, LAGUARDIA)

TABLES = {
    "trips": {
        ROW_ID: "bigint",
        FILE_MONTH: "string",
        "vendorid": "int",
        PICKUP: "timestamp_ntz",
        DROPOFF: "timestamp_ntz",
        "passenger_count": "bigint",
        DISTANCE: "double",
        "ratecodeid": "bigint",
        "store_and_fwd_flag": "string",
        PICKUP_ZONE: "bigint",
        DROPOFF_ZONE: "bigint",
        "payment_type": "bigint",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "congestion_surcharge": "double",
        "airport_fee": "double",
    },
    "predictions": {
        ROW_ID: "bigint",
        "model_name": "string",
        "predicted": "double",
        "scored_at": "timestamp_ntz",
    },
    "scoring_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "day_of_week": "int",
        "pickup_hour": "int",
        PICKUP_ZONE: "bigint",
        DROPOFF_ZONE: "bigint",
        DISTANCE: "double",
    },
    "zones": {
        "locationid": "bigint",
        "borough": "string",
        "zone_name": "string",
        "service_zone": "string",
    },
    "zone_points": {"locationid": "bigint", "lat": "double", "lon": "double"},
    "borough_centroids": {"borough": "string", "lat": "double", "lon": "double"},
    "file_targets": {
        "split_name": "string",
        "file_year": "int",
        "month_numbers": "array<int>",
    },
    "param_space": {
        "space_name": "string",
        "search_method": "string",
        "param_name": "string",
        "choices": "array<string>",
    },
    "runs": {
        "run_id": "bigint",
        "workspace_id": "bigint",
        "run_name": "string",
        "job_type": "string",
        "run_group": "string",
        "sweep_id": "bigint",
        "run_tags": "array<string>",
        "config": "string",
        "started_at": "timestamp_ntz",
    },
    "run_metrics": {
        "run_id": "bigint",
        "metric": "string",
        "metric_value": "double",
        "step": "int",
        "logged_at": "timestamp_ntz",
    },
    "artifact_log": {
        "log_id": "bigint",
        "workspace_id": "bigint",
        "run_id": "bigint",
        "artifact_name": "string",
        "artifact_type": "string",
        "metadata": "string",
        "logged_at": "timestamp_ntz",
    },
    "asset_files": {
        "workspace_id": "bigint",
        "file_path": "string",
        "size_bytes": "bigint",
        "file_text": "string",
    },
}
TRIP_COLUMNS = TABLES["trips"]


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
