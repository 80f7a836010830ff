"""Validation and pricing of fare requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.features.sets import engineered_set
from farelens.features.steps import apply_steps
from farelens.features.tariff import ESTIMATE
from farelens.models.prerequisites import ensure_champion, ensure_zone_lookup
from farelens.models.store import Predictor
from farelens.operators.joins import broadcast_if_small, join_lookup
from farelens.schema import DISTANCE, DROPOFF_ZONE, PICKUP, PICKUP_ZONE
from farelens.sources.zones import ZoneTables
from farelens.workspace import Workspace

MINIMUM_FARE = 3.0
# Requests specify a weekday and hour but no date, so they are priced in a typical week starting on this Monday.
QUOTE_WEEK = "2026-06-01 00:00:00"
VALID_RANGES = {"day_of_week": (0, 6), "pickup_hour": (0, 23), DISTANCE: (0.1, 40)}


class Quoter:
    """Prices requests with a fixed model, scaler and zone lookup. Each request is priced independently."""

    def __init__(self, predictor: Predictor, zone_tables: ZoneTables):
        self._predictor = predictor
        self._steps = engineered_set(zone_tables).steps
        self._listed_zones = broadcast_if_small(
            zone_tables.zones.selectExpr("locationid", "true AS listed")
        )

    @classmethod
    def from_workspace(cls, workspace: Workspace, data_dir: str) -> "Quoter":
        """Create a Quoter from the workspace's saved assets, building any missing ones from `data_dir`."""
        ensure_zone_lookup(workspace, data_dir)
        return cls(ensure_champion(workspace, data_dir), ZoneTables.load(workspace))

    def validate(self, requests: DataFrame) -> DataFrame:
        """Add an `is_valid` flag: true if all fields are non-null and in range, and both zones are in the lookup."""
        joined_df = join_lookup(
            requests, F.col(PICKUP_ZONE), self._listed_zones, "pickup"
        )
        joined_df = join_lookup(
            joined_df, F.col(DROPOFF_ZONE), self._listed_zones, "dropoff"
        )
        in_range = " AND ".join(
            f"{name} BETWEEN {low}D AND {high}D"
            for name, (low, high) in VALID_RANGES.items()
        )
        is_valid = f"({in_range} AND pickup_listed AND dropoff_listed) IS TRUE"
        return joined_df.selectExpr(*requests.columns, f"{is_valid} AS is_valid")

    def quote(self, requests: DataFrame) -> DataFrame:
        """Return one row per request with its tariff and model fares. Invalid requests are kept with null fares."""
        pickup_expr = f"IF(is_valid, TIMESTAMP_NTZ '{QUOTE_WEEK}' + make_dt_interval(day_of_week, pickup_hour), NULL)"
        trips = self.validate(requests).withColumn(PICKUP, F.expr(pickup_expr))
        return self._predictor.predict(apply_steps(trips, self._steps)).selectExpr(
            "request_id",
            "requested_at",
            "is_valid",
            f"{PICKUP} AS pickup_at",
            f"IF(is_valid, {ESTIMATE}, NULL) AS tariff_fare",
            f"IF(is_valid, round(IF(predicted < {MINIMUM_FARE}D, {MINIMUM_FARE}D, predicted), 2), NULL) AS quoted_fare",
        )
