"""Map visualisation data for requested routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.features.geography import (
    ENDPOINT_ZONE_COLUMNS,
    get_fallback_coordinates,
    zone_coordinates,
)
from farelens.functions.missing import text_or_unknown
from farelens.functions.numeric import double_literal, uniform_draw
from farelens.sources.zones import ZoneTables

# Maximum jitter around the centroid for zones without exact coordinates, so that markers don't overlap.
JITTER_DEGREES = 0.015


def build_zone_markers(zone_tables: ZoneTables) -> DataFrame:
    """Return each zone's `name`, `exact` flag and coordinates, with deterministic jitter for approximate positions."""
    coordinates = []
    for seed, (axis, fallback) in enumerate(
        get_fallback_coordinates(zone_tables).items()
    ):
        jitter = F.when(F.col("exact"), 0.0).otherwise(
            (2 * uniform_draw(seed, "locationid") - 1) * JITTER_DEGREES
        )
        coordinates.append(
            (F.coalesce(axis, double_literal(fallback)) + jitter).alias(axis)
        )
    name = text_or_unknown("zone_name").alias("name")
    return zone_coordinates(zone_tables).select(
        "locationid", name, "exact", *coordinates
    )


def build_route_map(requests: DataFrame, zone_tables: ZoneTables) -> DataFrame:
    """Return one row per requested pair of known zones. Requests are aggregated by route before joining."""
    markers = build_zone_markers(zone_tables)
    zone_cols = list(ENDPOINT_ZONE_COLUMNS.values())
    routes = requests.groupBy(*zone_cols).agg(
        F.expr("count(DISTINCT request_id) AS n_requests")
    )
    for endpoint, zone_col in ENDPOINT_ZONE_COLUMNS.items():
        routes = routes.join(
            markers.toDF(
                zone_col, *(f"{endpoint}_{name}" for name in markers.columns[1:])
            ),
            zone_col,
        )
    return routes.selectExpr(
        *zone_cols,
        "n_requests",
        *(
            f"{endpoint}_{name}"
            for name in ("name", "exact")
            for endpoint in ENDPOINT_ZONE_COLUMNS
        ),
        *(
            f"{endpoint}_{axis}"
            for endpoint in ENDPOINT_ZONE_COLUMNS
            for axis in ("lat", "lon")
        ),
        *(
            f"(pickup_{axis} + dropoff_{axis}) / 2 AS mid_{axis}"
            for axis in ("lat", "lon")
        ),
    )
