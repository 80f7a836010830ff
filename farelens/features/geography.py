"""Feature steps that join pickup and dropoff zones to the zone lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.features.steps import Step, step
from farelens.functions.geo import haversine_miles
from farelens.functions.missing import UNKNOWN, text_or_null
from farelens.functions.numeric import double_literal
from farelens.operators.joins import broadcast_if_small, join_lookup
from farelens.schema import DROPOFF_ZONE, PICKUP_ZONE
from farelens.session import run_concurrently
from farelens.sources.zones import ZoneTables

ENDPOINT_ZONE_COLUMNS = {"pickup": PICKUP_ZONE, "dropoff": DROPOFF_ZONE}
AREA_COLUMNS = tuple(f"{endpoint}_areas" for endpoint in ENDPOINT_ZONE_COLUMNS)

# Fixed borough (boro) and service zone (sz) categories for one-hot encoding.
VOCABULARIES = {
    "boro": (
        "Manhattan",
        "Brooklyn",
        "Queens",
        "Bronx",
        "Staten Island",
        "EWR",
        UNKNOWN,
    ),
    "sz": ("Yellow Zone", "Boro Zone", "Airports", "EWR", UNKNOWN),
}
_SOURCE_COLUMNS = {"boro": "borough", "sz": "service_zone"}
# A zone's areas are packed into a bitmask, with one bit per entry in this list.
_AREAS = [
    (area_type, category)
    for area_type, categories in VOCABULARIES.items()
    for category in categories
]


def area_indicator_sql(endpoint: str, area_type: str, category: str) -> str:
    """Return SQL that reads the `area_step` bitmask: 1 if the endpoint is in the category, else 0."""
    return f"bit_get({endpoint}_areas, {_AREAS.index((area_type, category))})"


INDICATORS = {
    f"{endpoint}_{area_type}_{category.lower().replace(' ', '_')}": area_indicator_sql(
        endpoint, area_type, category
    )
    for endpoint in ENDPOINT_ZONE_COLUMNS
    for area_type, category in _AREAS
}


def area_step(zones: DataFrame) -> Step:
    """Build a step that adds pickup and dropoff area bitmasks for the indicator and tariff features.

    Zones missing from the lookup map to Unknown. Strings are compared once per zone, before the join,
    so only bit tests run per trip.
    """
    bit_exprs = (
        f"IF(coalesce({area_type}, '{UNKNOWN}') = '{category}', {1 << bit_index}, 0)"
        for bit_index, (area_type, category) in enumerate(_AREAS)
    )
    zone_categories = zones.select(
        "locationid",
        *(
            text_or_null(column).alias(area_type)
            for area_type, column in _SOURCE_COLUMNS.items()
        ),
    )
    area_lookup = broadcast_if_small(
        zone_categories.selectExpr("locationid", f"{' + '.join(bit_exprs)} AS areas")
    )
    unknown_mask = sum(
        1 << _AREAS.index((area_type, UNKNOWN)) for area_type in VOCABULARIES
    )

    @step(needs=[PICKUP_ZONE, DROPOFF_ZONE], adds=AREA_COLUMNS)
    def add_areas(trips: DataFrame) -> DataFrame:
        for endpoint, zone_col in ENDPOINT_ZONE_COLUMNS.items():
            trips = join_lookup(trips, F.col(zone_col), area_lookup, endpoint)
        return trips.fillna(dict.fromkeys(AREA_COLUMNS, unknown_mask))

    return add_areas


@step(needs=AREA_COLUMNS, adds=INDICATORS)
def add_area_indicators(trips: DataFrame) -> DataFrame:
    """Add a fixed set of 24 one-hot columns. An out-of-vocabulary category sets no indicator."""
    return trips.selectExpr(
        "*",
        *(f"{indicator_sql} AS {name}" for name, indicator_sql in INDICATORS.items()),
    )


def zone_coordinates(zone_tables: ZoneTables) -> DataFrame:
    """Return each zone's `lat` and `lon`: its own point if `exact`, else its borough centroid, else null."""
    centroids = zone_tables.centroids.selectExpr(
        "borough", "lat AS centre_lat", "lon AS centre_lon"
    )
    return (
        zone_tables.zones.join(zone_tables.points, "locationid", "left")
        .join(centroids, "borough", "left")
        .selectExpr(
            "locationid",
            "zone_name",
            "lat IS NOT NULL AS exact",
            "coalesce(lat, centre_lat) AS lat",
            "coalesce(lon, centre_lon) AS lon",
        )
    )


def get_fallback_coordinates(zone_tables: ZoneTables) -> dict[str, float | None]:
    """Return `lat` and `lon` of the Unknown borough centroid, the default for zones without coordinates."""
    centroid = zone_tables.centroids.filter(F.col("borough") == UNKNOWN).first()
    return {axis: centroid[axis] if centroid else None for axis in ("lat", "lon")}


def coordinates_step(zone_tables: ZoneTables) -> Step:
    """Build a step that adds pickup and dropoff coordinates and the `haversine_distance` between them.

    Zone ids are clipped to the range from 0 to the largest id in the zones table. If that table is empty,
    the coordinates are null and the distance is 0.
    """
    coordinate_lookup, max_zone_id, fallback = run_concurrently(
        zone_tables.zones.sparkSession,
        [
            lambda: broadcast_if_small(
                zone_coordinates(zone_tables).select("locationid", "lat", "lon")
            ),
            lambda: zone_tables.zones.agg(F.max("locationid")).first()[0],
            lambda: get_fallback_coordinates(zone_tables),
        ],
    )
    coordinate_defaults = {
        f"{endpoint}_{axis}": fallback[axis]
        for endpoint in ENDPOINT_ZONE_COLUMNS
        for axis in fallback
    }

    @step(
        needs=[PICKUP_ZONE, DROPOFF_ZONE],
        adds=[*coordinate_defaults, "haversine_distance"],
    )
    def add_coordinates(trips: DataFrame) -> DataFrame:
        if max_zone_id is None:
            return trips.withColumns(
                dict.fromkeys(coordinate_defaults, double_literal(None))
                | {"haversine_distance": double_literal(0)}
            )
        for endpoint, zone_col in ENDPOINT_ZONE_COLUMNS.items():
            clipped_zone_id = F.expr(
                f"CASE WHEN {zone_col} > {max_zone_id} THEN {max_zone_id} WHEN {zone_col} < 0 THEN 0 ELSE {zone_col} END"
            )
            trips = join_lookup(trips, clipped_zone_id, coordinate_lookup, endpoint)
        geocoded_trips = trips.withColumns(
            {
                name: F.coalesce(name, double_literal(default))
                for name, default in coordinate_defaults.items()
            }
        )
        return geocoded_trips.withColumn(
            "haversine_distance", haversine_miles(*coordinate_defaults)
        )

    return add_coordinates
