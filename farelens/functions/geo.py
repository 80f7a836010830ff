"""Geospatial column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3956


def haversine_miles(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the great-circle distance in miles between two points given in degrees; null if any input is null."""
    lat_term = f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
    lon_term = f"pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    half_chord = (
        f"sqrt({lat_term} + cos(radians({lat_a})) * cos(radians({lat_b})) * {lon_term})"
    )
    # For antipodal points, floating-point error can push the half chord just above 1, where asin is undefined.
    return F.expr(f"2 * {EARTH_RADIUS_MILES} * nanvl(asin({half_chord}), pi() / 2)")
