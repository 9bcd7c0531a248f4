"""Geospatial expressions for coordinates in degrees, assuming a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def is_usable_position(lat: str, lon: str) -> Column:
    """Return true if both coordinates are non-null, in range and not the (0, 0) placeholder."""
    return F.expr(
        f"abs({lat}) <= 90 AND abs({lon}) <= 180 AND ({lat} <> 0 OR {lon} <> 0)"
    )


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Compute the great-circle distance with the haversine formula, or null if any coordinate is null."""
    lat_term = f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
    lon_term = f"pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    haversine = f"{lat_term} + cos(radians({lat1})) * cos(radians({lat2})) * {lon_term}"
    return F.expr(
        f"2 * {EARTH_RADIUS_KM} * asin(sqrt(if({haversine} > 1, 1, {haversine})))"
    )


def cartesian_km(lat: str, lon: str) -> list[Column]:
    """Convert a position to Earth-centred x, y and z, which are continuous at the poles and the antimeridian."""
    lat_rad = f"radians({lat})"
    lon_rad = f"radians({lon})"
    unit_vector = (
        f"cos({lat_rad}) * cos({lon_rad})",
        f"cos({lat_rad}) * sin({lon_rad})",
        f"sin({lat_rad})",
    )
    return [F.expr(f"{component} * {EARTH_RADIUS_KM}") for component in unit_vector]
