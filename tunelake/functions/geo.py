"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunelake.functions.values import clamp, all_not_null

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Return the haversine distance in kilometers between two points given in degrees."""
    sin_half_dlat = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    sin_half_dlon = F.sin(F.radians(F.col(lon_b) - F.col(lon_a)) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_half_dlon**2
    )
    distance_km = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamp(haversine, 0.0, 1.0)))
    return F.when(all_not_null(lon_a, lat_a, lon_b, lat_b), distance_km)
