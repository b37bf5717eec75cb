"""Geometry on a spherical Earth. Arguments are names of coordinate columns in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: str, longitude: str) -> Column:
    """Return true where both coordinates are within range."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance, which is valid across the date line and near the poles."""
    sin_half_dlat = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    sin_half_dlon = F.sin(F.radians(F.col(lon_b) - F.col(lon_a)) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_half_dlon**2
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_unit_vector(latitude: str, longitude: str) -> dict[str, Column]:
    """Convert to x, y and z on the unit sphere, avoiding date line and pole discontinuities."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def bearing(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the initial bearing from the first point to the second, in radians."""
    phi_a = F.radians(lat_a)
    phi_b = F.radians(lat_b)
    dlon = F.radians(F.col(lon_b) - F.col(lon_a))
    north = F.cos(phi_a) * F.sin(phi_b) - F.sin(phi_a) * F.cos(phi_b) * F.cos(dlon)
    return F.atan2(F.sin(dlon) * F.cos(phi_b), north)
