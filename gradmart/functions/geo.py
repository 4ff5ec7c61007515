"""Distances and grid cells on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and are not the (0, 0) placeholder for a missing location."""
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def great_circle_km(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Compute the haversine distance between two points in kilometres."""
    lat_term = F.pow(F.sin(F.radians(latitude_b - latitude_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(longitude_b - longitude_a) / 2), 2)
    haversine = (
        lat_term
        + F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b)) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def to_cartesian_km(
    latitude: Column, longitude: Column
) -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centred x, y and z. A 3D grid has no discontinuity at the poles or the antimeridian."""
    axis_distance = EARTH_RADIUS_KM * F.cos(F.radians(latitude))
    return (
        axis_distance * F.cos(F.radians(longitude)),
        axis_distance * F.sin(F.radians(longitude)),
        EARTH_RADIUS_KM * F.sin(F.radians(latitude)),
    )
