"""Spherical Earth geometry on structs of exact decimal `latitude` and `longitude`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def point(latitude: Column, longitude: Column) -> Column:
    """Build a point, normalizing longitude at the poles and antimeridian; null if out of range."""
    canonical_lon = (
        F.when(F.abs(latitude) == 90, 0)
        .when(longitude == -180, 180)
        .otherwise(longitude)
    )
    is_valid = latitude.between(-90, 90) & longitude.between(-180, 180)
    return F.when(
        is_valid, F.struct(latitude.alias("latitude"), canonical_lon.alias("longitude"))
    )


def distance_km(a: Column, b: Column) -> Column:
    """Compute the haversine great-circle distance in km; exactly zero for equal points."""

    def haversine(coordinate: str) -> Column:
        return F.pow(F.sin(F.radians(a[coordinate] - b[coordinate]) / 2), 2)

    cos_lat_product = F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"]))
    hav_angle = haversine("latitude") + cos_lat_product * haversine("longitude")
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )


def to_cartesian_km(coords: Column) -> list[Column]:
    """Convert a point to geocentric x, y and z coordinates in km."""
    lat = F.radians(coords["latitude"])
    lon = F.radians(coords["longitude"])
    xy_radius = EARTH_RADIUS_KM * F.cos(lat)
    return [
        xy_radius * F.cos(lon),
        xy_radius * F.sin(lon),
        EARTH_RADIUS_KM * F.sin(lat),
    ]
