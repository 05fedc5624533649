"""Great-circle geometry on a sphere, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtrail.schema import EARTH_RADIUS_KM


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                    radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def unit_vector_km(lat: Column, lon: Column, radius_km: float = EARTH_RADIUS_KM):
    """Cartesian coordinates in km of a point on the sphere, as three columns."""
    p, l = F.radians(lat), F.radians(lon)
    return (
        F.lit(radius_km) * F.cos(p) * F.cos(l),
        F.lit(radius_km) * F.cos(p) * F.sin(l),
        F.lit(radius_km) * F.sin(p),
    )
