"""Great-circle distance and bearing as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # least() guards rounding just above 1 for antipodal points
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def bearing_deg(lat1, lon1, lat2, lon2) -> Column:
    """Initial compass bearing from point 1 to point 2, in [0, 360), clockwise from north."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    y = F.sin(dlmb) * F.cos(p2)
    x = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dlmb)
    return F.pmod(F.degrees(F.atan2(y, x)) + 360.0, F.lit(360.0))
