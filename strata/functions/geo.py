"""Great-circle distance as a native Column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
MILES_PER_KM = 0.621371


def central_angle_cosine(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """cos of the central angle by the spherical law of cosines, clamped to
    [-1, 1] so that equal or antipodal points never give NaN. NULL when any
    coordinate is NULL (``when`` keeps NULLs, unlike ``least``)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    x = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(F.radians(lon1) - F.radians(lon2))
    return F.when(x > 1.0, F.lit(1.0)).when(x < -1.0, F.lit(-1.0)).otherwise(x)


def great_circle_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in miles: kilometres rounded half away from zero to four
    places, then converted."""
    km = F.lit(EARTH_RADIUS_KM) * F.acos(central_angle_cosine(lat1, lon1, lat2, lon2))
    return F.round(km, 4) * F.lit(MILES_PER_KM)
