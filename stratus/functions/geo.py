"""Coordinates: validity, map points, labels and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
POINT_DECIMALS = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """Not null, not NaN and not infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def valid_coordinates(lat: Column | str, lon: Column | str) -> Column:
    """Finite latitude in [-90, 90] and finite longitude in [-180, 180]."""
    lat, lon = _col(lat), _col(lon)
    return (
        finite(lat) & finite(lon) & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    )


def point_coordinate(c: Column | str) -> Column:
    """A coordinate rounded to four decimals, halves away from zero, as the service echoes it."""
    return F.round(_col(c), POINT_DECIMALS)


def shortest_decimal(c: Column | str) -> Column:
    """A double in its shortest round-trip decimal form, never in exponent notation.

    Spark prints doubles below 1e-3 in exponent form (``1.0E-4``); those are re-printed through
    an exact decimal and stripped of trailing zeros.
    """
    c = _col(c)
    text = c.cast("string")
    plain = F.regexp_replace(c.cast("decimal(38,37)").cast("string"), "0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    return F.when(text.contains("E"), plain).otherwise(text)


def coordinate_label(lat: Column | str, lon: Column | str) -> Column:
    """``'<lat>, <lon>'`` from the unrounded coordinates, latitude first."""
    return F.concat(shortest_decimal(lat), F.lit(", "), shortest_decimal(lon))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371.0 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
