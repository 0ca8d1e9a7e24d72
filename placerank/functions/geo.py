"""Great-circle distance on a sphere and the box that bounds a radius around a point."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def valid_point(lat: Column | str, lon: Column | str) -> Column:
    """True when both coordinates are present, not NaN and within range."""
    lat, lon = _c(lat), _c(lon)
    return (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
            & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km; null unless both points are valid.

    a = sin²(Δφ/2) + cos φ1·cos φ2·sin²(Δλ/2), d = 2·R·atan2(√a, √(1−a)).
    ``a`` is clamped to [0, 1] so rounding can never produce NaN.
    """
    la1, lo1, la2, lo2 = _c(lat1), _c(lon1), _c(lat2), _c(lon2)
    p1, p2 = F.radians(la1), F.radians(la2)
    dphi = F.radians(la2 - la1)
    dlam = F.radians(lo2 - lo1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    d = F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
    return F.when(valid_point(la1, lo1) & valid_point(la2, lo2), d)


def box_half_widths(lat: float, km: float, pad: float = 1.001) -> tuple[float, float | None]:
    """Half-height and half-width in degrees of a box containing the circle.

    The longitude half-width is None when the circle reaches a pole (then no
    longitude bound applies).
    """
    r = km / EARTH_RADIUS_KM * pad
    dlat = math.degrees(r)
    if abs(lat) + dlat >= 90.0:
        return dlat, None
    s = math.sin(r) / math.cos(math.radians(lat))
    if s >= 1.0:
        return dlat, None
    return dlat, math.degrees(math.asin(s))


def bounding_box(lat: Column | str, lon: Column | str, origin: tuple[float, float], km: float) -> Column:
    """Cheap range test that keeps every point within ``km`` of ``origin``.

    Plain ranges on the coordinate columns reach the Parquet scan as pushed
    filters; the exact distance is tested afterwards.  Longitude wraps at ±180.
    """
    lat, lon = _c(lat), _c(lon)
    olat, olon = origin
    dlat, dlon = box_half_widths(olat, km)
    cond = lat.between(olat - dlat, olat + dlat)
    if dlon is None:
        return cond
    lo, hi = olon - dlon, olon + dlon
    if lo < -180.0:
        return cond & ((lon >= lo + 360.0) | (lon <= hi))
    if hi > 180.0:
        return cond & ((lon >= lo) | (lon <= hi - 360.0))
    return cond & lon.between(lo, hi)
