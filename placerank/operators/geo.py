"""Distances from an origin and the radius filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.functions.geo import bounding_box, haversine_km
from placerank.schemas import DEFAULT_ORIGIN, DEFAULT_RADIUS_KM


def with_distance(df: DataFrame, origin: tuple[float, float] = DEFAULT_ORIGIN,
                  lat: str = "latitude", lon: str = "longitude", out: str = "km") -> DataFrame:
    """Add the haversine distance in km from ``origin``; null for unusable points."""
    return df.withColumn(out, haversine_km(F.lit(origin[0]), F.lit(origin[1]), F.col(lat), F.col(lon)))


def within_radius(df: DataFrame, origin: tuple[float, float] = DEFAULT_ORIGIN,
                  km: float = DEFAULT_RADIUS_KM, lat: str = "latitude", lon: str = "longitude",
                  out: str = "km") -> DataFrame:
    """Rows strictly nearer than ``km`` to ``origin``, with the distance.

    A bounding box on the raw coordinates comes first: it is a plain range
    test that reaches the Parquet scan, so row groups far from the origin
    are skipped; the exact distance then decides.  Unusable points have a
    null distance and are dropped.
    """
    boxed = df.where(bounding_box(lat, lon, origin, km))
    return with_distance(boxed, origin, lat, lon, out).where(F.col(out) < F.lit(float(km)))
