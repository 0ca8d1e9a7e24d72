import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placerank.functions.geo import box_half_widths, haversine_km
from placerank.operators.geo import with_distance, within_radius

ORIGIN = (36.1027496, -115.1686673)


def _py_haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dphi, dlam = math.radians(b[0] - a[0]), math.radians(b[1] - a[1])
    h = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlam / 2) ** 2
    h = min(1.0, max(0.0, h))
    return 2 * 6371 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def _km(spark, a, b):
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1])], "la1 double, lo1 double, la2 double, lo2 double")
    return df.select(haversine_km("la1", "lo1", "la2", "lo2").alias("d")).first()["d"]


@pytest.mark.parametrize("point, expected", [
    ((36.1127496, -115.1686673), 1.111949),
    ((40.44, -80.0), 3087.032895),
])
def test_known_distances(spark, point, expected):
    assert _km(spark, ORIGIN, point) == pytest.approx(expected, abs=1e-6)


def test_antipodes_are_not_nan(spark):
    assert _km(spark, (0.0, 0.0), (0.0, 180.0)) == pytest.approx(20015.086796, abs=1e-6)


def test_unusable_points_have_no_distance(spark):
    rows = [(None, 1.0), (float("nan"), 1.0), (91.0, 0.0), (0.0, 181.0), (10.0, float("nan"))]
    df = spark.createDataFrame(rows, "latitude double, longitude double")
    assert [r["km"] for r in with_distance(df).collect()] == [None] * len(rows)


def test_radius_is_strict(spark):
    df = spark.createDataFrame([("in", 36.1476496, ORIGIN[1]), ("out", 36.1477496, ORIGIN[1]),
                                ("nan", float("nan"), ORIGIN[1]), ("null", None, ORIGIN[1])],
                               "business_id string, latitude double, longitude double")
    got = {r["business_id"]: r["km"] for r in within_radius(df, ORIGIN, 5.0).collect()}
    assert list(got) == ["in"]
    assert got["in"] == pytest.approx(4.992652, abs=1e-6)


def test_radius_crosses_the_date_line(spark):
    df = spark.createDataFrame([("east", 0.0, -179.99)], "business_id string, latitude double, longitude double")
    got = within_radius(df, (0.0, 179.99), 5.0).collect()
    assert len(got) == 1 and got[0]["km"] == pytest.approx(2.223899, abs=1e-6)


def test_box_reaching_a_pole_has_no_longitude_bound():
    dlat, dlon = box_half_widths(89.99, 5.0)
    assert dlon is None and dlat > 0


coords = st.tuples(st.floats(-90, 90, allow_nan=False), st.floats(-180, 180, allow_nan=False))


@settings(max_examples=10, deadline=None)
@given(coords, coords)
def test_distance_is_symmetric_and_bounded(spark, a, b):
    d1, d2 = _km(spark, a, b), _km(spark, b, a)
    assert d1 == pytest.approx(d2, abs=1e-6)
    assert 0 <= d1 <= 20015.0868


@settings(max_examples=8, deadline=None)
@given(st.lists(coords, min_size=1, max_size=30), coords, st.floats(0.5, 50))
def test_box_never_drops_a_true_match(spark, points, origin, km):
    df = spark.createDataFrame([(str(i), p[0], p[1]) for i, p in enumerate(points)],
                               "business_id string, latitude double, longitude double")
    got = {r["business_id"] for r in within_radius(df, origin, km).collect()}
    want = {str(i) for i, p in enumerate(points) if _py_haversine(origin, p) < km}
    # Points within rounding distance of the circle may fall either way.
    edge = {str(i) for i, p in enumerate(points) if abs(_py_haversine(origin, p) - km) < 1e-9}
    assert got - edge == want - edge
