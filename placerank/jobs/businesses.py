"""Jobs over the businesses table: search, categories, distances, cold-start rankings, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placerank.functions.geo import valid_point
from placerank.operators.geo import with_distance, within_radius as within_radius_op
from placerank.operators.ranking import (rating_by_name as rating_by_name_op, top_k,
                                         top_k_per_group, top_rated as top_rated_op)
from placerank.operators.search import (filter_category as filter_category_op,
                                        search_businesses as search_op)
from placerank.schemas import DEFAULT_ORIGIN, DEFAULT_RADIUS_KM
from placerank.session import new_run_dir
from placerank.sources.tables import read_table

# Default search terms of the example jobs.
EXAMPLE_SEARCH = {"food": "Indian", "city": "Pittsburgh", "state": "PA"}
LAS_VEGAS_SEARCH = {"food": "", "city": "las vegas", "state": "nv"}


def search_businesses(spark: SparkSession, folder: str, food: str = EXAMPLE_SEARCH["food"],
                      city: str = EXAMPLE_SEARCH["city"], state: str = EXAMPLE_SEARCH["state"]) -> DataFrame:
    """Restaurants matching food, city and state terms, ignoring case."""
    b = read_table(spark, folder, "businesses")
    return search_op(b, food, city, state).select("business_id", "name", "city", "state", "stars")


SEARCH_BUSINESSES_SQL = """
SELECT business_id, name, city, state, stars FROM businesses
WHERE contains(lower(array_to_string(categories, ';')), 'restaurant')
  AND contains(lower(array_to_string(categories, ';')), 'indian')
  AND contains(lower(city), 'pittsburgh') AND contains(lower(state), 'pa')
"""


def filter_category(spark: SparkSession, folder: str, category: str = "Bars") -> DataFrame:
    """Businesses whose category text contains ``category`` case-sensitively."""
    b = read_table(spark, folder, "businesses").select("business_id", "categories")
    return filter_category_op(b, category)


FILTER_CATEGORY_SQL = """
SELECT business_id, categories FROM businesses
WHERE contains(array_to_string(categories, ';'), 'Bars')
"""


def business_distances(spark: SparkSession, folder: str,
                       origin: tuple[float, float] = DEFAULT_ORIGIN) -> DataFrame:
    """Every business's haversine distance in km from ``origin`` (null for unusable points)."""
    b = read_table(spark, folder, "businesses").select("business_id", "latitude", "longitude")
    return with_distance(b, origin).select("business_id", "km")


_KM_SQL = """2 * 6371 * atan2(sqrt(least(1, greatest(0, {a}))), sqrt(1 - least(1, greatest(0, {a}))))"""
_A_SQL = ("pow(sin(radians({lat} - 36.1027496) / 2), 2) + cos(radians(36.1027496)) * cos(radians({lat}))"
          " * pow(sin(radians({lon} - (-115.1686673)) / 2), 2)")
_VALID_SQL = ("{lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lon})"
              " AND {lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180")


def km_sql(lat: str = "latitude", lon: str = "longitude") -> str:
    """SQL text of the haversine distance from the default origin (null for unusable points)."""
    a = _A_SQL.format(lat=lat, lon=lon)
    return (f"CASE WHEN {_VALID_SQL.format(lat=lat, lon=lon)} THEN {_KM_SQL.format(a=a)} END")


BUSINESS_DISTANCES_SQL = f"SELECT business_id, {km_sql()} AS km FROM businesses"


def within_radius(spark: SparkSession, folder: str, origin: tuple[float, float] = DEFAULT_ORIGIN,
                  km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Businesses strictly nearer than ``km`` to ``origin`` with their distance."""
    b = read_table(spark, folder, "businesses").select("business_id", "latitude", "longitude")
    return within_radius_op(b, origin, km).select("business_id", "km")


WITHIN_RADIUS_SQL = f"SELECT * FROM ({BUSINESS_DISTANCES_SQL}) WHERE km < 5"


def top_rated(spark: SparkSession, folder: str, food: str = LAS_VEGAS_SEARCH["food"],
              city: str = LAS_VEGAS_SEARCH["city"], state: str = LAS_VEGAS_SEARCH["state"],
              k: int = 5) -> DataFrame:
    """Cold-start ranking of search candidates by listed stars."""
    b = read_table(spark, folder, "businesses")
    return top_rated_op(search_op(b, food, city, state), k).select("rank", "business_id", "name", "stars")


_LV_CANDIDATES_SQL = """
SELECT * FROM businesses
WHERE contains(lower(array_to_string(categories, ';')), 'restaurant')
  AND contains(lower(city), 'las vegas') AND contains(lower(state), 'nv')
"""

TOP_RATED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY stars DESC, business_id) AS INTEGER) AS rank,
       business_id, name, stars
FROM ({_LV_CANDIDATES_SQL}) WHERE stars IS NOT NULL
ORDER BY stars DESC, business_id LIMIT 5
"""


def rating_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """One listed rating per restaurant name, the outlet with the largest business id winning."""
    b = read_table(spark, folder, "businesses")
    restaurants = search_op(b).where(F.col("stars").isNotNull())
    return rating_by_name_op(restaurants)


RATING_BY_NAME_SQL = """
SELECT name, arg_max(stars, business_id) AS stars, max(business_id) AS business_id
FROM businesses
WHERE contains(lower(array_to_string(categories, ';')), 'restaurant') AND stars IS NOT NULL
GROUP BY name
"""


def cold_start_by_name(spark: SparkSession, folder: str, food: str = LAS_VEGAS_SEARCH["food"],
                       city: str = LAS_VEGAS_SEARCH["city"], state: str = LAS_VEGAS_SEARCH["state"],
                       k: int = 5) -> DataFrame:
    """Cold-start ranking where outlets sharing a name collapse to the last outlet's stars."""
    b = read_table(spark, folder, "businesses")
    cands = search_op(b, food, city, state).where(F.col("stars").isNotNull())
    per_name = rating_by_name_op(cands)
    return top_k(per_name, k, [F.col("stars").desc(), "business_id"]) \
        .select("rank", "name", "business_id", "stars")


COLD_START_BY_NAME_SQL = f"""
WITH per_name AS (
  SELECT name, arg_max(stars, business_id) AS stars, max(business_id) AS business_id
  FROM ({_LV_CANDIDATES_SQL}) WHERE stars IS NOT NULL GROUP BY name)
SELECT CAST(row_number() OVER (ORDER BY stars DESC, business_id) AS INTEGER) AS rank,
       name, business_id, stars
FROM per_name ORDER BY stars DESC, business_id LIMIT 5
"""


def cold_start_by_city(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Cold-start top ``k`` restaurants for every (city, state), precomputed in one pass."""
    b = read_table(spark, folder, "businesses")
    r = search_op(b).where(F.col("stars").isNotNull()).select(
        F.lower(F.trim("city")).alias("city"), F.lower(F.trim("state")).alias("state"),
        "business_id", "stars")
    return top_k_per_group(r, ["city", "state"], k, [F.col("stars").desc(), "business_id"]) \
        .select("city", "state", "rank", "business_id", "stars")


COLD_START_BY_CITY_SQL = """
SELECT city, state, rank, business_id, stars FROM (
  SELECT lower(trim(city)) AS city, lower(trim(state)) AS state, business_id, stars,
         CAST(row_number() OVER (PARTITION BY lower(trim(city)), lower(trim(state))
                                 ORDER BY stars DESC, business_id) AS INTEGER) AS rank
  FROM businesses
  WHERE contains(lower(array_to_string(categories, ';')), 'restaurant') AND stars IS NOT NULL)
WHERE rank <= 5
"""


def nearby_per_category(spark: SparkSession, folder: str, origin: tuple[float, float] = DEFAULT_ORIGIN,
                        km: float = DEFAULT_RADIUS_KM, k: int = 5) -> DataFrame:
    """For every category, the best ``k`` businesses within ``km`` of ``origin``.

    The radius filter runs before the explode, so only nearby businesses are
    multiplied by their categories.
    """
    b = read_table(spark, folder, "businesses").select("business_id", "latitude", "longitude",
                                                        "stars", "categories")
    near = within_radius_op(b, origin, km).where(F.col("stars").isNotNull())
    per_cat = near.select(F.explode(F.array_distinct("categories")).alias("category"),
                          "business_id", "stars", "km").where(F.col("category").isNotNull())
    return top_k_per_group(per_cat, ["category"], k, [F.col("stars").desc(), "business_id"]) \
        .select("category", "rank", "business_id", "stars", "km")


NEARBY_PER_CATEGORY_SQL = f"""
WITH near AS (SELECT * FROM (SELECT *, {km_sql()} AS km FROM businesses) WHERE km < 5 AND stars IS NOT NULL),
per_cat AS (SELECT DISTINCT unnest(categories) AS category, business_id, stars, km FROM near)
SELECT category, rank, business_id, stars, km FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY stars DESC, business_id) AS INTEGER) AS rank
  FROM per_cat WHERE category IS NOT NULL) WHERE rank <= 5
"""


def quarantine_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses flagged bad_location, missing_stars or no_categories, one row per reason; written to a quarantine."""
    flagged = flag_businesses(read_table(spark, folder, "businesses"))
    out = new_run_dir(spark, "quarantine-businesses")
    flagged.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def flag_businesses(b: DataFrame) -> DataFrame:
    """One row per business and failed check (bad_location, missing_stars, no_categories)."""
    lat, lon, stars = F.col("latitude"), F.col("longitude"), F.col("stars")
    bad_loc = ~F.coalesce(valid_point(lat, lon), F.lit(False)) | ((lat == 0) & (lon == 0))
    missing_stars = stars.isNull() | F.isnan(stars) | ~F.coalesce(stars.between(1, 5), F.lit(False))
    no_cats = F.coalesce(F.size("categories") == 0, F.lit(True)) | F.col("categories").isNull()
    reasons = F.array_compact(F.array(
        F.when(bad_loc, F.lit("bad_location")),
        F.when(missing_stars, F.lit("missing_stars")),
        F.when(no_cats, F.lit("no_categories"))))
    return b.select("business_id", F.explode(reasons).alias("reason"))


QUARANTINE_BUSINESSES_SQL = """
SELECT business_id, 'bad_location' AS reason FROM businesses
WHERE latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)
   OR latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
   OR (latitude = 0 AND longitude = 0)
UNION ALL
SELECT business_id, 'missing_stars' FROM businesses WHERE stars IS NULL OR isnan(stars) OR stars NOT BETWEEN 1 AND 5
UNION ALL
SELECT business_id, 'no_categories' FROM businesses WHERE categories IS NULL OR len(categories) = 0
"""
