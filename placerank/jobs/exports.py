"""Export and import jobs: CSV and JSON-line round trips, rating files, CSV to JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placerank.jobs.reviews import LATEST_SQL, RATING_IDS_SQL
from placerank.jobs.tips import export_merged
from placerank.operators.ratings import encode_ratings, latest_ratings
from placerank.schemas import RECORD_FIELDS
from placerank.session import new_run_dir
from placerank.sources.csv import read_csv_named, read_csv_typed, write_csv
from placerank.sources.csv import write_quoted_csv as write_quoted_op
from placerank.sources.jsonl import write_json_lines as write_json_op
from placerank.sources.ratings import read_ratings as read_ratings_op, write_ratings as write_ratings_op
from placerank.sources.tables import read_table

FLAT_BUSINESS_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("full_address", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()), T.StructField("is_open", T.BooleanType()),
])
TIP_FIELDS = ["user_id", "text", "business_id", "likes", "date", "type"]
TIP_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("text", T.StringType()),
                           T.StructField("business_id", T.StringType()), T.StructField("likes", T.LongType()),
                           T.StructField("date", T.StringType()), T.StructField("type", T.StringType())])


def write_header_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the flat business columns as CSV with a header and read them back typed."""
    out = f"{new_run_dir(spark, 'business-csv')}/csv"
    flat = read_table(spark, folder, "businesses").select(*FLAT_BUSINESS_SCHEMA.fieldNames())
    write_csv(flat, out)
    return read_csv_typed(spark, out, FLAT_BUSINESS_SCHEMA)


WRITE_HEADER_CSV_SQL = ("SELECT business_id, name, full_address, city, state, latitude, longitude, stars, "
                        "review_count, is_open FROM businesses")


def write_quoted_csv(spark: SparkSession, folder: str, single_file: bool = False) -> DataFrame:
    """Write tips with every field quoted and no header; read them back as text."""
    out = f"{new_run_dir(spark, 'tips-csv')}/csv"
    write_quoted_op(read_table(spark, folder, "tips").select(*TIP_FIELDS), out, single_file=single_file)
    return read_csv_named(spark, out, TIP_FIELDS).drop("surplus")


WRITE_QUOTED_CSV_SQL = """
SELECT coalesce(user_id, '') AS user_id, coalesce(text, '') AS text, coalesce(business_id, '') AS business_id,
       coalesce(CAST(likes AS VARCHAR), '') AS likes, coalesce(date, '') AS date, coalesce(type, '') AS type
FROM tips
"""


def write_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write tips as JSON lines with explicit nulls and read them back."""
    out = f"{new_run_dir(spark, 'tips-json')}/json"
    write_json_op(read_table(spark, folder, "tips").select(*TIP_FIELDS), out)
    return spark.read.schema(TIP_SCHEMA).json(out)


WRITE_JSON_LINES_SQL = "SELECT user_id, text, business_id, likes, date, type FROM tips"


def csv_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the all-quoted business-tip CSV into JSON lines of strings and read them back.

    Records with surplus fields are written aside to ``surplus`` instead of
    being dropped silently.
    """
    out = new_run_dir(spark, "csv-to-json")
    paths = export_merged(spark, folder, out)
    rows = read_csv_named(spark, paths["records"], RECORD_FIELDS)
    # An empty source field is null in the JSON.
    as_json = rows.select(*[F.nullif(F.col(f), F.lit("")).alias(f) for f in RECORD_FIELDS], "surplus").persist()
    as_json.where("surplus").write.parquet(f"{out}/surplus")
    write_json_op(as_json.drop("surplus"), f"{out}/json")
    schema = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])
    return spark.read.schema(schema).json(f"{out}/json")


_NUM = "CASE WHEN isnan({c}) THEN 'NaN' ELSE CAST({c} AS VARCHAR) END"
CSV_TO_JSON_SQL = f"""
SELECT DISTINCT nullif(b.business_id, '') AS Business_Id, nullif(b.city, '') AS city,
       {_NUM.format(c='b.stars')} AS stars, nullif(array_to_string(b.categories, ';'), '') AS categories,
       nullif(b.name, '') AS name, CAST(b.review_count AS VARCHAR) AS review_count,
       nullif(b.state, '') AS state, nullif(b.full_address, '') AS full_address,
       {_NUM.format(c='b.latitude')} AS latitude, {_NUM.format(c='b.longitude')} AS longitude,
       nullif(t.text, '') AS text
FROM businesses b JOIN tips t ON b.business_id = t.business_id
"""


def _encoded(spark: SparkSession, folder: str) -> DataFrame:
    return encode_ratings(latest_ratings(read_table(spark, folder, "reviews")))


def write_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Export every latest rating as a 'user::item::rating::millis' line; return the lines."""
    out = f"{new_run_dir(spark, 'ratings')}/ratings"
    write_ratings_op(_encoded(spark, folder), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


_LINES_SQL = f"""
WITH latest AS ({LATEST_SQL}), {RATING_IDS_SQL},
enc AS (SELECT u."user", i.item, l.stars AS rating, CAST(epoch(l.review_date) * 1000 AS BIGINT) AS millis
        FROM latest l JOIN users u USING (user_id) JOIN items i USING (business_id))
"""
WRITE_RATINGS_SQL = _LINES_SQL + """
SELECT CAST("user" AS VARCHAR) || '::' || CAST(item AS VARCHAR) || '::' || printf('%.1f', rating) || '::'
       || coalesce(CAST(millis AS VARCHAR), '') AS line FROM enc
"""


def read_ratings(spark: SparkSession, folder: str, target_user: int = 1) -> DataFrame:
    """Write the rating lines and the target's scoring pairs, then parse both back.

    Bad lines are written aside with their count.
    """
    out = new_run_dir(spark, "ratings")
    write_ratings_op(_encoded(spark, folder), f"{out}/ratings", f"{out}/pairs", target_user)
    parts = []
    for source in ("ratings", "pairs"):
        good, bad = read_ratings_op(spark, f"{out}/{source}")
        bad.write.text(f"{out}/bad_{source}")
        spark.read.text(f"{out}/bad_{source}").agg(F.count("*").alias("bad_lines")).write.parquet(f"{out}/bad_{source}_count")
        parts.append(good.select(F.lit(source).alias("source"), "user", "item", "rating", "millis"))
    return parts[0].unionByName(parts[1])


READ_RATINGS_SQL = _LINES_SQL + """
SELECT 'ratings' AS source, "user", item, rating, millis FROM enc
UNION ALL
SELECT 'pairs', 1, item, CAST(0 AS DOUBLE), CAST(NULL AS BIGINT) FROM (SELECT DISTINCT item FROM enc)
"""
