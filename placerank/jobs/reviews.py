"""Jobs over reviews: typed rows, latest ratings, dense ids, history flags, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placerank.jobs.businesses import LAS_VEGAS_SEARCH
from placerank.operators.highlights import typical_words
from placerank.operators.quality import quarantine_reviews as quarantine_op
from placerank.operators.ratings import (assign_user_item_ids, candidate_pairs as pairs_op,
                                         candidate_reviews as candidate_reviews_op,
                                         encode_ratings as encode_op, has_history as has_history_op,
                                         latest_ratings as latest_op)
from placerank.operators.ranking import top_k
from placerank.operators.search import search_businesses
from placerank.functions.dates import strict_date
from placerank.functions.numbers import valid_stars
from placerank.operators.typed import counting_reviews, typed_reviews as typed_reviews_op
from placerank.session import new_run_dir
from placerank.sources.tables import read_table

# Shared SQL: reviews that count (stars 1 to 5) with a strict date.
_DATE_SQL = ("CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
             "THEN TRY_CAST(trim(date) AS DATE) END")
COUNTING_SQL = f"""
SELECT user_id, business_id, CAST(stars AS DOUBLE) AS stars, {_DATE_SQL} AS review_date
FROM reviews WHERE stars BETWEEN 1 AND 5
"""
LATEST_SQL = f"""
SELECT user_id, business_id, stars, review_date FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, business_id
                               ORDER BY review_date DESC NULLS LAST, stars DESC) AS n
  FROM ({COUNTING_SQL})) WHERE n = 1
"""
# Dense ids of users and businesses with a latest rating, in code-point order (needs a "latest" view).
RATING_IDS_SQL = f"""
users AS (SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS "user"
          FROM (SELECT DISTINCT user_id FROM latest)),
items AS (SELECT business_id, CAST(row_number() OVER (ORDER BY business_id) AS INTEGER) AS item
          FROM (SELECT DISTINCT business_id FROM latest))
"""


def typed_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with trimmed ids, numeric stars, strict review date and its epoch millis."""
    return typed_reviews_op(read_table(spark, folder, "reviews"))


TYPED_REVIEWS_SQL = f"""
SELECT review_id, trim(user_id) AS user_id, trim(business_id) AS business_id,
       CAST(stars AS DOUBLE) AS stars, {_DATE_SQL} AS review_date,
       CAST(epoch({_DATE_SQL}) * 1000 AS BIGINT) AS review_millis
FROM reviews
"""


def latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's most recent rating of each business over all reviews."""
    return latest_op(read_table(spark, folder, "reviews"))


LATEST_RATINGS_SQL = LATEST_SQL


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense integer ids for distinct users and businesses that have a counting review."""
    counted = counting_reviews(read_table(spark, folder, "reviews"))
    users, items = assign_user_item_ids(counted)
    return users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "num").unionByName(
        items.select(F.lit("business").alias("kind"), F.col("business_id").alias("id"), "num"))


ASSIGN_IDS_SQL = f"""
SELECT 'user' AS kind, user_id AS id, CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS num
FROM (SELECT DISTINCT user_id FROM ({COUNTING_SQL}))
UNION ALL
SELECT 'business', business_id, CAST(row_number() OVER (ORDER BY business_id) AS INTEGER)
FROM (SELECT DISTINCT business_id FROM ({COUNTING_SQL}))
"""


def encode_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Latest ratings keyed by dense integer user and item ids, with epoch millis."""
    latest = latest_op(read_table(spark, folder, "reviews"))
    return encode_op(latest).select("user", "item", "rating", "millis")


ENCODE_RATINGS_SQL = f"""
WITH latest AS ({LATEST_SQL}), {RATING_IDS_SQL}
SELECT u."user", i.item, l.stars AS rating, CAST(epoch(l.review_date) * 1000 AS BIGINT) AS millis
FROM latest l JOIN users u USING (user_id) JOIN items i USING (business_id)
"""


def candidate_reviews(spark: SparkSession, folder: str, food: str = "buffets",
                      city: str = "las vegas", state: str = "nv") -> DataFrame:
    """Reviews of businesses matching a restaurant search, columns copied."""
    b = read_table(spark, folder, "businesses")
    r = read_table(spark, folder, "reviews").select("review_id", "user_id", "business_id", "stars", "date")
    return candidate_reviews_op(r, search_businesses(b, food, city, state))


CANDIDATE_REVIEWS_SQL = """
SELECT review_id, user_id, business_id, stars, date FROM reviews
WHERE business_id IN (
  SELECT business_id FROM businesses
  WHERE contains(lower(array_to_string(categories, ';')), 'restaurant')
    AND contains(lower(array_to_string(categories, ';')), 'buffets')
    AND contains(lower(city), 'las vegas') AND contains(lower(state), 'nv'))
"""

_LV_IDS_SQL = """
SELECT business_id FROM businesses
WHERE contains(lower(array_to_string(categories, ';')), 'restaurant')
  AND contains(lower(city), 'las vegas') AND contains(lower(state), 'nv')
"""


def has_history(spark: SparkSession, folder: str, food: str = LAS_VEGAS_SEARCH["food"],
                city: str = LAS_VEGAS_SEARCH["city"], state: str = LAS_VEGAS_SEARCH["state"]) -> DataFrame:
    """For every reviewer, whether they rated any business matching the search."""
    b = read_table(spark, folder, "businesses")
    r = read_table(spark, folder, "reviews")
    return has_history_op(r, search_businesses(b, food, city, state))


HAS_HISTORY_SQL = f"""
SELECT u.user_id, coalesce(h.flag, false) AS has_history
FROM (SELECT DISTINCT user_id FROM reviews) u
LEFT JOIN (SELECT DISTINCT user_id, true AS flag FROM reviews
           WHERE stars BETWEEN 1 AND 5 AND business_id IN ({_LV_IDS_SQL})) h USING (user_id)
"""


def candidate_latest(spark: SparkSession, folder: str, food: str, city: str, state: str) -> DataFrame:
    """Latest ratings of the businesses matching a restaurant search."""
    b = read_table(spark, folder, "businesses")
    r = read_table(spark, folder, "reviews")
    latest = latest_op(candidate_reviews_op(r, search_businesses(b, food, city, state)))
    return latest


def most_active_user(latest: DataFrame) -> DataFrame:
    """The user with the most latest ratings, ties to the smallest user_id (zero or one row)."""
    counts = latest.groupBy("user_id").agg(F.count("*").alias("n"))
    return top_k(counts, 1, [F.col("n").desc(), "user_id"]).select("user_id")


def candidate_pairs(spark: SparkSession, folder: str, food: str = LAS_VEGAS_SEARCH["food"],
                    city: str = LAS_VEGAS_SEARCH["city"], state: str = LAS_VEGAS_SEARCH["state"]) -> DataFrame:
    """The most active candidate reviewer paired with every rated candidate business."""
    latest = candidate_latest(spark, folder, food, city, state)
    users, items = assign_user_item_ids(latest)
    target = most_active_user(latest).join(users, "user_id").first()
    if target is None:
        return items.select(F.lit(None).cast("int").alias("user"), F.col("num").alias("item")).limit(0)
    return pairs_op(target["num"], items, item="num")


CANDIDATE_PAIRS_SQL = f"""
WITH latest AS (
  SELECT * FROM ({LATEST_SQL}) WHERE business_id IN ({_LV_IDS_SQL})), {RATING_IDS_SQL},
target AS (SELECT user_id FROM latest GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT u."user", i.item FROM target JOIN users u USING (user_id) CROSS JOIN items i
"""


def quarantine_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Validate reviews: write clean reviews once each and the quarantined rows with reasons.

    Returns the quarantine rows (review_id, reason); the clean and quarantine
    tables are written under a fresh run folder, with counts per reason.
    """
    clean, bad = quarantine_op(read_table(spark, folder, "reviews"), read_table(spark, folder, "businesses"))
    out = new_run_dir(spark, "quarantine-reviews")
    clean.write.parquet(f"{out}/clean")
    bad.write.parquet(f"{out}/quarantine")
    bad_back = spark.read.parquet(f"{out}/quarantine")
    bad_back.groupBy("reason").count().write.parquet(f"{out}/counts")
    return bad_back


QUARANTINE_REVIEWS_SQL = f"""
SELECT DISTINCT review_id, 'missing_stars' AS reason FROM reviews WHERE stars IS NULL OR stars NOT BETWEEN 1 AND 5
UNION
SELECT DISTINCT review_id, 'bad_date' FROM reviews WHERE ({_DATE_SQL}) IS NULL
UNION
SELECT DISTINCT review_id, 'unknown_business' FROM reviews
WHERE trim(business_id) NOT IN (SELECT business_id FROM businesses)
"""


def business_review_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed business: its listing next to what the reviews table actually holds.

    The listing's ``review_count`` is a claim; this counts distinct reviews
    (exact copies once), the reviews with a usable rating, their mean stars
    and the first and last strict review dates.  Copies are removed per
    (business, review) before the per-business aggregation, and both
    aggregations combine map-side, so a business holding a large share of
    all reviews is reduced before any shuffle.
    """
    r = read_table(spark, folder, "reviews")
    per_review = r.groupBy("business_id", "review_id").agg(
        F.max("stars").alias("stars"), F.max(strict_date("date")).alias("review_date"))
    per_business = per_review.groupBy("business_id").agg(
        F.count("*").alias("reviews"),
        F.count(F.when(valid_stars("stars"), 1)).alias("rated_reviews"),
        F.avg(F.when(valid_stars("stars"), F.col("stars"))).alias("mean_stars"),
        F.min("review_date").alias("first_review"), F.max("review_date").alias("last_review"))
    b = read_table(spark, folder, "businesses").select(
        "business_id", "name", F.col("stars").alias("listed_stars"),
        F.col("review_count").alias("listed_review_count"))
    return b.join(per_business, "business_id", "left").select(
        "business_id", "name", "listed_stars", "listed_review_count",
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
        F.coalesce("rated_reviews", F.lit(0)).cast("bigint").alias("rated_reviews"),
        "mean_stars", "first_review", "last_review")


BUSINESS_REVIEW_SUMMARY_SQL = f"""
WITH per_review AS (
  SELECT business_id, review_id, max(stars) AS stars, max({_DATE_SQL}) AS review_date
  FROM reviews GROUP BY business_id, review_id),
per_business AS (
  SELECT business_id, count(*) AS reviews,
         count(CASE WHEN stars BETWEEN 1 AND 5 THEN 1 END) AS rated_reviews,
         avg(CASE WHEN stars BETWEEN 1 AND 5 THEN stars END) AS mean_stars,
         min(review_date) AS first_review, max(review_date) AS last_review
  FROM per_review GROUP BY business_id)
SELECT b.business_id, b.name, b.stars AS listed_stars, b.review_count AS listed_review_count,
       coalesce(p.reviews, 0) AS reviews, coalesce(p.rated_reviews, 0) AS rated_reviews,
       p.mean_stars, p.first_review, p.last_review
FROM businesses b LEFT JOIN per_business p ON b.business_id = p.business_id
"""


def review_highlights(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For every business the ``k`` words that its reviewers use more than reviewers elsewhere."""
    return typical_words(read_table(spark, folder, "reviews"), k)


REVIEW_HIGHLIGHTS_SQL = r"""
WITH reviewers AS (SELECT DISTINCT business_id, user_id FROM reviews),
uses AS (SELECT DISTINCT business_id, user_id, lower(unnest(regexp_extract_all(text, '\p{L}[\p{L}\p{M}]*'))) AS word FROM reviews),
everywhere AS (SELECT word, count(*) AS n FROM uses GROUP BY word),
sizes AS (SELECT business_id, count(*) AS n FROM reviewers GROUP BY business_id),
total AS (SELECT count(*) AS n FROM reviewers),
counts AS (SELECT business_id, word, count(*) AS users FROM uses GROUP BY ALL HAVING users >= 2)
SELECT business_id,
       CAST(row_number() OVER (PARTITION BY business_id
            ORDER BY users::HUGEINT * total.n - everywhere.n::HUGEINT * sizes.n DESC, word) AS INTEGER) AS rank,
       word, users, users / sizes.n AS share, everywhere.n / total.n AS overall
FROM counts JOIN everywhere USING (word) JOIN sizes USING (business_id), total
WHERE users::HUGEINT * total.n > everywhere.n::HUGEINT * sizes.n
QUALIFY rank <= 5
"""
