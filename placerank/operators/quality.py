"""Validation of reviews: clean rows once each, the rest set aside with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.functions.dates import strict_date
from placerank.functions.numbers import valid_stars


def review_reasons(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews with an array of failed checks.

    missing_stars (null or not 1 to 5), bad_date (trimmed text not a valid
    yyyy-MM-dd date) and unknown_business (trimmed id matches no business).
    The business check is a left join to the distinct business ids; adaptive
    execution turns it into a broadcast join when the ids are small and
    splits the busiest business's partition when it is not.
    """
    known = businesses.select(F.col("business_id").alias("_bid")).distinct() \
        .withColumn("_known", F.lit(True))
    r = reviews.withColumn("_bid", F.trim("business_id"))
    joined = r.join(known, "_bid", "left")
    reasons = F.array_compact(F.array(
        F.when(~valid_stars("stars"), F.lit("missing_stars")),
        F.when(strict_date("date").isNull(), F.lit("bad_date")),
        F.when(F.col("_known").isNull(), F.lit("unknown_business"))))
    return joined.withColumn("reasons", reasons).drop("_bid", "_known")


def quarantine_reviews(reviews: DataFrame, businesses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean reviews, one row per review_id passing all checks; quarantine rows (review_id, reason))."""
    checked = review_reasons(reviews, businesses)
    clean = (checked.where(F.size("reasons") == 0).drop("reasons")
             .dropDuplicates(["review_id"]))
    bad = (checked.select("review_id", F.explode("reasons").alias("reason")).distinct())
    return clean, bad
