"""Typed projections of raw review and tip rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.functions.dates import epoch_millis, strict_date
from placerank.functions.numbers import valid_stars
from placerank.functions.text import strip


def typed_reviews(reviews: DataFrame) -> DataFrame:
    """Trimmed ids, numeric stars, strict ``review_date`` and its epoch millis."""
    return reviews.select(
        "review_id",
        strip("user_id").alias("user_id"),
        strip("business_id").alias("business_id"),
        F.col("stars").cast("double").alias("stars"),
        strict_date("date").alias("review_date"),
    ).withColumn("review_millis", epoch_millis("review_date"))


def typed_tips(tips: DataFrame) -> DataFrame:
    """Trimmed ids, text as given, likes as given and a strict ``tip_date``."""
    return tips.select(
        strip("user_id").alias("user_id"),
        "text",
        strip("business_id").alias("business_id"),
        "likes",
        strict_date("date").alias("tip_date"),
    )


def counting_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews that count as ratings (stars 1 to 5) with a strict ``review_date``.

    Ids are used exactly as stored.
    """
    return (reviews.where(valid_stars("stars"))
            .select("user_id", "business_id",
                    F.col("stars").cast("double").alias("stars"),
                    strict_date("date").alias("review_date")))
