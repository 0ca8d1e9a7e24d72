"""Businesses that share reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.operators.ranking import top_k_per_group
from placerank.operators.ratings import assign_user_item_ids
from placerank.operators.typed import counting_reviews
from placerank.session import shared_dir

# Businesses of one user that are paired with the others in one task.
USER_PART = 1000


def similar_items(reviews: DataFrame, k: int) -> DataFrame:
    """(business_id, rank, similar_id, shared, similarity): the ``k`` businesses with the most similar reviewers.

    ``similarity`` is the share of users who reviewed both among those who reviewed either; ties go to more
    shared users, then to the smaller id.  Only reviews with stars 1 to 5 count.  A user who reviewed very many
    businesses is split into parts, each paired with all of their businesses in a task of its own; pairs are
    counted before they are shuffled.
    """
    shared_dir(reviews.sparkSession)
    rated = counting_reviews(reviews).select("user_id", "business_id").distinct().checkpoint()
    users, items = assign_user_item_ids(rated)
    items = items.withColumnRenamed("num", "item")
    rated = rated.join(users, "user_id").join(items, "business_id").select(F.col("num").alias("user"), "item")
    parts = rated.groupBy("user").agg(F.ceil(F.count("*") / USER_PART).alias("parts"))
    sizes = rated.groupBy("item").agg(F.count("*").alias("size"))
    rated = rated.join(sizes, "item").join(parts, "user")
    left = rated.select("user", F.pmod(F.xxhash64("item"), "parts").alias("part"), F.struct("item", "size").alias("a"))
    right = rated.select("user", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"),
                         F.struct("item", "size").alias("b"))
    # Numbers follow the ids' order.  Each pair is counted once and then listed for both.
    pairs = (left.join(right, ["user", "part"]).where("a.item < b.item")
             .groupBy("a.item", "a.size", F.col("b.item").alias("other"), F.col("b.size").alias("other_size"))
             .agg(F.count("*").alias("shared")))
    similarity = (F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared"))).alias("similarity")
    ways = F.explode(F.array(F.struct("item", "other"), F.struct(F.col("other").alias("item"), F.col("item").alias("other"))))
    best = top_k_per_group(pairs.select(ways.alias("p"), "shared", similarity).select("p.*", "shared", "similarity"),
                           ["item"], k, [F.col("similarity").desc(), F.col("shared").desc(), "other"])
    return (best.join(items, "item").join(items.toDF("similar_id", "other"), "other")
            .select("business_id", "rank", "similar_id", "shared", "similarity"))
