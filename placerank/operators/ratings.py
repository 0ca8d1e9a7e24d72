"""Ratings for matrix factorization: latest rating per pair, dense ids, history flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placerank.functions.dates import epoch_millis
from placerank.operators.typed import counting_reviews
from placerank.session import shared_dir

# Packing a date and a 1-5 rating into one long lets "latest date, unknown
# last, then higher stars" be a plain max, which aggregates map-side.
_DAY_OFFSET = 10_000_000


def latest_ratings(reviews: DataFrame) -> DataFrame:
    """Each user's latest counting rating of each business.

    Latest date first, unknown dates last, then higher stars; exact repeats
    change nothing.  Returns (user_id, business_id, stars double, review_date).
    """
    counted = counting_reviews(reviews)
    key = (F.coalesce(F.unix_date("review_date").cast("bigint") + F.lit(_DAY_OFFSET), F.lit(0))
           * F.lit(10) + F.col("stars").cast("bigint"))
    packed = counted.groupBy("user_id", "business_id").agg(F.max(key).alias("_k"))
    day = F.expr("_k div 10")
    return packed.select(
        "user_id", "business_id",
        (F.col("_k") % F.lit(10)).cast("double").alias("stars"),
        F.when(day > 0, F.date_from_unix_date((day - F.lit(_DAY_OFFSET)).cast("int"))).alias("review_date"),
    )


def number_keys(keys: DataFrame, kind: str = "kind", key: str = "key", id_col: str = "num",
                partitions: int | None = None) -> DataFrame:
    """Dense integer ids 1, 2, ... per ``kind`` for the distinct ``key`` values, in code-point order.

    A global ``row_number`` would run in one task.  Instead the distinct
    (kind, key) pairs are range-partitioned and sorted within partitions,
    tagged with their partition and position, and written once as a reliable
    checkpoint so the numbering cannot change on recomputation.  Only the
    counts per (partition, kind) reach the driver, which turns them into
    offsets.
    """
    spark: SparkSession = keys.sparkSession
    shared_dir(spark)
    distinct = keys.select(kind, key).where(F.col(key).isNotNull()).distinct()
    # Without a fixed count, adaptive execution merges neighbouring ranges into
    # partitions of a useful size; merged partitions still hold consecutive ranges.
    ranged = distinct.repartitionByRange(partitions, kind, key) if partitions else \
        distinct.repartitionByRange(kind, key)
    ranged = (ranged.sortWithinPartitions(kind, key)
              .select(kind, key, F.spark_partition_id().alias("_p"),
                      F.monotonically_increasing_id().alias("_m"))
              .checkpoint(eager=True))
    stats = ranged.groupBy("_p", kind).agg(F.count("*").alias("n"), F.min("_m").alias("_first")).collect()
    # Partitions hold consecutive key ranges, so a kind's offset in a
    # partition is the number of its keys in the partitions before it.
    totals: dict = {}
    offsets = []
    for r in sorted(stats, key=lambda r: (r["_p"], r[kind])):
        offsets.append((r["_p"], r[kind], totals.get(r[kind], 0), r["_first"]))
        totals[r[kind]] = totals.get(r[kind], 0) + r["n"]
    kind_type = ranged.schema[kind].dataType.simpleString()
    table = spark.createDataFrame(offsets, f"_p int, {kind} {kind_type}, _off bigint, _first bigint")
    local = F.col("_m") - F.col("_first")
    return (ranged.join(F.broadcast(table), ["_p", kind])
            .select(kind, key, (F.col("_off") + local + F.lit(1)).cast("int").alias(id_col)))


def assign_ids(keys: DataFrame, key: str, id_col: str = "num", partitions: int | None = None) -> DataFrame:
    """Dense integer ids 1, 2, ... for the distinct values of ``key`` in code-point order."""
    numbered = number_keys(keys.select(F.lit("k").alias("_kind"), F.col(key).alias("_key")),
                           "_kind", "_key", id_col, partitions)
    return numbered.select(F.col("_key").alias(key), id_col)


def assign_user_item_ids(df: DataFrame, user: str = "user_id", item: str = "business_id") -> tuple[DataFrame, DataFrame]:
    """Dense ids for the distinct users and the distinct items of ``df``, numbered in one pass.

    Returns (users: (user, num), items: (item, num)), each numbered 1, 2, ...
    in code-point order.
    """
    keys = df.select(F.lit("user").alias("kind"), F.col(user).alias("key")).unionByName(
        df.select(F.lit("item").alias("kind"), F.col(item).alias("key")))
    numbered = number_keys(keys)
    users = numbered.where(F.col("kind") == "user").select(F.col("key").alias(user), "num")
    items = numbered.where(F.col("kind") == "item").select(F.col("key").alias(item), "num")
    return users, items


def encode_ratings(latest: DataFrame, users: DataFrame | None = None, items: DataFrame | None = None) -> DataFrame:
    """Integer-keyed ratings (user, item, rating, millis) from string-keyed latest ratings.

    ``users``/``items`` are id maps from :func:`assign_ids`; they are built
    from ``latest`` when not given.
    """
    if users is None or items is None:
        users, items = assign_user_item_ids(latest)
    return (latest
            .join(users.withColumnRenamed("num", "user"), "user_id")
            .join(items.withColumnRenamed("num", "item"), "business_id")
            .select("user", "item", F.col("stars").alias("rating"),
                    epoch_millis("review_date").alias("millis"),
                    "user_id", "business_id"))


def candidate_reviews(reviews: DataFrame, candidates: DataFrame) -> DataFrame:
    """Reviews of candidate businesses (exact id equality), repeats kept."""
    return (reviews.join(candidates.select("business_id").distinct(), "business_id", "left_semi")
            .select(*reviews.columns))


def has_history(reviews: DataFrame, candidates: DataFrame) -> DataFrame:
    """For every reviewer: whether they rated (stars 1 to 5) any candidate business."""
    counted = counting_reviews(reviews)
    warm = (candidate_reviews(counted, candidates).select("user_id").distinct()
            .withColumn("has_history", F.lit(True)))
    return (reviews.select("user_id").distinct()
            .join(warm, "user_id", "left")
            .select("user_id", F.coalesce("has_history", F.lit(False)).alias("has_history")))


def candidate_pairs(target_user: int, items: DataFrame, item: str = "item") -> DataFrame:
    """The target user paired with every rated candidate item, rated by them or not."""
    return items.select(F.lit(target_user).cast("int").alias("user"), F.col(item).alias("item")).distinct()


def attach_names(scored: DataFrame, users: DataFrame, items: DataFrame, businesses: DataFrame) -> DataFrame:
    """Map (user, item, score) back to user_id, business_id and the business name.

    A business absent from ``businesses`` gets a null name.
    """
    return (scored
            .join(users.withColumnRenamed("num", "user"), "user")
            .join(items.withColumnRenamed("num", "item"), "item")
            .join(businesses.select("business_id", "name"), "business_id", "left")
            .select("user_id", "business_id", "name", "score"))


def hold_out_latest(latest: DataFrame, owner: tuple[str, ...] = ("user_id",)) -> tuple[DataFrame, DataFrame]:
    """Latest ratings to train on, and each owner's newest one held out.

    An owner (a user, or a user within some set) needs at least two latest ratings with known dates; the
    held-out one has the latest date (ties to the largest business id).
    """
    last = F.max(F.struct("review_date", "business_id")).alias("last")
    held = (latest.where(F.col("review_date").isNotNull()).groupBy(*owner).agg(F.count("*").alias("n"), last)
            .where("n >= 2").select(*owner, F.col("last.business_id").alias("business_id")))
    key = [*owner, "business_id"]
    return latest.join(held, key, "left_anti"), latest.join(held, key, "left_semi")
