"""The latest record of every business of a message stream.

Structured Streaming keeps each business's latest message in its state, so a late or repeated message changes
nothing. Every micro-batch appends the businesses that it touched, as they then stand, to a store; reading
takes the latest row of each, so a batch that is written twice after a failure does no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placerank.functions.numbers import parse_double
from placerank.functions.text import category_text
from placerank.operators.messages import parse_record
from placerank.operators.records import records_as_text
from placerank.sources.tables import is_directory

FIELDS = ["business_id", "name", "full_address", "city", "state", "categories", "stars", "review_count",
          "latitude", "longitude"]
POSITION = ["msg_ts", "msg_partition", "msg_offset"]
_STORED = ", ".join([*(f"{f} string" for f in FIELDS), "msg_ts timestamp", "msg_partition int", "msg_offset bigint"])


def latest_listings(rows: DataFrame) -> DataFrame:
    """One row per ``business_id``: the whole record of its latest message (time, then partition, then offset)."""
    latest = F.max(F.struct(*POSITION, *FIELDS[1:])).alias("last")
    return rows.groupBy("business_id").agg(latest).select("business_id", "last.*")


def message_listings(messages: DataFrame, value: str = "value") -> DataFrame:
    """The listing in each message; values that are not one JSON object or name no business give none."""
    parsed, is_object = parse_record(F.col(value))
    rows = messages.where(is_object).select(*POSITION, parsed.alias("r"))
    rows = rows.select(*POSITION, F.col("r.Business_Id").alias("business_id"), *[f"r.{f}" for f in FIELDS[1:]])
    return rows.where("business_id <> ''")


def follow_listings(messages: DataFrame, path: str, checkpoint: str, trigger: str = "10 seconds") -> StreamingQuery:
    """Keep the store at ``path`` up to date with a stream of messages.

    The state holds one record for each business and lives in ``checkpoint``.
    """
    return (latest_listings(message_listings(messages)).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).trigger(processingTime=trigger)
            .foreachBatch(lambda batch, _: batch.write.mode("append").parquet(path)).start())


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """The current record of every business, with the time of its message; none if there has been no message."""
    if not is_directory(spark, path):
        return spark.createDataFrame([], ", ".join(f"{f} string" for f in FIELDS) + ", msg_ts timestamp")
    return latest_listings(spark.read.schema(_STORED).parquet(path)).select(*FIELDS, "msg_ts")


def compact_listings(spark: SparkSession, path: str, to: str) -> None:
    """Write the current records of the store at ``path`` as a new store, without those that were replaced."""
    latest_listings(spark.read.schema(_STORED).parquet(path)).write.parquet(to)


# One item of a Python 2 list of strings, with what stands before it.
_PYTHON_ITEM = r"""\G([\s,\[]*+)u?('[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
# A byte escape such as \xe9, which JSON lacks, behind any number of escaped backslashes.
_BYTE_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\x([0-9a-fA-F]{2})"


def category_names(text: Column) -> Column:
    """The category names in a message: a JSON array, a Python 2 list (``[u'Bars']``), or names joined by ';'."""
    as_json = F.regexp_replace(F.regexp_replace(text, _PYTHON_ITEM, "$1$2"), _BYTE_ESCAPE, r"$1\\u00$2")
    listed = F.from_json(as_json, "array<string>", {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"})
    return F.coalesce(F.when(F.ltrim(text).startswith("["), listed), F.split(text, ";"))


def _name_set(names: Column) -> Column:
    return F.coalesce(F.array_sort(F.array_distinct(F.filter(names, lambda n: n.isNotNull() & (n != "")))), F.array())


def compare_listings(businesses: DataFrame, stored: DataFrame) -> DataFrame:
    """(business_id, status, fields): the businesses whose listing and stored record are out of step.

    ``businesses`` holds typed listings, ``stored`` records as :func:`read_listings` gives them, each with one row per
    business. A business is ``new`` if only listed, ``gone`` if only stored, and ``changed`` if any of ``fields``
    differs. A null text equals an empty one; numbers that are null, NaN, infinite or unreadable are no value;
    categories are compared as sets.
    """
    def number(value: Column) -> Column:
        return F.when(F.abs(value) < float("inf"), value)  # NaN counts as larger

    def comparable(rows: DataFrame, names: Column, as_double) -> DataFrame:
        texts = {c: F.coalesce(c, F.lit("")) for c in ("name", "full_address", "city", "state")}
        numbers = {c: number(as_double(F.col(c))) for c in ("stars", "review_count", "latitude", "longitude")}
        return rows.select("business_id", F.struct(*[v.alias(c) for c, v in (texts | numbers).items()], _name_set(names).alias("categories")).alias("r"))

    listed = comparable(businesses, F.col("categories"), lambda c: c.cast("double")).withColumnRenamed("r", "listed")
    known = comparable(stored, category_names(F.col("categories")), parse_double).withColumnRenamed("r", "known")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"listed.{f}").eqNullSafe(F.col(f"known.{f}")), F.lit(f)) for f in sorted(FIELDS[1:])]))
    status = F.when(F.col("known").isNull(), "new").when(F.col("listed").isNull(), "gone").otherwise("changed")
    rows = listed.join(known, "business_id", "full").select("business_id", status.alias("status"), differing.alias("fields"))
    return (rows.where("status <> 'changed' OR size(fields) > 0")
            .withColumn("fields", F.when(F.col("status") == "changed", F.col("fields")).otherwise(F.array().cast("array<string>"))))


def listing_messages(businesses: DataFrame) -> DataFrame:
    """Listings as message records without a tip text.

    Categories are joined by ';', or written as a JSON array where the joined text would be read as other names.
    """
    joined = category_text("categories")
    unclear = F.exists("categories", lambda n: F.coalesce(n.contains(";"), F.lit(False))) | F.ltrim(joined).startswith("[")
    return records_as_text(businesses.withColumn("categories", F.when(unclear, F.to_json("categories")).otherwise(joined))
                           .withColumn("text", F.lit(None).cast("string")))
