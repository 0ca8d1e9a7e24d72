"""The businesses with the most new tips of each day, kept up to date from a message stream.

The stream's state remembers every tip that was counted, so replays on the same day add nothing, and holds each
business's count per day. Days never close: a late message still counts on its own day. Every micro-batch appends
the counts that it changed, then the lists of the days that it touched. Counts only grow and a list carries its
batch's number, so a batch that is written twice after a failure does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placerank.operators.messages import parse_record
from placerank.operators.ranking import top_k_per_group
from placerank.sources.tables import is_directory

_COUNTS = "business_id string, name string, tips bigint, batch bigint, day date"
_LISTS = "batch bigint, day date, top array<struct<rank: int, business_id: string, name: string, tips: bigint>>"


def daily_tips(messages: DataFrame, value: str = "value") -> DataFrame:
    """(day, business_id, name, tip) of every message that names a business and has a tip text.

    The day is the UTC date of the message's time; ``tip`` stands for the exact text.
    """
    parsed, is_object = parse_record(F.col(value))
    day = F.to_date(F.to_utc_timestamp("msg_ts", F.current_timezone()))
    rows = messages.where(is_object).select(day.alias("day"), parsed.alias("r")).where("r.Business_Id <> '' AND r.text <> ''")
    return rows.select("day", F.col("r.Business_Id").alias("business_id"), "r.name", F.sha2("r.text", 256).alias("tip"))


def count_tips(tips: DataFrame) -> DataFrame:
    """(business_id, name, tips, day): how many different tips each business got on each day."""
    return (tips.dropDuplicates(["day", "business_id", "tip"]).groupBy("day", "business_id")
            .agg(F.max("name").alias("name"), F.count("*").alias("tips")).select("business_id", "name", "tips", "day"))


def follow_trends(messages: DataFrame, path: str, checkpoint: str, k: int = 5, trigger: str = "10 seconds") -> StreamingQuery:
    """Keep each day's ``k`` businesses with the most new tips in the store at ``path`` up to date with a stream."""
    def update(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        # Tasks share out the days, lest each task write a file for every day.
        (batch.withColumn("batch", F.lit(number).cast("bigint")).hint("rebalance", "day")
         .write.mode("append").partitionBy("batch", "day").parquet(f"{path}/counts"))
        counts = spark.read.schema(_COUNTS).parquet(f"{path}/counts")
        days = [r["day"] for r in counts.where(F.col("batch") == number).select("day").distinct().collect()]
        counts = counts.where(F.col("day").isin(days))  # reads these days' folders only
        latest = counts.groupBy("day", "business_id").agg(F.max(F.struct("tips", "name")).alias("c")).select("day", "business_id", "c.*")
        best = top_k_per_group(latest, ["day"], k, [F.desc("tips"), "business_id"])
        (best.groupBy("day").agg(F.array_sort(F.collect_list(F.struct("rank", "business_id", "name", "tips"))).alias("top"))
         .select(F.lit(number).cast("bigint").alias("batch"), "day", "top").write.mode("append").parquet(f"{path}/lists"))

    return (count_tips(daily_tips(messages)).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .trigger(processingTime=trigger).foreachBatch(update).start())


def read_trends(spark: SparkSession, path: str) -> DataFrame:
    """(day, rank, business_id, name, tips): the latest list of every day; none if there has been no message."""
    lists = (spark.read.schema(_LISTS).parquet(f"{path}/lists") if is_directory(spark, f"{path}/lists")
             else spark.createDataFrame([], _LISTS))
    return lists.groupBy("day").agg(F.max_by("top", "batch").alias("top")).select("day", F.inline("top"))
