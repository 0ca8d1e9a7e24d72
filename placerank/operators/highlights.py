"""Words that set the reviews of one business apart from those of all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.operators.ranking import top_k_per_group
from placerank.session import new_run_dir

# Letters of any script with their combining marks.
WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"
# Reviews that one task cuts into words, on average.
REVIEWS = 1 << 14


def typical_words(reviews: DataFrame, k: int, min_users: int = 2) -> DataFrame:
    """(business_id, rank, word, users, share, overall): the ``k`` words that a business's reviewers prefer most.

    A reviewer is a user of one business and uses a word, in any case, or doesn't, however often. ``share`` is the part
    of the business's reviewers who use the word, ``overall`` the part of all reviewers. Words of fewer than
    ``min_users`` reviewers or without a larger share than overall are left out; the others are ordered by the
    difference, then by word.

    Reviews are shuffled by reviewer while they are still whole texts. The number of tasks of each step follows that of
    the reviews, since a text takes far more memory once it is cut into words.
    """
    tasks = reviews.count() // REVIEWS + 1
    by_reviewer = reviews.select("business_id", "user_id", "text").repartition(tasks, "business_id", "user_id")
    found = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0)), F.lower))
    # An empty word stands for the reviewer, so that one pass over the texts counts both.
    words = by_reviewer.select("business_id", "user_id", F.explode(F.concat(F.array(F.lit("")), F.coalesce(found, F.array()))).alias("word"))
    spark = reviews.sparkSession
    words = words.distinct().repartition(tasks, "business_id", "word")
    words.groupBy("business_id", "word").agg(F.count("*").alias("users")).write.parquet(path := new_run_dir(spark, "words"))
    counts = spark.read.parquet(path)
    sizes = counts.where("word = ''").select("business_id", F.col("users").alias("reviewers"))
    everyone = sizes.agg(F.sum("reviewers")).first()[0]
    counts = counts.where("word <> ''")
    totals = counts.groupBy("word").agg(F.sum("users").alias("everywhere"))

    rows = (counts.where(F.col("users") >= min_users).repartition(tasks, "word").join(totals, "word")
            .repartition(tasks, "business_id").join(sizes, "business_id")
            .withColumn("everyone", F.lit(everyone).cast("bigint")))
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("users", "everyone", "everywhere", "reviewers")}
    # share - overall, times the reviewers of the business and of all: whole numbers compare exactly.
    lead = exact["users"] * exact["everyone"] - exact["everywhere"] * exact["reviewers"]
    best = top_k_per_group(rows.withColumn("lead", lead).where("lead > 0"), ["business_id"], k, [F.desc("lead"), "word"])
    return best.select("business_id", "rank", "word", "users", (F.col("users") / F.col("reviewers")).alias("share"),
                       (F.col("everywhere") / F.col("everyone")).alias("overall"))
