"""From raw documents to packed training sequences: filter, deduplicate, trim, pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placerank.llm import bpe, packing, quality, simhash, substrings
from placerank.llm.jobs import CONTEXT_TOKENS, END_ID, MAX_BITS, REPEAT_WORDS, SHINGLE_WORDS
from placerank.session import new_run_dir
from placerank.sources.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.judge(docs).where("quality.kept").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id of each group of near duplicates."""
    groups = simhash.near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; texts without any stay as they are."""
    text = F.when(F.col("repeats.n_removed") > 0, F.col("repeats.kept")).otherwise(F.col("text"))
    return (substrings.remove_repeats(docs, REPEAT_WORDS).withColumn("text", text)
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sequence and place of every token piece."""
    return packing.pack(packing.cut_pieces(docs, bpe.default_tokenizer(), END_ID, CONTEXT_TOKENS), CONTEXT_TOKENS)


STAGES = [("quality rules", good_texts), ("near duplicates", one_of_each), ("repeated passages", without_repeats),
          ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(path := new_run_dir(spark, "stage"))
        docs = spark.read.parquet(path)
    return docs
