"""Ready-to-run jobs over the corpus tables: each applies one operator with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placerank.llm import (bpe, mixing, packing, prefixes, quality, ranked, sharding, simhash, substrings, token_counts,
                           toxicity, urls, vectors)
from placerank.session import new_run_dir
from placerank.sources.tables import read_table

CONTEXT_TOKENS = 1024
END_ID = 2
REPEAT_WORDS = 20
SHINGLE_WORDS, MAX_BITS = 4, 4
SHARDS = 8
NEAR_COSINE = 0.95
TOXIC = 0.3
BEST_DOCUMENTS = 10
URL_RULES = [
    urls.Rule("com", "/", allow=True),
    urls.Rule("example.com", "/en/", allow=False),
    urls.Rule("www.example.com", "/en/", allow=True),
    urls.Rule("net", "/es/", allow=False),
    urls.Rule("net", "/fr/", allow=False),
]


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page, by its url and its host's links."""
    return urls.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document; equal row counts are the law, copies stay together within it."""
    return (sharding.assign_shards(read_table(spark, tables_dir, "documents"), SHARDS)
            .withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training context."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), bpe.default_tokenizer(), CONTEXT_TOKENS)


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without word sequences that occur earlier in the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return substrings.remove_repeats(docs, REPEAT_WORDS).select(
        "doc_id", "repeats.n_words", "repeats.n_removed", sha256(F.col("repeats.kept")).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts that the quality rules use, and the verdict, for every document."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality.judge(read_table(spark, tables_dir, "documents"), counts=counts)
    # As the first two rules have it.
    failed = F.expr("quality.n_words < 50 or 100 * quality.n_repeat_words > 50 * quality.n_words")
    return judged.select("doc_id", *(f"quality.{c}" for c in counts), failed.alias("base_failed"), "quality.kept")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.round_trip(read_table(spark, tables_dir, "documents"), bpe.default_tokenizer()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"), sha256(F.col("decoded")).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence and place of every piece of every document."""
    pieces = packing.cut_pieces(read_table(spark, tables_dir, "documents"), bpe.default_tokenizer(), END_ID, CONTEXT_TOKENS)
    return packing.pack(pieces, CONTEXT_TOKENS)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector; the first of each group is kept."""
    found = vectors.near_vectors(read_table(spark, tables_dir, "embeddings"), NEAR_COSINE)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model that never saw the tenth held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = mixing.score_texts(read_table(spark, tables_dir, "documents").withColumn("learn", ~held_out))
    return scores.withColumn("held_out", held_out)


def conversation_openings(conversations: DataFrame) -> DataFrame:
    """The tree of openings that ``conversations`` (conv_id, turns) share, with a digest of the ids that end at each."""
    tree = prefixes.prefix_tree(conversations)
    return tree.nodes.join(prefixes.joined_ids(tree.ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_words").alias("saved_tokens"),
        sha256(F.coalesce("ids", F.lit(""))).alias("ends_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, and its toxic sentences, by a model that never saw a quarter of the labels."""
    docs, held_out = read_table(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.learn(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model, TOXIC).alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC).cast("int").alias("predicted"), "found.sentences")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that fit each benchmark item best."""
    ranked.write_index(read_table(spark, tables_dir, "documents"), path := new_run_dir(spark, "index"))
    return ranked.search(spark.read.parquet(path), read_table(spark, tables_dir, "benchmark"), BEST_DOCUMENTS)
