"""SimHash fingerprints of whole texts, and groups of texts whose fingerprints differ in few bits.

Two fingerprints within radius r meet in the middle: there is a value within r/2 bits of both. So if
every fingerprint emits all values within half the radius, linked fingerprints meet on one of
them, and, since all that meet on a value are within r of each other, the smallest one can stand
for the rest: groups of any size take a number of links that grows with the group, not its square.

A ball of radius 2 in 64 bits has 2,081 values, too many to shuffle for texts with no neighbour at all.
So the same hashing first runs on half fingerprints: of r differing bits at most r/2 lie in one of the
halves, and there a ball of half that radius (33 values) is enough to meet. A value on which just two
fingerprints meet is a pair to verify; only where more meet do these emit their full balls.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placerank.llm.components import components
from placerank.llm.text import words
from placerank.llm.workers import pandas_udf
from placerank.session import shared_dir

SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: Column, shingle_words: int) -> Column:
    """64-bit SimHash (as a signed long) over the hashes of all word shingles, repeats included.

    Words are taken without regard to the case of A-Z. A text of fewer words is one shingle, a
    text without words has fingerprint zero.
    """
    @pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(words(t), shingle_words) for t in texts], dtype="int64")
    return fingerprints(text)


def _fingerprint(tokens: list[bytes], size: int) -> int:
    if not tokens:
        return 0
    line = b" ".join(tokens).lower()
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(size, len(tokens)) - 1:].tolist()
    ones, digest = np.zeros(64, "int64"), xxhash.xxh64_intdigest
    for at in range(0, len(ends), _BLOCK):
        hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts[at:at + _BLOCK], ends[at:at + _BLOCK])], ">u8")
        ones += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1).sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > len(ends)).view(">i8")[0])


def _masks(bits: int, radius: int) -> list[int]:
    """All values with at most ``radius`` of ``bits`` bits set, as signed longs."""
    values = [sum(1 << b for b in chosen) for n in range(radius + 1) for chosen in combinations(range(bits), n)]
    return [v - (1 << 64) if v >> 63 else v for v in values]


def _each(masks: list[int]) -> Column:
    return F.explode(F.lit(masks)).alias("mask")


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): links between the distinct ``print`` values of ``prints`` that leave no two fingerprints
    within ``max_bits`` bits of each other unconnected, and connect none that aren't reachable so.
    """
    shared_dir(prints.sparkSession)
    prints = prints.select("print").distinct().checkpoint()
    half = max_bits // 2
    sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.shiftrightunsigned("print", 32).alias("half")),
                              F.struct(F.lit(1).alias("side"), F.col("print").bitwiseAND(0xFFFFFFFF).alias("half"))))
    halves = (prints.select("print", sides.alias("s")).select("print", "s.*", _each(_masks(32, half // 2 + half % 2)))
              .select("print", (F.col("half").bitwiseXOR(F.col("mask")) * 2 + F.col("side")).alias("key")))
    # A key gets at most one in 66 of all rows, however many fingerprints are alike.
    met = Window.partitionBy("key")
    met = (halves.withColumns({"n": F.count("*").over(met), "low": F.min("print").over(met)})
           .where("n > 1 and (n > 2 or print > low)").select("print", "low", (F.col("n") > 2).alias("many"))
           .distinct().checkpoint())
    pairs = met.where(~F.col("many") & (F.bit_count(F.col("print").bitwiseXOR(F.col("low"))) <= max_bits))
    # Here the largest share of a value is one in 2,081 of the rows.
    balls = (met.where("many").select("print").distinct().select("print", _each(_masks(64, half)))
             .select("print", F.col("print").bitwiseXOR(F.col("mask")).alias("value")))
    stars = balls.withColumn("low", F.min("print").over(Window.partitionBy("value"))).where("print > low")
    return pairs.select("print", "low").unionByName(stars.select("print", "low")).distinct().toDF("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """(doc_id, print, component_id): ``component_id`` is the smallest ``doc_id`` reachable over links
    between fingerprints that differ in at most ``max_bits`` bits (an even number).

    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are ignored. Texts without words are
    linked by their fingerprint zero like any other. Equal fingerprints are collapsed first, so
    copies cost one fingerprint however many there are.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even to meet in the middle")
    shared_dir(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")).checkpoint()
    groups = components(link_fingerprints(prints, max_bits)).withColumnRenamed("node", "print")
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first")).join(groups, "print", "left")
    root = F.coalesce("component", "print")
    lowest = firsts.groupBy(root.alias("component")).agg(F.min("first").alias("component_id"))
    named = firsts.select("print", root.alias("component")).join(lowest, "component").select("print", "component_id")
    return prints.join(named, "print").select("doc_id", "print", "component_id")
