"""Gapless numbering within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Parts that each group is numbered in; a group holding a third of all rows still spreads over this many tasks.
PARTS = 256


def number_within(df: DataFrame, keys: list[str], order: list[str], name: str, parts: int = PARTS) -> DataFrame:
    """Add column ``name``: a number from 0 without gaps within each group of ``keys``.

    Rows are dealt into ``parts`` parts by the hash of ``order`` (which must identify a row)
    and numbered within each; the parts' sizes then give every part its first number.
    ``df`` is read twice, so cut its lineage first if it is costly.
    """
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (dealt.groupBy(*keys, "_part").agg(F.count("*").alias("_n"))
              .select(*keys, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")))
    inside = Window.partitionBy(*keys, "_part").orderBy(*order)
    return (dealt.join(firsts, [*keys, "_part"])
            .withColumn(name, F.col("_first") + F.row_number().over(inside) - 1)
            .select(*df.columns, name))
