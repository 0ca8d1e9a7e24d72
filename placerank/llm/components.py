"""Connected components of large graphs by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.session import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable.

    Each round points a node's larger neighbours, then its smaller ones, at the smallest
    neighbour, until every node points at the smallest of its component. Loops and repeated links
    do no harm. A hub's links are first reduced where they lie, and the join back to them can be
    split, so no task has to hold a hub's neighbours. Each round is written and read back.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct())
    while True:
        before = _signature(links)
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        smallest = both.groupBy("node").agg(F.min("to").alias("low")).withColumn("low", F.least("node", "low"))
        large = (both.join(smallest, "node").where("to > node").select(F.col("to").alias("node"), F.col("low").alias("to"))
                 .distinct())
        low = large.groupBy("node").agg(F.min("to").alias("low"))
        links = saved(large.join(low, "node").select(F.explode(F.array(
            F.struct("node", F.col("low").alias("to")), F.struct(F.col("to").alias("node"), F.col("low").alias("to")))).alias("l"))
                      .select("l.*").where("node <> to").distinct())
        if _signature(links) == before:
            roots = links.select(F.col("to").alias("node"), F.col("to").alias("component"))
            return links.withColumnRenamed("to", "component").unionByName(roots).distinct()


def _signature(links: DataFrame) -> tuple:
    """Count and order-free hash of the links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to")), F.bit_xor(F.hash("to", "node"))).first())
