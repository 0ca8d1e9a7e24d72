"""The tree of openings that conversations share, peeled from its deepest turn up.

A node is a sequence of turns with which at least one conversation starts. Past the last turn that a conversation
shares with a different one its nodes form a chain, which is written down at once. The rest is peeled: the deepest
nodes are grouped first, then every node found loses its last turn and is grouped again, together with the
conversations that leave the shared part one turn earlier. So each level is found and summed up in one
aggregation, and a conversation joins only at its own depth. Texts are never shuffled: a node is known by a digest of its turns.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placerank.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"


class PrefixTree(NamedTuple):
    """``nodes``: (node, parent, depth, conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved_words).
    ``ends``: (conv_id, node), the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def gather_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from one row per turn (conv_id, turn, role, text).

    Turns stand in the order of ``turn``, null first, then of role and text; null roles and texts become empty.
    Repeated rows are repeated turns.
    """
    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    return rows.groupBy("conv_id").agg(turns.alias("turns"))


def _digest(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))


def _longer(path: Column, turn: Column) -> Column:
    """``path`` (node, words) of a conversation's openings so far, with the one that ``turn`` ends."""
    last = F.element_at(path, -1)
    parts = F.concat(last.node, _digest(turn.role.cast("binary")), _digest(turn.text.cast("binary")))
    words = last.words + F.regexp_count(turn.text, F.lit(WORD))
    return F.concat(path, F.array(F.struct(F.substring(_digest(parts), 1, 16).alias("node"), words.alias("words"))))


def _spared(n_convs: str, at: Column, end: Column) -> Column:
    """Words spared by all turns after the opening ``at`` up to ``end`` of a chain that ``n_convs`` conversations share."""
    return (F.col(n_convs) - 1) * (end.words - at.words)


def _distinct(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where each conversation ends (conv_id, node), and each distinct one (conv_id, path, n_convs, depth, shared).

    ``path`` holds each opening's digest and the words up to there, the empty one first; ``shared`` is the depth of the
    longest opening that a different conversation has too.
    """
    spark, run = conversations.sparkSession, new_run_dir(conversations.sparkSession, "conversations")
    root = F.array(F.struct(F.lit(b"").cast("binary").alias("node"), F.lit(0).cast("long").alias("words")))
    turns = F.transform("turns", lambda t: F.struct(*(F.coalesce(t[c], F.lit("")).alias(c) for c in ("role", "text"))))
    turns = F.coalesce(turns, F.array().cast("array<struct<role: string, text: string>>"))
    (conversations.select("conv_id", turns.alias("turns")).select("conv_id", F.aggregate("turns", root, _longer).alias("path"))
     .write.parquet(f"{run}/all"))
    every = spark.read.parquet(f"{run}/all")
    ends = every.select("conv_id", F.element_at("path", -1).node.alias("node"))
    (every.groupBy(F.element_at("path", -1).node.alias("end")).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.any_value("path").alias("path"))
     .write.parquet(f"{run}/distinct"))
    distinct = spark.read.parquet(f"{run}/distinct").withColumn("depth", F.size("path") - 1)
    # An opening that only one distinct conversation has names that one.
    alone = (distinct.select("end", F.explode("path.node").alias("node")).groupBy("node").agg(F.min("end").alias("end"), F.count("*").alias("n"))
             .where("n = 1").groupBy("end").agg(F.count("*").cast("int").alias("alone")))
    (distinct.join(alone, "end", "left").withColumn("shared", F.greatest(F.col("depth") - F.coalesce("alone", F.lit(0)), F.lit(0))).drop("end", "alone")
     .write.parquet(f"{run}/entering"))
    return ends, spark.read.parquet(f"{run}/entering")


def prefix_tree(conversations: DataFrame) -> PrefixTree:
    """All openings of ``conversations`` (conv_id, turns of role and text), from the empty one down.

    ``conv_id`` must be unique; other columns are ignored. Conversations without turns (null or empty) end at the root.
    A conversation whose id is null is counted but never named. Without conversations there are no nodes.

    A node is named by the smallest ``conv_id`` that starts with it and its depth. ``n_leaves`` counts the nodes
    without children below it, itself included, and ``saved_words`` the words that its subtree spares when each
    node's last text is held once instead of once for each of its conversations. There is one round for each turn of
    the longest opening that different conversations share; each level is written to the shared folder and read
    back by the next.
    """
    spark, run = conversations.sparkSession, new_run_dir(conversations.sparkSession, "openings")
    ends, distinct = _distinct(conversations)
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    end, at = F.element_at("path", -1), F.get("path", "depth")

    tails = distinct.withColumn("end", end).select(
        "conv_id", "n_convs", "path", "end", F.col("depth").alias("deepest"), F.explode(F.sequence("shared", "depth")).alias("depth"), "shared").where("depth > shared")
    before = F.get("path", F.col("depth") - 1)
    levels = [tails.select(at.node.alias("node"), before.node.alias("parent"), "depth", "conv_id", "n_convs",
                           (F.col("depth") < F.col("deepest")).cast("long").alias("n_children"), one.alias("n_leaves"),
                           _spared("n_convs", before, F.col("end")).alias("saved_words"))]

    entering = distinct.select("conv_id", F.slice("path", 1, F.col("shared") + 1).alias("path"), "n_convs", (F.col("depth") > F.col("shared")).cast("long").alias("child"),
                               _spared("n_convs", F.get("path", "shared"), end).alias("saved_words"), "shared")
    deeper = None
    for depth in range(distinct.agg(F.max("shared")).first()[0] or 0, -1, -1):
        rows = entering.where(F.col("shared") == depth).select("conv_id", "path", "n_convs", "child", F.col("child").alias("n_leaves"), "saved_words")
        if deeper is not None:  # what was found one turn deeper, without its last turn
            rows = rows.unionByName(deeper.select("conv_id", F.slice("path", 1, depth + 1).alias("path"), "n_convs", one.alias("child"), "n_leaves", "saved_words"))
        level = rows.groupBy(F.element_at("path", -1).node.alias("node")).agg(
            F.min("conv_id").alias("conv_id"), F.any_value("path").alias("path"), F.sum("n_convs").alias("n_convs"), F.sum("child").alias("n_children"),
            F.greatest(F.sum("n_leaves"), one).alias("n_leaves"), F.sum("saved_words").alias("below"))
        last, parent = F.get("path", F.lit(depth)), F.get("path", F.lit(depth - 1))
        level = level.withColumn("saved_words", F.col("below") + (F.coalesce(_spared("n_convs", parent, last), zero))).drop("below")
        level.write.parquet(path := f"{run}/{depth}")
        deeper = spark.read.parquet(path)
        levels.append(deeper.select("node", parent.node.alias("parent"), F.lit(depth).alias("depth"), "conv_id", "n_convs", "n_children", "n_leaves", "saved_words"))

    nodes = reduce(DataFrame.unionByName, levels)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, "parent", "left").select(
        "node", "parent", F.col("depth").cast("long").alias("depth"), "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words")
    return PrefixTree(nodes, ends)


def joined_ids(ends: DataFrame) -> DataFrame:
    """(node, ids): the ids of the conversations that end at each node, ascending, joined by commas.

    Ids are sorted within ranges first, so that no task sorts all those of a node where many conversations end.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    ranges = ends.where("conv_id is not null").groupBy("node", F.shiftright("conv_id", 12).alias("range")).agg(F.array_join(ids, ",").alias("ids"))
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("range", "ids"))), lambda r: r.ids)
    return ranges.groupBy("node").agg(F.array_join(in_order, ",").alias("ids"))
