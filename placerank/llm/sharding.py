"""Dealing documents into shards of equal row counts that keep equal texts together.

Documents with equal texts are linked. The few groups that are large beside a shard are placed first, in as few
shards as can hold them. In each round every other group then asks for the shard that holds most of its copies
among those that still have room for all of it, and as many groups go there as fit. In the end fewer groups than
shards are left that fit nowhere; only they are cut. Documents without links then fill the places that are left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placerank.llm.ranks import number_within
from placerank.session import shared_dir


# A group is large if a shard can hold so many of its size at most.
LARGE = 64
# Parts of the groups that ask for one shard, at first; each part goes there as a whole or not at all.
PARTS = 1 << 12


def place_large(sizes: dict[int, int], room: list[int]) -> list[tuple[int, int, int]]:
    """(link, shard, n): places for groups of these sizes, in as few shards each as have room. Takes them from ``room``."""
    out = []
    for link, n in sorted(sizes.items(), key=lambda g: (-g[1], g[0])):
        while n:
            fitting = [s for s, free in enumerate(room) if free >= n]
            shard = min(fitting, key=room.__getitem__) if fitting else max(range(len(room)), key=room.__getitem__)
            moved = min(n, room[shard])
            out.append((link, shard, moved))
            room[shard], n = room[shard] - moved, n - moved
    return out


def propagate(cells: DataFrame, room: list[int]) -> DataFrame:
    """``cells`` (link, shard, n) after groups went to shards with room for all of them, until only those are left to cut
    that fit nowhere."""
    copies = F.map_from_entries(F.collect_list(F.struct("shard", "n"))).alias("copies")
    waiting, room, i, parts = cells.groupBy("link").agg(F.sum("n").alias("n"), copies).checkpoint(), list(room), 0, PARTS
    settled = waiting.select("link", F.lit(0).alias("shard"), "n").limit(0)
    while True:
        free = F.lit(room)
        # Of shards with as many copies, each group picks one by its hash.
        offers = F.transform(F.filter(F.sequence(F.lit(0), F.lit(len(room) - 1)), lambda s: F.get(free, s) >= F.col("n")),
                             lambda s: F.struct(F.coalesce(F.try_element_at("copies", s), F.lit(0)).alias("own"), F.xxhash64("link", s).alias("dice"), s.alias("shard")))
        asking = waiting.withColumns({"want": F.array_max(offers)["shard"], "part": F.pmod(F.xxhash64("link", F.lit(i)), F.lit(parts))})
        going, left = [], list(room)
        asked = asking.where("want is not null").groupBy("want", "part").agg(F.sum("n").alias("n")).checkpoint()
        for r in asked.where(F.col("n") <= F.get(free, F.col("want"))).orderBy("part", "want").limit(len(room) * PARTS).collect():
            if r["n"] <= left[r["want"]]:
                going.append((r["want"], r["part"]))
                left[r["want"]] -= r["n"]
        if not going and asked.isEmpty():
            break
        if not going:  # a group by itself would fit
            parts, i = parts * 64, i + 1
            continue
        accepted = F.broadcast(cells.sparkSession.createDataFrame(going, "want int, part long"))
        settled = settled.unionByName(asking.join(accepted, ["want", "part"]).select("link", F.col("want").alias("shard"), "n")).checkpoint()
        waiting = asking.join(accepted, ["want", "part"], "left_anti").select("link", "n", "copies").checkpoint()
        room, i = left, i + 1
    pieces = place_large({r["link"]: r["n"] for r in waiting.select("link", "n").collect()}, room)
    return settled.unionByName(cells.sparkSession.createDataFrame(pieces, "link long, shard int, n long"))


def _by_shard(values: list[int]) -> Column:
    return F.element_at(F.lit(values), F.col("shard") + 1)


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): every document's shard and its place there, from 0 without gaps.

    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are ignored. Row counts differ by one at
    most. ``size`` is the text's UTF-8 bytes and one; a null text counts as empty, and as equal to empty ones.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.xxhash64(text, F.crc32(text.cast("binary"))).alias("link"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")).checkpoint()
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]

    cells = rows.groupBy("link", "shard").agg(F.count("*").alias("n"))
    groups = cells.groupBy("link").agg(F.sum("n").alias("all")).where("all > 1").checkpoint()
    large, room = F.col("all") * LARGE >= total // shards, list(quotas)
    pieces = place_large({r["link"]: r["all"] for r in groups.where(large).collect()}, room)
    cells = (propagate(cells.join(groups.where(~large), "link", "left_semi"), room)
             .unionByName(docs.sparkSession.createDataFrame(pieces, "link long, shard int, n long")).checkpoint())
    linked = cells.select("link").distinct()
    upto = F.sum("n").over(Window.partitionBy("link").orderBy("shard"))
    places = cells.select("link", F.col("shard").alias("to"), (upto - F.col("n")).alias("low"), upto.alias("high"))
    # A link's places are as many as its documents: each document takes the one of its number.
    copies = number_within(rows.join(linked, "link", "left_semi"), ["link"], ["doc_id"], "rank").alias("r")
    placed = (copies.join(places.alias("p"), F.expr("r.link = p.link and rank >= low and rank < high"))
              .select("doc_id", "size", "text_crc32", F.col("to").alias("shard")).checkpoint())
    placed = number_within(placed, ["shard"], ["doc_id"], "slot").checkpoint()

    taken = {r["shard"]: r["n"] for r in placed.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    rest = rows.join(linked, "link", "left_anti").select("doc_id", "size", "text_crc32").withColumn("all", F.lit(0)).checkpoint()
    firsts = [0]
    for s in range(shards):
        firsts.append(firsts[-1] + quotas[s] - taken.get(s, 0))
    shard = reduce(lambda c, s: F.when(F.col("place") >= firsts[s], s).otherwise(c), range(1, shards), F.lit(0))
    filled = (number_within(rest, ["all"], ["doc_id"], "place").withColumn("shard", shard.cast("int"))
              .withColumn("slot", F.col("place") - _by_shard(firsts) + _by_shard([taken.get(s, 0) for s in range(shards)])))
    columns = ["doc_id", "size", "text_crc32", "shard", "slot"]
    return placed.select(columns).unionByName(filled.select(columns))
