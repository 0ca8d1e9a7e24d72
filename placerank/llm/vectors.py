"""Near-duplicate vectors by nearest-neighbour descent.

Each vector keeps its nearest ones, near or not. The lists start from random hyperplanes: vectors on the same
sides of them meet in a bucket. Each round then compares neighbours of neighbours, until hardly a list changes any
more; only then are links below the threshold dropped. A vector's list is saturated when all it holds is near,
so groups with a common neighbour are merged, and lists are enlarged to the vector's whole group, compared block
by block. Links from full lists to other groups are searched for exactly. Recall is audited on one vector of each of many groups, compared with all others, so that large groups
don't hide what small ones lack; while too many have a link missing, more buckets are added.
"""

from __future__ import annotations

from itertools import count
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placerank.llm.components import components
from placerank.llm.ranks import number_within
from placerank.llm.workers import pandas_udf, ship
from placerank.session import saved

# Vectors that are compared with each other at once.
BLOCK = 256
# Nearest ones that a vector keeps.
NEIGHBOURS = 8
# Neighbours that one task takes at once, with their vectors.
MEMBERS = 1 << 13
# Groups of which a vector's links are audited against all others.
AUDIT = 1024
# Share of all list entries that may still have changed in the last round; the audit finds what they would have led to.
SETTLED = 0.001


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(v) for v in column]) if len(column) else np.zeros((0, 1))


def _unit(column: str):
    """The vector scaled to length one, as bytes of doubles; null if it has no direction."""
    @pandas_udf("binary")
    def unit(vectors: pd.Series) -> pd.Series:
        out = []
        for vector in vectors:
            v = np.array([np.nan] if vector is None or not len(vector) else vector, "f8")
            v = v / (np.abs(v).max() or 1)  # so that squares neither overflow nor vanish
            length = np.linalg.norm(v)
            out.append((v / length).tobytes() if np.isfinite(length) and length else None)
        return pd.Series(out, dtype=object)
    return unit(column)


def _bucket_neighbours(vectors: DataFrame, tables: range, bits: int) -> DataFrame:
    """(a, b, cosine): each vector's nearest ones in its buckets."""
    @pandas_udf("array<long>")
    def buckets(column: pd.Series) -> pd.Series:
        by_size, keys = column.map(len), pd.Series([None] * len(column), dtype=object, index=column.index)
        for size, own in column.groupby(by_size):
            matrix, signs = _matrix(own), []
            for table in tables:
                planes = np.random.default_rng(table).standard_normal((size // 8, bits))
                signs.append((matrix @ planes > 0) @ (1 << np.arange(bits)))
            for at, row in zip(own.index, np.stack(signs, axis=1)):
                keys[at] = row
        return keys

    def nearest(batch: pd.DataFrame) -> pd.DataFrame:
        ids, matrix = batch["vec_id"].to_numpy(), _matrix(batch["unit"])
        cosines = matrix @ matrix.T
        np.fill_diagonal(cosines, -2)
        best = np.argsort(-cosines, axis=1)[:, :NEIGHBOURS]
        near = np.take_along_axis(cosines, best, axis=1)
        rows, places = np.nonzero(near > -2)
        return pd.DataFrame({"a": ids[rows], "b": ids[best[rows, places]], "cosine": near[rows, places]})

    keyed = vectors.select("vec_id", "unit", F.octet_length("unit").alias("size"), F.posexplode(buckets("unit")).alias("table", "bucket"))
    keys = ["size", "table", "bucket"]
    # A crowded bucket is split at random, in another way in each table.
    parts = keyed.groupBy(keys).agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    split = keyed.join(parts, keys).withColumn("part", F.pmod(F.xxhash64("vec_id", "table"), "parts"))
    return split.groupBy(*keys, "part").applyInPandas(nearest, "a long, b long, cosine double")


def _nearest(found: DataFrame) -> DataFrame:
    """The nearest ones of each vector among ``found`` (a, b, cosine), seen from both ends."""
    both = found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    return (both.groupBy("a", "b").agg(F.max("cosine").alias("cosine")).withColumn("rank", rank)
            .where(F.col("rank") <= NEIGHBOURS).drop("rank"))


def _renewed(graph: DataFrame, found: DataFrame) -> DataFrame:
    """``graph`` with what is nearer in ``found``, which is marked as fresh."""
    old = graph.select("a", "b", F.lit(False).alias("fresh"))
    return saved(_nearest(graph.select("a", "b", "cosine").unionByName(found)).join(old, ["a", "b"], "left")
                 .withColumn("fresh", F.coalesce("fresh", F.lit(True))))


def descend(graph: DataFrame, found: DataFrame, vectors: DataFrame) -> DataFrame:
    """``graph`` (a, b, cosine), settled before, after adding ``found`` and comparing neighbours of neighbours until
    the lists are settled."""
    def meet(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(["center", "part"])
        ids, least, fresh = (batch[c].to_numpy() for c in ("vec_id", "least", "fresh"))
        ends = np.flatnonzero((batch[["center", "part"]].diff().fillna(1) != 0).any(axis=1).to_numpy())
        out = []
        for low, high in zip(ends, [*ends[1:], len(batch)]):
            matrix, own, new = _matrix(batch["unit"].iloc[low:high]), ids[low:high], fresh[low:high]
            cosines = np.where(new[:, None] | new, matrix @ matrix.T, -2)
            np.fill_diagonal(cosines, -2)
            best = np.argsort(-cosines, axis=1)[:, :NEIGHBOURS]
            near = np.take_along_axis(cosines, best, axis=1)
            rows, places = np.nonzero(near > least[low:high, None] + 1e-9)  # more than rounding
            out.append((own[rows], own[best[rows, places]], near[rows, places]))
        found = pd.DataFrame(dict(zip(("a", "b", "cosine"), map(np.concatenate, zip(*out)))))
        return found.drop_duplicates(["a", "b"])

    graph, i = _renewed(graph, found), 0
    while graph.agg(F.coalesce(F.count_if("fresh") > SETTLED * F.count("*"), F.lit(False))).first()[0]:
        ends = [graph.select(F.col(c).alias("center"), F.col(m).alias("vec_id"), "fresh") for c, m in ("ab", "ba")]
        members = saved(ends[0].unionByName(ends[1]).groupBy("center", "vec_id").agg(F.max("fresh").alias("fresh")))
        # Those near a hub meet in parts, in other ones each round.
        parts = members.groupBy("center").agg(F.ceil(F.count("*") / BLOCK).alias("parts"), F.max("fresh").alias("any")).where("any").drop("any")
        least = graph.groupBy(F.col("a").alias("vec_id")).agg(F.when(F.count("*") == NEIGHBOURS, F.min("cosine")).otherwise(-2.0).alias("least"))
        rows = (members.join(parts, "center").withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(i)), "parts"))
                .join(vectors.select("vec_id", "unit").join(least, "vec_id"), "vec_id"))
        chunk = F.pmod(F.xxhash64("center", "part"), F.lit(members.count() // MEMBERS + 1)).alias("chunk")
        found = rows.select("center", "part", "vec_id", "unit", "least", "fresh", chunk).groupBy("chunk").applyInPandas(meet, "a long, b long, cosine double")
        graph = _renewed(graph, found)
        i += 1
    return graph.drop("fresh")


def _compare(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) that are near."""
    @pandas_udf("double")
    def cosine(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([float(np.frombuffer(a) @ np.frombuffer(b)) if len(a) == len(b) else -1.0 for a, b in zip(left, right)])

    left = vectors.select(F.col("vec_id").alias("a"), F.col("unit").alias("left"))
    right = vectors.select(F.col("vec_id").alias("b"), F.col("unit").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(cosine("left", "right") >= threshold).select("a", "b")


def _neighbours_of_neighbours(links: DataFrame, groups: DataFrame) -> DataFrame:
    """(a, b): vectors with a common neighbour that aren't in one group yet."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.join(groups.select(F.col("node").alias("b"), "component"), "b")
    left, right = both.select("a", "b", "component"), both.select("a", F.col("b").alias("c"), F.col("component").alias("other"))
    return left.join(right, "a").where("component < other").select(F.col("b").alias("a"), F.col("c").alias("b")).distinct()


def links_of_full_lists(graph: DataFrame, vectors: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """The links (a, b) to other groups of all vectors whose lists in ``graph`` are full of near ones, found exactly.

    Such a list has no room for further near ones. Every such vector has a leader: itself or a near one, which many share.
    What is near the vector is at most twice the threshold's angle from its leader, so all vectors are compared with
    the leaders, block by block, and only those within that angle with the vectors that a leader stands for.
    """
    wide = 2 * threshold ** 2 - 1 - 1e-9

    def around(batch: pd.DataFrame, leaders: pd.DataFrame) -> pd.DataFrame:
        if batch.empty or leaders.empty:
            return pd.DataFrame({"a": [], "leader": []}).astype("int64")
        near = _matrix(batch["unit"]) @ _matrix(leaders["unit"]).T >= wide
        near &= batch["component"].to_numpy()[:, None] != leaders["component"].to_numpy()
        rows, found = np.nonzero(near)
        return pd.DataFrame({"a": batch["vec_id"].to_numpy()[rows], "leader": leaders["vec_id"].to_numpy()[found]})

    full = saved(graph.where(F.col("cosine") >= threshold).groupBy("a").agg(F.count("*").alias("n"), F.min("b").alias("b"))
                 .where(F.col("n") >= NEIGHBOURS).select(F.col("a").alias("b"), F.least("a", "b").alias("leader")))
    members = (vectors.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
               .select("vec_id", "unit", F.octet_length("unit").alias("size"), F.coalesce("component", "vec_id").alias("component")))
    leaders = saved(members.join(full.select(F.col("leader").alias("vec_id")).distinct(), "vec_id"))
    rows, columns = vectors.count() // MEMBERS + 1, leaders.count() // MEMBERS + 1

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int):
        """Each row in one part of its own side, once for each part of the other side."""
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))).groupBy("size", "i", "j"))

    found = (dealt(members, "i", rows, "j", columns).cogroup(dealt(leaders, "j", columns, "i", rows))
             .applyInPandas(around, "a long, leader long"))
    return _compare(found.join(full, "leader").select("a", "b"), vectors, threshold)


def _count_in_groups(vectors: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """(vec_id, n): copies of the other vectors of the same group that are near, each block against each."""
    def count(batch: pd.DataFrame) -> pd.DataFrame:
        left, right = batch[batch["side"] == 0], batch[batch["side"] == 1]
        near = _matrix(left["unit"]) @ _matrix(right["unit"]).T >= threshold
        near &= left["vec_id"].to_numpy()[:, None] != right["vec_id"].to_numpy()
        return pd.DataFrame({"vec_id": left["vec_id"], "n": near @ right["copies"].to_numpy()})

    members = saved(vectors.join(groups.withColumnRenamed("node", "vec_id"), "vec_id"))
    members = number_within(members, ["component"], ["vec_id"], "rank")
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = members.join(sizes, "component").withColumn("block", F.floor(F.col("rank") / BLOCK))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    columns = ["component", "vec_id", "unit", "copies"]
    pairs = (members.select(*columns, F.lit(0).alias("side"), F.col("block").alias("i"), others.alias("j"))
             .unionByName(members.select(*columns, F.lit(1).alias("side"), others.alias("i"), F.col("block").alias("j"))))
    return (pairs.groupBy("component", "i", "j").applyInPandas(count, "vec_id long, n long")
            .groupBy("vec_id").agg(F.sum("n").alias("n")))


def audit(vectors: DataFrame, groups: DataFrame, threshold: float, seed: int) -> tuple[DataFrame, float]:
    """The links (a, b) that ``groups`` lacks, and the share of groups that lack none.

    One vector each of up to ``AUDIT`` groups is compared with all others. A vector without a group is one by itself,
    and counts if it is near another.
    """
    dice = F.xxhash64("vec_id", F.lit(seed))
    asked = (vectors.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").groupBy(F.coalesce("component", "vec_id").alias("group"))
             .agg(F.min(F.struct(dice.alias("dice"), "vec_id")).alias("one")).orderBy(F.xxhash64("group", F.lit(seed))).limit(AUDIT)
             .select("one.vec_id").join(vectors, "vec_id").select("vec_id", "unit").toPandas())
    ids, by_size = asked["vec_id"].to_numpy(), {n: (own.index.to_numpy(), _matrix(own)) for n, own in asked["unit"].groupby(asked["unit"].map(len))}

    def search(batches):
        for batch in batches:
            for size, own in batch["unit"].groupby(batch["unit"].map(len)):
                if size in by_size:
                    places, matrix = by_size[size]
                    rows, found = np.nonzero(_matrix(own) @ matrix.T >= threshold)
                    yield pd.DataFrame({"a": batch.loc[own.index, "vec_id"].to_numpy()[rows], "b": ids[places[found]]})

    found = vectors.select("vec_id", "unit").mapInPandas(search, "a long, b long").where("a <> b")
    for end in ("a", "b"):
        found = found.join(groups.toDF(end, f"{end}_group"), end, "left")
    found = saved(found.select("a", "b", (~F.coalesce(F.col("a_group") == F.col("b_group"), F.lit(False))).alias("missed")))
    whole = found.groupBy("b").agg((~F.max("missed")).cast("int").alias("whole")).agg(F.avg("whole")).first()[0]
    return found.where("missed").select("a", "b"), 1.0 if whole is None else whole


def near_vectors(vectors: DataFrame, threshold: float, recall: float = 0.99) -> DataFrame:
    """(vec_id, n_links, component_id): other vectors with a cosine of ``threshold`` (above 0) or more, and the smallest
    ``vec_id`` reachable over such links.

    ``vectors`` needs a unique ``vec_id`` and ``embedding``; other columns are ignored. Null, empty and zero vectors,
    and those with a null or non-finite component, link with nothing; nor do vectors of different lengths. Equal
    directions are collapsed first. Links found are exact; all within a found group are found. The search goes on until
    a share of ``recall`` of the audited groups lacks no link.
    """
    spark = vectors.sparkSession
    ship(spark)
    rows = saved(vectors.select("vec_id", _unit("embedding").alias("unit")))
    distinct = saved(rows.where("unit is not null").groupBy("unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                     .select("vec_id", "unit", "copies"))
    total = distinct.count()
    bits = max(1, ceil(log2(max(2, total / 64))))
    meet = (1 - acos(threshold) / pi) ** bits
    tables = ceil(log(0.05) / log(1 - meet))

    links, graph = spark.createDataFrame([], "a long, b long"), spark.createDataFrame([], "a long, b long, cosine double")
    # Every audit that finds too little joins groups, so there is an end.
    for i in count(0):
        more = _bucket_neighbours(distinct, range(i * tables, (i + 1) * tables), bits)
        graph = descend(graph, more, distinct)
        links = saved(links.unionByName(graph.where(F.col("cosine") >= threshold).select("a", "b")).distinct())
        while True:
            groups = saved(components(links))
            new = saved(_compare(_neighbours_of_neighbours(links, groups), distinct, threshold))
            if new.isEmpty():
                break
            links = links.unionByName(new)
        missed, whole = audit(distinct, groups, threshold, i)
        if whole < 1:
            links = links.unionByName(missed)
            groups = saved(components(links))
        if whole >= recall:
            break

    beyond = saved(links_of_full_lists(graph, distinct, groups, threshold))
    if not beyond.isEmpty():
        groups = saved(components(links.unionByName(beyond)))

    counts = _count_in_groups(distinct, groups, threshold)
    found = (distinct.join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
             .select("unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    return rows.join(found, "unit", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
