"""Top-k items per user from factor vectors, without emitting every (user, item) pair as a row.

Users and items are grouped by a partition key (for example a candidate set), if there is one,
and dealt into blocks of bounded size by a hash of their id.  Each user block
meets each item block of the same key in one task's group, which multiplies the two
factor matrices and keeps each user's best ``k`` items of that block, so at most
``k`` rows per user and item block leave the task.  A final per-user top-k
over those rows is exact: a user's overall best ``k`` are among the best
``k`` of every block.  A key with one user block sends its items out once.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placerank.operators.ranking import top_k_per_group

# The block function runs in Python workers; ship it by value so workers do
# not need this package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

USER_BLOCK = 1 << 14
ITEM_BLOCK = 1 << 15
# Scores that are held at once.
SCORES = 1 << 23


def _with_blocks(df: DataFrame, counted: DataFrame, keys: list[str], size: int, name: str) -> DataFrame:
    """``df`` with the number of blocks of about ``size`` rows that ``counted`` has (for each key)."""
    if not keys:
        return df.withColumn(name, F.lit(-(-counted.count() // size)).cast("long"))
    return df.join(counted.groupBy(*keys).agg(F.ceil(F.count("*") / F.lit(size)).cast("long").alias(name)), keys)


def _score_block(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
    """One user block against one item block: each user's best items of the block."""
    out = []
    if len(users) and len(items):
        ids, vectors = items["_i"].to_numpy(), np.stack(items["_f"]).astype(np.float32).T
        n, step = len(ids), max(1, SCORES // len(ids))
        for low in range(0, len(users), step):
            some = users.iloc[low:low + step]
            scores = np.stack(some["_f"]).astype(np.float32) @ vectors
            for user, limit, s in zip(some["_u"], some["_k"], scores):
                take = min(limit, n)
                if take <= 0:
                    continue
                # Everything scoring at least the take-th best, then best first with ties to the smaller id.
                cand = np.nonzero(s >= np.partition(s, n - take)[n - take])[0] if take < n else np.arange(n)
                idx = cand[np.lexsort((ids[cand], -s[cand]))][:take]
                out.append((np.full(len(idx), user), ids[idx], s[idx], np.full(len(idx), limit)))
    columns = map(np.concatenate, zip(*out)) if out else [[]] * 4
    return pd.DataFrame(dict(zip(("user", "item", "score", "lim"), columns))).astype(
        {"user": "int64", "item": "int64", "score": "float32", "lim": "int64"})


def top_items(users: DataFrame, items: DataFrame, k: int, key: str | None = "set_key", user: str = "user",
              item: str = "item", features: str = "features", user_k: str | None = None,
              user_block: int = USER_BLOCK, item_block: int = ITEM_BLOCK) -> DataFrame:
    """Each user's best ``k`` items of the same ``key`` by dot product: (user, item, score, rank).

    ``users``: (key, user, features); ``items``: (key, item, features).  Without
    a ``key`` every user is scored against every item.
    Ties go to the smaller item id.  ``user_k`` names an optional per-user
    column that replaces ``k`` (for example ``k`` plus items to skip later).
    """
    keys = [key] if key else []
    u = users.select(*keys, F.col(user).cast("long").alias("_u"), F.col(features).alias("_f"),
                     (F.col(user_k) if user_k else F.lit(k)).cast("int").alias("_k"))
    i = items.select(*keys, F.col(item).cast("long").alias("_i"), F.col(features).alias("_f"))
    def dealt(df: DataFrame, own: str, other: str, id_col: str) -> DataFrame:
        """Every row in one block of its own side, once for each block of the other side."""
        blocks = _with_blocks(_with_blocks(df, u, keys, user_block, "_ub"), i, keys, item_block, "_ib")
        return (blocks.withColumn(own, F.pmod(F.xxhash64(id_col), own))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))))

    pair = [*keys, "_ub", "_ib"]
    scored = (dealt(u, "_ub", "_ib", "_u").groupBy(*pair).cogroup(dealt(i, "_ib", "_ub", "_i").groupBy(*pair))
              .applyInPandas(_score_block, "user long, item long, score float, lim long"))
    if user_k is None:
        best = top_k_per_group(scored, ["user"], k, [F.col("score").desc(), "item"])
    else:
        w = Window.partitionBy("user").orderBy(F.col("score").desc(), "item")
        best = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("lim"))
    return best.select(F.col("user").alias(user), F.col("item").alias(item), "score", "rank")
