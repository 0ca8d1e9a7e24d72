"""Factorizations of many groups of ratings, a model of its own for each.

A distributed fit takes dozens of small Spark jobs, however few ratings there are. Groups are therefore dealt out
to tasks, and each task fits its groups one after another. Only groups too large for one task get a
distributed fit each. Both do the same: alternating least squares, where a factor's regularization grows with its ratings.
"""

from __future__ import annotations

import sys
from functools import reduce
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.operators.als import factor_rows, train_als
from placerank.schemas import ALS_BLOCKS, ALS_ITERATIONS, ALS_RANK, ALS_REG, ALS_SEED
from placerank.session import saved

# The fit runs in Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Ratings of a group that one task fits at most: a few hundred megabytes while it does.
TASK_RATINGS = 1 << 20


def _solved(own: np.ndarray, n: int, others: np.ndarray, rating: np.ndarray, reg: float) -> np.ndarray:
    """The ``n`` factors of one side that fit the ratings best, given the other side's factor of each rating."""
    rank = others.shape[1]
    left, right = np.empty((n, rank, rank)), np.empty((n, rank, 1))
    for i in range(rank):
        right[:, i, 0] = np.bincount(own, others[:, i] * rating, n)
        for j in range(i + 1):
            left[:, i, j] = left[:, j, i] = np.bincount(own, others[:, i] * others[:, j], n)
        left[:, i, i] += reg * np.bincount(own, minlength=n)
    return np.linalg.solve(left, right)[:, :, 0]


def fit(ratings: pd.DataFrame, rank: int, iterations: int, reg: float, seed: int) -> pd.DataFrame:
    """(kind, num, features) of all users and items of ``ratings`` (user, item, rating)."""
    ratings = ratings.sort_values(["user", "item"])  # the same sums in whatever order the rows came
    (users, user), (items, item) = (np.unique(ratings[c].to_numpy(), return_inverse=True) for c in ("user", "item"))
    rating = ratings["rating"].to_numpy("f8")
    of_users = np.random.default_rng(seed).normal(size=(len(users), rank))
    of_users /= np.linalg.norm(of_users, axis=1, keepdims=True)
    for _ in range(iterations):
        of_items = _solved(item, len(items), of_users[user], rating, reg)
        of_users = _solved(user, len(users), of_items[item], rating, reg)
    return pd.DataFrame({"kind": ["user"] * len(users) + ["item"] * len(items), "num": np.concatenate([users, items]),
                         "features": [*of_users.astype("f4"), *of_items.astype("f4")]})


def train_als_by_group(ratings: DataFrame, group: str, rank: int = ALS_RANK, iterations: int = ALS_ITERATIONS,
                       reg: float = ALS_REG, seed: int = ALS_SEED, blocks: int = ALS_BLOCKS,
                       task_ratings: int = TASK_RATINGS, at_once: int = 4) -> DataFrame:
    """Factors (kind, num, features) of a model for each ``group``, fitted to this group's ratings alone.

    ``ratings``: (group, user, item, rating); no user or item id occurs in two groups. Groups of more than
    ``task_ratings`` get a distributed fit each, ``at_once`` side by side.
    """
    sizes = ratings.groupBy(group).agg(F.count("*").alias("n"))
    large = [r[group] for r in sizes.where(F.col("n") > task_ratings).select(group).collect()]
    columns = [group, "user", "item", "rating"]
    small = ratings.where(~F.col(group).isin(large)).select(*columns)
    found = [small.groupBy(group).applyInPandas(
        lambda rows: fit(rows, rank, iterations, reg, seed), "kind string, num int, features array<float>")]
    if large:
        # In the groups' order, so that each fit reads little but its own ratings.
        own = saved(ratings.where(F.col(group).isin(large)).select(*columns)
                    .repartitionByRange(group, "user").sortWithinPartitions(group))
        with ThreadPool(at_once) as pool:
            found += pool.map(lambda key: saved(factor_rows(train_als(
                own.where(F.col(group) == key), rank, iterations, reg, seed, blocks))), large)
    return saved(reduce(DataFrame.unionByName, found))
