"""Top-k choices: global, per group, and the distinct-business variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_k(df: DataFrame, k: int, order: Sequence[Column | str], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in a total order, numbered 1..k.

    ``orderBy`` next to ``limit`` plans a TakeOrderedAndProject: each task
    keeps its own best ``k`` and only those reach the final merge, so no
    full sort or single-task shuffle of the input happens.
    """
    best = df.orderBy(*_cols(order)).limit(k)
    w = Window.orderBy(*_cols(order))
    return best.withColumn(rank_col, F.row_number().over(w))


def top_k_per_group(df: DataFrame, keys: Sequence[str], k: int, order: Sequence[Column | str],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k within the group.

    ``row_number() <= k`` plans a WindowGroupLimit that drops rows beyond
    ``k`` before the shuffle as well as after it.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def top_by_stars(records: DataFrame, n: int = 150, tie_breaks: Sequence[str] = ("business_id",)) -> DataFrame:
    """The ``n`` highest-rated rows, repeats of a business included."""
    return top_k(records, n, [F.col("stars").desc(), *tie_breaks])


def top_distinct(records: DataFrame, k: int = 5, key: str = "business_id",
                 tie_breaks: Sequence[str] = ()) -> DataFrame:
    """Best row of each of the first ``k`` distinct keys in rating order.

    Each key counts once, at its highest stars; keys are ordered by stars
    descending, then key ascending.
    """
    order = [F.col("stars").desc(), *tie_breaks]
    best = best_per_key(records, [key], order)
    return top_k(best, k, [F.col("stars").desc(), key])


def first_distinct_after_cut(records: DataFrame, buffer: int, k: int, order: Sequence[Column | str],
                             key: str = "business_id") -> DataFrame:
    """Cut to the best ``buffer`` rows first, then keep the first row of each new key, up to ``k``."""
    cut = top_k(records, buffer, order, rank_col="_pos")
    first = best_per_key(cut, [key], ["_pos"])
    return top_k(first, k, ["_pos"]).drop("_pos")


def top_rated(candidates: DataFrame, k: int = 5, by_name: bool = False) -> DataFrame:
    """Cold-start answer: candidates with stars, by stars descending then business id.

    With ``by_name`` outlets sharing a name first collapse to one entry that
    carries the stars of the outlet with the largest business id.
    """
    rated = candidates.where(F.col("stars").isNotNull())
    if by_name:
        rated = rating_by_name(rated)
    return top_k(rated, k, [F.col("stars").desc(), "business_id"])


def rating_by_name(businesses: DataFrame) -> DataFrame:
    """One listed rating per exact name: the outlet with the largest business id wins."""
    return best_per_key(businesses, ["name"], [F.col("business_id").desc()]) \
        .select("name", "stars", "business_id")


def top_predictions(scored: DataFrame, k: int = 5, user: str = "user_id",
                    item: str = "business_id", score: str = "score") -> DataFrame:
    """Each user's ``k`` highest scores, ties by item ascending, ranked 1..k."""
    return top_k_per_group(scored, [user], k, [F.col(score).desc(), item])


def rescale_scores(top: DataFrame, scale: float = 5.0, user: str = "user_id",
                   score: str = "score") -> DataFrame:
    """Rescale kept scores: ``s * scale / (m + 1)`` with ``m = max(0, best kept score)``.

    The divisor is at least 1; negative scores stay negative.
    """
    m = F.greatest(F.lit(0.0), F.max(score).over(Window.partitionBy(user)))
    return top.withColumn(score, F.col(score) * F.lit(scale) / (m + F.lit(1.0)))
