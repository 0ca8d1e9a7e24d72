"""Matrix factorization of ratings with Spark ML's alternating least squares."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.schemas import ALS_BLOCKS, ALS_ITERATIONS, ALS_RANK, ALS_REG, ALS_SEED


def train_als(ratings: DataFrame, rank: int = ALS_RANK, iterations: int = ALS_ITERATIONS,
              reg: float = ALS_REG, seed: int = ALS_SEED, blocks: int = ALS_BLOCKS,
              user: str = "user", item: str = "item", rating: str = "rating") -> ALSModel | None:
    """Fit explicit-feedback ALS; ``None`` when there are no ratings (no fit happens).

    The factors depend on the seed and on the number of user and item
    blocks (the fit's parallelism).  Both are fixed by default, so that results
    match across clusters; raise ``blocks`` to spread a large fit further.
    Unknown users or items are dropped at prediction time rather than scored NaN.
    """
    # The ratings are read several times by the fit; materialise them once.
    data = ratings.select(user, item, F.col(rating).cast("float").alias(rating)).persist()
    try:
        if data.count() == 0:
            return None
        als = ALS(rank=rank, maxIter=iterations, regParam=reg, seed=seed, implicitPrefs=False,
                  nonnegative=False, numUserBlocks=blocks, numItemBlocks=blocks,
                  userCol=user, itemCol=item, ratingCol=rating, coldStartStrategy="drop")
        return als.fit(data)
    finally:
        data.unpersist()


def factor_rows(model: ALSModel) -> DataFrame:
    """One row per trained user ('user') and item ('item'): (kind, num, features)."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").alias("num"), "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), F.col("id").alias("num"), "features")
    return users.unionByName(items)


def predict_ratings(model: ALSModel, pairs: DataFrame, user: str = "user", item: str = "item",
                    out: str = "score") -> DataFrame:
    """Score each (user, item) pair as the dot product of their factors, unclamped.

    Pairs whose user or item has no factors are dropped.
    """
    scored = model.transform(pairs)
    return scored.withColumnRenamed("prediction", out).where(~F.isnan(out))


def score_pairs(factors: DataFrame, pairs: DataFrame, user: str = "user", item: str = "item", out: str = "score") -> DataFrame:
    """The same from factor rows (kind, num, features), which may be those of many models."""
    for kind, column in (("user", user), ("item", item)):
        own = factors.where(F.col("kind") == kind).select(F.col("num").alias(column), F.col("features").alias(f"_{kind}"))
        pairs = pairs.join(own, column)
    products = F.zip_with("_user", "_item", lambda a, b: a.cast("double") * b)
    return pairs.withColumn(out, F.aggregate(products, F.lit(0.0), lambda total, x: total + x)).drop("_user", "_item")
