"""Would the recommendations have held the restaurant that a user liked next?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placerank.functions.text import strip
from placerank.operators.als import train_als
from placerank.operators.blocked import top_items
from placerank.operators.ranking import top_k_per_group
from placerank.operators.ratings import assign_user_item_ids, candidate_reviews, hold_out_latest, latest_ratings
from placerank.operators.search import search_businesses

PLACE = ["city", "state"]
# Ratings from here on say that the user liked the restaurant.
LIKED = 4


def _hits_by_stars(cases: DataFrame, trained: DataFrame, restaurants: DataFrame, k: int) -> DataFrame:
    """(user_id) of the cases whose restaurant is among the ``k`` best listed ones that the user hasn't rated.

    A restaurant's place among those is its place among all, less the rated ones ahead of it.
    """
    rated = restaurants.where("stars IS NOT NULL AND NOT isnan(stars)")
    order = Window.partitionBy(*PLACE).orderBy(F.desc("stars"), "business_id")
    ranks = rated.select("business_id", *PLACE, F.row_number().over(order).alias("rank"))
    case = cases.select("user_id", "business_id").join(ranks, "business_id").drop("business_id")
    before = trained.select("user_id", "business_id").join(ranks.withColumnRenamed("rank", "before"), "business_id").drop("business_id")
    ahead = F.count_if(F.col("before") < F.col("rank"))
    return (case.join(before, ["user_id", *PLACE], "left").groupBy("user_id", "rank").agg(ahead.alias("ahead"))
            .where(F.col("rank") - F.col("ahead") <= k).select("user_id"))


def _hits_by_model(cases: DataFrame, trained: DataFrame, restaurants: DataFrame, k: int) -> DataFrame:
    """(user_id) of the cases whose restaurant is among the model's ``k`` best that the user hasn't rated."""
    users, items = assign_user_item_ids(trained)
    trained = (trained.join(users.withColumnRenamed("num", "user"), "user_id")
               .join(items.withColumnRenamed("num", "item"), "business_id").join(restaurants.select("business_id", *PLACE), "business_id"))
    model = train_als(trained, rating="stars")
    if model is None:
        return cases.select("user_id").limit(0)
    case = cases.join(users.withColumnRenamed("num", "user"), "user_id").select("user_id", "user", "business_id", *PLACE)
    place = F.to_json(F.struct(*PLACE)).alias("place")
    # So many more than k are asked for as the user has rated there.
    known = trained.groupBy("user", *PLACE).agg(F.count("*").alias("known"))
    asking = (case.join(known, ["user", *PLACE], "left").join(model.userFactors.withColumnRenamed("id", "user"), "user")
              .select(place, "user", "features", (F.coalesce("known", F.lit(0)) + k).alias("wanted")))
    offered = (restaurants.join(items.withColumnRenamed("num", "item"), "business_id")
               .join(model.itemFactors.withColumnRenamed("id", "item"), "item").select(place, "item", "features"))
    best = top_items(asking, offered, k, key="place", user_k="wanted").select("user", "item", "score")
    unseen = best.join(trained.select("user", "item"), ["user", "item"], "left_anti")
    chosen = top_k_per_group(unseen, ["user"], k, [F.desc("score"), "item"])
    return (chosen.join(items.withColumnRenamed("num", "item"), "item").join(case, ["user", "business_id"]).select("user_id"))


def backtest(reviews: DataFrame, businesses: DataFrame, k: int = 5) -> DataFrame:
    """(city, state, cases, stars_hits, als_hits) for every place where a user's newest rated restaurant was liked.

    That rating is held out, if the user has two of known date, and all others train one factorization. A case is
    a hit if the restaurant is among the ``k`` that would have been recommended in its place, by listed stars or
    by the model's predictions, leaving out those that the user had rated.
    """
    restaurants = search_businesses(businesses).select(
        "business_id", "stars", *[F.coalesce(F.lower(strip(c)), F.lit("")).alias(c) for c in PLACE])
    latest = latest_ratings(candidate_reviews(reviews, restaurants)).persist()
    trained, held = hold_out_latest(latest)
    cases = held.where(F.col("stars") >= LIKED).select("user_id", "business_id").join(restaurants.drop("stars"), "business_id")
    hits = [found.withColumn(name, F.lit(1)) for found, name in
            ((_hits_by_stars(cases, trained, restaurants, k), "stars_hits"), (_hits_by_model(cases, trained, restaurants, k), "als_hits"))]
    rows = cases.join(hits[0], "user_id", "left").join(hits[1], "user_id", "left")
    result = rows.groupBy(*PLACE).agg(F.count("*").alias("cases"), F.count("stars_hits").alias("stars_hits"),
                                      F.count("als_hits").alias("als_hits")).checkpoint()
    latest.unpersist()
    return result
