"""Personal restaurant recommendation for logged requests.

A request is (user_id, food, city, state).  Its candidates are restaurants
whose categories, city and state contain the cleaned terms.  A requester
who rated one of the candidates is *warm* and gets collaborative-filtering
scores; anyone else is *cold* and gets the candidates with the best listed
stars.

All requests are answered together:

* terms meet values through equi-joins against the distinct city, state
  and category values (never a product of requests and businesses);
* candidate counts and cold answers come from aggregates per (city, state,
  food term), so a broad search never lists its whole candidate set;
* whether a requester is warm is a row test of their own ratings against
  their own terms;
* only warm searches list their candidates, and requests whose searches
  select the same businesses share one candidate set, identified by an
  order-independent fingerprint of its members;
* every warm candidate set gets a factorization of its own.  The sets'
  ratings are shuffled once, to the tasks that fit them; only a set too
  large for one task gets a distributed fit, which exchanges factors in
  every iteration.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placerank.functions.text import category_text, contains_term_col
from placerank.operators.als import predict_ratings, score_pairs, train_als
from placerank.operators.blocked import top_items
from placerank.operators.group_als import train_als_by_group
from placerank.operators.ranking import rescale_scores, top_k_per_group
from placerank.operators.ratings import assign_user_item_ids, hold_out_latest, latest_ratings
from placerank.operators.search import clean_term_col
from placerank.operators.terms import expand_terms, term_lengths, term_matches
from placerank.operators.typed import counting_reviews
from placerank.schemas import (ALS_BLOCKS, ALS_ITERATIONS, ALS_RANK, ALS_REG, ALS_SEED,
                               DEFAULT_TOP_K, RESTAURANT_KIND)
from placerank.session import saved

TRIPLE = ["food", "city", "state"]


def cleaned_requests(requests: DataFrame) -> DataFrame:
    """Requests with trimmed, lower-cased terms (null as '')."""
    return requests.select("request_id", "user_id", *[clean_term_col(t).alias(t) for t in TRIPLE])


def restaurants(businesses: DataFrame, kind: str = RESTAURANT_KIND) -> DataFrame:
    """Businesses of ``kind`` with their lower-cased category text, city and state."""
    cats = F.lower(category_text("categories"))
    return (businesses.where(F.coalesce(F.instr(cats, kind) > 0, F.lit(False)))
            .select("business_id", "name", "stars", cats.alias("cats_l"),
                    F.lower("city").alias("city_l"), F.lower("state").alias("state_l")))


class SearchIndex:
    """Restaurants indexed by the search terms of a set of term triples.

    Built once per batch of requests:

    * ``places``: each triple with the distinct (city_l, state_l) value pairs
      its city and state terms select (the empty term selects all);
    * ``by_food``: each restaurant under '' and under every food term its
      category text contains.

    Counts and the best listed restaurants per (city_l, state_l, food term)
    are aggregated from ``by_food`` (map-side), so answering a triple never
    lists its whole candidate set; only :meth:`members` does, and it is
    called for the triples that need it.
    """

    def __init__(self, triples: DataFrame, rest: DataFrame):
        meta = term_lengths(triples, TRIPLE)
        cities = expand_terms(rest, "city_l", triples, "city", *meta["city"]).select(
            F.col("term").alias("city"), F.col("value").alias("city_l"))
        states = expand_terms(rest, "state_l", triples, "state", *meta["state"]).select(
            F.col("term").alias("state"), F.col("value").alias("state_l"))
        foods = term_matches(rest, "cats_l", triples, "food", meta["food"][0]).select(
            F.col("term").alias("food"), F.col("value").alias("cats_l"))
        # Only (city, state) pairs that some restaurant has: a search with empty
        # city and state terms lists the existing pairs, not every city times every state.
        pairs = rest.select("city_l", "state_l").distinct().alias("v")
        by_city = triples.join(cities, "city").alias("c")
        with_pair = by_city.join(pairs, F.col("c.city_l").eqNullSafe(F.col("v.city_l"))) \
            .select("c.food", "c.city", "c.state", "v.city_l", "v.state_l").alias("w")
        st = states.alias("s")
        self.places = with_pair.join(st, (F.col("w.state") == F.col("s.state"))
                                     & F.col("w.state_l").eqNullSafe(F.col("s.state_l"))) \
            .select("w.food", "w.city", "w.state", "w.city_l", "w.state_l")
        self.by_food = (rest.join(foods, "cats_l").unionByName(rest.withColumn("food", F.lit("")))
                        .select("food", "city_l", "state_l", "business_id", "name", "stars"))
        self.keys = ["city_l", "state_l", "food"]

    def _with_places(self, df: DataFrame, triples: DataFrame | None = None) -> DataFrame:
        places = self.places if triples is None else self.places.join(triples, TRIPLE, "left_semi")
        p, d = places.alias("p"), df.alias("d")
        cond = (F.col("p.food") == F.col("d.food")) & F.col("p.city_l").eqNullSafe(F.col("d.city_l")) \
            & F.col("p.state_l").eqNullSafe(F.col("d.state_l"))
        return p.join(d, cond).select("p.food", "p.city", "p.state", *[f"d.{c}" for c in df.columns
                                                                         if c not in self.keys])

    def counts(self) -> DataFrame:
        """(food, city, state, candidates) for every triple with at least one candidate."""
        n = self.by_food.groupBy(*self.keys).agg(F.count("*").alias("_n"))
        return self._with_places(n).groupBy(*TRIPLE).agg(F.sum("_n").alias("candidates"))

    def top_rated(self, k: int) -> DataFrame:
        """Per triple, its ``k`` candidates with the best listed stars (ties by id), ranked."""
        order = [F.col("stars").desc(), "business_id"]
        rated = self.by_food.where(F.col("stars").isNotNull())
        best = top_k_per_group(rated, self.keys, k, order).drop("rank")
        return top_k_per_group(self._with_places(best), TRIPLE, k, order)

    def fingerprints(self, triples: DataFrame) -> DataFrame:
        """(food, city, state, set_key): searches of ``triples`` that select the same businesses share a key.

        The key is the number of businesses and two XOR-folded 64-bit hashes of their ids. It is put together from those of
        the places, so no candidate set is listed for it.
        """
        folded = self.by_food.groupBy(*self.keys).agg(F.count("*").alias("_n"), *(
            F.bit_xor(F.xxhash64(F.lit(salt), "business_id")).alias(salt) for salt in ("_h1", "_h2")))
        whole = self._with_places(folded, triples).groupBy(*TRIPLE).agg(
            F.sum("_n").alias("_n"), F.bit_xor("_h1").alias("_h1"), F.bit_xor("_h2").alias("_h2"))
        return whole.select(*TRIPLE, F.concat_ws(":", "_n", "_h1", "_h2").alias("set_key"))

    def members(self, triples: DataFrame) -> DataFrame:
        """Full candidate sets (food, city, state, business_id, name, stars) of ``triples``."""
        return self._with_places(self.by_food, triples)


def matches_request(food: str = "food", city: str = "city", state: str = "state") -> Column:
    """Row test of a restaurant row (cats_l, city_l, state_l) against the row's own request terms."""
    return (contains_term_col(F.col("cats_l"), F.col(food)) & contains_term_col(F.col("city_l"), F.col(city))
            & contains_term_col(F.col("state_l"), F.col(state)))


def warm_requests(req: DataFrame, rest: DataFrame, reviews: DataFrame) -> DataFrame:
    """request_id of every request whose user rated (stars 1 to 5) one of its candidates.

    The requester's ratings are joined to the restaurants they rated and
    tested against the request's own terms row by row, so no candidate set
    is listed.  Reviews are joined straight to the requesters (no
    aggregation over all reviews first); a small request log is broadcast.
    A user's equal searches, and equal kinds of restaurants in one place that they rated, meet once.
    """
    asked = req.select("user_id", *TRIPLE).distinct()
    rated = (counting_reviews(reviews).select("user_id", "business_id").join(asked, "user_id", "left_semi")
             .join(rest, "business_id").select("user_id", "cats_l", "city_l", "state_l").distinct())
    hits = asked.join(rated, "user_id").where(matches_request()).select("user_id", *TRIPLE).distinct()
    return req.join(hits, ["user_id", *TRIPLE], "left_semi").select("request_id")


def request_history(requests: DataFrame, businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per request: number of candidate restaurants and whether the requester rated any of them."""
    req = cleaned_requests(requests)
    rest = restaurants(businesses)
    index = SearchIndex(req.select(*TRIPLE).distinct(), rest)
    warm = warm_requests(req, rest, reviews).withColumn("has_history", F.lit(True))
    return (req.join(index.counts(), TRIPLE, "left").join(warm, "request_id", "left")
            .select("request_id", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
                    F.coalesce("has_history", F.lit(False)).alias("has_history")))


class WarmSets(NamedTuple):
    """Warm requests, the distinct candidate sets behind them and the latest ratings of each set's businesses.

    ``requests``: (request_id, user_id, set_key); ``members``: (set_key, business_id, name);
    ``ratings``: (set_key, user_id, business_id, stars, review_date).
    """

    requests: DataFrame
    members: DataFrame
    ratings: DataFrame


def warm_sets(warm: DataFrame, index: SearchIndex, reviews: DataFrame) -> WarmSets:
    """Candidate sets of ``warm`` requests (request_id, user_id and terms); searches that select the same are merged before
    their candidates are listed."""
    keys = saved(index.fingerprints(warm.select(*TRIPLE).distinct()))
    first = keys.groupBy("set_key").agg(F.min(F.struct(*TRIPLE)).alias("t")).select("set_key", "t.*")
    members = saved(index.members(first.select(*TRIPLE)).join(first, TRIPLE).select("set_key", "business_id", "name")
                    .dropDuplicates(["set_key", "business_id"]))
    # Only reviews of businesses in some set are reduced to latest ratings.
    latest = latest_ratings(reviews.join(members.select("business_id").distinct(), "business_id", "left_semi"))
    ratings = saved(latest.join(members.select("set_key", "business_id"), "business_id")
                    .select("set_key", "user_id", "business_id", "stars", "review_date"))
    return WarmSets(warm.join(keys, TRIPLE).select("request_id", "user_id", "set_key"), members, ratings)


def numbered_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Integer ids of (set, user) and of (set, business), and the ratings under them: (users, items, ratings).

    No two sets share an id, so one fit over all ratings gives every set a model of its own.
    """
    keyed = ratings.select("*", F.concat_ws("\u0001", "set_key", "user_id").alias("_u"), F.concat_ws("\u0001", "set_key", "business_id").alias("_i"))
    users, items = assign_user_item_ids(keyed, "_u", "_i")
    users, items = users.withColumnRenamed("num", "user"), items.withColumnRenamed("num", "item")
    numbered = keyed.join(users, "_u").join(items, "_i").select("set_key", "user_id", "business_id", "user", "item", F.col("stars").alias("rating"))
    owner = F.split(F.coalesce("_u", F.lit("")), "\u0001")
    thing = F.split(F.coalesce("_i", F.lit("")), "\u0001")
    return (users.select("user", owner[0].alias("set_key"), owner[1].alias("user_id")),
            items.select("item", thing[0].alias("set_key"), thing[1].alias("business_id")), numbered)


def recommend_requests(requests: DataFrame, businesses: DataFrame, reviews: DataFrame,
                       k: int = DEFAULT_TOP_K, rank: int = ALS_RANK, iterations: int = ALS_ITERATIONS,
                       reg: float = ALS_REG, seed: int = ALS_SEED, blocks: int = ALS_BLOCKS,
                       exclude_rated: bool = False) -> DataFrame:
    """Up to ``k`` restaurants per request: (request_id, rank, business_id, name, score, strategy).

    Cold requests: candidates with the best listed stars (ties by id),
    score = stars, strategy 'stars'.  Warm requests: the ``k`` best ALS
    predictions over every candidate anyone rated (ties by id), rescaled
    by ``s * 5 / (m + 1)`` with ``m = max(0, best kept prediction)``,
    strategy 'als'.  No model is fitted when no request is warm.  Businesses
    the requester already rated stay eligible unless ``exclude_rated``.
    """
    req = cleaned_requests(requests)
    rest = restaurants(businesses)
    index = SearchIndex(req.select(*TRIPLE).distinct(), rest)
    warm = warm_requests(req, rest, reviews).withColumn("_warm", F.lit(True))
    req = saved(req.join(warm, "request_id", "left"))

    # Cold: per triple top k by listed stars, shared by all cold requests of that triple.
    cold_top = index.top_rated(k)
    cold = (req.where(F.col("_warm").isNull()).join(cold_top, TRIPLE)
            .select("request_id", "rank", "business_id", "name", F.col("stars").alias("score"),
                    F.lit("stars").alias("strategy")))

    warm_req = req.where(F.col("_warm").isNotNull())
    if warm_req.limit(1).count() == 0:
        return cold
    sets = warm_sets(warm_req, index, reviews)
    users, items, ratings = numbered_ratings(sets.ratings)
    factors = train_als_by_group(ratings, "set_key", rank, iterations, reg, seed, blocks)
    user_factors, item_factors = (factors.where(F.col("kind") == kind).select(F.col("num").alias(kind), "features") for kind in ("user", "item"))

    # Every warm request scores every rated candidate of its set, as a blocked
    # product of factor matrices: no (request, candidate) pair becomes a row.
    item_names = items.join(sets.members, ["set_key", "business_id"])
    target = sets.requests.join(users, ["set_key", "user_id"]).select("request_id", "set_key", "user")
    user_vecs = target.join(user_factors, "user")
    item_vecs = item_names.join(item_factors, "item") \
        .select("set_key", "item", "features")
    if exclude_rated:
        # Ask for k more than the requester rated, so k remain after their own are removed.
        rated_n = ratings.groupBy("user").agg(F.count("*").alias("_rated"))
        user_vecs = user_vecs.join(rated_n, "user", "left") \
            .withColumn("_lim", F.lit(k) + F.coalesce("_rated", F.lit(0)))
    best = top_items(user_vecs.select("set_key", "request_id", "features", *(["_lim"] if exclude_rated else [])),
                     item_vecs, k, key="set_key", user="request_id", item="item",
                     user_k="_lim" if exclude_rated else None)
    if exclude_rated:
        owner = target.select("request_id", "user")
        best = best.join(owner, "request_id").join(ratings.select("user", "item"), ["user", "item"], "left_anti")
    scored = best.join(item_names.select("item", "business_id", "name"), "item") \
        .select("request_id", "business_id", "name", F.col("score").cast("double").alias("score"))
    top = top_k_per_group(scored, ["request_id"], k, [F.col("score").desc(), "business_id"])
    warm_rows = rescale_scores(top, user="request_id").select(
        "request_id", "rank", "business_id", "name", "score", F.lit("als").alias("strategy"))
    return cold.unionByName(warm_rows)


def holdout_errors(requests: DataFrame, businesses: DataFrame, reviews: DataFrame, **settings) -> DataFrame:
    """(request_id, train, n, rmse_separate, rmse_joint) of every warm request.

    In each candidate set every user's newest rating is held out. The joint model is fitted once to what is left of all
    sets; the separate ones are fitted to one set each, as :func:`recommend_requests` does it.
    ``n`` held-out ratings have a user and a business that both are among the ``train`` ones; both errors are over those,
    and null if there are none. ``settings`` go to the fits.
    """
    req, rest = cleaned_requests(requests), restaurants(businesses)
    index = SearchIndex(req.select(*TRIPLE).distinct(), rest)
    sets = warm_sets(saved(req.join(warm_requests(req, rest, reviews), "request_id", "left_semi")), index, reviews)
    train, held = hold_out_latest(sets.ratings, ("set_key", "user_id"))
    users, items, train = numbered_ratings(saved(train))
    train = saved(train)
    test = saved(held.join(users, ["set_key", "user_id"]).join(items, ["set_key", "business_id"]).select("set_key", "user", "item", "stars"))

    def errors(scored: DataFrame, name: str) -> DataFrame:
        return scored.groupBy("set_key").agg(F.sqrt(F.avg(F.pow(F.col("score") - F.col("stars"), 2))).alias(name))

    counts = train.groupBy("set_key").agg(F.count("*").alias("train")).join(
        test.groupBy("set_key").agg(F.count("*").alias("n")), "set_key", "left")
    if test.isEmpty():
        found = counts.withColumns({c: F.lit(None).cast("double") for c in ("rmse_separate", "rmse_joint")})
    else:
        # Sets without held-out ratings have no error, so they need no model of their own.
        separate = train_als_by_group(train.join(test.select("set_key").distinct(), "set_key", "left_semi"), "set_key", **settings)
        joint = train_als(train, **settings)
        found = (counts.join(errors(score_pairs(separate, test), "rmse_separate"), "set_key", "left")
                 .join(errors(predict_ratings(joint, test), "rmse_joint"), "set_key", "left"))
    return sets.requests.join(found, "set_key").select("request_id", "train", F.coalesce("n", F.lit(0)).alias("n"), "rmse_separate", "rmse_joint")
