"""Personal recommendation jobs: requests, one user, factorization and its evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placerank.jobs.businesses import LAS_VEGAS_SEARCH
from placerank.jobs.reviews import LATEST_SQL, candidate_latest, most_active_user
from placerank.operators.als import factor_rows, predict_ratings as predict_op, train_als as train_op
from placerank.operators.blocked import top_items
from placerank.operators.ranking import rescale_scores, top_predictions, top_rated
from placerank.operators.ratings import assign_user_item_ids, candidate_pairs, candidate_reviews, hold_out_latest, latest_ratings
from placerank.operators.similarity import similar_items
from placerank.operators.search import search_businesses
from placerank.plans.backtest import backtest
from placerank.plans.personal import holdout_errors, recommend_requests, request_history
from placerank.schemas import ALS_RANK, ALS_REG
from placerank.session import new_run_dir
from placerank.sources.tables import read_table


def recommend_for_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five restaurants for every logged personal request (ALS if warm, listed stars if cold)."""
    return recommend_requests(read_table(spark, folder, "user_requests"),
                              read_table(spark, folder, "businesses"), read_table(spark, folder, "reviews"))


def recommend_for_requests_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error behind every warm request: of a model of its candidates alone, like the one that answers it, and of a joint one."""
    return holdout_errors(read_table(spark, folder, "user_requests"),
                          read_table(spark, folder, "businesses"), read_table(spark, folder, "reviews"))


# Training and scored held-out ratings behind every warm request (the errors depend on the fits).
HOLDOUT_COUNTS_SQL = f"""
WITH latest AS ({LATEST_SQL}),
members AS (
  SELECT q.request_id, q.user_id AS asker, b.business_id FROM user_requests q JOIN businesses b
    ON contains(lower(array_to_string(b.categories, ';')), 'restaurant')
   AND contains(lower(array_to_string(b.categories, ';')), lower(trim(q.food)))
   AND contains(lower(b.city), lower(trim(q.city))) AND contains(lower(b.state), lower(trim(q.state)))),
rated AS (SELECT m.request_id, m.asker, l.* FROM members m JOIN latest l USING (business_id)),
warm AS (SELECT * FROM rated WHERE request_id IN (SELECT request_id FROM rated WHERE asker = user_id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id, user_id ORDER BY review_date DESC NULLS LAST, business_id DESC) AS pos,
         count(review_date) OVER (PARTITION BY request_id, user_id) AS dated FROM warm),
train AS (SELECT * FROM ranked WHERE NOT (pos = 1 AND dated >= 2)),
held AS (SELECT * FROM ranked h WHERE pos = 1 AND dated >= 2
         AND EXISTS (SELECT 1 FROM train t WHERE t.request_id = h.request_id AND t.user_id = h.user_id)
         AND EXISTS (SELECT 1 FROM train t WHERE t.request_id = h.request_id AND t.business_id = h.business_id))
SELECT request_id, count(*) AS train, (SELECT count(*) FROM held h WHERE h.request_id = t.request_id) AS n
FROM train t GROUP BY request_id
"""


def history_for_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged request: its number of candidate restaurants and whether the requester rated one."""
    return request_history(read_table(spark, folder, "user_requests"),
                           read_table(spark, folder, "businesses"), read_table(spark, folder, "reviews"))


HISTORY_FOR_REQUESTS_SQL = """
WITH req AS (
  SELECT request_id, user_id, lower(trim(food)) AS food, lower(trim(city)) AS city,
         lower(trim(state)) AS state FROM user_requests),
members AS (
  SELECT q.request_id, b.business_id FROM req q JOIN businesses b
    ON contains(lower(array_to_string(b.categories, ';')), 'restaurant')
   AND (q.food = '' OR contains(lower(array_to_string(b.categories, ';')), q.food))
   AND (q.city = '' OR contains(lower(b.city), q.city))
   AND (q.state = '' OR contains(lower(b.state), q.state)))
SELECT q.request_id,
       (SELECT count(*) FROM members m WHERE m.request_id = q.request_id) AS candidates,
       EXISTS (SELECT 1 FROM members m JOIN reviews r ON r.business_id = m.business_id
               WHERE m.request_id = q.request_id AND r.user_id = q.user_id
                 AND r.stars BETWEEN 1 AND 5) AS has_history
FROM req q
"""


def recommend_for_user(spark: SparkSession, folder: str, user_id: str | None = None,
                       food: str = LAS_VEGAS_SEARCH["food"], city: str = LAS_VEGAS_SEARCH["city"],
                       state: str = LAS_VEGAS_SEARCH["state"], k: int = 5) -> DataFrame:
    """Five restaurants for one user and search: (rank, business_id, name, score, strategy).

    A user who rated one of the search's restaurants gets the best predictions of a factorization of these
    restaurants' ratings (strategy 'als'), anyone else those with the best listed stars ('stars').
    Without a ``user_id`` the smallest id among the search's reviewers is used.
    """
    found = search_businesses(read_table(spark, folder, "businesses"), food, city, state)
    latest = latest_ratings(candidate_reviews(read_table(spark, folder, "reviews"), found)).persist()
    known = latest if user_id is None else latest.where(F.col("user_id") == user_id)
    user_id = known.agg(F.min("user_id")).first()[0]
    if user_id is None:
        latest.unpersist()
        return top_rated(found, k).select("rank", "business_id", "name", F.col("stars").alias("score"),
                                          F.lit("stars").alias("strategy"))
    users, items, model = _fit(latest)
    latest.unpersist()
    target = users.where(F.col("user_id") == user_id).first()["num"]
    scored = (predict_op(model, candidate_pairs(target, items, item="num")).join(items.withColumnRenamed("num", "item"), "item")
              .select("user", "business_id", F.col("score").cast("double").alias("score")))
    best = rescale_scores(top_predictions(scored, k, user="user"), user="user")
    return best.join(found.select("business_id", "name"), "business_id").select(
        "rank", "business_id", "name", "score", F.lit("als").alias("strategy"))


def _fit(latest: DataFrame, rank: int = ALS_RANK, reg: float = ALS_REG):
    """Ids of the users and businesses of latest ratings, and the model fitted to them (none without ratings)."""
    users, items = assign_user_item_ids(latest)
    return users, items, train_op(_numbered(latest, users, items).withColumnRenamed("stars", "rating"), rank, reg=reg)


def _numbered(latest: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    return (latest.join(users.withColumnRenamed("num", "user"), "user_id")
            .join(items.withColumnRenamed("num", "item"), "business_id").select("user", "item", "stars"))


def _candidate_model(spark: SparkSession, folder: str, food: str, city: str, state: str):
    latest = candidate_latest(spark, folder, food, city, state).persist()
    users, items, model = _fit(latest)
    return latest, users, items, model


def train_als(spark: SparkSession, folder: str, food: str = LAS_VEGAS_SEARCH["food"],
              city: str = LAS_VEGAS_SEARCH["city"], state: str = LAS_VEGAS_SEARCH["state"]) -> DataFrame:
    """Rank-5 factors of the search candidates' latest ratings: (kind, num, features)."""
    latest, _, _, model = _candidate_model(spark, folder, food, city, state)
    latest.unpersist()
    if model is None:
        return spark.createDataFrame([], "kind string, num int, features array<float>")
    return factor_rows(model)


def predict_ratings(spark: SparkSession, folder: str, food: str = LAS_VEGAS_SEARCH["food"],
                    city: str = LAS_VEGAS_SEARCH["city"], state: str = LAS_VEGAS_SEARCH["state"]) -> DataFrame:
    """The most active candidate reviewer's predicted score for every rated candidate."""
    latest, users, items, model = _candidate_model(spark, folder, food, city, state)
    target = most_active_user(latest).join(users, "user_id").first()
    latest.unpersist()
    if model is None or target is None:
        return spark.createDataFrame([], "user int, item int, score float")
    pairs = candidate_pairs(target["num"], items, item="num")
    return predict_op(model, pairs).select("user", "item", "score")


def recommend_all_users(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Five businesses for every user from one factorization of all latest ratings."""
    latest = latest_ratings(read_table(spark, folder, "reviews")).persist()
    users, items, model = _fit(latest)
    latest.unpersist()
    if model is None:
        return spark.createDataFrame([], "user_id string, rank int, business_id string, score double")
    # Every user against every rated business as a blocked product of the factors,
    # best k per user with ties to the smaller id (item numbers follow business ids).
    best = top_items(model.userFactors.withColumnRenamed("id", "user"),
                     model.itemFactors.withColumnRenamed("id", "item"), k, key=None)
    return (best.join(users.withColumnRenamed("num", "user"), "user").join(items.withColumnRenamed("num", "item"), "item")
            .select("user_id", "rank", "business_id", F.col("score").cast("double").alias("score")))


def _error(model, test: DataFrame) -> tuple[int, float | None]:
    """Number of the test's ratings and the root mean square of their prediction errors."""
    squares = F.avg(F.pow(F.col("score") - F.col("stars"), 2))
    return tuple(predict_op(model, test).agg(F.count("*"), F.sqrt(squares)).first())


def als_holdout_error(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction error on each user's latest-dated rating, held out from training: (n, rmse).

    Only pairs whose user and business both remain in training are scored.
    """
    latest = latest_ratings(read_table(spark, folder, "reviews")).persist()
    train, held = hold_out_latest(latest)
    users, items, model = _fit(train)
    error = (0, None) if model is None else _error(model, _numbered(held, users, items))
    latest.unpersist()
    return spark.createDataFrame([error], "n bigint, rmse double")


# Numbers of factors and regularization strengths to choose from, the simplest first.
FACTOR_GRID = [(rank, reg) for rank in (5, 10) for reg in (0.01, 0.1)]


def tune_factorization(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of every setting of the factorization, and which one is chosen.

    The model that serves requests is then fitted to all latest ratings with the chosen setting. Its factors are written
    under the users' and businesses' own ids, to ``users`` and ``businesses`` in a new folder.
    """
    latest = latest_ratings(read_table(spark, folder, "reviews")).persist()
    train, held = hold_out_latest(latest)
    users, items = assign_user_item_ids(train)
    ratings = _numbered(train, users, items).withColumnRenamed("stars", "rating").persist()
    test = _numbered(held, users, items).persist()
    errors = []
    for rank, reg in FACTOR_GRID:
        model = train_op(ratings, rank, reg=reg)
        errors.append((0, None) if model is None else _error(model, test))
    best = min(range(len(errors)), key=lambda i: errors[i][1] or 0.0)
    users, items, model = _fit(latest, *FACTOR_GRID[best])
    if model is not None:
        out = new_run_dir(spark, "factors")
        users.join(model.userFactors.withColumnRenamed("id", "num"), "num").drop("num").write.parquet(f"{out}/users")
        items.join(model.itemFactors.withColumnRenamed("id", "num"), "num").drop("num").write.parquet(f"{out}/businesses")
    for table in (latest, ratings, test):
        table.unpersist()
    rows = [(*setting, *error, i == best) for i, (setting, error) in enumerate(zip(FACTOR_GRID, errors))]
    return spark.createDataFrame(rows, "factors int, regularization double, n bigint, rmse double, chosen boolean")


def similar_businesses(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For every business the ``k`` others whose reviewers overlap most with its own."""
    return similar_items(read_table(spark, folder, "reviews"), k)


SIMILAR_BUSINESSES_SQL = """
WITH r AS (SELECT DISTINCT user_id, business_id FROM reviews WHERE stars BETWEEN 1 AND 5 AND business_id IS NOT NULL),
n AS (SELECT business_id, count(*) AS n FROM r GROUP BY business_id),
shared AS (SELECT a.business_id, b.business_id AS similar_id, count(*) AS shared
         FROM r a JOIN r b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY ALL),
scored AS (SELECT s.*, s.shared / (x.n + y.n - s.shared) AS similarity
           FROM shared s JOIN n x ON x.business_id = s.business_id JOIN n y ON y.business_id = s.similar_id)
SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, shared DESC, similar_id)
                         AS INTEGER) AS rank, similar_id, shared, similarity
FROM scored QUALIFY rank <= 5
"""


# The number of held-out pairs that als_holdout_error scores (its error itself depends on the fit).
ALS_HOLDOUT_PAIRS_SQL = f"""
WITH latest AS ({LATEST_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY review_date DESC, business_id DESC) AS pos,
         count(*) OVER (PARTITION BY user_id) AS dated
  FROM latest WHERE review_date IS NOT NULL),
held AS (SELECT user_id, business_id FROM ranked WHERE pos = 1 AND dated >= 2),
train AS (SELECT l.* FROM latest l ANTI JOIN held h USING (user_id, business_id))
SELECT count(*) AS n FROM held
WHERE user_id IN (SELECT user_id FROM train) AND business_id IN (SELECT business_id FROM train)
"""


def backtest_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """How often five recommendations held the restaurant a user liked next, by listed stars and by the model, per place."""
    return backtest(read_table(spark, folder, "reviews"), read_table(spark, folder, "businesses"))


# Cases and hits by listed stars (hits by the model depend on the fit).
BACKTEST_STARS_SQL = f"""
WITH places AS (SELECT business_id, stars, lower(trim(city)) AS city, lower(trim(state)) AS state FROM businesses
                WHERE contains(lower(array_to_string(categories, ';')), 'restaurant')),
latest AS (SELECT l.*, p.city, p.state FROM ({LATEST_SQL}) l JOIN places p USING (business_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY review_date DESC NULLS LAST, business_id DESC) AS pos,
                  count(review_date) OVER (PARTITION BY user_id) AS dated FROM latest),
train AS (SELECT * FROM ranked WHERE NOT (pos = 1 AND dated >= 2)),
cases AS (SELECT * FROM ranked WHERE pos = 1 AND dated >= 2 AND stars >= 4),
choices AS (SELECT c.user_id, p.business_id FROM cases c JOIN places p USING (city, state)
            WHERE p.stars IS NOT NULL AND NOT isnan(p.stars)
              AND NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = c.user_id AND t.business_id = p.business_id)
            QUALIFY row_number() OVER (PARTITION BY c.user_id ORDER BY p.stars DESC, p.business_id) <= 5)
SELECT city, state, count(*) AS cases, count(h.user_id) AS stars_hits
FROM cases c LEFT JOIN choices h ON h.user_id = c.user_id AND h.business_id = c.business_id GROUP BY ALL
"""
