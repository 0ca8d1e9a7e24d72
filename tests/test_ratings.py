import datetime

from pyspark.sql import functions as F

from placerank.operators.ranking import rating_by_name, rescale_scores, top_k, top_rated
from placerank.operators.ratings import (assign_ids, assign_user_item_ids, has_history, latest_ratings)
from placerank.operators.typed import typed_reviews

REVIEW = "review_id string, user_id string, business_id string, stars bigint, date string"


def test_latest_date_wins_over_higher_stars(spark):
    r = spark.createDataFrame([("r1", "u", "b", 2, "2015-12-01"), ("r2", "u", "b", 5, "2015-01-31")], REVIEW)
    row = latest_ratings(r).first()
    assert row["stars"] == 2.0 and row["review_date"] == datetime.date(2015, 12, 1)


def test_same_date_takes_higher_stars_and_unknown_dates_come_last(spark):
    r = spark.createDataFrame([("r1", "u", "b", 3, "2015-01-01"), ("r2", "u", "b", 4, "2015-01-01 "),
                               ("r3", "u", "b", 5, "01/02/2016"), ("r4", "u", "c", 5, None),
                               ("r5", "u", "c", 1, ""), ("r6", "u", "d", None, "2015-01-01"),
                               ("r7", "u", "d", 9, "2015-01-01")], REVIEW)
    got = {(x["business_id"], x["stars"], x["review_date"]) for x in latest_ratings(r).collect()}
    assert got == {("b", 4.0, datetime.date(2015, 1, 1)), ("c", 5.0, None)}


def test_strict_dates(spark):
    r = spark.createDataFrame([("r1", " u ", "b", 3, d) for d in
                               ["2015-02-28", "2015-02-30", "2015-2-28", " 2015-02-28 ", "2015/02/28", None]], REVIEW)
    dates = [x["review_date"] for x in typed_reviews(r).collect()]
    d = datetime.date(2015, 2, 28)
    assert dates == [d, None, None, d, None, None]
    assert typed_reviews(r).first()["user_id"] == "u"
    assert typed_reviews(r).first()["review_millis"] == 1425081600000


def test_history_compares_ids_exactly(spark):
    r = spark.createDataFrame([("r1", "u10", "b1", 4, "2015-01-01"), ("r2", "u1", "b2", 4, "2015-01-01")], REVIEW)
    cands = spark.createDataFrame([("b1",)], "business_id string")
    got = {x["user_id"]: x["has_history"] for x in has_history(r, cands).collect()}
    assert got == {"u10": True, "u1": False}


def test_ids_are_dense_and_ordered_by_code_point(spark):
    keys = ["b", "a", "B", "é", "ab", "a", "Z9", "_x", "-y"]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(5)
    got = {r["k"]: r["num"] for r in assign_ids(df, "k", partitions=3).collect()}
    want = {k: i + 1 for i, k in enumerate(sorted(set(keys)))}
    assert got == want


def test_user_and_item_ids_are_numbered_separately(spark):
    df = spark.createDataFrame([("u2", "b9"), ("u1", "b9"), ("u1", "b1")], "user_id string, business_id string")
    users, items = assign_user_item_ids(df)
    assert {r["user_id"]: r["num"] for r in users.collect()} == {"u1": 1, "u2": 2}
    assert {r["business_id"]: r["num"] for r in items.collect()} == {"b1": 1, "b9": 2}


def _rescaled(spark, scores):
    df = spark.createDataFrame([("u", f"b{i}", float(s)) for i, s in enumerate(scores)],
                               "user_id string, business_id string, score double")
    return sorted((r["score"] for r in rescale_scores(df).collect()), reverse=True)


def test_rescale_examples(spark):
    assert _rescaled(spark, [4, 3, -1]) == [4.0, 3.0, -1.0]
    assert _rescaled(spark, [9, 4]) == [4.5, 2.0]
    assert _rescaled(spark, [-1, -2]) == [-5.0, -10.0]


def test_cold_start_by_name_collapses_outlets(spark):
    b = spark.createDataFrame([("b1", "Chain", 5.0), ("b2", "Chain", 2.0), ("b3", "Solo", None)],
                              "business_id string, name string, stars double")
    assert [r["business_id"] for r in top_rated(b).collect()] == ["b1", "b2"]
    per_name = rating_by_name(b.where(F.col("stars").isNotNull()))
    assert [(r["name"], r["stars"]) for r in per_name.collect()] == [("Chain", 2.0)]


def test_top_k_ranks_with_ties_by_id(spark):
    df = spark.createDataFrame([("b3", 5.0), ("b1", 5.0), ("b2", 4.0)], "business_id string, stars double")
    got = [(r["rank"], r["business_id"]) for r in top_k(df, 2, [F.col("stars").desc(), "business_id"]).collect()]
    assert got == [(1, "b1"), (2, "b3")]
