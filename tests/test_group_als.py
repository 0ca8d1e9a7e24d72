import numpy as np
import pytest
from pyspark.sql import functions as F

from placerank.operators import group_als
from placerank.operators.als import factor_rows, predict_ratings, score_pairs, train_als
from placerank.operators.group_als import train_als_by_group
from placerank.plans import personal

GROUPED = "g string, user int, item int, rating double"


def _cells(group, first, seed):
    rng = np.random.default_rng(seed)
    full = 3 + rng.normal(size=(20, 2)) @ rng.normal(size=(2, 15))
    return [(group, first + i, first + j, float(full[i, j])) for i in range(20) for j in range(15) if (i * 7 + j) % 3]


def _factors(df):
    return {(r["kind"], r["num"]): np.array(r["features"]) for r in df.collect()}


def test_a_group_is_fitted_to_its_own_ratings_alone(spark):
    one, two = _cells("one", 1, 1), _cells("two", 101, 2)
    alone = _factors(train_als_by_group(spark.createDataFrame(one, GROUPED), "g"))
    both = _factors(train_als_by_group(spark.createDataFrame(two + one[::-1], GROUPED), "g"))
    assert len(alone) == 35 and len(both) == 70
    assert all(np.allclose(both[key], f) for key, f in alone.items())


@pytest.mark.parametrize("task_ratings", [1 << 20, 10], ids=["in tasks", "distributed"])
def test_every_group_is_fitted_as_well_as_by_a_fit_of_its_own(spark, task_ratings):
    ratings = spark.createDataFrame(_cells("one", 1, 1) + _cells("two", 101, 2), GROUPED)
    error = F.sqrt(F.avg(F.pow(F.col("score") - F.col("rating"), 2)))
    scored = score_pairs(train_als_by_group(ratings, "g", task_ratings=task_ratings), ratings)
    found = {r["g"]: r["e"] for r in scored.groupBy("g").agg(error.alias("e")).collect()}
    for group in ("one", "two"):
        own = ratings.where(F.col("g") == group)
        assert found[group] == pytest.approx(predict_ratings(train_als(own), own).agg(error).first()[0], abs=0.1)


def test_factor_rows_score_like_their_model(spark):
    ratings = spark.createDataFrame(_cells("one", 1, 1), GROUPED)
    model = train_als(ratings)
    want = {(r["user"], r["item"]): r["score"] for r in predict_ratings(model, ratings).collect()}
    got = {(r["user"], r["item"]): r["score"] for r in score_pairs(factor_rows(model), ratings).collect()}
    assert got == pytest.approx(want, rel=1e-4, abs=1e-4)


@pytest.fixture
def searches(spark):
    # Made-up requests, restaurants and reviews: four searches select different restaurants.
    kinds = ["Thai", "Indian", "Greek", "Vegan"]
    requests = spark.createDataFrame([(i, "u1", kind, "", "") for i, kind in enumerate(kinds)],
                                     "request_id bigint, user_id string, food string, city string, state string")
    businesses = spark.createDataFrame([(f"b{i}", f"n{i}", "Mesa", "AZ", 4.0, ["Restaurants", kinds[i % 4]]) for i in range(16)],
                                       "business_id string, name string, city string, state string, stars double, categories array<string>")
    reviews = spark.createDataFrame([(f"r{u}_{b}", f"u{u}", f"b{b}", 1 + (u * b) % 5, f"2015-01-{1 + (b + 4 * u) % 16:02}") for u in range(6) for b in range(16)],
                                    "review_id string, user_id string, business_id string, stars bigint, date string")
    return requests, businesses, reviews


@pytest.fixture
def fits(monkeypatch):
    """One entry for every distributed fit."""
    made = []

    def counted(*args, **settings):
        made.append(1)
        return train_als(*args, **settings)

    for module in (personal, group_als):
        monkeypatch.setattr(module, "train_als", counted)
    return made


def test_the_number_of_distributed_fits_does_not_grow_with_the_searches(searches, fits):
    rows = personal.holdout_errors(*searches).collect()
    assert len(fits) == 1
    assert [(r["train"], r["n"]) for r in rows] == [(18, 6)] * 4
    assert all(r["rmse_separate"] >= 0 and r["rmse_joint"] >= 0 for r in rows)


def test_small_searches_are_answered_without_exchanging_factors(searches, fits):
    rows = personal.recommend_requests(*searches).collect()
    assert not fits
    assert sorted((r["request_id"], r["rank"], r["strategy"]) for r in rows) == [(i, k, "als") for i in range(4) for k in range(1, 5)]
    assert all(int(r["business_id"][1:]) % 4 == r["request_id"] for r in rows)
