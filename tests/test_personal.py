import numpy as np
import pytest
from pyspark.sql import functions as F

from placerank.operators.als import factor_rows, predict_ratings, train_als
from placerank.plans import personal
from placerank.plans.personal import holdout_errors, recommend_requests, request_history

BIZ = "business_id string, name string, city string, state string, stars double, categories array<string>"
REV = "review_id string, user_id string, business_id string, stars bigint, date string"
REQ = "request_id bigint, user_id string, food string, city string, state string"


@pytest.fixture(scope="module")
def world(spark):
    # Made-up restaurants, reviews and requests.
    biz = [(f"b{i}", f"name{i % 4}", "Las Vegas" if i < 8 else "Phoenix", "NV" if i < 8 else "AZ",
            float(1 + i % 5), ["Restaurants", "Thai" if i % 2 else "Indian"]) for i in range(12)]
    biz.append(("shop", "shop", "Las Vegas", "NV", 5.0, ["Shopping"]))
    rev = [(f"r{u}_{b}", f"u{u}", f"b{b}", 1 + (u * b) % 5, f"2015-0{1 + b % 9}-1{u % 9}")
           for u in range(6) for b in range(12) if (u + b) % 3 != 0]
    req = [(1, "u1", " THAI ", "las vegas", "nv"), (2, "nobody", "", "las vegas", "nv"),
           (3, "u2", "", "", ""), (4, "u1", "sushi", "", ""), (5, "nobody", "", "las vegas", "nv"),
           (6, "u0", "indian", "phoenix", "")]
    return (spark.createDataFrame(biz, BIZ), spark.createDataFrame(rev, REV), spark.createDataFrame(req, REQ))


def _brute_candidates(biz_rows, food, city, state):
    out = []
    for b in biz_rows:
        cats = ";".join(b["categories"]).lower() if b["categories"] is not None else None
        ok = cats is not None and "restaurant" in cats
        for term, value in ((food, cats), (city, b["city"]), (state, b["state"])):
            term = term.strip().lower()
            if term and (value is None or term not in value.lower()):
                ok = False
        if ok:
            out.append(b)
    return out


def test_history_equals_brute_force(world):
    biz, rev, req = world
    got = {r["request_id"]: (r["candidates"], r["has_history"]) for r in request_history(req, biz, rev).collect()}
    biz_rows, rev_rows = biz.collect(), rev.collect()
    for q in req.collect():
        cands = {b["business_id"] for b in _brute_candidates(biz_rows, q["food"], q["city"], q["state"])}
        warm = any(r["user_id"] == q["user_id"] and r["business_id"] in cands and 1 <= r["stars"] <= 5
                   for r in rev_rows)
        assert got[q["request_id"]] == (len(cands), warm)


def test_cold_and_warm_answers(world):
    biz, rev, req = world
    rows = recommend_requests(req, biz, rev).collect()
    by_req = {}
    for r in rows:
        by_req.setdefault(r["request_id"], []).append(r)
    biz_rows = biz.collect()
    # Cold requests: best listed stars, ties by id, identical for identical requests.
    for rid in (2, 5):
        cands = _brute_candidates(biz_rows, "", "las vegas", "nv")
        want = sorted(cands, key=lambda b: (-b["stars"], b["business_id"]))[:5]
        got = sorted(by_req[rid], key=lambda r: r["rank"])
        assert [(r["business_id"], r["score"], r["strategy"]) for r in got] == \
            [(b["business_id"], b["stars"], "stars") for b in want]
    assert 4 not in by_req  # no candidates, no rows
    rated = {r["business_id"] for r in rev.collect() if 1 <= r["stars"] <= 5}
    requests = {q["request_id"]: q for q in req.collect()}
    for rid in (1, 3, 6):
        q = requests[rid]
        cands = {b["business_id"] for b in _brute_candidates(biz_rows, q["food"], q["city"], q["state"])}
        got = sorted(by_req[rid], key=lambda r: r["rank"])
        assert {r["business_id"] for r in got} <= cands & rated
        assert len(got) == min(5, len(cands & rated))
        assert [r["rank"] for r in got] == list(range(1, len(got) + 1)) and len(got) <= 5
        assert {r["strategy"] for r in got} == {"als"}
        scores = [r["score"] for r in got]
        assert scores == sorted(scores, reverse=True) and max(scores) < 5.0


def test_no_model_is_fitted_without_warm_requests(world, spark, monkeypatch):
    biz, rev, _ = world
    calls = []
    monkeypatch.setattr(personal, "train_als", lambda *a, **k: calls.append(1))
    req = spark.createDataFrame([(1, "nobody", "", "", ""), (2, "u1", "pizza", "", "")], REQ)
    rows = recommend_requests(req, biz, rev).collect()
    assert calls == [] and {r["request_id"] for r in rows} == {1}


def test_factors_predict_by_dot_product_and_fit_a_planted_matrix(spark):
    rng = np.random.default_rng(7)
    u, v = rng.normal(size=(30, 2)), rng.normal(size=(20, 2))
    full = 3 + u @ v.T
    cells = [(i + 1, j + 1, float(full[i, j])) for i in range(30) for j in range(20) if (i * 7 + j) % 3]
    ratings = spark.createDataFrame(cells, "user int, item int, rating double")
    model = train_als(ratings)
    factors = {(r["kind"], r["num"]): np.array(r["features"]) for r in factor_rows(model).collect()}
    assert all(len(f) == 5 for f in factors.values())
    pairs = spark.createDataFrame([(1, j) for j in range(1, 21)] + [(999, 1)], "user int, item int")
    scored = {r["item"]: r["score"] for r in predict_ratings(model, pairs).collect()}
    assert len(scored) == 20
    for j, s in scored.items():
        assert s == pytest.approx(float(factors[("user", 1)] @ factors[("item", j)]), rel=1e-4, abs=1e-4)
    preds = {(r["user"], r["item"]): r["score"] for r in predict_ratings(model, ratings).collect()}
    rmse = np.sqrt(np.mean([(preds[(a, b)] - c) ** 2 for a, b, c in cells]))
    user_mean = {}
    for a, _, c in cells:
        user_mean.setdefault(a, []).append(c)
    base = np.sqrt(np.mean([(np.mean(user_mean[a]) - c) ** 2 for a, _, c in cells]))
    assert rmse < base


def test_empty_ratings_fit_nothing(spark):
    assert train_als(spark.createDataFrame([], "user int, item int, rating double")) is None


def test_excluding_rated_businesses(world):
    biz, rev, req = world
    rows = recommend_requests(req.where("request_id = 1"), biz, rev, exclude_rated=True).collect()
    rated = {r["business_id"] for r in rev.where("user_id = 'u1'").collect()}
    assert rows and not ({r["business_id"] for r in rows} & rated)


def test_holdout_scores_every_eligible_pair(spark, tiny, duck):
    from placerank.jobs.personal import ALS_HOLDOUT_PAIRS_SQL, als_holdout_error
    row = als_holdout_error(spark, tiny).first()
    assert row["n"] == duck.execute(ALS_HOLDOUT_PAIRS_SQL).fetchall()[0][0]
    assert row["rmse"] is not None and row["rmse"] >= 0


def test_holdout_of_request_models(spark, tiny, duck):
    from placerank.jobs.personal import HOLDOUT_COUNTS_SQL, recommend_for_requests_holdout
    rows = recommend_for_requests_holdout(spark, tiny).collect()
    assert sorted((r["request_id"], r["train"], r["n"]) for r in rows) == sorted(duck.execute(HOLDOUT_COUNTS_SQL).fetchall())
    assert all((r[c] is None) == (r["n"] == 0) for r in rows for c in ("rmse_separate", "rmse_joint"))


def test_holdout_answers_the_warm_requests(world):
    businesses, reviews, requests = world
    found = {r["request_id"]: tuple(r)[1:] for r in holdout_errors(requests, businesses, reviews).collect()}
    warm = {r["request_id"] for r in request_history(requests, businesses, reviews).where("has_history").collect()}
    assert found.keys() == warm


def test_recommend_all_users_ranks_every_user(spark, tiny):
    from placerank.jobs.personal import recommend_all_users
    from placerank.jobs.reviews import latest_ratings
    rows = recommend_all_users(spark, tiny).collect()
    latest = latest_ratings(spark, tiny).collect()
    users = {r["user_id"] for r in latest}
    items = {r["business_id"] for r in latest}
    by_user = {}
    for r in rows:
        by_user.setdefault(r["user_id"], []).append(r)
    assert set(by_user) == users
    for recs in by_user.values():
        recs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in recs] == list(range(1, min(5, len(items)) + 1))
        keys = [(-r["score"], r["business_id"]) for r in recs]
        assert keys == sorted(keys) and {r["business_id"] for r in recs} <= items
