import pytest

from placerank.jobs import nested, personal
from placerank.operators.nested import flatten
from placerank.operators.similarity import similar_items
from placerank.sources.csv import read_csv_named
from placerank.session import new_run_dir


def _tables(spark, businesses, reviews):
    """A folder with made-up businesses and reviews."""
    folder = new_run_dir(spark, "tables")
    spark.createDataFrame(businesses, "business_id string, name string, stars double, city string, state string, categories array<string>") \
        .write.parquet(f"{folder}/businesses.parquet")
    spark.createDataFrame(reviews, "user_id string, business_id string, stars long, date string") \
        .write.parquet(f"{folder}/reviews.parquet")
    return folder


@pytest.fixture(scope="module")
def diners(spark):
    places = [(f"b{i}", f"Diner {i}", float(i), "Reno", "NV", ["Restaurants"]) for i in range(1, 7)]
    places += [("b7", "Unrated", None, "Reno", "NV", ["Restaurants"]), ("b8", "Shop", 5.0, "Reno", "NV", ["Shops"])]
    reviews = [("u1", "b1", 5, "2015-01-01"), ("u1", "b2", 1, "2015-01-02"), ("u2", "b1", 5, "2015-01-03"),
               ("u2", "b2", 1, "2015-01-03"), ("u2", "b3", 4, None), ("u3", "b8", 5, "2015-01-01"), ("u4", "b1", 9, "2015-01-01")]
    return _tables(spark, places, reviews)


def test_user_without_history_gets_the_best_listed_stars(spark, diners):
    for user in ("u3", "u4", "nobody"):
        got = personal.recommend_for_user(spark, diners, user, "", "reno", "nv").orderBy("rank").collect()
        assert [tuple(r) for r in got] == [(n, f"b{i}", f"Diner {i}", float(i), "stars") for n, i in enumerate([6, 5, 4, 3, 2], 1)]


def test_user_with_history_gets_predictions_for_rated_places(spark, diners):
    got = personal.recommend_for_user(spark, diners, "u1", "", "reno", "nv").orderBy("rank").collect()
    assert {r["strategy"] for r in got} == {"als"} and {r["business_id"] for r in got} == {"b1", "b2", "b3"}
    scores = [r["score"] for r in got]
    assert got[0]["business_id"] == "b1" and scores == sorted(scores, reverse=True) and scores[0] < 5


def test_similar_businesses_of_a_few_reviews(spark):
    # Two users rated both a and b, one of them c as well; a rating of nine doesn't count.
    rows = [("u", "a", 5), ("u", "b", 1), ("u", "b", 2), ("v", "a", 3), ("v", "b", 3), ("v", "c", 3), ("w", "a", 3), ("w", "d", 9), ("x", "e", 4)]
    reviews = spark.createDataFrame([(*r, "2015-01-01") for r in rows], "user_id string, business_id string, stars long, date string")
    got = {tuple(r) for r in similar_items(reviews, 1).collect()}
    assert got == {("a", 1, "b", 2, 2 / 3), ("b", 1, "a", 2, 2 / 3), ("c", 1, "b", 1, 1 / 2)}


def test_nested_columns_become_typed_leaves(spark, tiny):
    got = nested.flatten_businesses(spark, tiny)
    assert dict(got.dtypes)["attributes_good_for_lunch"] == "boolean" and dict(got.dtypes)["categories"] == "array<string>"
    assert "attributes" not in got.columns
    clash = spark.sql("SELECT 1 AS a_b, named_struct('b', 2) AS a")
    with pytest.raises(ValueError):
        flatten(clash, "_")


def test_chosen_setting_has_the_least_error(spark, tiny):
    got = personal.tune_factorization(spark, tiny).collect()
    assert [(r["factors"], r["regularization"]) for r in got] == [(5, 0.01), (5, 0.1), (10, 0.01), (10, 0.1)]
    assert len({r["n"] for r in got}) == 1
    assert [r["chosen"] for r in got] == [r["rmse"] == min(x["rmse"] for x in got) for r in got]


def test_surplus_fields_are_flagged_even_when_empty(spark):
    folder = new_run_dir(spark, "csv")
    lines = ["a,b,c", "a,b,c,", "a,b", 'a,"b,"",",c', 'a,"b,"",",c,,', "a,b,c,d", "a,,"]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(folder)
    got = [tuple(r) for r in read_csv_named(spark, folder, ["x", "y", "z"]).collect()]
    assert sorted(got, key=str) == sorted([
        ("a", "b", "c", False), ("a", "b", "c", True), ("a", "b", None, False), ("a", 'b,",', "c", False),
        ("a", 'b,",', "c", True), ("a", "b", "c", True), ("a", None, None, False)], key=str)
