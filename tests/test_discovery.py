"""Trends, highlights, listings out of step and past recommendations, on rows made up for these tests."""

import contextlib
import datetime
import io
import json
import re
import uuid

import pytest
from pyspark.sql import functions as F

from placerank.jobs import personal
from placerank.operators import highlights
from placerank.operators.highlights import typical_words
from placerank.operators.listings import category_names
from placerank.plans.backtest import backtest
from placerank.session import shared_dir
from tests.helpers import rows_of, sql_rows

DAY = datetime.datetime(2017, 3, 1, 23, 59)
BUSINESS = ("business_id string, name string, full_address string, city string, state string, stars double, review_count bigint, "
            "latitude double, longitude double, categories array<string>")


def _new(spark, name):
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def _tip(offset, bid, text, days=0, **fields):
    return 0, offset, None, json.dumps({"Business_Id": bid, "text": text, "name": bid, **fields}), DAY + datetime.timedelta(days=days), "t"


def test_highlights_count_reviewers_not_words(spark):
    reviews = [("a", "u", "Pho pho PHO, the éclair"), ("a", "v", "the pho"), ("a", "v", "great pho!"), ("a", "w", None),
               ("b", "u", "the the tacos"), ("b", "v", "The tacos"), ("c", "u", ""), ("c", "v", "the 5 a1b")]
    rows = typical_words(spark.createDataFrame(reviews, "business_id string, user_id string, text string"), 5).collect()
    # "the" is less usual among the reviewers of "a" than elsewhere.
    assert sorted(map(tuple, rows)) == [("a", 1, "pho", 2, 2 / 3, 2 / 7), ("b", 1, "tacos", 2, 1.0, 2 / 7), ("b", 2, "the", 2, 1.0, 5 / 7)]


@pytest.mark.parametrize("text, names", [
    ("Bars;Food", ["Bars", "Food"]), ('["Bars","a;b"]', ["Bars", "a;b"]), ("[]", []), ("", [""]), (None, None),
    (r"""[u'Bars', u'Men\'s Wear', u"Women's", 'Caf\xe9s', u'a\\x41, u"b"']""", ["Bars", "Men's Wear", "Women's", "Cafés", 'a\\x41, u"b"']),
    ("[Closed] Bars;Food", ["[Closed] Bars", "Food"])])
def test_category_names_of_every_form(spark, text, names):
    assert spark.createDataFrame([(text,)], "t string").select(category_names(F.col("t"))).first()[0] == names


def test_backtest_matches_its_sql(spark, duck, tiny):
    found = personal.backtest_recommendations(spark, tiny).persist()
    assert rows_of(found.drop("als_hits")) == sql_rows(duck, personal.BACKTEST_STARS_SQL)
    assert found.where("als_hits > cases").count() == 0 < found.count()


def test_backtest_leaves_out_what_a_user_rated(spark):
    businesses = [(b, b, "", " Reno" if b < "d" else "RENO", "NV", s, 1, 0.0, 0.0, ["Restaurants"]) for b, s in zip("abcde", [5.0, 4.0, 3.0, 2.0, None])]
    reviews = [("u", "a", 5, "2015-01-01"), ("u", "c", 5, "2016-01-01"), ("v", "c", 4, "2015-01-01"), ("v", "e", 5, "2016-01-01"),
               ("w", "b", 5, "2015-01-01"), ("w", "a", 3, "2016-01-01"), ("x", "a", 5, None)]
    tables = (spark.createDataFrame(reviews, "user_id string, business_id string, stars bigint, date string"), spark.createDataFrame(businesses, BUSINESS))
    # u's next is third by stars but second without the rated one; v's has no stars and no other rating; w didn't like theirs.
    assert [tuple(r) for r in backtest(*tables, k=2).collect()] == [("reno", "nv", 2, 1, 1)]
    assert [tuple(r)[:4] for r in backtest(*tables, k=1).collect()] == [("reno", "nv", 2, 0)]
    assert backtest(tables[0].limit(0), tables[1]).count() == 0


def test_highlights_take_more_tasks_for_more_reviews(spark, monkeypatch):
    # Made-up reviews; one business's reviewers like its soup.
    reviews = [(f"b{i % 4}", f"u{i}", "soup was good" if i % 4 == 0 else f"was good {'bar' if i % 3 else 'inn'}") for i in range(40)]
    table = spark.createDataFrame(reviews, "business_id string, user_id string, text string")
    few = sorted(typical_words(table, 5).collect())
    monkeypatch.setattr(highlights, "REVIEWS", 2)
    many = typical_words(table, 5)
    assert sorted(many.collect()) == few and few[0]["word"] == "soup"
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        many.explain("simple")
    assert re.search(r"hashpartitioning\(business_id#\d+, 21\)", plan.getvalue())
