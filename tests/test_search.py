from placerank.operators.search import filter_category, search_businesses

SCHEMA = "business_id string, categories array<string>, city string, state string, stars double, name string"


def _biz(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_city_term_is_a_substring_ignoring_case(spark):
    b = _biz(spark, [("b1", ["Restaurants"], "North Las Vegas", "NV", 4.0, "a"),
                     ("b2", ["Restaurants"], "Phoenix", "AZ", 4.0, "b")])
    got = {r["business_id"] for r in search_businesses(b, "", "  las vegas ", "nv").collect()}
    assert got == {"b1"}


def test_kind_and_food_must_both_appear(spark):
    b = _biz(spark, [("b1", ["Restaurants", "Indian"], "X", "PA", 4.0, "a"),
                     ("b2", ["Indian"], "X", "PA", 4.0, "b"),
                     ("b3", None, "X", "PA", 4.0, "c"),
                     ("b4", ["restaurants", "INDIAN food"], "X", "PA", 4.0, "d")])
    got = {r["business_id"] for r in search_businesses(b, "Indian", "", "").collect()}
    assert got == {"b1", "b4"}


def test_null_value_fails_a_term_but_empty_term_matches_null(spark):
    b = _biz(spark, [("b1", ["Restaurants"], None, "NV", 4.0, "a")])
    assert search_businesses(b, "", "", "nv").count() == 1
    assert search_businesses(b, "", "vegas", "nv").count() == 0


def test_terms_are_literal_not_patterns(spark):
    b = _biz(spark, [("b1", ["Restaurants", "Bars"], "a%b", "NV", 4.0, "a"),
                     ("b2", ["Restaurants"], "axxb", "NV", 4.0, "b")])
    assert {r["business_id"] for r in search_businesses(b, "", "a%b", "").collect()} == {"b1"}
    assert search_businesses(b, "", "a_b", "").count() == 0


def test_category_filter_is_case_sensitive(spark):
    b = _biz(spark, [("b1", ["Sushi Bars"], "X", "Y", 4.0, "a"), ("b2", None, "X", "Y", 4.0, "b"),
                     ("b3", [], "X", "Y", 4.0, "c")])
    assert {r["business_id"] for r in filter_category(b, "Bars").collect()} == {"b1"}
    assert filter_category(b, "bars").count() == 0
    assert filter_category(b, "").count() == 3
