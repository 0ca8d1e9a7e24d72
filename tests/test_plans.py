"""Physical plans of the jobs: no Python evaluation, no products, pushed-down filters."""

import pytest

from placerank.jobs import businesses, personal, reviews

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("job", [personal.recommend_all_users, personal.recommend_for_requests], ids=["users", "requests"])
def test_factor_blocks_are_joined_on_keys_and_scored_where_they_meet(spark, tiny, no_broadcasts, job):
    # Blocks of thousands of factor vectors meet, never (user, item) rows.
    plan = _plan(job(spark, tiny))
    assert not [node for node in FORBIDDEN if node in plan]
    assert "FlatMapCoGroupsInPandas" in plan
    # No batch of many pairs of collected blocks reaches a worker at once.
    assert " MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan and "collect_list" not in plan


def test_radius_reaches_the_scan(spark, tiny):
    plan = businesses.within_radius(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude), GreaterThanOrEqual(latitude" in plan


def test_latest_rating_aggregates_map_side(spark, tiny):
    plan = _plan(reviews.latest_ratings(spark, tiny))
    assert "partial_max" in plan and "Window" not in plan


def test_top_k_does_not_sort_everything(spark, tiny):
    assert "TakeOrderedAndProject" in _plan(businesses.top_rated(spark, tiny))
