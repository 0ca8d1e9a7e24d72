"""Results must not depend on how the input happens to be partitioned."""

from pyspark.sql import functions as F
from placerank.operators.ratings import assign_user_item_ids, latest_ratings
from placerank.sources.tables import read_table
from tests.helpers import rows_of


def _shuffled(df, n):
    return df.repartition(n, F.rand(seed=n))


def test_latest_ratings_and_ids(spark, tiny):
    reviews = read_table(spark, tiny, "reviews")
    base = rows_of(latest_ratings(reviews))
    ids = rows_of(assign_user_item_ids(latest_ratings(reviews))[0])
    for n in (1, 3, 7):
        assert rows_of(latest_ratings(_shuffled(reviews, n))) == base
        assert rows_of(assign_user_item_ids(latest_ratings(_shuffled(reviews, n)))[0]) == ids
