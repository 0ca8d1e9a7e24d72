"""Declared schemas, field lists and defaults shared across the package."""

from __future__ import annotations

from pyspark.sql import types as T

# Field names of a business-with-tip record, in the order records are written
# to CSV and published as messages.
RECORD_FIELDS = [
    "Business_Id", "city", "stars", "categories", "name", "review_count",
    "state", "full_address", "latitude", "longitude", "text",
]

# The same record with the package's internal column names and types, as the
# business-tip merge produces it.
MERGED_COLUMNS = [
    "business_id", "city", "stars", "categories", "name", "review_count",
    "state", "full_address", "latitude", "longitude", "text",
]

# Every record field as text: the shape of a published message and of the raw store.
RECORD_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])

# Result documents as served: every field is text, location is "lat,lon".
RESULT_FIELDS = ["businessId", "name", "full_address", "categories", "stars", "location"]
RESULT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RESULT_FIELDS])

# Zero-based positions of the business columns in the positional business CSV.
BUSINESS_CSV_LAYOUT = {
    "city": 0, "stars": 1, "business_id": 14, "categories": 19, "name": 22,
    "review_count": 35, "state": 37, "full_address": 43, "latitude": 65, "longitude": 68,
}
BUSINESS_CSV_TYPES = {
    "stars": "double", "review_count": "bigint", "latitude": "double", "longitude": "double",
}
BUSINESS_CSV_WIDTH = 69

# Field names of a tip record in the tip CSV.
TIP_CSV_FIELDS = ["user_id", "text", "business_id", "likes", "date"]

# Declared schema of the newline-delimited business dump.
DUMP_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("open", T.BooleanType()),
])

# Default search point of the nearby recommender (degrees) and its radius and size.
DEFAULT_ORIGIN = (36.1027496, -115.1686673)
DEFAULT_RADIUS_KM = 5.0
DEFAULT_TOP_K = 5
# Number of best rows the buffered nearby choice cuts to before removing repeats.
DEFAULT_BUFFER = 150

# The kind of business the personal recommender searches for.
RESTAURANT_KIND = "restaurant"

# Matrix factorization settings of the personal recommender.
ALS_RANK = 5
ALS_ITERATIONS = 10
ALS_REG = 0.01
ALS_SEED = 42
ALS_BLOCKS = 8  # fixed: the factors depend on it, so results don't change with the cluster
