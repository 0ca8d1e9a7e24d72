"""Decoding business-tip messages and shaping them for the nearby recommender."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placerank.functions.geo import box_half_widths, valid_point
from placerank.functions.numbers import parse_double, parse_long
from placerank.schemas import RECORD_FIELDS
from placerank.sources.jsonl import parse_object, with_object

_RECORD_TEXT = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])


def parse_record(value: Column) -> tuple[Column, Column]:
    """Parse message text as a business-tip JSON object.

    Returns (struct of the eleven fields as text, is_object flag).  Every
    field is read as text: strings as is, numbers by their JSON text, arrays
    and objects by their compact JSON text.  Text that is not one JSON object
    (truncated, an array, a scalar, null) is not an object.
    """
    return parse_object(value, _RECORD_TEXT)


def decode_to_text(messages: DataFrame, value: str = "msg_value",
                   keep: tuple[str, ...] = ("msg_partition", "msg_offset", "msg_ts")) -> DataFrame:
    """Raw-store rows: one per message with a value, fields as text plus ``corrupt_record``."""
    found = with_object(messages.where(F.col(value).isNotNull()).select(*keep, F.col(value).alias("_line")), "_line", RECORD_FIELDS)
    return found.select(*keep, *RECORD_FIELDS, F.when(~F.col("is_object"), F.col("_line")).alias("corrupt_record"))


# Store folders of the raw store: whole degrees of latitude and longitude.
GEO_CELL_COLUMNS = ("geo_lat", "geo_lon")


def with_geo_cell(raw: DataFrame) -> DataFrame:
    """Add the one-degree grid cell (geo_lat, geo_lon) of a raw row's parsed coordinates.

    Both are null when the coordinates are unusable.
    """
    lat, lon = parse_double("latitude"), parse_double("longitude")
    ok = F.coalesce(valid_point(lat, lon), F.lit(False))
    return raw.withColumn("geo_lat", F.when(ok, F.floor(lat).cast("int"))) \
        .withColumn("geo_lon", F.when(ok, F.floor(lon).cast("int")))


def geo_cell_filter(origin: tuple[float, float], km: float) -> Column | None:
    """Range test on (geo_lat, geo_lon) keeping every cell a circle of ``km`` can touch.

    On a store laid out by those columns this prunes whole folders.  None
    when the circle reaches a pole or crosses ±180 (no pruning then).
    """
    dlat, dlon = box_half_widths(origin[0], km)
    if dlon is None or origin[1] - dlon < -180.0 or origin[1] + dlon > 180.0:
        return None
    return (F.col("geo_lat").between(math.floor(origin[0] - dlat), math.floor(origin[0] + dlat))
            & F.col("geo_lon").between(math.floor(origin[1] - dlon), math.floor(origin[1] + dlon)))


def typed_records(raw: DataFrame) -> DataFrame:
    """Typed view of raw-store rows (text fields) with numbers parsed.

    Adds business_id, stars, latitude, longitude (double) and review_count
    (bigint) and a ``corrupt`` flag; keeps the other columns.
    """
    # Numbers are parsed once, above a generator, whatever filters name them later.
    numbers = F.struct(*[parse_double(c).alias(c) for c in ("stars", "latitude", "longitude")],
                       parse_long("review_count").alias("review_count"))
    others = [c for c in raw.columns if c not in ("Business_Id", "stars", "latitude", "longitude",
                                                  "review_count", "corrupt_record")]
    return raw.select(*others, F.col("Business_Id").alias("business_id"), F.inline(F.array(numbers)),
                      F.col("corrupt_record").isNotNull().alias("corrupt"))


def decode_messages(messages: DataFrame, value: str = "msg_value") -> DataFrame:
    """Messages decoded with typed numbers and a ``corrupt`` flag; replays stay separate rows."""
    typed = typed_records(decode_to_text(messages, value, keep=("msg_partition", "msg_offset")))
    return typed.select("msg_partition", "msg_offset", "business_id", "name", "categories", "text",
                        "stars", "latitude", "longitude", "review_count", "corrupt")


def rankable_records(raw: DataFrame) -> DataFrame:
    """Decoded, non-corrupt raw-store rows with usable stars and coordinates."""
    typed = typed_records(raw)
    stars = F.col("stars")
    return typed.where(~F.col("corrupt") & stars.isNotNull() & ~F.isnan(stars)
                       & valid_point("latitude", "longitude"))


def result_documents(raw: DataFrame) -> DataFrame:
    """Result documents from raw-store rows (non-corrupt), field texts as received.

    ``location`` is ``latitude + ',' + longitude`` and null if either is null.
    """
    ok = raw.where(F.col("corrupt_record").isNull())
    return ok.select("msg_partition", "msg_offset",
                     F.col("Business_Id").alias("businessId"), "name", "full_address", "categories",
                     "stars", F.concat(F.col("latitude"), F.lit(","), F.col("longitude")).alias("location"))


def quarantine_messages(messages: DataFrame, value: str = "msg_value") -> DataFrame:
    """Messages that cannot feed the nearby recommender, one row per message and reason.

    null_value, not_json (not one JSON object), no_business (Business_Id
    absent, null or empty) and bad_location (a coordinate absent, empty,
    unparseable, NaN or out of range).  Null and non-JSON messages get only
    that reason.
    """
    v = F.col(value)
    parsed, is_object = parse_record(v)
    lat, lon = parse_double(parsed["latitude"]), parse_double(parsed["longitude"])
    bid = parsed["Business_Id"]
    reasons = F.when(v.isNull(), F.array(F.lit("null_value"))) \
        .when(~is_object, F.array(F.lit("not_json"))) \
        .otherwise(F.array_compact(F.array(
            F.when(bid.isNull() | (bid == ""), F.lit("no_business")),
            F.when(~F.coalesce(valid_point(lat, lon), F.lit(False)), F.lit("bad_location")))))
    return (messages.select("msg_partition", "msg_offset", F.explode(reasons).alias("reason")))
