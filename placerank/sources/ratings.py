"""Rating files: one 'user::item::rating::millis' line per rating, 'user::item::0' per scoring pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placerank.functions.numbers import parse_double, parse_long

SEPARATOR = "::"


def rating_lines(encoded: DataFrame) -> DataFrame:
    """Text lines of integer-keyed ratings; the rating has one decimal, unknown millis are empty."""
    millis = F.coalesce(F.col("millis").cast("string"), F.lit(""))
    return encoded.select(F.concat_ws(SEPARATOR, F.col("user").cast("string"), F.col("item").cast("string"),
                                      F.format_string("%.1f", F.col("rating")), millis).alias("line"))


def pair_lines(target_user: int, items: DataFrame, item: str = "item") -> DataFrame:
    """Scoring lines 'user::item::0' pairing ``target_user`` with every item."""
    return items.select(F.concat_ws(SEPARATOR, F.lit(str(target_user)), F.col(item).cast("string"),
                                    F.lit("0")).alias("line"))


def write_ratings(encoded: DataFrame, path: str, pairs_path: str | None = None,
                  target_user: int | None = None, mode: str = "errorifexists") -> None:
    """Write rating lines to ``path``; with a target user, also its scoring pairs to ``pairs_path``."""
    both = target_user is not None and pairs_path is not None
    if both:
        # Both files read the encoded ratings: compute them once.
        encoded = encoded.persist()
    try:
        rating_lines(encoded).write.mode(mode).text(path)
        if both:
            pair_lines(target_user, encoded.select("item").distinct()).write.mode(mode).text(pairs_path)
    finally:
        if both:
            encoded.unpersist()


def parse_rating_lines(lines: DataFrame, line: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split '::' lines of three or four fields into (good, bad).

    good: (user int, item int, rating double, millis bigint or null);
    bad: the lines that have another field count or numbers that do not parse.
    """
    parts = F.split(F.col(line), SEPARATOR)
    n = F.size(parts)
    user, item, rating = parse_long(F.get(parts, F.lit(0)), "int"), parse_long(F.get(parts, F.lit(1)), "int"), parse_double(F.get(parts, F.lit(2)))
    millis_text = F.get(parts, F.lit(3))
    millis = parse_long(millis_text)
    ok = ((n == 3) | (n == 4)) & user.isNotNull() & item.isNotNull() & rating.isNotNull() \
        & (millis_text.isNull() | (F.trim(millis_text) == "") | millis.isNotNull())
    parsed = lines.select("*", ok.alias("_ok"), user.alias("user"), item.alias("item"),
                          rating.alias("rating"), millis.alias("millis"))
    good = parsed.where("_ok").drop("_ok", line)
    bad = parsed.where(~F.col("_ok")).select(line)
    return good, bad


def read_ratings(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read rating or pair lines from ``path``: (good typed rows, bad lines)."""
    return parse_rating_lines(spark.read.text(path))
