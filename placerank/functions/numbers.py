"""Numbers that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Signed decimals with an optional exponent; no type suffixes and no words but NaN.
DECIMAL_PATTERN = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*$"


def parse_double(text: Column | str) -> Column:
    """Text to double; 'NaN' gives NaN, empty or unparseable text and numbers beyond all doubles give null."""
    col = F.col(text) if isinstance(text, str) else text
    number = F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))
    return F.when(F.isnan(number) | (F.abs(number) < float("inf")), number)


def parse_long(text: Column | str, kind: str = "bigint") -> Column:
    """Text of digits to a whole number of type ``kind``; any other text and numbers beyond it give null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(r"^\s*[+-]?[0-9]+\s*$"), col.try_cast(kind))


def valid_stars(stars: Column | str) -> Column:
    """True for a review rating from 1 to 5."""
    col = F.col(stars) if isinstance(stars, str) else stars
    return col.isNotNull() & col.between(1, 5)
