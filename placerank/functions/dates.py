"""Strict calendar dates from text and their epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placerank.functions.text import strip

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MILLIS_PER_DAY = 86_400_000


def strict_date(text: Column | str) -> Column:
    """Trimmed text read strictly as yyyy-MM-dd with a valid calendar date, else null."""
    col = strip(text)
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def epoch_millis(date: Column | str) -> Column:
    """Epoch milliseconds of a date at 00:00 UTC (null stays null)."""
    col = F.col(date) if isinstance(date, str) else date
    return F.unix_date(col).cast("bigint") * F.lit(MILLIS_PER_DAY)
