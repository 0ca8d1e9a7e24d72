"""Search terms and category text.

Search terms are matched as plain substrings, never as patterns, so a term
such as ``las vegas`` matches ``North Las Vegas`` and ``Bars`` matches
``Sushi Bars``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\r\n"

# Separator placed between category names when a category list is read as text.
CATEGORY_SEPARATOR = ";"


def clean_term(term: str | None) -> str:
    """Normalise a typed search term: outer blanks removed, lower case."""
    return (term or "").strip().lower()


def category_text(categories: Column | str) -> Column:
    """Categories joined by ';' in stored order (null list gives null)."""
    return F.array_join(F.col(categories) if isinstance(categories, str) else categories,
                        CATEGORY_SEPARATOR)


def contains_term(value: Column, term: str) -> Column:
    """Plain substring test of a constant term; an empty term matches every value, null included."""
    if term == "":
        return F.lit(True)
    return F.coalesce(F.instr(value, term) > 0, F.lit(False))


def contains_term_col(value: Column, term: Column) -> Column:
    """Substring test where the term is itself a column (per-row search terms)."""
    return (term == F.lit("")) | F.coalesce(F.instr(value, term) > 0, F.lit(False))


def strip(text: Column | str) -> Column:
    """Text without white space around it."""
    return F.trim(F.col(text) if isinstance(text, str) else text, F.lit(WHITE_SPACE))
