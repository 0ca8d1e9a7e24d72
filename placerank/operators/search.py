"""Searching businesses by typed terms and by category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placerank.functions.text import category_text, clean_term, contains_term
from placerank.schemas import RESTAURANT_KIND


def search_condition(food: str = "", city: str = "", state: str = "",
                     kind: str = RESTAURANT_KIND, categories: str = "categories",
                     city_col: str = "city", state_col: str = "state") -> Column:
    """Row test of a restaurant search.

    Categories (joined by ';'), city and state are lower-cased and must
    contain the trimmed, lower-cased terms; an empty term matches anything,
    a null value fails a non-empty term.
    """
    cats = F.lower(category_text(categories))
    return (contains_term(cats, clean_term(kind))
            & contains_term(cats, clean_term(food))
            & contains_term(F.lower(F.col(city_col)), clean_term(city))
            & contains_term(F.lower(F.col(state_col)), clean_term(state)))


def search_businesses(businesses: DataFrame, food: str = "", city: str = "", state: str = "",
                      kind: str = RESTAURANT_KIND) -> DataFrame:
    """Businesses of ``kind`` whose categories, city and state contain the terms, ignoring case."""
    return businesses.where(search_condition(food, city, state, kind))


def clean_term_col(col: Column | str) -> Column:
    """Column form of :func:`clean_term`: outer blanks removed, lower case, null as ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(F.trim(c)), F.lit(""))


def filter_category(df: DataFrame, category: str = "", categories: str = "categories") -> DataFrame:
    """Rows whose category text contains ``category`` case-sensitively; '' keeps all.

    Works on an array column (joined by ';') or on category text.
    """
    if category == "":
        return df
    field = df.schema[categories].dataType.typeName()
    text = category_text(categories) if field == "array" else F.col(categories)
    return df.where(contains_term(text, category))
