"""Telling single JSON objects from other text, and keeping their numbers as written."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A private-use character that marks strings made from numbers.
_MARK = "\ue000"
# What lies between two numbers (strings are passed over whole), then a number.
_NUMBER = (r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
           r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[\s,\]}]|$)')


def mark_numbers(text: Column) -> Column:
    """JSON text with every number turned into a marked string, which parsers leave as it is."""
    return F.regexp_replace(text, F.lit(_NUMBER), F.lit(f'$1"{_MARK}$2"'))


def unmark_numbers(text: Column) -> Column:
    """Text taken from marked JSON with its numbers as first written."""
    plain = F.regexp_replace(text, F.lit(f'"?{_MARK}([-+.0-9eE]++)"?'), F.lit("$1"))
    return F.when(F.contains(text, F.lit(_MARK)), plain).otherwise(text)


def is_one_object(text: Column) -> Column:
    """True for text that is exactly one JSON object, white space around it allowed; null gives false.

    A parser stops at the end of the first value, so the text is read as a member of a larger object:
    anything after it would break that object or add members to it.
    """
    outer = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end_mark":1}')), "map<string,string>")
    return F.coalesce((F.size(outer) == 2) & F.map_contains_key(outer, "end_mark")
                      & F.element_at(outer, "value").startswith("{")
                      & F.regexp_like(text, F.lit(r"^\s*\{")), F.lit(False))
