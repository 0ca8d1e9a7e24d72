"""Newline-delimited JSON: declared-schema reads and null-preserving writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placerank.functions.json import is_one_object, mark_numbers, unmark_numbers

CORRUPT_COLUMN = "corrupt_record"


def parse_object(line: Column, schema: T.StructType) -> tuple[Column, Column]:
    """Parse text as one JSON object under ``schema``.

    Returns (parsed struct, is_object).  Text that is not exactly one JSON
    object (truncated, an array, a scalar, more text behind it) is not an
    object.  A value that does not fit its field's type gives null there alone.
    Text fields take numbers as written.
    """
    text = F.from_json(mark_numbers(line), T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))

    def typed(field: T.StructField) -> Column:
        value = unmark_numbers(text[field.name])
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            return F.from_json(value, field.dataType.simpleString())
        return value.try_cast(field.dataType)

    return F.struct(*[typed(f).alias(f.name) for f in schema.fields]), is_one_object(line)


def with_object(lines: DataFrame, line: str, fields: Sequence[str]) -> DataFrame:
    """``lines`` with the text of each of ``fields`` and ``is_object``, as :func:`parse_object` gives them; all null unless
    the line is one JSON object.

    Every line is parsed once, however often later steps and their filters name a field: they are not moved below the
    generators, where each mention would parse the line again.
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    parsed = lines.select("*", F.explode(F.array(F.from_json(mark_numbers(F.col(line)), schema))).alias("_text"))
    parsed = parsed.select("*", F.explode(F.array(is_one_object(F.col(line)))).alias("is_object"))
    texts = F.struct(*[F.when(F.col("is_object"), unmark_numbers(F.col("_text")[f])).alias(f) for f in fields])
    return parsed.select(*lines.columns, "is_object", F.inline(F.array(texts)))


def parse_json_lines(lines: DataFrame, schema: T.StructType, line: str = "value",
                     corrupt_column: str = CORRUPT_COLUMN, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-empty line: the declared fields, or nulls and the line in ``corrupt_column``."""
    text = F.col(line)
    parsed, is_object = parse_object(text, schema)
    fields = [F.when(is_object, parsed[f.name]).alias(f.name) for f in schema.fields]
    return (lines.where(text.isNotNull() & (text != ""))
            .select(*keep, *fields, F.when(~is_object, text).alias(corrupt_column)))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType,
                    corrupt_column: str = CORRUPT_COLUMN) -> DataFrame:
    """Read one JSON object per line under a declared schema.

    Keys match exactly; absent keys and nulls give null; undeclared keys are
    ignored.  A line that is not one JSON object gives null fields and keeps
    its text in ``corrupt_column``.  Empty lines give no row; every other
    line gives exactly one row.
    """
    return parse_json_lines(spark.read.text(path), schema, "value", corrupt_column)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per row; null fields are written as explicit nulls."""
    df.write.mode(mode).option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path)
