"""CSV readers and writers that round-trip any text.

Fields may hold the delimiter, quotes, newlines, outer blanks and any
Unicode.  Quotes inside a field are doubled (``escape='"'``), whitespace is
never trimmed on either side, and files are read in multi-line mode so a
quoted newline stays inside its field.  A null is written as an empty
unquoted field and reads back as null; empty text is written as ``""`` and
reads back as empty text.  (With every field quoted, a null is written as
``""`` too and so reads back as empty text.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placerank.functions.numbers import parse_double, parse_long

_COMMON = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
           "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "encoding": "UTF-8"}

RECORD_COLUMN = "_record"


# Spark compares every field with ``nullValue`` when reading; a value that
# never occurs keeps a quoted empty field as empty text, while an unquoted
# empty field still reads as null.
_NO_NULL_TEXT = "\u0000"


def _reader(spark: SparkSession, schema: T.StructType, header: bool):
    return spark.read.options(**_COMMON).option("header", str(header).lower()) \
        .option("nullValue", _NO_NULL_TEXT).option("mode", "PERMISSIVE").schema(schema)


def read_csv_named(spark: SparkSession, path: str, names: list[str], header: bool = False) -> DataFrame:
    """Read CSV under ``names`` (all strings).

    Short records pad with null.  A record with more fields, empty ones
    included, keeps the named ones and gets ``surplus = true``.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in [*names, RECORD_COLUMN]])
    df = _reader(spark, schema, header).option("columnNameOfCorruptRecord", RECORD_COLUMN).csv(path)
    # Spark hands over the text of records that have too few or too many fields; commas outside quotes tell which.
    commas = F.regexp_count(F.regexp_replace(RECORD_COLUMN, '"[^"]*"', ""), F.lit(","))
    # Spark refuses to read that text alone; a look at a named column, always true, lets any filter or count use ``surplus``.
    named = F.coalesce(F.length(names[0]), F.lit(0)) >= 0
    return df.select(*names, (F.coalesce(commas >= len(names), F.lit(False)) & named).alias("surplus"))


def read_csv_positional(spark: SparkSession, path: str, layout: dict[str, int],
                        types: dict[str, str] | None = None, header: bool = False,
                        trim: tuple[str, ...] = ("business_id",)) -> DataFrame:
    """Read headerless CSV and project columns by zero-based position.

    ``layout`` maps a column name to its position; ``types`` gives target
    types for some of them (``double`` or a whole-number type; text that is no plain number becomes null).  Only
    positions up to the largest one in the layout are declared, and the
    reader parses only the projected ones.
    """
    width = max(layout.values()) + 1
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    df = _reader(spark, schema, header).csv(path)
    cols = []
    for name, pos in layout.items():
        c = F.col(f"_c{pos}")
        if name in trim:
            c = F.trim(c)
        if types and name in types:
            c = parse_double(c) if types[name] == "double" else parse_long(c, types[name])
        cols.append(c.alias(name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """Write CSV with a header in every part file and quotes only where needed."""
    (df.write.mode(mode).options(**_COMMON).option("header", str(header).lower())
     .option("quoteAll", "false").csv(path))


def write_quoted_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write every field quoted, no header; one part file when ``single_file``.

    A single file funnels the whole output through one task, so it is meant
    for small outputs handed to tools that want one file.  Only the writing
    runs in that task, not what computes ``df``.
    """
    out = df.repartition(1) if single_file else df
    (out.write.mode(mode).options(**_COMMON).option("header", "false")
     .option("quoteAll", "true").csv(path))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read CSV written by :func:`write_csv` back under a declared schema."""
    return _reader(spark, schema, header).csv(path)
