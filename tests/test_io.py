import uuid

from pyspark.sql import types as T

from placerank.session import shared_dir
from placerank.sources.csv import read_csv_named, read_csv_positional, read_csv_typed, write_csv, write_quoted_csv
from placerank.sources.jsonl import read_json_lines, write_json_lines
from placerank.sources.ratings import parse_rating_lines

# Made-up text with the characters that break naive CSV handling.
TRICKY = [(" lead, trail ", 'say "hi"\nnext line', "ünï 北京 🍕"), ("", None, "x")]
SCHEMA = "a string, b string, c string"


def _dir(spark, name):
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def test_quoted_csv_round_trip_single_file(spark):
    path = _dir(spark, "quoted")
    write_quoted_csv(spark.createDataFrame(TRICKY, SCHEMA), path, single_file=True)
    back = read_csv_named(spark, path, ["a", "b", "c"]).collect()
    assert [tuple(r)[:3] for r in back] == [TRICKY[0], ("", "", "x")]
    assert not any(r["surplus"] for r in back)
    assert len(spark.read.text(path).inputFiles()) == 1


def test_header_csv_round_trip_keeps_nulls_and_empty_text(spark):
    path = _dir(spark, "header")
    df = spark.createDataFrame(TRICKY, SCHEMA)
    write_csv(df, path)
    back = read_csv_typed(spark, path, T._parse_datatype_string(SCHEMA)).collect()
    assert sorted(map(tuple, back), key=str) == sorted(TRICKY, key=str)


def test_named_csv_pads_short_and_flags_long_records(spark):
    path = _dir(spark, "named")
    spark.createDataFrame([("a,b",), ("a,b,c,d",), ('"x,1",y,z',)], "value string").coalesce(1).write.text(path)
    got = sorted(map(tuple, read_csv_named(spark, path, ["p", "q", "r"]).collect()), key=str)
    assert got == sorted([("a", "b", None, False), ("a", "b", "c", True), ("x,1", "y", "z", False)], key=str)


def test_positional_csv_projects_and_types(spark):
    path = _dir(spark, "positional")
    spark.createDataFrame([(' id1 ,"4.5",x,"a,b"',), ('id2,bad,x,',)], "value string").coalesce(1).write.text(path)
    got = read_csv_positional(spark, path, {"business_id": 0, "stars": 1, "text": 3}, {"stars": "double"})
    assert sorted(map(tuple, got.collect())) == [("id1", 4.5, "a,b"), ("id2", None, None)]


def test_json_lines_keep_explicit_nulls_and_flag_bad_lines(spark):
    path = _dir(spark, "jsonl")
    write_json_lines(spark.createDataFrame(TRICKY, SCHEMA), path)
    texts = [r["value"] for r in spark.read.text(path).collect()]
    assert all('"b":' in t for t in texts)
    bad = _dir(spark, "bad")
    spark.createDataFrame([('{"a":"x","b":1}',), ("{trunc",), ("",), ("[1]",)], "value string") \
        .coalesce(1).write.text(bad)
    rows = read_json_lines(spark, bad, T.StructType([T.StructField("a", T.StringType())])).collect()
    assert sorted(((r["a"], r["corrupt_record"]) for r in rows), key=str) == sorted(
        [("x", None), (None, "{trunc"), (None, "[1]")], key=str)


def test_rating_lines_set_bad_lines_aside(spark):
    lines = spark.createDataFrame([("1::2::4.0::86400000",), ("1::3::0",), ("1::4::5.0::",), ("x::1::2",),
                                   ("1::2",), ("1::2::3::4::5",), ("99999999999::1::1",)], "value string")
    good, bad = parse_rating_lines(lines)
    assert sorted(map(tuple, good.collect())) == [(1, 2, 4.0, 86400000), (1, 3, 0.0, None), (1, 4, 5.0, None)]
    assert bad.count() == 4
