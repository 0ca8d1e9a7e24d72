"""Odd input, made up for these tests, through the readers and decoders."""

import contextlib
import io

from pyspark.sql import functions as F

from placerank.functions.json import is_one_object
from placerank.functions.numbers import parse_double
from placerank.operators.nested import discover_columns
from placerank.operators.typed import typed_tips
from placerank.sources.csv import read_csv_named, read_csv_positional
from placerank.operators.messages import decode_to_text, rankable_records
from placerank.sources.jsonl import parse_json_lines
from placerank.sources.ratings import parse_rating_lines


def test_only_one_whole_object_counts(spark):
    cases = {'{"a":1}': True, '\t\n {"a":{"b":[1]}} ': True, "{}": True, '{"a":1} trailing': False, '{"a":1}{"b":2}': False,
             '{"a":1},"x":{"b":2}': False, "[1]": False, '{"a":': False, "null": False, "": False, "1": False}
    df = spark.createDataFrame([*cases.items(), (None, False)], "text string, want boolean")
    assert df.where(is_one_object(F.col("text")) != F.col("want")).collect() == []


def test_a_mismatched_value_is_null_alone(spark):
    lines = ['{"stars":"4.5","name":"a","tags":["x"]}', '{"stars":"many","name":"b"}', "", "  ", '{"stars":1} more']
    df = parse_json_lines(spark.createDataFrame([(x,) for x in lines], "value string"),
                          spark.createDataFrame([], "stars double, name string, tags array<string>").schema)
    assert [tuple(r) for r in df.collect()] == [(4.5, "a", ["x"], None), (None, "b", None, None), (None, None, None, "  "),
                                                (None, None, None, '{"stars":1} more')]


def test_text_fields_take_numbers_as_written(spark):
    df = parse_json_lines(spark.createDataFrame([('{"a":4.50,"b":[1e2,"3"],"c":7.0,"d":"say \\"1.0\\", 2"}',)], "value string"),
                          spark.createDataFrame([], "a string, b string, c double, d string").schema)
    assert tuple(df.first()) == ("4.50", '[1e2,"3"]', 7.0, 'say "1.0", 2', None)


def test_only_decimals_are_numbers(spark):
    cases = {"4.5": 4.5, " -1 ": -1.0, "1e2": 100.0, "36f": None, "4.5d": None, "Infinity": None, "1e999": None, "NaN": float("nan"), "": None, "x": None}
    df = spark.createDataFrame(list(cases.items()), "text string, want double")
    assert df.where(~parse_double("text").eqNullSafe(F.col("want"))).collect() == []


def test_rating_lines_and_csv_fields_take_only_plain_numbers(spark, tmp_path):
    lines = ["1::2::4.5::7", "1::2::0", "1::2::4.5d", "1::2::Infinity", "1::2::1e999", "1::2.0::4", "1::2::4::7L", "1::2", ""]
    good, bad = parse_rating_lines(spark.createDataFrame([(x,) for x in lines], "value string"))
    assert [tuple(r) for r in good.collect()] == [(1, 2, 4.5, 7), (1, 2, 0.0, None)] and bad.count() == 7
    (tmp_path / "a.csv").write_text("4.5d,12\n4.5,1.0\nInfinity,7L\n-1e2,\n")
    rows = read_csv_positional(spark, str(tmp_path / "a.csv"), {"stars": 0, "n": 1}, {"stars": "double", "n": "bigint"})
    assert [tuple(r) for r in rows.collect()] == [(None, 12), (4.5, None), (None, None), (-100.0, None)]


def test_surplus_fields_can_be_filtered_and_counted_alone(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n"x,y",b,c\na\n"a\nb",,\n,\n')
    rows = read_csv_named(spark, str(tmp_path / "a.csv"), ["first", "second"])
    assert (rows.where("surplus").count(), rows.where("not surplus").count(), rows.count()) == (2, 3, 5)
    assert rows.groupBy("surplus").count().count() == 2


def test_all_white_space_is_trimmed(spark):
    row = typed_tips(spark.createDataFrame([("\tu ", " t ", "b\n", 1, "\t2015-01-02\r")],
                                           "user_id string, text string, business_id string, likes long, date string")).first()
    assert (row["user_id"], row["text"], row["business_id"], str(row["tip_date"])) == ("u", " t ", "b", "2015-01-02")


def test_paths_of_any_depth(spark):
    line = '{"k":' * 70 + "1" + "}" * 70
    assert discover_columns(spark.createDataFrame([(1, line)], "line_no long, line string")).first()["path"] == ".".join("k" * 70)


def test_filters_on_message_fields_do_not_parse_the_message_again(spark):
    rows = spark.createDataFrame([('{"Business_Id":"a","stars":4.50,"latitude":"1","longitude":2}',)], "msg_value string")
    found = rankable_records(decode_to_text(rows, keep=()))
    assert [(r["business_id"], r["stars"], r["longitude"]) for r in found.collect()] == [("a", 4.5, 2.0)]
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        found.explain("simple")
    assert buffer.getvalue().count("from_json") <= 8
