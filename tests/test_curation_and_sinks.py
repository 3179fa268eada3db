import pytest
from lakecrawl.operators.quality import always_null_columns, file_row_counts
from lakecrawl.session import work_dir
from lakecrawl.sinks.csv import read_csv, write_csv


def test_always_null_columns(spark):
    df = spark.createDataFrame([(1, None, [], None), (2, None, None, None)], "a int, b string, c array<string>, d struct<x:int>")
    assert sorted(tuple(r) for r in always_null_columns(df).collect()) == [("b", 2), ("d", 4)]


def test_csv_round_trip_keeps_text(spark):
    # Made-up text with the characters a CSV dialect must protect.
    rows = [(' lead and trail ', 'say "hi", then\nleave', 1.0e-7), (None, None, None), ("é,ü", "x\r\ny", 12345678.9)]
    df = spark.createDataFrame(rows, "a string, b string, c double")
    out = work_dir(spark, "round-trip-test")
    write_csv(df, out, mode="overwrite")
    back = read_csv(spark, out, df.schema, multi_line=True)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))



def test_csv_round_trip_keeps_empty_string(spark):
    df = spark.createDataFrame([("", 1)], "a string, b int")
    out = work_dir(spark, "round-trip-empty")
    write_csv(df, out, mode="overwrite")
    assert read_csv(spark, out, df.schema).first().a == ""
