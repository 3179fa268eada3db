from pyspark.sql import functions as F

from lakecrawl.functions.casts import safe_cast
from lakecrawl.functions.cells import cell_kind, is_json_object
from lakecrawl.functions.json_text import array_to_json
from lakecrawl.functions.times import parse_iso_local, parse_us_12_hour


def test_narrowing_never_wraps(spark):
    df = spark.createDataFrame([(32767,), (32768,), (65535,), (-1,), (None,)], "v bigint")
    got = [r[0] for r in df.select(safe_cast(F.col("v"), "smallint")).collect()]
    assert got == [32767, None, None, -1, None]


def test_strict_narrowing_fails(spark):
    import pytest

    df = spark.createDataFrame([(70000,)], "v bigint")
    with pytest.raises(Exception):
        df.select(safe_cast(F.col("v"), "smallint", on_error="fail")).collect()


def test_arrays_to_compact_json(spark):
    df = spark.createDataFrame([(["p", "q, r"],), (["p", None],), ([],), (None,), (["é", 'a"b'],)], "a array<string>")
    got = [r[0] for r in df.select(array_to_json(F.col("a"))).collect()]
    assert got == ['["p","q, r"]', '["p",null]', "[]", None, '["é","a\\"b"]']


def test_cell_kinds(spark):
    cells = ["", "1", "-12", "1.5", "-0.25", "1d", " 5", "2016-02-08T00:00:00", "99999999999999999999", "---"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(cell_kind(F.col("c"))).collect()]
    assert got == [0, 1, 1, 2, 2, 3, 3, 3, 2, 3]


def test_json_object_lines(spark):
    lines = ['{"a": 1}', '{"a": 1, "b"', "[1, 2]", "", '{"a": {"b": [1]}}', '{"a":1} x', "null"]
    df = spark.createDataFrame([(x,) for x in lines], "l string")
    got = [r[0] for r in df.select(is_json_object("l")).collect()]
    assert got == [True, False, False, False, True, False, False]


def test_reading_times(spark):
    df = spark.createDataFrame(
        [("2016-02-08T00:15:00", "02/08/2016 12:15:00 AM"), ("2016-02-08T13:00:00", "02/08/2016 01:00:00 PM"),
         ("2016-02-30T00:00:00", "bad"), ("2016-02-08T12:00:00", "02/08/2016 12:00:00 PM")],
        "r string, d string",
    )
    out = df.select(parse_iso_local(F.col("r")).alias("r"), parse_us_12_hour(F.col("d")).alias("d")).collect()
    assert out[0].r == out[0].d
    assert out[1].r == out[1].d and out[1].d.hour == 13
    assert out[2].r is None and out[2].d is None
    assert out[3].d.hour == 12
