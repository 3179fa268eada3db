from pyspark.sql import functions as F

from lakecrawl.functions.cells import is_json_object
from lakecrawl.operators.history import daily_weather, record_history
from lakecrawl.operators.inference import json_file_summaries


def test_history_keeps_runs_and_returning_versions(spark):
    rows = [("f1", 1, "a"), ("f1", 1, "a"), ("f2", 1, "a"), ("f3", 1, "b"), ("f4", 1, "a"), ("f2", 2, None), ("f4", 2, None)]
    found = record_history(spark.createDataFrame(rows, "source_file string, id int, v string"), "id").collect()
    assert {tuple(r) for r in found} == {(1, "a", "f1", "f3"), (1, "b", "f3", "f4"), (1, "a", "f4", None), (2, None, "f2", None)}
    assert len(found) == 4


def test_daily_weather_counts_last_file_once(spark):
    t = "2020-01-02T00:%02d:00"
    rows = [
        ("a", "s", t % 0, 1.0, 9.0, 5.0, 1, "N"), ("b", "s", t % 0, 2.0, 8.0, 4.0, 2, " sw"), ("b", "s", t % 0, 2.0, 8.0, 4.0, 2, " sw"),
        ("a", "s", t % 15, 3.0, None, 6.0, None, "---"), ("a", "s", t % 30, None, 7.0, None, 3, "E"),
    ]
    schema = "source_file string, station_id string, rowid string, lowtemp double, hitemp double, tempout double, rain long, winddir string"
    assert [tuple(r) for r in daily_weather(spark.createDataFrame(rows, schema)).collect()] == [("s", "2020-01-02", 3, 2.0, 8.0, 5.0, 5, "E")]


def test_only_one_complete_object_is_json(spark):
    lines = {'{"a":1}': True, '{"a":{"b":[1]}} \t': True, "{}": True, '{"a":1}{"b":2}': False, '{"a":1}}': False, '{"a":1} x}': False, "[1]": False, '{"a":1': False, "": False, '{"a":1},{"b":2}': False}
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r.line: r.ok for r in df.select("line", is_json_object("line").alias("ok")).collect()} == lines


def test_deep_objects_are_summarised_to_the_end(spark):
    line = '{"k":' * 40 + "1" + "}" * 40
    found = json_file_summaries(spark.createDataFrame([("p", "e", line)], "path string, etag string, line string"))
    assert found.agg(F.max(F.size("col_path"))).first()[0] == 40
