"""Inferred types, estimates and schema changes, on file contents made up for the tests."""

from lakecrawl.operators.inference import json_file_summaries
from lakecrawl.operators.stats import estimate_table_stats


def test_json_fields_are_summarised_at_any_depth(spark):
    lines = ['{"b": 1, "a": {"z": 1.0, "y": [{"k": null}, 5]}}', '{"a": null, "b": 12345678901234567890, "c": true}', "{'b': 'lenient'}"]
    found = json_file_summaries(spark.createDataFrame([("p", "e", x) for x in lines], "path string, etag string, line string").repartition(3))
    rows = {".".join(r.col_path): (r.position, set(r.kinds), r.min_int, r.max_int) for r in found.collect()}
    assert rows == {
        "b": (1, {"int", "bigint_overflow"}, 1, 1), "a": (1, {"object", "null"}, None, None), "c": (3, {"boolean"}, None, None),
        "a.z": (1, {"double"}, None, None), "a.y": (2, {"array"}, None, None), "a.y.[]": (0, {"object", "int"}, 5, 5), "a.y.[].k": (1, {"null"}, None, None),
    }


def test_small_tables_are_estimated_exactly_and_large_ones_closely(spark):
    files = spark.createDataFrame([("s", "e", "small", 14), ("l", "e", "large", 4 + 8 * 90_000)], "path string, etag string, table_name string, size_bytes long")
    files = files.selectExpr("*", "'csv' classification", "'a,b' header", "4L header_bytes")
    small = spark.createDataFrame([("s", "e", i, x) for i, x in enumerate(["a,b", "1,2", "3,4", "5"], 1)], "path string, etag string, line_no long, line string")
    large = spark.range(1, 90_002).selectExpr("'l' path", "'e' etag", "id line_no", "if(id = 1, 'a,b', '100,200') line")
    found = {r.table_name: r for r in estimate_table_stats(files, small.unionByName(large), 100_000).collect()}
    assert found["small"].est_record_count == 2
    assert abs(found["large"].est_record_count / 90_000 - 1) < 0.001
