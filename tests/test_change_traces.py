"""Schema changes traced to files, on lines made up for the test."""

import json

from pyspark.sql.types import DataType
from lakecrawl.operators.inference import value_fits
from lakecrawl.plans import reports
from lakecrawl.plans.crawl import crawl

LISTING = "path string, etag string, size_bytes long, modified_at timestamp"


def crawled(spark, files):
    rows = [(path, etag, n, line) for (path, etag), lines in files.items() for n, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "path string, etag string, line_no long, line string")
    return crawl(spark, spark.createDataFrame([(*f, 9, None) for f in files], LISTING), lines, "in"), lines


def test_values_fit_types_as_inferred():
    fits = lambda kind, value: value_fits(DataType.fromDDL(kind), value)
    assert fits("double", 1) and fits("bigint", 1) and fits("int", None) and fits("array<string>", [1, "a"]) and fits("array<int>", [])
    assert not fits("int", 2**31) and not fits("bigint", 2**63) and fits("double", 2**63) and not fits("string", 1) and not fits("int", True)
    assert fits("struct<a:int,b:int>", {"a": 1}) and not fits("struct<a:int>", {"a": 1, "b": None})


def test_every_change_is_traced_once(spark, tables_dir):
    changes = {(r.table_name, r.column_name, r.change) for r in reports.detect_schema_changes(spark, tables_dir).collect()}
    traced = reports.trace_schema_changes(spark, tables_dir).collect()
    assert changes and {tuple(r)[:3] for r in traced} == changes
    assert len({(r.table_name, r.column_name, r.path) for r in traced}) == len(traced)
    assert all((r.path is None) == (r.change == "removed") == (r.n_records == 0) for r in traced)
