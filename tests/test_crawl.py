"""Crawler tests on small trees built here; file contents are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from lakecrawl.plans.crawl import crawl, crawl_report

T0 = dt.datetime(2019, 1, 1)


def tree(spark, files):
    """files: {path: text or None (zero bytes)}; lines split on newlines."""
    listing, lines = [], []
    for path, text in files.items():
        data = (text or "").encode("utf-8")
        etag = f"e{abs(hash(text)) % 10**8}"
        listing.append((path, etag, len(data), T0))
        if text:
            body = text[:-1] if text.endswith("\n") else text
            for i, line in enumerate(body.split("\n"), start=1):
                lines.append((path, etag, i, line))
    ls = spark.createDataFrame(listing, "path string, etag string, size_bytes bigint, modified_at timestamp")
    ln = spark.createDataFrame(lines, "path string, etag string, line_no bigint, line string")
    return ls, ln


FILES = {
    "landing/": None,
    "landing/README.txt": "notes only\n",
    "landing/w/a.csv-part0": "A,B,C\n1,x,2.5\n2,y,3\n",
    "landing/w/a.csv-part1": "A,B,C\n3,z,-1\n4,cut\n",
    "landing/w/b.csv-part0": "B,A,C\n7,1,2\n",
    "landing/w/_SUCCESS": None,
    "landing/w/empty.csv": "A,B,C\n",
    "landing/deep/x/y/n.csv": "k,v\n1,\n",
    "landing/j/one.json": '{"id": 1, "geo": {"lat": 1.5, "lon": 2}, "tags": ["a"], "n": null}\n'
                          '{"id": 5000000000, "geo": null, "tags": [], "n": null, "extra": "x"}\n{"id": 3, "ge\n',
}


@pytest.fixture(scope="module")
def result(spark):
    ls, ln = tree(spark, FILES)
    return crawl(spark, ls, ln, "landing"), ls, ln


def test_tables_and_names(result):
    res, _, _ = result
    rows = {r.table_name: r for r in crawl_report(res).collect()}
    names = sorted(rows)
    assert "landing_deep_x_y" in names and "landing_j" in names
    w = [n for n in names if n.startswith("landing_w_")]
    assert len(w) == 2 and all(len(n) == len("landing_w_") + 8 for n in w)
    std = [rows[n] for n in w if rows[n].file_count == 3][0]
    assert std.record_count == 3 and std.column_count == 3 and std.location == "landing/w/"
    assert rows["landing_j"].record_count == 2 and rows["landing_j"].column_count == 5


def test_csv_and_json_types(result):
    res, _, _ = result
    cols = {(r.table_name, r.column_name): r.data_type for r in res.columns.collect()}
    std = [t for (t, c) in cols if t.startswith("landing_w_") and c == "a"]
    types = {c: cols[(t, c)] for (t, c) in cols if t in std}
    assert types["a"] == "bigint" and types["b"] == "string" and types["c"] == "double"
    assert cols[("landing_deep_x_y", "v")] == "string"
    assert cols[("landing_j", "id")] == "bigint"
    assert cols[("landing_j", "geo")] == "struct<lat:double,lon:int>"
    assert cols[("landing_j", "tags")] == "array<string>"
    assert cols[("landing_j", "n")] == "string"
    order = [r.column_name for r in res.columns.filter("table_name = 'landing_j'").orderBy("position").collect()]
    assert order == ["id", "geo", "tags", "n", "extra"]


def test_average_record_size_excludes_headers(result):
    res, _, _ = result
    std = res.tables.filter(F.col("file_count") == 3).first()
    body = len("1,x,2.5\n2,y,3\n") + len("3,z,-1\n4,cut\n") + 0
    assert std.avg_record_size == pytest.approx(body / 3)
