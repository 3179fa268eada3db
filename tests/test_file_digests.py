"""What a crawl finds in each file without shuffling its lines, on lines made up for the test."""

import pyarrow as pa

from lakecrawl.functions.cells import cell_kind, cell_kinds
from lakecrawl.operators.inference import digest_lines


def test_cells_have_the_same_kind_in_spark_and_in_arrow(spark):
    cells = ["", " ", "0", "-7", "+7", " 5", "5 ", "5\r", "5\r\n", "5\r\r", "5\x85", "5 ", "1.5\r", "1.5", "1.", ".5", "1d", "1e3", "-", "٣",
             "9223372036854775807", "9223372036854775808", "-9223372036854775808", "-9223372036854775809", "0" * 30 + "1", "x", "5"]
    rows = spark.createDataFrame(list(enumerate(cells)), "i int, cell string")
    assert cell_kinds(pa.array(cells)).tolist() == [r.kind for r in rows.select("i", cell_kind(rows.cell).alias("kind")).orderBy("i").collect()]


def test_each_task_gives_one_row_per_file_with_its_shapes(spark):
    lines = [("a", 1, "id,rain"), ("a", 2, "1,"), ("a", 3, "2,1.5"), ("a", 4, "cut"), ("b", 1, '{"k": 1}'), ("b", 2, '{"k": "x,y"}'), ("b", 3, '{"k"'), ("a", 5, "3,4"), ("a", 6, None)]
    table = spark.createDataFrame([(path, "1", n, line) for path, n, line in lines], "path string, etag string, line_no long, line string").coalesce(1)
    plan = digest_lines(table)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("MapInArrow") and "Join" not in plan
    found = {r.path: r for r in digest_lines(table).collect()}
    assert (found["a"].first_line, found["a"].line_count, found["b"].first_line, found["b"].line_count, found["b"].object_count) == ("id,rain", 6, '{"k": 1}', 3, 2)
    assert {s.cells: (s.records, s.kinds) for s in found["a"].shapes} == {2: (3, [1, 2]), 1: (1, [3])} and found["b"].shapes == []
