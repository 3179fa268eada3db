"""Partitioned folders in the catalog, on rows made up for the test."""

from pyspark.sql import functions as F

from lakecrawl.plans.partitions import count_partitions, crawl_partitions

SCHEMA = "id long, v string, day string, kind string"


def write(spark, rows, root):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").partitionBy("day", "kind").option("header", "true").csv(f"{root}/deep/sales")


def test_new_partitions_join_the_table(spark, tmp_path):
    root, states = str(tmp_path / "in"), [str(tmp_path / f"crawl{i}") for i in range(4)]
    write(spark, [(1, "1", "2020-01-01", "a b+c"), (2, "2", "2020-01-01", None), (2, "2", "2020-01-01", None)], root)
    crawl_partitions(spark, root, states[0], "by_day")
    assert spark.table("by_day.deep_sales").schema["v"].dataType.simpleString() == "bigint"
    write(spark, [(3, "2.5", "2020-01-02", "x:y"), (4, "3", "2020-01-01", "a b+c")], root)
    found = crawl_partitions(spark, root, states[1], "by_day", states[0])
    opened = spark.read.parquet(f"{states[1]}/lines").where("line_no > 1").select(F.substring_index("line", ",", 1).alias("id")).collect()
    assert sorted(r.id for r in opened) == ["3", "4"]
    rows = {(r.id, r.v, r.day, r.kind) for r in spark.table("by_day.deep_sales").collect()}
    assert rows == {(1, 1.0, "2020-01-01", "a b+c"), (2, 2.0, "2020-01-01", None), (3, 2.5, "2020-01-02", "x:y"), (4, 3.0, "2020-01-01", "a b+c")}
    counted = {(r.partition, r.found_in_run, r.n_rows) for r in count_partitions(spark, "by_day", found).collect()}
    assert counted == {("2020-01-01/a b+c", 1, 2), ("2020-01-01/__HIVE_DEFAULT_PARTITION__", 1, 2), ("2020-01-02/x:y", 2, 1)}
    again = crawl_partitions(spark, root, states[2], "by_day", states[1])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, found.collect()))
    spark.sql("DROP DATABASE by_day CASCADE")


def test_folder_without_partitions_gives_nothing(spark, tmp_path):
    spark.createDataFrame([(1, "a,b")], "id long, v string").write.csv(str(tmp_path / "in" / "flat"))
    found = crawl_partitions(spark, str(tmp_path / "in"), str(tmp_path / "crawl"), "flat")
    assert found.count() == count_partitions(spark, "flat", found).count() == 0
    spark.sql("DROP DATABASE flat CASCADE")
