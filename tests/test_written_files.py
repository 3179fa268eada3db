"""Files that are written one per input, and tables over many folders."""

from pathlib import Path

from pyspark.sql import functions as F

from lakecrawl.plans.catalog import register_files_table
from lakecrawl.sinks.csv import read_csv
from lakecrawl.sinks.files import source_of_file, write_file_per_input


def test_each_input_gives_one_file_and_many_share_a_folder(spark, tmp_path):
    # Made-up names with characters that paths treat specially.
    names = [f"in/{i}.csv" for i in range(40)] + ["in/a b+c%20é=.csv", "_hidden", None]
    rows = [(name, f'"{i}", é', None if i % 2 else "", i) for i in range(3) for name in names]
    df = spark.createDataFrame(rows, "source string, `a,b` string, empty string, n int")
    out = str(tmp_path / "out")
    for mode, times in (("append", 1), ("overwrite", 1), ("append", 2)):
        write_file_per_input(df, out, "source", mode)
        files = [p for p in Path(out).rglob("*.csv")]
        assert len(files) == times * len(names) and len({p.parent for p in files}) <= 8 * times
        path = F.col("_metadata.file_path")
        back = read_csv(spark, out, "`a,b` string, empty string, n int", recursiveFileLookup="true").select(source_of_file(path, "source"), "*")
        assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, rows * times))


def test_a_table_is_registered_without_listing_its_files(spark, tmp_path):
    for i in range(40):
        (tmp_path / "in" / str(i)).mkdir(parents=True)
        (tmp_path / "in" / str(i) / "part").write_text(f"n\n{i}\n")
    jobs = lambda: len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    before = jobs()
    register_files_table(spark, "unlisted", "numbers", "csv", str(tmp_path / "in"), "n int", {"header": "true"})
    assert jobs() == before
    assert sorted(r.n for r in spark.table("unlisted.numbers").collect()) == list(range(40))
    assert [t.name for t in spark.catalog.listTables("unlisted")] == ["numbers"]
