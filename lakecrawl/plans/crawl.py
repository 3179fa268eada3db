"""The crawler: listing + lines -> files, tables and columns, then the catalog.

A crawl yields these DataFrames, saved as Parquet so the next crawl can reuse
them:

- ``files``: one row per data file version with its folder, size, time, class,
  header, table and record figures, and in ``fields`` the inference summary of
  each column path;
- ``tables``: one row per table with location, counts and sizes.

Columns come from merging the summaries per table. Re-crawls compare two such
results; an incremental re-crawl only reads lines of new or changed versions.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecrawl.functions.cells import is_json_object
from lakecrawl.operators.discovery import data_files, group_parts_by_header, with_class
from lakecrawl.operators.inference import SUMMARY_COLUMNS, assemble_columns, csv_fields, digest_lines, json_file_summaries, merge_summaries

FILE_COLUMNS = [
    "path", "etag", "folder", "size_bytes", "modified_at", "classification", "header",
    "record_count", "line_count", "header_bytes", "fields",
]
FIELDS = "array<struct<col_path:array<string>,position:int,kinds:array<string>,min_int:bigint,max_int:bigint>>"


@dataclass
class CrawlResult:
    files: DataFrame
    tables: DataFrame
    columns: DataFrame
    #: Tables that only earlier crawls found, as they were when last seen.
    gone_tables: DataFrame | None = None
    gone_columns: DataFrame | None = None

    PARTS = ("files", "tables", "columns", "gone_tables", "gone_columns")

    def __post_init__(self):
        self.gone_tables = self.tables.where("false") if self.gone_tables is None else self.gone_tables
        self.gone_columns = self.columns.where("false") if self.gone_columns is None else self.gone_columns

    def known(self) -> tuple[DataFrame, DataFrame]:
        """Tables and columns of this crawl and of those that have gone since earlier ones."""
        return self.tables.unionByName(self.gone_tables), self.columns.unionByName(self.gone_columns)

    def remember(self, previous: "CrawlResult") -> None:
        """Keep what ``previous`` knew of tables that this crawl didn't find."""
        self.gone_tables, self.gone_columns = (old.join(self.tables, "table_name", "left_anti") for old in previous.known())

    def save(self, path: str) -> None:
        """Write the result as Parquet under ``path`` (replacing what is there)."""
        for name in self.PARTS:
            getattr(self, name).write.mode("overwrite").parquet(f"{path}/{name}")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "CrawlResult":
        return CrawlResult(*[spark.read.parquet(f"{path}/{n}") for n in CrawlResult.PARTS])


def crawl_files(listing: DataFrame, lines: DataFrame, infer: tuple[str, ...] = ("csv", "json")) -> DataFrame:
    """Classify the data files of a listing, count their records and summarise the values
    of those whose class is in ``infer``.

    The result has one row per file version, independent of how files are grouped into
    tables, so it can be saved and reused. Lines are summed up where they are read, and only
    what was found in each file is shuffled.
    """
    files = with_class(data_files(listing).join(digest_lines(lines, "csv" in infer), ["path", "etag"], "left"))
    is_csv, is_json = F.col("classification") == "csv", F.col("classification") == "json"
    records = F.filter("shapes", lambda shape: shape["cells"] == F.size(F.split("header", ",", -1)))
    fields = F.when(is_csv, csv_fields(F.col("header"), records)) if "csv" in infer else F.lit(None).cast(FIELDS)
    if "json" in infer:
        found = json_file_summaries(lines.where(is_json_object("line"))).groupBy("path", "etag").agg(F.collect_list(F.struct(*SUMMARY_COLUMNS[2:])).alias("json_fields"))
        files = files.join(found, ["path", "etag"], "left")
        fields = F.when(is_json, F.col("json_fields")).otherwise(fields)
    n_records = F.when(is_csv, F.aggregate(records, F.lit(0).cast("bigint"), lambda n, shape: n + shape["records"])).when(is_json, F.col("object_count"))
    return files.select(
        "path", "etag", "folder", "size_bytes", "modified_at", "classification", "header",
        F.coalesce(n_records, F.lit(0)).cast("bigint").alias("record_count"),
        F.when(is_csv | is_json, F.col("line_count")).otherwise(0).cast("bigint").alias("line_count"),
        F.when(is_csv, F.least(F.octet_length(F.col("header")) + 1, F.col("size_bytes"))).otherwise(F.lit(0)).cast("bigint").alias("header_bytes"),
        fields.alias("fields"),
    )


def count_tables(files: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Group files into tables: the files with their ``table_name``, and each table's figures."""
    grouped = group_parts_by_header(files, root)
    tables = grouped.filter(F.col("table_name").isNotNull()).groupBy("table_name").agg(
        F.first("classification").alias("classification"),
        F.concat(F.first("folder"), F.lit("/")).alias("location"),
        F.count(F.lit(1)).alias("file_count"),
        F.sum("record_count").cast("bigint").alias("record_count"),
        F.sum(F.col("size_bytes") - F.col("header_bytes")).alias("data_bytes"),
        F.first("header").alias("header"),
        F.first("folder").alias("folder"),
    )
    average = F.when(F.col("record_count") > 0, F.col("data_bytes") / F.col("record_count"))
    return grouped, tables.withColumn("avg_record_size", average.cast("double"))


def build_tables(spark: SparkSession, files: DataFrame, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Group files into tables and derive each table's figures and schema.

    Returns ``(files_with_tables, tables, columns)``. Only the merged schema
    rows (one per table column) are collected to assemble type names.
    """
    grouped, tables = count_tables(files, root)
    merged = merge_summaries(grouped.filter(F.col("table_name").isNotNull())).collect()
    column_rows = assemble_columns(merged)
    columns = spark.createDataFrame(
        column_rows, "table_name string, position int, column_name string, data_type string, sql_type string"
    )
    counts = columns.groupBy("table_name").agg(F.count(F.lit(1)).cast("int").alias("column_count"))
    tables = tables.join(counts, "table_name", "left").withColumn(
        "column_count", F.coalesce(F.col("column_count"), F.lit(0))
    )
    return grouped, tables, columns


def crawl(spark: SparkSession, listing: DataFrame, lines: DataFrame, root: str = "landing") -> CrawlResult:
    """Crawl one listing: find datasets, classify files, group parts by header,
    count records and infer each table's schema."""
    files = crawl_files(listing, lines).persist()
    grouped, tables, columns = build_tables(spark, files, root)
    return CrawlResult(grouped.select(*FILE_COLUMNS, "table_name"), tables, columns)


def crawl_incremental(
    spark: SparkSession, previous: CrawlResult, listing: DataFrame, lines: DataFrame, root: str = "landing"
) -> CrawlResult:
    """Re-crawl reusing a saved result: only file versions absent from it are
    read from ``lines``; vanished files are dropped; the rest keep their saved
    class, header, record figures and summaries. The outcome equals a full
    crawl of ``listing``.
    """
    current = data_files(listing).select("path", "etag", "size_bytes", "modified_at")
    old_files = previous.files.select(*FILE_COLUMNS)
    kept = old_files.join(current.select("path", "etag"), ["path", "etag"], "left_semi")
    fresh = current.join(old_files.select("path", "etag"), ["path", "etag"], "left_anti")
    fresh_lines = lines.join(fresh.select("path", "etag"), ["path", "etag"], "left_semi")
    files = kept.unionByName(crawl_files(fresh, fresh_lines)).persist()
    grouped, tables, columns = build_tables(spark, files, root)
    return CrawlResult(grouped.select(*FILE_COLUMNS, "table_name"), tables, columns)


def crawl_report(result: CrawlResult) -> DataFrame:
    """One row per table: class, location, files, records, average size, columns."""
    return result.tables.select(
        "table_name", "classification", "location",
        F.col("file_count").cast("bigint"), F.col("record_count").cast("bigint"),
        F.col("avg_record_size").cast("double"), F.col("column_count").cast("int"),
    )
