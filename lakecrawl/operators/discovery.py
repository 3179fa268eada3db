"""Dataset discovery over an object listing: data files, folders, classes, tables.

Inputs are an object listing ``(path, etag, size_bytes, modified_at)`` and the
files' text lines ``(path, etag, line_no, line)``. Everything here is a
projection, a join on ``(path, etag)`` or a small aggregation per folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def file_name(path: Column) -> Column:
    """The text after the last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parent_folder(path: Column) -> Column:
    """The text before the last ``/``."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def data_files(listing: DataFrame) -> DataFrame:
    """Objects that hold data: non-empty, not a folder marker, and not named
    like a job marker or hidden file (``_SUCCESS``, ``.keep``)."""
    name = file_name(F.col("path"))
    return listing.filter(
        (F.col("size_bytes") > 0)
        & ~F.col("path").endswith("/")
        & ~name.startswith("_")
        & ~name.startswith(".")
    ).withColumn("folder", parent_folder(F.col("path")))


def discover_datasets(files: DataFrame) -> DataFrame:
    """One row per folder directly holding data files: ``(folder, n_files, n_bytes)``.

    Nested folders are their own rows and do not add to their parents.
    """
    return data_files(files).groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").cast("bigint").alias("n_bytes")
    )


def classify(first_line: Column) -> Column:
    """``json`` if line 1 starts with ``{``, else ``csv`` if it holds a comma,
    else ``unknown``; file names play no part."""
    return (
        F.when(first_line.startswith("{"), F.lit("json"))
        .when(first_line.contains(","), F.lit("csv"))
        .otherwise(F.lit("unknown"))
    )


def classify_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data files with ``classification`` and ``header`` (line 1 of csv files).

    Line 1 is the row numbered 1 of each file version, so a file read in
    several pieces still has exactly one first line. The join is on the file
    version, and only first lines take part: one row per file.
    """
    first = lines.filter(F.col("line_no") == 1).select("path", "etag", F.col("line").alias("first_line"))
    return with_class(data_files(files).join(first, ["path", "etag"], "left"))


def with_class(files: DataFrame) -> DataFrame:
    """Files with ``classification`` and ``header``, from their ``first_line``."""
    cls = F.when(F.col("first_line").isNull(), F.lit("unknown")).otherwise(classify(F.col("first_line")))
    return files.withColumn("classification", cls).withColumn(
        "header", F.when(F.col("classification") == "csv", F.col("first_line"))
    )


def table_name_for(folder: Column, root: str) -> Column:
    """``<root>_`` plus the folder below ``<root>/`` with ``/`` as ``_``."""
    rel = F.when(folder.startswith(root + "/"), folder.substr(len(root) + 2, 1 << 30)).otherwise(F.lit(None))
    return F.when(folder == root, F.lit(root)).otherwise(
        F.concat(F.lit(root + "_"), F.regexp_replace(F.coalesce(rel, folder), "/", "_"))
    )


def group_parts_by_header(classified: DataFrame, root: str = "landing") -> DataFrame:
    """Assign each csv or json data file to a table.

    A table is the csv files of one folder with byte-identical line 1, or all
    json files of one folder. Its name comes from the folder; in a folder with
    several tables the first 8 hex digits of the md5 of line 1 (csv) or of the
    text ``json`` are added. Headers differing only in case or column order
    are different tables, so their values never mix. Unknown files get null.
    The per-folder table count is a window over one row per table, never
    over the files.
    """
    keyed = classified.withColumn(
        "table_key",
        F.when(F.col("classification") == "csv", F.col("header")).when(
            F.col("classification") == "json", F.lit("json")
        ),
    )
    tables = keyed.filter(F.col("table_key").isNotNull()).select("folder", "table_key").distinct()
    per_folder = Window.partitionBy("folder")
    tables = tables.withColumn("n_tables", F.count(F.lit(1)).over(per_folder))
    base = table_name_for(F.col("folder"), root)
    tables = tables.withColumn(
        "table_name",
        F.when(F.col("n_tables") > 1, F.concat(base, F.lit("_"), F.substring(F.md5(F.col("table_key")), 1, 8))).otherwise(base),
    )
    return keyed.join(tables.select("folder", "table_key", "table_name"), ["folder", "table_key"], "left").drop("table_key")


def header_names(header: Column) -> Column:
    """The comma-separated cells of a header, each lower-cased, in order."""
    return F.transform(F.split(header, ",", -1), lambda c: F.lower(c))


def lowercase_headers(classified: DataFrame) -> DataFrame:
    """One row per distinct csv header: lower-cased names, whether two names
    collide after lower-casing, and how many files carry it."""
    csv = classified.filter(F.col("classification") == "csv")
    per_header = csv.groupBy("header").agg(F.count(F.lit(1)).alias("file_count"))
    names = header_names(F.col("header"))
    return per_header.select(
        "header",
        names.alias("column_names"),
        (F.size(F.array_distinct(names)) < F.size(names)).alias("collision"),
        F.col("file_count").cast("bigint"),
    )
