"""Datasets whose files lie in partition folders, ``<dataset>/<key>=<value>/...``, in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecrawl.operators.discovery import data_files
from lakecrawl.operators.inference import assemble_columns, merge_summaries, quote_name
from lakecrawl.plans.crawl import crawl_files
from lakecrawl.sinks.csv import CSV_READ_OPTIONS
from lakecrawl.sources.text_files import list_tree, read_lines

PARTITIONED = r"^(.*?)/([^/=]+=[^/]*(?:/[^/=]+=[^/]*)*)$"


def partitioned_files(listing: DataFrame) -> DataFrame:
    """Data files in partition folders with their ``table_name`` (the dataset's folder, ``/``
    as ``_``), ``location`` (that folder) and ``partition`` (the folders below it)."""
    files = data_files(listing).where(F.col("folder").rlike(PARTITIONED))
    place = F.regexp_extract("folder", PARTITIONED, 1)
    return files.withColumns({"table_name": F.lower(F.regexp_replace(place, "/", "_")), "location": place, "partition": F.regexp_extract("folder", PARTITIONED, 2)})


def crawl_partitions(spark: SparkSession, root: str, state: str, database: str, previous: str | None = None) -> DataFrame:
    """Register one table per partitioned dataset under ``root``; return its partitions.

    ``previous`` is the ``state`` folder of the crawl before. Then only new and changed
    files are opened and new partitions are added; a table is defined anew only if its
    columns have changed. The result has table_name, partition (as the folders are named) and
    ``found_in_run``, the crawl that found the partition first.

    Folder names become text columns, null for Hive's name of a missing value. The
    csv files of a dataset have to share one header, and its folders the same keys.
    """
    list_tree(spark, root).write.parquet(f"{state}/listing")
    files = partitioned_files(spark.read.parquet(f"{state}/listing"))
    places, fresh, earlier = files.select("path", "etag", "table_name", "location", "partition"), files, None
    run = 1
    if previous:
        earlier = {name: spark.read.parquet(f"{previous}/{name}") for name in ("files", "partitions")}
        run = (earlier["partitions"].agg(F.max("run")).first()[0] or 0) + 1
        fresh = files.join(earlier["files"], ["path", "etag"], "left_anti")
    read_lines(spark, root, fresh).write.parquet(f"{state}/lines")
    read = crawl_files(fresh.select("path", "etag", "size_bytes", "modified_at"), spark.read.parquet(f"{state}/lines")).select("path", "etag", "classification", "fields")
    found = places.select("table_name", "partition").distinct().select("*", F.lit(run).alias("found_in_run"), F.lit(run).alias("run"))
    if earlier:
        read = read.unionByName(earlier["files"].join(places, ["path", "etag"], "left_semi"))
        before = earlier["partitions"].select("table_name", "partition", F.col("found_in_run").alias("first"))
        found = found.join(before, ["table_name", "partition"], "left").withColumn("found_in_run", F.coalesce("first", "found_in_run")).drop("first")
    for name, part in (("files", read), ("partitions", found)):
        part.write.parquet(f"{state}/{name}")

    tables = spark.read.parquet(f"{state}/files").where("classification <> 'unknown'").join(places, ["path", "etag"])
    columns: dict[str, list] = {}
    for row in assemble_columns(merge_summaries(tables).collect()):
        columns.setdefault(row[0], []).append(row)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}")
    for t in tables.groupBy("table_name", "location", "classification").agg(F.min("partition").alias("partition")).collect():
        keys = [folder.split("=", 1)[0] for folder in t.partition.split("/")]
        _register(spark, f"{quote_name(database)}.{quote_name(t.table_name)}", t.classification, f"{root.rstrip('/')}/{t.location}", sorted(columns[t.table_name], key=lambda c: c[1]), keys)
    return spark.read.parquet(f"{state}/partitions").drop("run")


def _register(spark: SparkSession, name: str, kind: str, location: str, columns: list, keys: list[str]) -> None:
    """Define a table unless it has these columns already, and add the partitions it lacks."""
    text = lambda value: "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    schema = ", ".join([*(f"{quote_name(c[2])} {c[4]}" for c in columns), *(f"{quote_name(k)} string" for k in keys)])
    known = spark.catalog.tableExists(name) and {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    if not known or known.get("columns_and_place") != f"{schema} {location}":
        options = ", ".join(f"{text(k)} {text(str(v))}" for k, v in (CSV_READ_OPTIONS if kind == "csv" else {"mode": "PERMISSIVE"}).items())
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING {kind} OPTIONS ({options}) PARTITIONED BY ({', '.join(map(quote_name, keys))}) "
            f"LOCATION {text(location)} TBLPROPERTIES ('columns_and_place' = {text(f'{schema} {location}')})"
        )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def count_partitions(spark: SparkSession, database: str, found: DataFrame) -> DataFrame:
    """``found`` with each partition's values joined by ``/`` and its rows as the table gives them."""
    missing, counts = "__HIVE_DEFAULT_PARTITION__", spark.createDataFrame([], "table_name string, values string, n_rows long")
    for t in found.groupBy("table_name").agg(F.min("partition").alias("partition")).collect():
        keys = [folder.split("=", 1)[0] for folder in t.partition.split("/")]
        rows = spark.table(f"{quote_name(database)}.{quote_name(t.table_name)}").groupBy(*map(quote_name, keys)).agg(F.count(F.lit(1)).alias("n_rows"))
        values = F.concat_ws("/", *[F.coalesce(quote_name(k), F.lit(missing)) for k in keys])
        counts = counts.unionByName(rows.select(F.lit(t.table_name).alias("table_name"), values.alias("values"), "n_rows"))
    values = F.array_join(F.transform(F.split("partition", "/"), lambda folder: F.url_decode(F.replace(F.substring_index(folder, "=", -1), F.lit("+"), F.lit("%2B")))), "/")
    named = found.withColumn("values", values).join(counts, ["table_name", "values"], "left")
    return named.select("table_name", F.when(F.col("values") != missing, F.col("values")).alias("partition"), "found_in_run", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
