"""Registering crawled tables in Spark's catalog.

Each crawled table is registered twice:

- in ``<database>_raw``, an external ``text`` or ``csv`` table of whole lines over
  the table's folder (its location);
- in ``<database>``, a view with the table's name and inferred schema, which
  keeps only the crawler's records (csv lines with the header's cell count,
  complete JSON objects) and converts them to the inferred types. Where the folder
  also holds other tables or unknown files, the view keeps the lines of the table's
  own files by a semi-join with ``<database>_raw.crawled_files``, the files that the
  latest crawl found, so file names stay in tables.

So a scan by name returns exactly the records the crawl counted, whatever
columns a query selects, and the format, location and schema all come from
the catalog. Dropping either entry never deletes files.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecrawl.functions.cells import json_object_test
from lakecrawl.operators.discovery import file_name
from lakecrawl.operators.inference import quote_name
from lakecrawl.plans.crawl import CrawlResult
from lakecrawl.session import work_dir

RAW_SUFFIX = "_raw"
#: Reader options that give each line of a CSV file but its first as one text column.
WHOLE_LINES = {"header": "true", "sep": "\x01\x02", "quote": "", "escape": "", "maxCharsPerColumn": "-1"}


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def shared_folders(files: DataFrame) -> DataFrame:
    """Folders whose files belong to several tables, or to one and none."""
    table = F.coalesce(F.col("table_name"), F.lit("\u0000unknown"))
    return files.groupBy("folder").agg(F.min(table).alias("first"), F.max(table).alias("last")).where("first <> last").select("folder")


def table_definitions(result: CrawlResult) -> list[dict]:
    """Per table: name, format, folder, DDL schema, whether its folder is shared, and the
    statistics to record. One entry per table and column reaches the driver.

    Tables with two columns of one name, ignoring case, are left out: no query
    could tell these columns apart."""
    cols = result.columns.groupBy("table_name").agg(
        F.sort_array(F.collect_list(F.struct("position", "column_name", "sql_type"))).alias("cols")
    )
    rows = (
        result.tables.select("table_name", "classification", "folder", "record_count", "avg_record_size", "file_count", "header")
        .join(cols, "table_name", "left")
        .join(shared_folders(result.files).withColumn("shared", F.lit(True)), "folder", "left")
        .collect()
    )
    out = []
    for r in rows:
        if len({c.column_name.lower() for c in r.cols or []}) < len(r.cols or []):
            continue
        schema = ", ".join(f"{quote_name(c.column_name)} {c.sql_type}" for c in (r.cols or []))
        out.append(dict(
            table_name=r.table_name, classification=r.classification, folder=r.folder, schema=schema,
            shared=bool(r.shared), record_count=r.record_count, avg_record_size=r.avg_record_size,
            cols=r.cols or [], header=r.header,
        ))
    return out


def _view_sql(d: dict, raw: str, crawled: str) -> str:
    cols = d["cols"]
    if d["shared"]:
        # The names in _metadata are encoded as in a URL, but with plus signs as they are.
        raw = f"(SELECT value FROM {raw} WHERE url_decode(replace(_metadata.file_name, '+', '%2B')) IN (SELECT file_name FROM {crawled} WHERE table_name = {_lit(d['table_name'])}))"
    if d["classification"] == "csv":
        n = len(d["header"].split(","))
        exprs = ", ".join(
            f"try_cast(nullif(_c[{c.position - 1}], '') AS {c.sql_type}) AS {quote_name(c.column_name)}" for c in cols
        )
        return (
            f"SELECT {exprs} FROM (SELECT split(value, ',', -1) AS _c FROM {raw}) "
            f"WHERE size(_c) = {n}"
        )
    struct = "struct<" + ",".join(f"{quote_name(c.column_name)}:{c.sql_type}" for c in cols) + ">"
    exprs = ", ".join(f"_r.{quote_name(c.column_name)} AS {quote_name(c.column_name)}" for c in cols)
    return (
        f"SELECT {exprs} FROM (SELECT from_json(value, {_lit(struct)}) AS _r FROM {raw} "
        f"WHERE {json_object_test('value')})"
    )


def definition(d: dict, location: str) -> str:
    """A fingerprint of what a registration reads: location, header, schema."""
    import hashlib

    text = "\n".join([location, str(d["shared"]), d["header"] or "", d["schema"]])
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def _create_unlisted(spark: SparkSession, database: str, table: str, definition: str, location: str) -> None:
    """Create an external table without listing its folder.

    ``CREATE TABLE`` lists all files and forgets them, though the first scan lists them again
    and keeps them for later scans. So the table is defined over no files, and copied with
    its real location.
    """
    empty = f"{quote_name(database)}.{quote_name(f'{table}_{uuid.uuid4().hex[:12]}')}"
    spark.sql(f"CREATE TABLE {empty} {definition} LOCATION {_lit(work_dir(spark, 'no-files'))}")
    spark.sql(f"CREATE TABLE {quote_name(database)}.{quote_name(table)} LIKE {empty} LOCATION {_lit(location)}")
    spark.sql(f"DROP TABLE {empty}")


def _create(spark: SparkSession, database: str, d: dict, root: str, updated_at: str) -> None:
    csv = d["classification"] == "csv"
    options = {"lineSep": "\n"} | (WHOLE_LINES if csv else {"wholetext": "false"})
    opts = ", ".join(f"{quote_name(k)} {_lit(v)}" for k, v in options.items())
    props = {
        "classification": d["classification"],
        "record_count": str(d["record_count"]),
        "avg_record_size": "" if d["avg_record_size"] is None else repr(d["avg_record_size"]),
        "delimiter": "," if d["classification"] == "csv" else "",
        "has_header": "true" if d["classification"] == "csv" else "",
        "updated_at": updated_at,
        "deprecated": "false",
    }
    location = f"{root.rstrip('/')}/{d['folder']}"
    props["definition"] = definition(d, location)
    tprops = ", ".join(f"{_lit(k)} = {_lit(v)}" for k, v in props.items())
    raw = f"{quote_name(database + RAW_SUFFIX)}.{quote_name(d['table_name'])}"
    spark.sql(f"DROP TABLE IF EXISTS {raw}")
    _create_unlisted(spark, database + RAW_SUFFIX, d["table_name"], f"(value string) USING {'csv' if csv else 'text'} OPTIONS ({opts})", location)
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_name(database)}.{quote_name(d['table_name'])} TBLPROPERTIES ({tprops}) AS {_view_sql(d, raw, crawled_files(database))}"
    )


def crawled_files(database: str) -> str:
    """The name of the table of files that the latest crawl found in shared folders."""
    return f"{quote_name(database + RAW_SUFFIX)}.crawled_files"


def _register_files(spark: SparkSession, result: CrawlResult, database: str) -> None:
    """Write which table each file of a shared folder belongs to, and point the catalog to it."""
    files = result.files.where("table_name IS NOT NULL").join(shared_folders(result.files), "folder", "left_semi")
    out = work_dir(spark, "crawled-files")
    files.select("table_name", file_name(F.col("path")).alias("file_name")).write.parquet(out)
    spark.sql(f"DROP TABLE IF EXISTS {crawled_files(database)}")
    spark.sql(f"CREATE TABLE {crawled_files(database)} (table_name string, file_name string) USING parquet LOCATION {_lit(out)}")


def register_crawl(
    spark: SparkSession,
    result: CrawlResult,
    database: str,
    root: str,
    replace: set[str] | None = None,
    deprecate: set[str] | None = None,
) -> DataFrame:
    """Register or update the crawl's tables in ``database``.

    A table already registered is left as it is unless named in ``replace``
    or its definition (location, header, schema) differs from the
    crawl's, in which case it is registered again; files are never touched. A table
    that returns loses its deprecated mark. Tables named in ``deprecate`` stay registered and are
    marked ``deprecated`` in their properties. Safe to rerun. Returns
    ``(table_name, updated_at)`` for every table of the database.
    """
    replace = replace or set()
    deprecate = deprecate or set()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database + RAW_SUFFIX)}")
    _register_files(spark, result, database)
    now = datetime.now(timezone.utc).replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")
    existing = {t.name for t in spark.catalog.listTables(database) if not t.isTemporary}
    for d in table_definitions(result):
        name = d["table_name"]
        stale = False
        if name in existing:
            props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {quote_name(database)}.{quote_name(name)}").collect()}
            stale = props.get("definition") != definition(d, f"{root.rstrip('/')}/{d['folder']}")
        if name in existing and (name in replace or stale):
            spark.sql(f"DROP VIEW {quote_name(database)}.{quote_name(name)}")
            existing.discard(name)
        if name not in existing:
            _create(spark, database, d, root, now)
        elif props.get("deprecated") == "true" and name not in deprecate:
            spark.sql(
                f"ALTER VIEW {quote_name(database)}.{quote_name(name)} SET TBLPROPERTIES ('deprecated' = 'false', 'updated_at' = {_lit(now)})"
            )
    marked = {r.table_name for r in catalog_tables(spark, database).where("deprecated").collect()} if deprecate else set()
    for name in (deprecate & existing) - marked:
        spark.sql(
            f"ALTER VIEW {quote_name(database)}.{quote_name(name)} SET TBLPROPERTIES ('deprecated' = 'true', 'updated_at' = {_lit(now)})"
        )
    return catalog_tables(spark, database)


def catalog_tables(spark: SparkSession, database: str) -> DataFrame:
    """``(table_name, updated_at, deprecated)`` read from the tables' properties."""
    rows = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary:
            continue
        props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {quote_name(database)}.{quote_name(t.name)}").collect()}
        rows.append((t.name, props.get("updated_at"), props.get("deprecated") == "true"))
    df = spark.createDataFrame(rows, "table_name string, updated_at string, deprecated boolean")
    return df.withColumn("updated_at", F.to_timestamp("updated_at"))


def register_files_table(
    spark: SparkSession, database: str, table: str, fmt: str, location: str, schema_ddl: str,
    options: dict[str, str] | None = None, replace: bool = True,
) -> None:
    """Register an external ``csv`` or ``json`` table over a folder of files
    (at any depth) with a fixed schema and reader options."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}")
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(database)}.{quote_name(table)}")
    opts = {"recursiveFileLookup": "true"}
    opts.update(options or {})
    text = ", ".join(f"{quote_name(k)} {_lit(v)}" for k, v in opts.items())
    _create_unlisted(spark, database, table, f"({schema_ddl}) USING {fmt} OPTIONS ({text})", location)


def schema_ddl(fields) -> str:
    """A DDL column list from ``(name, spark_type_name)`` pairs."""
    return ", ".join(f"{quote_name(n)} {t}" for n, t in fields)
