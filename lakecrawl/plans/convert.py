"""Conversion jobs: catalog table -> column mapping -> CSV folder.

A job runs under a name (shown as the Spark job group) and is committed, by
appending a row to its run history, only after its output is written. Spark's
file commit protocol publishes a write's files only when every task has
finished, so a failed run leaves nothing behind for readers.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from lakecrawl.functions.casts import spark_type_name
from lakecrawl.operators.mapping import MappingEntry, apply_mapping, default_mapping
from lakecrawl.sinks.csv import read_csv, write_csv
from lakecrawl.sources.catalog import scan_catalog_table


@contextmanager
def named_job(spark: SparkSession, name: str, history: str | None = None):
    """Run a block as job ``name``; on success append ``(job, run_id,
    finished_at)`` to the Parquet run history at ``history``."""
    run_id = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setJobGroup(name, f"{name} run {run_id}")
    try:
        yield run_id
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc.setLocalProperty("spark.job.description", None)
    if history:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        spark.createDataFrame([(name, run_id, now)], "job string, run_id string, finished_at timestamp_ntz").write.mode(
            "append"
        ).parquet(history)


def output_schema(entries: list[MappingEntry]) -> StructType:
    """The CSV output schema of a mapping: target names and types in order."""
    return StructType([
        StructField(e.target_name, _parse_datatype_string(spark_type_name(e.target_type)), True) for e in entries
    ])


def convert_table(
    spark: SparkSession,
    database: str,
    table: str,
    entries: list[MappingEntry] | None,
    out: str,
    mode: str = "append",
    on_error: str = "null",
    job_name: str | None = None,
    history: str | None = None,
) -> None:
    """Read ``database.table`` by name, apply the mapping (or the default
    mapping when ``entries`` is None) and write CSV with a header to ``out``.

    A single stage: scan, projection and write, with no shuffle.
    """
    with named_job(spark, job_name or f"convert-{table}", history):
        df = scan_catalog_table(spark, database, table)
        mapped = default_mapping(df) if entries is None else apply_mapping(df, entries, on_error)
        write_csv(mapped, out, mode=mode)


def read_converted(spark: SparkSession, out: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read a conversion's CSV output back with its output schema."""
    return read_csv(spark, out, schema, multi_line=multi_line)


def default_output_schema(df: DataFrame) -> StructType:
    """The schema the default mapping gives ``df``."""
    return default_mapping(df).schema


def mapping_source_schema(entries: list[MappingEntry]) -> list[tuple[str, str]]:
    """``(name, spark type)`` of the top-level sources of a flat mapping."""
    return [(e.source_path, spark_type_name(e.source_type)) for e in entries]
