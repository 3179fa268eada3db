"""Nested records as flat tables: a parent, and a child table for each array."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def _fields(schema: StructType, kind: type) -> list:
    return [f for f in schema.fields if isinstance(f.dataType, kind)]


def write_nested(records: DataFrame, out: str) -> None:
    """Write ``records`` as ``<out>/parent`` and ``<out>/<array column>``.

    Each record gets a ``record_id``. The parent holds the scalar columns, each struct's
    fields as ``<struct>_<field>`` with ``<struct>_given`` (false for a null struct), and
    ``<array>_size`` (null for a null array). A child row is an element with its record and
    its ``position`` from 1. :func:`read_nested` puts the records together again.

    Records are numbered in a table written first, from which all others are made, so a
    task that runs again gives the same numbers.
    """
    spark, schema = records.sparkSession, records.schema
    numbered = f"{out}/numbered"
    records.select(F.monotonically_increasing_id().alias("record_id"), "*").write.parquet(numbered)
    rows = spark.read.parquet(numbered)
    parent = [F.col("record_id")]
    for f in schema.fields:
        if isinstance(f.dataType, StructType):
            parent.append(F.col(f.name).isNotNull().alias(f"{f.name}_given"))
            parent += [F.col(f.name)[inner].alias(f"{f.name}_{inner}") for inner in f.dataType.names]
        elif isinstance(f.dataType, ArrayType):
            parent.append(F.when(F.col(f.name).isNotNull(), F.size(f.name)).alias(f"{f.name}_size"))
        else:
            parent.append(F.col(f.name))
    rows.select(*parent).write.parquet(f"{out}/parent")
    for f in _fields(schema, ArrayType):
        elements = rows.select("record_id", F.posexplode(f.name).alias("position", "value"))
        elements.select("record_id", (F.col("position") + 1).alias("position"), "value").write.parquet(f"{out}/{f.name}")


def read_elements(spark: SparkSession, out: str, arrays: list[str], keep: list[str]) -> DataFrame:
    """Every element of the named text arrays beside columns of its parent row."""
    parts = [spark.read.parquet(f"{out}/{a}").select("record_id", F.lit(a).alias("array_name"), "position", "value") for a in arrays]
    parent = spark.read.parquet(f"{out}/parent").select("record_id", *keep)
    return parent.join(functools.reduce(DataFrame.unionByName, parts), "record_id").select("record_id", *keep, "array_name", "position", "value")


def read_nested(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The records that :func:`write_nested` wrote, nested as in ``schema``."""
    rows = spark.read.parquet(f"{out}/parent")
    for f in _fields(schema, ArrayType):
        child = spark.read.parquet(f"{out}/{f.name}").groupBy("record_id").agg(F.sort_array(F.collect_list(F.struct("position", "value")))["value"].alias(f.name))
        rows = rows.join(child, "record_id", "left")
        rows = rows.withColumn(f.name, F.when(F.col(f"{f.name}_size") == 0, F.array().cast(f.dataType)).otherwise(F.col(f.name)))
    for f in _fields(schema, StructType):
        inner = F.struct(*[F.col(f"{f.name}_{i}").alias(i) for i in f.dataType.names])
        rows = rows.withColumn(f.name, F.when(F.col(f"{f.name}_given"), inner))
    return rows.select(*schema.names)
