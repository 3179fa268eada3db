"""Object listings: differences between crawls, prefix listings and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecrawl.operators.discovery import file_name


def diff_listings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Paths added, removed or changed (by etag) between two listings."""
    o = old.select("path", F.col("etag").alias("old_etag"), F.col("size_bytes").alias("old_size"))
    n = new.select("path", F.col("etag").alias("new_etag"), F.col("size_bytes").alias("new_size"))
    j = o.join(n, "path", "full_outer")
    change = (
        F.when(F.col("old_etag").isNull(), F.lit("added"))
        .when(F.col("new_etag").isNull(), F.lit("removed"))
        .when(F.col("old_etag") != F.col("new_etag"), F.lit("changed"))
    )
    return j.select("path", change.alias("change"), "old_etag", "new_etag", "old_size", "new_size").filter(
        F.col("change").isNotNull()
    )


def list_prefix(listing: DataFrame, prefix: str) -> DataFrame:
    """Objects under ``prefix`` at any depth, without the folder marker itself.
    The ``startswith`` filter is pushed down to the listing's Parquet scan."""
    return listing.filter(F.col("path").startswith(prefix) & (F.col("path") != prefix)).select(
        "path", "size_bytes", "modified_at"
    )


def route_by_name(files: DataFrame, rules: list[tuple[int, str, str]]) -> DataFrame:
    """Tag each file with the dataset of the first rule whose pattern occurs in
    its name (case-sensitive), or null. ``rules`` are ``(order, pattern,
    dataset)``; they become one chained ``CASE`` expression, so routing is a
    projection with no join or shuffle."""
    name = file_name(F.col("path"))
    expr = None
    for _, pattern, dataset in sorted(rules):
        cond = name.contains(pattern)
        expr = F.when(cond, F.lit(dataset)) if expr is None else expr.when(cond, F.lit(dataset))
    dataset_col = expr.otherwise(F.lit(None).cast("string")) if expr is not None else F.lit(None).cast("string")
    return files.withColumn("dataset", dataset_col)
