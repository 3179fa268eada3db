"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecrawl.session import work_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared scratch folder and read it back.

    Later steps start from the written table, so nothing is computed twice and a
    lost executor costs only the tasks it was running.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_rows(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows chosen by a hash of ``key``, in one partition; all if there are fewer."""
    total = df.count()
    chosen = df if total <= rows else df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(total)) < rows)
    return chosen.repartition(1)
