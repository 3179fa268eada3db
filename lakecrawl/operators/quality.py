"""Data-quality reports over typed tables: casts that would fail, null-only
columns, per-file counts, late files and timestamp agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecrawl.functions.casts import fits_smallint
from lakecrawl.functions.times import parse_iso_local, parse_us_12_hour


def narrow_cast_violations(df: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """Rows whose ``column`` is not null and does not fit a smallint: the rows
    that make a strict conversion fail."""
    return df.filter(F.col(column).isNotNull() & ~fits_smallint(F.col(column))).select(*keep, column)


def narrow_to_smallint(df: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """``column`` as given (``<column>_in``) and narrowed to smallint, null
    where it does not fit; never wrapped."""
    return df.select(
        *keep,
        F.col(column).alias(f"{column}_in"),
        F.col(column).try_cast("smallint").alias(column),
    )


def always_null_columns(df: DataFrame) -> DataFrame:
    """``(column_name, position)`` for each column null in every row.

    One pass counts non-null values of every column together; for arrays and
    structs only a null whole value counts as null.
    """
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    stacked = counts.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"c{i}").alias("n"))
                for i, c in enumerate(df.columns)
            ])
        ).alias("s")
    )
    return stacked.filter(F.col("s.n") == 0).select("s.column_name", F.col("s.position").cast("int").alias("position"))


def file_row_counts(df: DataFrame, dataset: str, source_col: str = "source_file") -> DataFrame:
    """Per source file: rows, distinct rows (over all columns) and repeats.

    Rows are first grouped on all columns (hash-partitioned on the whole row,
    so one large file spreads over many tasks), then the per-row counts are
    summed per file with a partial aggregation.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_file = distinct_rows.groupBy(source_col).agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct")
    )
    return per_file.select(
        source_col, F.lit(dataset).alias("dataset"), "n_rows", "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"),
    )


def late_files(df: DataFrame, source_col: str = "source_file", time_col: str = "rowid") -> DataFrame:
    """Files whose earliest reading day is before the day in their name.

    The file day is the eight digits ``yyyymmdd`` after the station id in the
    file name; a reading's day is the date part of its ``rowid``. One
    partial aggregation per file.
    """
    name = F.regexp_extract(F.col(source_col), r"([^/]*)$", 1)
    digits = F.regexp_extract(name, r"^[^-]+-(\d{8})", 1)
    file_day = F.try_make_timestamp_ntz(
        F.substring(digits, 1, 4).try_cast("int"), F.substring(digits, 5, 2).try_cast("int"), F.substring(digits, 7, 2).try_cast("int"),
        F.lit(0), F.lit(0), F.lit(0),
    ).cast("date")
    first = df.groupBy(source_col).agg(F.min(F.substring(F.col(time_col), 1, 10)).alias("first_text"))
    first_day = F.try_make_timestamp_ntz(
        F.substring("first_text", 1, 4).try_cast("int"), F.substring("first_text", 6, 2).try_cast("int"),
        F.substring("first_text", 9, 2).try_cast("int"), F.lit(0), F.lit(0), F.lit(0),
    ).cast("date")
    out = first.select(source_col, file_day.alias("file_day"), first_day.alias("first_reading_day"))
    out = out.withColumn("lag_days", F.datediff("file_day", "first_reading_day").cast("int"))
    return out.filter(F.col("first_reading_day") < F.col("file_day"))


def reading_times(df: DataFrame, keep: list[str]) -> DataFrame:
    """Both text timestamps of a reading as ``timestamp_ntz`` and whether they agree."""
    rowid_ts = parse_iso_local(F.col("rowid"))
    datetime_ts = parse_us_12_hour(F.col("datetime"))
    out = df.select(*keep, rowid_ts.alias("rowid_ts"), datetime_ts.alias("datetime_ts"))
    return out.withColumn(
        "agree",
        F.when(F.col("rowid_ts").isNotNull() & F.col("datetime_ts").isNotNull(), F.col("rowid_ts") == F.col("datetime_ts")),
    )
