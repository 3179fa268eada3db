"""Table statistics: exact from a crawl, or estimated from a part of each file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecrawl.functions.cells import cell_count, is_json_object

#: Bytes of a table that are parsed for an estimate, and neighbouring lines taken together.
SAMPLE_BYTES = 64 << 20
LINES_TOGETHER = 100


def table_stats(tables: DataFrame) -> DataFrame:
    """Exact record count and average record size per table of a crawl.

    The size is the table's bytes without csv header lines (line 1 plus its
    newline, at most the file's size) divided by the records; lines that are
    not records still count in the bytes.
    """
    return tables.select("table_name", "record_count", "avg_record_size")


def estimate_table_stats(files: DataFrame, lines: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """Estimated record count and average record size per table.

    As crawlers do for very large tables, only about ``sample_bytes`` of a table are
    parsed: runs of lines chosen by a hash of their place, so from all over its files.
    Smaller tables are parsed in full. The sample gives bytes per record, which scales
    the table's total data bytes (known from the listing) to a record count.
    ``files`` is a crawl's file table with ``table_name``.
    """
    tagged = files.filter(F.col("table_name").isNotNull()).select(
        "path", "etag", "table_name", "classification",
        F.when(F.col("classification") == "csv", F.size(F.split("header", ",", -1))).alias("n_header"),
        (F.col("size_bytes") - F.col("header_bytes")).alias("data_bytes"),
    )
    totals = tagged.groupBy("table_name").agg(F.sum("data_bytes").alias("data_bytes"))
    shares = totals.select("table_name", F.greatest(F.lit(1), F.floor(F.col("data_bytes") / sample_bytes)).alias("shares"))
    tagged_lines = lines.join(tagged.drop("data_bytes").join(shares, "table_name"), ["path", "etag"])
    first = F.when(F.col("classification") == "json", 1).otherwise(2)
    chosen = F.pmod(F.xxhash64("path", F.floor(F.col("line_no") / LINES_TOGETHER)), F.col("shares")) == 0
    body = tagged_lines.filter((F.col("line_no") >= first) & chosen)
    is_record = F.when(F.col("classification") == "csv", cell_count(F.col("line")) == F.col("n_header")).otherwise(
        is_json_object("line")
    )
    sample = body.groupBy("table_name").agg(
        F.sum(is_record.cast("long")).alias("s_records"),
        F.sum(F.octet_length("line") + 1).alias("s_bytes"),
    )
    out = totals.join(sample, "table_name", "left")
    avg = F.when(F.col("s_records") > 0, F.col("s_bytes") / F.col("s_records"))
    return out.select(
        "table_name",
        F.when(avg.isNotNull(), F.col("data_bytes") / avg).otherwise(F.lit(0.0)).cast("double").alias("est_record_count"),
        avg.cast("double").alias("est_avg_record_size"),
    )
