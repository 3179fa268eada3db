"""CSV output: one dialect for writing and reading back.

UTF-8, comma-delimited, a header in every file, quotes doubled inside quoted
cells, null as an empty unquoted cell, an empty string as ``""`` and no
trimming. Cells holding the delimiter, a quote or a line break are quoted, so
multi-line text survives when read back with ``multi_line=True``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: Only an unquoted empty cell is null when read, so no text may stand for null.
CSV_READ_OPTIONS = {
    "nullValue": "\x00null\x00",
    "emptyValue": "",
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as CSV files under ``path``.

    ``append`` adds files beside earlier ones (a rerun duplicates rows), while
    ``overwrite`` replaces the folder as a whole. Spark's commit protocol only
    publishes a job's files once every task has succeeded, so a stopped run
    leaves no partial output for the next one to read.
    """
    writer = df.write.mode(mode).options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    multi_line: bool = False,
    check_header: bool = True,
    mode: str = "FAILFAST",
    **options: str,
) -> DataFrame:
    """Read CSV files written by :func:`write_csv` with a fixed schema.

    With ``check_header`` each file's header must name the schema's columns in
    order (ignoring case); otherwise the read fails instead of putting values in
    the wrong columns.
    """
    reader = (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .option("enforceSchema", str(not check_header).lower())
        .option("mode", mode)
        .options(**options)
    )
    return reader.csv(path)


def rename_dotted(df: DataFrame, sep: str = "_") -> DataFrame:
    """Replace dots in column names, e.g. ``geo_location.lat`` -> ``geo_location_lat``."""
    return df.select(*[F.col(f"`{c}`").alias(c.replace(".", sep)) for c in df.columns])
