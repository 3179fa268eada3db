"""Output layouts and manifests: one file per input, partitioned folders, and
listings of what a job wrote."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlparse

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecrawl.sinks.csv import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, write_csv

#: Stands in a file's name for a source that is null, as in Spark's own partition folders.
NO_SOURCE = "__HIVE_DEFAULT_PARTITION__"
#: The signs that Spark escapes in the names of partition folders.
ESCAPED = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""


def write_file_per_input(df: DataFrame, path: str, source_col: str, mode: str = "append") -> None:
    """Write ``df`` so that each value of ``source_col`` gives exactly one CSV file.

    Rows are hash-partitioned and sorted by the source, so each source's rows follow one
    another in one task, which writes their file ``<source_col>=<source, URL-encoded>.csv``;
    :func:`source_of_file` gives the source back. Many files share a folder, since a folder for
    each would cost far more than the rows. A source with no rows gives no file. The size of
    one output equals the size of its input file, which bounds the task.

    The run's folder is hidden from readers until all its files are complete.
    """
    run = uuid.uuid4().hex[:12]
    # Without rows this writes no file, but an overwritten folder is emptied as for any other output.
    write_csv(df.where("false"), path, mode=mode, partition_by=[source_col])
    store, base = open_store(path)
    name = F.concat(F.lit(f"{source_col}="), F.coalesce(F.url_encode(F.col(source_col).cast("string")), F.lit(NO_SOURCE)))
    _write_named(df, f"{path}/_{run}", [source_col], name, lambda name, task: (f"{task:05d}", f"{name}.csv"))
    store.move(f"{base}/_{run}", f"{base}/run-{run}")


def write_partitions(df: DataFrame, path: str, keys: list[str]) -> None:
    """Write ``df`` as CSV below ``path``, a new folder, in partition folders ``<key>=<value>/...``.

    Folders are named as Spark names them. Each gets one file, written by the task that has its
    rows, so one key's rows spread over as many tasks as it has folders. Spark's own writer
    moves every file on the driver when it commits; here ``path`` appears by one move once
    all files are complete.
    """
    def place(values: str, task: int) -> tuple[str, str]:
        escaped = [re.sub(ESCAPED, lambda sign: f"%{ord(sign[0]):02X}", value) or NO_SOURCE for value in values.split("\0")]
        return "/".join(f"{key}={value}" for key, value in zip(keys, escaped)), "part-00000.csv"

    values = F.concat_ws("\0", *[F.coalesce(F.col(key).cast("string"), F.lit("")) for key in keys])
    store, base = open_store(path)
    hidden = f"_{uuid.uuid4().hex[:12]}"
    _write_named(df, f"{path.rpartition('/')[0]}/{hidden}", keys, values, place)
    store.move(f"{base.rpartition('/')[0]}/{hidden}", base)


def partition_value(path: str, key: str) -> Column:
    """The value that the folder ``<key>=<value>`` in the column ``path`` stands for."""
    value = F.regexp_extract(path, f"(?:^|/){key}=([^/]*)/", 1)
    return F.when(value != NO_SOURCE, F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B"))))


def _write_named(df: DataFrame, root: str, keys: list[str], name: Column, place: Callable[[str, int], tuple[str, str]]) -> None:
    """Write the rows of each ``name`` as one CSV file without the ``keys``; ``place`` gives its
    folder below ``root`` and its own name from ``name`` and the task's number."""
    cells = [c for c in df.columns if c not in keys]
    options = {k: v for k, v in CSV_WRITE_OPTIONS.items() if k not in ("header", "encoding", "lineSep")}
    line = lambda values: F.to_csv(F.struct(*values), options).alias("line")
    header = df.sparkSession.range(1).select(line([F.lit(c).alias(c) for c in cells])).first().line
    store, base = open_store(root)
    store.create_dir(base)

    def write(batches):
        store, base = open_store(root)
        task = TaskContext.get().partitionId()
        current, made, file = None, None, None
        for batch in batches:
            for name, rows in groupby(zip(*(column.to_pylist() for column in batch.columns)), itemgetter(0)):
                if name != current:
                    if file:
                        file.close()
                    folder, own = place(name, task)
                    if folder != made:
                        store.create_dir(f"{base}/{folder}")
                    current, made, file = name, folder, store.open_output_stream(f"{base}/{folder}/{own}")
                    file.write(f"{header}\n".encode())
                file.write("".join(f"{text}\n" for _, text in rows).encode())
        if file:
            file.close()
        yield from ()

    rows = df.select(name.alias("name"), line([F.col(f"`{c}`") for c in cells])).repartition("name").sortWithinPartitions("name")
    rows.mapInArrow(write, "name string").write.format("noop").mode("overwrite").save()


def source_of_file(file_path: Column, source_col: str) -> Column:
    """The source whose rows :func:`write_file_per_input` wrote to a file; null if it had none."""
    name = F.regexp_extract(F.url_decode(file_path), f"/{source_col}=([^/]*)[.]csv$", 1)
    return F.when(name != NO_SOURCE, F.url_decode(name))


def open_store(root: str):
    """The file system that holds ``root``, and the path of ``root`` in it."""
    from pyarrow import fs

    store, base = fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", root))
    return store, base.rstrip("/")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, size_bytes, modified_at)`` for every data file under ``path``.

    Uses the ``binaryFile`` listing without reading contents; hidden names
    (starting with ``_`` or ``.``, such as ``_SUCCESS``) are left out.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(F.col("path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    )
    return listing


def csv_manifest(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """``(path, n_rows, size_bytes)`` per CSV data file under ``path``; ``path``
    in the result is relative to the folder.

    Rows are counted by reading the files as CSV with a header and grouping on
    each row's source file, a map-side combined count. Files with no data rows
    still appear, with ``n_rows`` 0. No cell is read, so any schema will do; without
    one Spark would list every file again to find it.
    """
    rows = (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .option("recursiveFileLookup", "true")
        .schema("first_cell string")
        .csv(path)
        .select(F.col("_metadata.file_path").alias("path"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    files = list_files(spark, path)
    joined = files.join(rows, "path", "left")
    return joined.select(
        relative_path(F.col("path"), path).alias("path"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.col("size_bytes").cast("bigint").alias("size_bytes"),
    )


def relative_path(file_path, root: str):
    """A Spark file path (such as ``file:/data/out/a.csv``) relative to ``root``."""
    parsed = urlparse(root)
    root_part = (parsed.path if parsed.scheme else os.path.abspath(root)).rstrip("/") + "/"
    start = F.instr(file_path, root_part)
    return F.when(start > 0, file_path.substr(start + F.lit(len(root_part)), F.lit(1 << 30)))
