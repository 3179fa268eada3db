"""Folder trees as Spark DataFrames: an object listing and numbered text lines.

These two shapes, ``(path, etag, size_bytes, modified_at)`` and
``(path, etag, line_no, line)``, are what the crawler consumes. They can come
from an object-store inventory or, through the functions here, straight from a
folder tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecrawl.sinks.files import open_store

#: Bytes of a file that one task reads, bytes read at once, and small files read by one task.
BLOCK_BYTES = 64 << 20
PIECE_BYTES = 4 << 20
FILES_TOGETHER = 500
LINES_TOGETHER = 5000
#: So many folders are enough to keep all tasks of a listing busy, and so many go to one task.
FOLDERS_TO_DEAL = 200
FOLDERS_TOGETHER = 50


def _shown(name: str) -> bool:
    """Whether Spark's own readers would see a file or folder of this name."""
    return not (name.startswith(".") or name.startswith("_") and "=" not in name or name.endswith("._COPYING_"))


def list_tree(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List every file under ``root`` at any depth without reading contents.

    ``path`` is relative to ``root`` with ``prefix`` in front; ``etag`` stands
    for the file version and is built from its size and modification time.

    Tasks list the folders, so names of files stay on the executors. The driver gets the
    names of folders only, and of them just the upper levels that it takes to have
    ``FOLDERS_TO_DEAL`` of them.
    """
    import pyarrow as pa
    from pyarrow import fs

    def entries(batches):
        store, base = open_store(root)
        for batch in batches:
            for folder, deep in zip(*(column.to_pylist() for column in batch.columns)):
                left = [folder]
                while left:
                    inside = [i for i in store.get_file_info(fs.FileSelector(f"{base}/{left.pop()}".rstrip("/"))) if _shown(i.base_name)]
                    yield inside
                    left += [i.path[len(base) + 1:] for i in inside if deep and i.type == fs.FileType.Directory]

    def folders(batches):
        base = open_store(root)[1]
        for inside in entries(batches):
            yield pa.RecordBatch.from_arrays([pa.array([i.path[len(base) + 1:] for i in inside if i.type == fs.FileType.Directory], pa.string())], ["folder"])

    def files(batches):
        base = open_store(root)[1]
        for inside in entries(batches):
            found = [(i.path[len(base) + 1:], i.size, i.mtime_ns // 1_000_000) for i in inside if i.type == fs.FileType.File]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.string(), pa.int64(), pa.int64()))], ["path", "size_bytes", "ms"])

    def dealt(names):
        rows = spark.createDataFrame(names, "folder string, deep boolean")
        return rows.repartition(min(len(names), max(len(names) // FOLDERS_TOGETHER, spark.sparkContext.defaultParallelism)))

    upper, level = [], [""]
    while level and len(level) < FOLDERS_TO_DEAL:
        upper += level
        level = [r.folder for r in dealt([(name, False) for name in level]).mapInArrow(folders, "folder string").collect()]
    listing = dealt([(name, False) for name in upper] + [(name, True) for name in level]).mapInArrow(files, "path string, size_bytes long, ms long")
    modified = F.timestamp_millis("ms")
    return listing.select(
        F.concat(F.lit(prefix), "path").alias("path"),
        F.concat_ws("-", F.col("size_bytes").cast("string"), F.unix_micros(modified).cast("string")).alias("etag"),
        "size_bytes",
        modified.alias("modified_at"),
    )


def _open(root: str):
    """A function that opens a file under ``root`` by its relative path."""
    store, base = open_store(root)
    return lambda path: store.open_input_file(f"{base}/{path}")


def lines_of_block(file, start: int, end: int, piece: int = PIECE_BYTES):
    """Lists of the lines that begin at the offsets from ``start`` to ``end``.

    Only a newline ends a line. The last line is read to its end, also behind ``end``.
    """
    at = max(start - 1, 0)
    file.seek(at)
    held, inside = [], start == 0
    while at < end:
        data = file.read(piece)
        lines = data.split(b"\n")
        if len(lines) > 1 or not data:
            held.append(lines[0])
            lines[0] = b"".join(held)
            held = [lines.pop()] if data else []
            if not data and not lines[0]:
                return
            if not inside:
                at += len(lines.pop(0)) + 1
                inside = True
            size = sum(map(len, lines)) + len(lines)
            while lines and at + size - len(lines[-1]) - 1 >= end:
                size -= len(lines.pop()) + 1
                data = b""
            at += size
            yield lines
            if not data:
                return
        else:
            held.append(data)


def _string_array(lines: list[bytes]):
    import pyarrow as pa

    try:
        return pa.array(lines, pa.binary()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([line.decode("utf-8", "replace") for line in lines], pa.string())


def read_lines(spark: SparkSession, root: str, files: DataFrame, prefix: str = "", block: int = BLOCK_BYTES) -> DataFrame:
    """The numbered text lines ``(path, etag, line_no, line)`` of the listed files only.

    ``files`` has path, etag and size_bytes as :func:`list_tree` gives them. No other file
    under ``root`` is opened, and no list of names leaves the executors: the table of files
    is dealt to tasks in blocks, so a huge file is read by many of them. For files of
    several blocks the newlines are counted first, which gives each block its first line's
    number. Only a newline ends a line, and bytes that aren't UTF-8 become U+FFFD.
    """
    import pyarrow as pa

    wanted = files.select("path", "etag", "size_bytes").where("size_bytes > 0")
    total = wanted.agg(F.sum("size_bytes").alias("bytes"), F.count("*").alias("files"), F.max("size_bytes").alias("largest")).first()
    tasks = max((total.bytes or 0) // block, total.files // FILES_TOGETHER) + 1
    starts = F.sequence(F.lit(0).cast("long"), F.col("size_bytes") - 1, F.lit(block).cast("long"))
    blocks = wanted.select("path", "etag", "size_bytes", F.explode(starts).alias("start")).withColumn("end", F.least(F.col("start") + block, "size_bytes")).drop("size_bytes")

    def count(batches):
        open_file = _open(root)
        for batch in batches:
            counts = []
            for path, start, end in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "end"))):
                with open_file(path[len(prefix):]) as file:
                    at, found = max(start - 1, 0), 0
                    file.seek(at)
                    while at < end - 1:
                        data = file.read(min(PIECE_BYTES, end - 1 - at))
                        at, found = at + len(data), found + data.count(b"\n")
                counts.append(found)
            yield pa.RecordBatch.from_arrays([batch.column("path"), batch.column("start"), pa.array(counts, pa.int64())], ["path", "start", "n"])

    def read(batches):
        open_file, held = _open(root), ([], [], [], [])
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(held[0], pa.string()), pa.array(held[1], pa.string()), pa.array(held[2], pa.int64()), _string_array(held[3])], ["path", "etag", "line_no", "line"])
        for batch in batches:
            for path, etag, start, end, line_no in zip(*(batch.column(c).to_pylist() for c in ("path", "etag", "start", "end", "first"))):
                with open_file(path[len(prefix):]) as file:
                    for lines in lines_of_block(file, start, end):
                        n = len(lines)
                        for column, values in zip(held, ([path] * n, [etag] * n, range(line_no, line_no + n), lines)):
                            column.extend(values)
                        line_no += n
                        # The lines of small files are handed over together.
                        if n >= LINES_TOGETHER or len(held[3]) >= LINES_TOGETHER:
                            yield flush()
                            held = ([], [], [], [])
        yield flush()

    first = F.lit(1).cast("long").alias("first")
    if (total.largest or 0) > block:
        large = blocks.join(wanted.where(F.col("size_bytes") > block).select("path"), "path", "left_semi")
        counts = large.repartition(tasks, "path", "start").mapInArrow(count, "path string, start long, n long")
        earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.select("path", "start", (F.coalesce(F.sum("n").over(earlier) + 1, F.lit(0)) + 1).alias("first"))
        blocks = blocks.join(counts, ["path", "start"], "left").withColumn("first", F.coalesce("first", F.lit(1).cast("long")))
    else:
        blocks = blocks.withColumn("first", first)
    return blocks.repartition(tasks, "path", "start").mapInArrow(read, "path string, etag string, line_no long, line string")


def number_lines(raw: DataFrame) -> DataFrame:
    """``(path, line_no, line)`` from ``(path, block_start, row_id, line)`` rows,
    where ``row_id`` is ``monotonically_increasing_id`` taken right after the
    scan. A line's number is its offset inside its block plus the number of lines in the
    file's earlier blocks."""
    blocks = raw.groupBy("path", "block_start").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n")
    )
    earlier = Window.partitionBy("path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numbered = raw.join(blocks.select("path", "block_start", "first_id", "offset"), ["path", "block_start"])
    return numbered.select(
        "path",
        (F.col("row_id") - F.col("first_id") + F.col("offset") + 1).alias("line_no"),
        "line",
    )
