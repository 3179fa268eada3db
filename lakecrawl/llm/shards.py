"""Range sharding by sampled splitters, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecrawl.llm.scratch import materialize

CELL_BITS = 12
MAX_RANGES = 4096


def _splitter_cells(records: DataFrame, total: int, ranges: int, samples: int) -> DataFrame:
    """Quantile boundaries of a size-weighted sample, grouped by the key's top bits.

    Each of the 2**CELL_BITS rows holds the boundaries inside its cell and the
    number of those before it.
    """
    chance = F.pmod(F.xxhash64("id", F.lit("splitters")), F.lit(1 << 30)) / float(1 << 30)
    drawn = records.where(chance * total < F.col("size") * float(ranges * samples)).select("key")
    bounds = drawn.select("key", F.ntile(ranges).over(Window.orderBy("key")).alias("tile")).groupBy("tile").agg(F.max("key").alias("bound"))
    inside = bounds.select("bound").distinct().groupBy(_cell("bound").alias("cell")).agg(F.collect_list("bound").alias("bounds"))
    before = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = records.sparkSession.range(1 << CELL_BITS).select(F.col("id").alias("cell")).join(inside, "cell", "left")
    cells = cells.withColumn("bounds", F.coalesce("bounds", F.array().cast("array<long>")))
    return cells.withColumn("first", F.coalesce(F.sum(F.size("bounds")).over(before), F.lit(0)))


def _cell(key: str):
    return F.shiftright(key, 64 - CELL_BITS) + (1 << (CELL_BITS - 1))


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", range_bytes: int = 16 << 20, samples: int = 32) -> DataFrame:
    """Deal documents to ``shards`` shards of nearly equal bytes.

    Documents are ordered by a hash of their text, so equal texts lie side by side,
    and then by id. A size-weighted sample of about ``samples`` keys per range gives
    the boundaries of up to 4,096 ranges. A range that turns out overfull, such as
    one text that a third of all documents share, is divided by a hash of the id.
    Exact sums over the ranges then place every document, so that two shards differ
    by less than two documents' sizes.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes plus 1; a null
    text has none), ``text_crc32``, ``shard`` from 0, and ``slot``, the gapless
    position in the shard. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = materialize(
        docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("crc"), F.xxhash64(text).alias("key")),
        "shard-keys",
    )
    total = records.agg(F.sum("size")).first()[0] or 1
    ranges = max(4 * shards, min(MAX_RANGES, total // range_bytes))
    cells = _splitter_cells(records, total, ranges, samples)
    place = F.col("first") + F.size(F.filter("bounds", lambda b: b < F.col("key")))
    ranged = records.withColumn("cell", _cell("key")).join(F.broadcast(cells), "cell").select("id", "size", "crc", "key", place.alias("range"))

    pieces = F.greatest(F.lit(1), F.ceil(F.sum("size") / (2.0 * total / ranges)))
    filled = ranged.groupBy("range").agg(pieces.alias("pieces"))
    ranged = ranged.join(F.broadcast(filled), "range").withColumn("piece", F.pmod(F.xxhash64("id"), F.col("pieces")))

    before = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = sums.select("range", "piece", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "rows")])
    within = Window.partitionBy("range", "piece").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("bytes_before") + F.col("running") - F.col("size")
    placed = materialize(
        ranged.withColumn("running", F.sum("size").over(within)).withColumn("nth", F.count("*").over(within))
        .join(F.broadcast(starts), ["range", "piece"])
        .select("id", "size", "crc", F.floor(start * shards / F.lit(total)).cast("int").alias("shard"), (F.col("rows_before") + F.col("nth") - 1).alias("row")),
        "shard-places",
    )
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias("doc_id"), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )
