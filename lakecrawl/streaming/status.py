"""A status table that follows a stream: each key's latest values and its row count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType


def latest_status(rows: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """Per key the greatest ``order``, the values that rows had there, and ``n_rows`` in all.

    Where several rows share the greatest ``order``, each value is the greatest that is not
    null. ``rows`` has ``n_rows`` of its own, so results can be put together again with
    newer rows, in any order and division.
    """
    at = rows.groupBy(key, *order).agg(*[F.max(v).alias(v) for v in values], F.sum("n_rows").alias("n_rows"))
    last = at.groupBy(key).agg(F.max_by(F.struct(*order, *values), F.struct(*order)).alias("last"), F.sum("n_rows").alias("n_rows"))
    return last.select(key, "last.*", "n_rows")


def follow_status(stream: DataFrame, out: str, checkpoint: str, key: str, order: list[str], values: list[str]) -> None:
    """Bring the status table under ``out`` up to date with all that has arrived, and stop.

    Each micro-batch writes ``<out>/batch=<number>`` from the status before it and its own
    rows. The checkpoint fixes a batch's rows before it runs, so one that was stopped midway
    is written again from the same two inputs: no row is lost or counted twice. Run it again
    with the same checkpoint after each delivery. The state is one row per key; folders older than
    the one that :func:`read_status` takes can be deleted.
    """
    spark = stream.sparkSession
    columns = [key, *order, *values]
    schema = StructType([stream.schema[c] for c in columns]).add("n_rows", LongType())

    def update(batch: DataFrame, number: int) -> None:
        rows = batch.select(*columns, F.lit(1).cast("long").alias("n_rows"))
        # Combined first, so that only one row per key meets the earlier status.
        rows = latest_status(rows, key, order, values)
        if number:
            before = batch.sparkSession.read.schema(schema).parquet(f"{out}/batch={number - 1:08d}")
            rows = latest_status(rows.unionByName(before), key, order, values)
        rows.write.mode("overwrite").parquet(f"{out}/batch={number:08d}")
        batch.sparkSession.range(number, number + 1).write.mode("append").parquet(f"{out}/written")

    query = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_status(spark: SparkSession, out: str) -> DataFrame:
    """The status after the last batch that was written whole; there has to be one."""
    last = spark.read.schema("id long").parquet(f"{out}/written").agg(F.max("id")).first()[0]
    return spark.read.parquet(f"{out}/batch={last:08d}")
