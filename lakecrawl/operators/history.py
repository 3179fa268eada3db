"""Histories and daily figures of records that files send again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def record_history(records: DataFrame, key: str, file_col: str = "source_file") -> DataFrame:
    """Every version of each key with the files between which it held.

    Among the files that hold a key, in name order, each longest run of neighbours with
    the same record gives one row: ``from_file`` is the run's first file and ``to_file``
    the next one after it, null for the current state. Repeats and the order in which
    files arrive change nothing. Records compare by all their columns, nulls included.
    """
    fields = [c for c in records.columns if c != file_col]
    files = records.select(key, file_col).distinct()
    files = files.withColumn("nth", F.row_number().over(Window.partitionBy(key).orderBy(file_col)))
    held = records.distinct().join(files, [key, file_col])
    run = F.col("nth") - F.row_number().over(Window.partitionBy(*fields).orderBy("nth"))
    runs = held.withColumn("run", run).groupBy(*fields, "run").agg(F.min(file_col).alias("from_file"), (F.max("nth") + 1).alias("nth"))
    after = files.select(key, "nth", F.col(file_col).alias("to_file"))
    return runs.join(after, [key, "nth"], "left").select(*fields, "from_file", "to_file")


def counted_readings(readings: DataFrame) -> DataFrame:
    """Equal rows once, and of a reading that several files hold only the last file's rows."""
    rows = readings.distinct()
    latest = rows.groupBy("station_id", "rowid").agg(F.max("source_file").alias("source_file"))
    return rows.join(latest, ["station_id", "rowid", "source_file"])


def daily_weather(readings: DataFrame) -> DataFrame:
    """Each station's day: readings, temperatures, rain and main wind direction.

    Equal rows count once, and of a reading that several files hold only the rows of the
    last file. Calm (``---``) is no direction; a tie goes to the first by alphabet.
    """
    rows = counted_readings(readings).withColumn("day", F.substring("rowid", 1, 10))
    wind = F.upper(F.btrim("winddir"))
    winds = rows.where(wind != "---").groupBy("station_id", "day", wind.alias("wind")).count()
    main = winds.groupBy("station_id", "day").agg(F.min(F.struct(-F.col("count"), "wind"))["wind"].alias("main_wind"))
    days = rows.groupBy("station_id", "day").agg(
        F.count(F.lit(1)).alias("n_readings"), F.min("lowtemp").alias("min_temp"), F.max("hitemp").alias("max_temp"),
        F.avg("tempout").alias("mean_temp"), F.sum("rain").alias("total_rain"),
    )
    return days.join(main, ["station_id", "day"], "left")
