"""Times at which a station reported nothing, or only dead outdoor sensors."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecrawl.functions.times import parse_iso_local, wall_seconds

OUTDOOR_COLUMNS = (
    "tempout", "hitemp", "lowtemp", "outhum", "dewpt", "windspeed", "winddir", "windrun", "hispeed", "hidir",
    "windchill", "heatindex", "thwindex", "bar", "rain", "rainrate", "heatdd", "cooldd",
)
STEP_SECONDS = 15 * 60


def station_outages(readings: DataFrame, outdoor: tuple[str, ...] = OUTDOOR_COLUMNS, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Each pair of a station's successive live times that lie more than one step apart.

    A time is live if any of its rows has an outdoor value. ``n_dead`` counts the times in
    between at which the station did report, but without such values; 0 means silence.
    Readings whose time cannot be read are left out.

    Times are put in order month by month. Only each month's first and last live time
    meet those of other months, so no task has to sort a busy station's whole history.
    """
    live = functools.reduce(operator.or_, [F.col(c).isNotNull() for c in outdoor])
    times = readings.select("station_id", parse_iso_local(F.col("rowid")).alias("time"), live.alias("live")).where("time IS NOT NULL")
    times = times.groupBy("station_id", F.trunc(F.col("time").cast("date"), "month").alias("month"), "time").agg(F.max("live").alias("live"))
    in_month = Window.partitionBy("station_id", "month").orderBy("time")
    times = times.withColumn("dead", F.sum(F.when(F.col("live"), 0).otherwise(1)).over(in_month))
    mark = F.struct("time", "dead")

    inside = times.where("live").select("station_id", F.lag(mark).over(in_month).alias("last"), mark.alias("next"))
    months = times.groupBy("station_id", "month").agg(
        F.min(F.when(F.col("live"), mark)).alias("first"), F.max(F.when(F.col("live"), mark)).alias("final"), F.max("dead").alias("dead")
    )
    by_month = Window.partitionBy("station_id").orderBy("month")
    before = F.coalesce(F.sum("dead").over(by_month.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    months = months.withColumn("before", before).where("first IS NOT NULL")
    since = lambda edge: F.struct(F.col(edge)["time"].alias("time"), (F.col("before") + F.col(edge)["dead"]).alias("dead"))
    across = months.select("station_id", F.lag(since("final")).over(by_month).alias("last"), since("first").alias("next"))

    gaps = inside.unionByName(across).where("last IS NOT NULL").select(
        "station_id", F.col("last.time").alias("last_live"), F.col("next.time").alias("next_live"), (F.col("next.dead") - F.col("last.dead")).alias("n_dead")
    )
    gaps = gaps.withColumn("seconds", wall_seconds(F.col("next_live")) - wall_seconds(F.col("last_live")))
    return gaps.where(F.col("seconds") > step_seconds).select(
        "station_id", "last_live", "next_live", F.floor(F.col("seconds") / 60).cast("long").alias("minutes"), F.col("n_dead").cast("long").alias("n_dead")
    )
