"""Crashes, each counted once, beside the weather and by their circumstances."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecrawl.operators.history import counted_readings

TRAIT_COLUMNS = ("weather", "lightcond", "rdcondition", "rdfeature", "trafcontrl", "rdsurface")
TRAIT_ARRAYS = ("contributing_factor", "vehicle_type", "rdconfigur", "rdclass", "rdcharacter")


def latest_crashes(incidents: DataFrame, **facts: Column) -> DataFrame:
    """One row per ``tamainid`` with aggregates over its rows in the last file that holds it.

    Each file's rows are combined before the files of a crash are compared."""
    per_file = incidents.groupBy("tamainid", "source_file").agg(*[v.alias(k) for k, v in facts.items()])
    last = per_file.groupBy("tamainid").agg(F.max_by(F.struct(*facts), "source_file").alias("last"))
    return last.select("tamainid", "last.*")


def injured() -> Column:
    """Whether any row of a group says that people may have been injured."""
    return F.max(F.coalesce(F.col("possblinj") > 0, F.lit(False)))


def crash_rates_by_rain(readings: DataFrame, incidents: DataFrame) -> DataFrame:
    """How many crashes an hour has, by the share of readings with rain in that hour.

    Crashes without a time or in hours without readings share a row whose
    ``wet_percent`` is null. Both sides are counted per hour before they are joined.
    """
    rain = counted_readings(readings).where("rain IS NOT NULL")
    wet = F.floor(100 * F.count_if(F.col("rain") > 0) / F.count(F.lit(1))).cast("int")
    hours = rain.groupBy(F.substring("rowid", 1, 13).alias("hour")).agg(wet.alias("wet_percent"))
    crashes = latest_crashes(incidents, at=F.max("crash_date"), injury=injured())
    crashes = crashes.groupBy(F.substring("at", 1, 13).alias("hour")).agg(F.count(F.lit(1)).alias("crashes"), F.count_if("injury").alias("injuries"))
    rates = hours.join(crashes, "hour", "full").groupBy("wet_percent").agg(
        F.count(F.lit(1)).alias("hours"), F.coalesce(F.sum("crashes"), F.lit(0)).alias("n_crashes"), F.coalesce(F.sum("injuries"), F.lit(0)).alias("n_injury_crashes")
    )
    n_hours = F.when(F.col("wet_percent").isNotNull(), F.col("hours"))
    return rates.select("wet_percent", n_hours.alias("n_hours"), "n_crashes", "n_injury_crashes", (F.col("n_crashes") / n_hours).alias("crashes_per_hour"))


def crash_traits(incidents: DataFrame) -> DataFrame:
    """Each crash with its distinct traits, written ``column=value``, and whether it injured.

    Nulls and empty strings are no traits."""

    def named(column: str, values: Column) -> Column:
        traits = F.transform(values, lambda value: F.when(value != "", F.concat(F.lit(f"{column}="), value)))
        return F.coalesce(F.array_compact(traits), F.array().cast("array<string>"))

    traits = F.concat(*[named(c, F.array(c)) for c in TRAIT_COLUMNS], *[named(c, F.col(c)) for c in TRAIT_ARRAYS])
    return latest_crashes(incidents, traits=F.array_distinct(F.flatten(F.collect_set(traits))), injury=injured())


def _trait_bits(crashes: DataFrame, traits: list[str]) -> DataFrame:
    """For each batch of crashes one row of bits, a bit for each crash: a line of them for every
    trait, then one for injuries."""

    def pack(batches):
        for batch in batches:
            found = batch.column("traits")
            crash, trait = pc.list_parent_indices(found).to_numpy(), pc.index_in(pc.list_flatten(found), pa.array(traits, pa.string()))
            known = pc.is_valid(trait).to_numpy(zero_copy_only=False)
            has = np.zeros((len(traits) + 1, batch.num_rows), bool)
            has[trait.drop_null().to_numpy(), crash[known]] = True
            has[-1] = batch.column("injury").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array([np.packbits(has, axis=1).tobytes()], pa.binary())], ["bits"])

    return crashes.select("traits", "injury").mapInArrow(pack, "bits binary")


def _count_sets(bits: DataFrame, n_traits: int, sets: list[tuple[int, ...]]) -> dict[tuple[int, ...], tuple[int, int]]:
    """How many crashes, and how many injury crashes, have all traits of each set."""

    def count(batches):
        sums = np.zeros((len(sets), 2), np.int64)
        for batch in batches:
            for row in batch.column("bits").to_pylist():
                lines = np.frombuffer(row, np.uint8).reshape(n_traits + 1, -1)
                for i, traits in enumerate(sets):
                    both = np.bitwise_and.reduce(lines[list(traits)])
                    sums[i] += [int(np.bitwise_count(x).sum()) for x in (both, both & lines[-1])]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sets)), pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1])], ["i", "n", "injuries"])

    rows = bits.mapInArrow(count, "i long, n long, injuries long").groupBy("i").agg(F.sum("n").alias("n"), F.sum("injuries").alias("injuries"))
    return {sets[r.i]: (r.n, r.injuries) for r in rows.collect()}


def _larger_sets(found: set[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets with one trait more, all of whose parts are in ``found``."""
    last: dict[tuple[int, ...], list[int]] = {}
    for traits in sorted(found):
        last.setdefault(traits[:-1], []).append(traits[-1])
    larger = [(*start, *pair) for start, ends in last.items() for pair in combinations(ends, 2)]
    return [traits for traits in larger if all(part in found for part in combinations(traits, len(traits) - 1))]


def frequent_traits(crashes: DataFrame, percent: int = 5) -> DataFrame:
    """Sets of traits that at least ``percent`` percent of all crashes have together.

    ``crashes`` has ``traits`` and ``injury``. Only traits that are frequent alone can be in
    such a set, so each crash is kept as one bit for each of them. Sets are then counted by
    size, and only those whose parts are all frequent, so that the time grows with the number
    of crashes. The driver holds the sets, whose number doesn't depend on it.
    """
    spark = crashes.sparkSession
    total = crashes.count()
    least = max(1, -(-total * percent // 100))
    each = crashes.select(F.explode("traits").alias("trait")).groupBy("trait").count().where(F.col("count") >= least)
    traits = sorted(r.trait for r in each.collect())
    bits = _trait_bits(crashes, traits).persist()
    sets, found = [(i,) for i in range(len(traits))], []
    while sets:
        frequent = {s: n for s, n in _count_sets(bits, len(traits), sets).items() if n[0] >= least}
        found += [(" | ".join(traits[i] for i in s), *n) for s, n in frequent.items()]
        sets = _larger_sets(set(frequent))
    bits.unpersist()
    counted = spark.createDataFrame(found, "traits string, n_crashes long, n_injury_crashes long")
    return counted.withColumn("injury_share", F.col("n_injury_crashes") / F.col("n_crashes"))
