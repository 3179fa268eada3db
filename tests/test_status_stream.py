import random

from lakecrawl.streaming.status import follow_status, read_status

SCHEMA = "station string, time string, file string, heat double, wind string"


def expected(rows):
    out = {}
    for station in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == station]
        last = max(r[1:3] for r in own)
        at = [r for r in own if r[1:3] == last]
        greatest = lambda i: max((r[i] for r in at if r[i] is not None), default=None)
        out[station] = (*last, greatest(3), greatest(4), len(own))
    return out


def test_status_is_the_same_in_any_order_and_after_restarts(spark, tmp_path):
    # Readings made up for the test; many share time and file.
    rnd = random.Random(4)
    rows = [(rnd.choice("ab"), f"t{rnd.randrange(4)}", f"f{rnd.randrange(2)}", rnd.choice([None, 1.0, 2.0]), rnd.choice([None, "N", "S"])) for _ in range(60)]
    rows += [("c", "t1", "f1", None, None)]
    for name, arrivals in (("forward", [0, 1, 2]), ("backward", [2, 1, 0])):
        source, out, checkpoint = (str(tmp_path / name / part) for part in ("in", "out", "marks"))
        stream = lambda: spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        for i in arrivals:
            spark.createDataFrame(rows[i::3], SCHEMA).coalesce(2).write.mode("append").parquet(source)
            follow_status(stream(), out, checkpoint, "station", ["time", "file"], ["heat", "wind"])
        follow_status(stream(), out, checkpoint, "station", ["time", "file"], ["heat", "wind"])
        assert {r.station: tuple(r)[1:] for r in read_status(spark, out).collect()} == expected(rows)
