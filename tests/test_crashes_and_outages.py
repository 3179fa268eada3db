"""Outages, crash circumstances and split records against plain versions, on rows made up for the test."""

import random
from datetime import datetime
from itertools import combinations

from lakecrawl.operators import crashes, nested, outages


def test_outages_span_months_and_count_dead_times(spark):
    rows = [
        ("s", "2020-01-31T23:30:00", 1.0), ("s", "2020-01-31T23:45:00", None), ("s", "2020-02-10T00:00:00", None), ("s", "2020-02-10T00:00:00", None),
        ("s", "2020-04-01T00:00:00", 2.0), ("s", "2020-04-01T00:15:00", 2.0), ("s", "2020-04-01T00:31:30", 2.0), ("s", "2020-04-02T00:00:00", None),
        ("s", "soon", 1.0), ("t", "2020-01-01T00:00:00", None),
    ]
    found = outages.station_outages(spark.createDataFrame(rows, "station_id string, rowid string, tempout double"), ("tempout",)).collect()
    assert sorted(map(tuple, found)) == [
        ("s", datetime(2020, 1, 31, 23, 30), datetime(2020, 4, 1), 60 * 24 * 60 + 30, 2),
        ("s", datetime(2020, 4, 1, 0, 15), datetime(2020, 4, 1, 0, 31, 30), 16, 0),
    ]


def test_frequent_traits_equal_counting_every_set(spark):
    rnd = random.Random(6)
    rows = [(sorted(x for x in "abcdefg" if rnd.random() < 0.4), rnd.random() < 0.3) for _ in range(97)]
    expected = {}
    for traits, injury in rows:
        for n in range(1, len(traits) + 1):
            for some in combinations(traits, n):
                total, injured = expected.get(some, (0, 0))
                expected[some] = total + 1, injured + injury
    expected = {" | ".join(k): (*v, v[1] / v[0]) for k, v in expected.items() if 100 * v[0] >= 5 * len(rows)}
    df = spark.createDataFrame(rows, "traits array<string>, injury boolean")
    assert {r.traits: tuple(r)[1:] for r in crashes.frequent_traits(df).collect()} == expected
    assert crashes.frequent_traits(df.where("false")).collect() == []


def test_a_crash_is_kept_as_one_bit_for_each_frequent_trait(spark):
    rows = [(["a", f"rare {i}"] + ["b"] * (i % 2), i % 4 == 1) for i in range(1003)]
    df = spark.createDataFrame(rows, "traits array<string>, injury boolean").coalesce(1)
    kept = crashes._trait_bits(df, ["a", "b"])
    assert sum(len(r.bits) for r in kept.collect()) == 3 * 126
    assert crashes._count_sets(kept, 2, [(0,), (1,), (0, 1)]) == {(0,): (1003, 251), (1,): (501, 251), (0, 1): (501, 251)}
    assert sorted(map(tuple, crashes.frequent_traits(df).collect())) == [("a", 1003, 251, 251 / 1003), ("a | b", 501, 251, 251 / 501), ("b", 501, 251, 251 / 501)]


def test_traits_come_from_a_crash_s_last_file(spark):
    arrays = ", ".join(f"{c} array<string>" for c in crashes.TRAIT_ARRAYS)
    single = ", ".join(f"{c} string" for c in crashes.TRAIT_COLUMNS)
    row = lambda file, weather, kinds, injured: (1, file, injured, weather, None, "", None, None, None, None, kinds, [], None, None)
    rows = [row("a", "HAIL", ["BUS"], 9), row("b", "FOG", ["CAR", None, "CAR"], 0), row("b", "RAIN", None, None)]
    found = crashes.crash_traits(spark.createDataFrame(rows, f"tamainid long, source_file string, possblinj int, {single}, {arrays}")).collect()
    assert [(r.tamainid, sorted(r.traits), r.injury) for r in found] == [(1, ["vehicle_type=CAR", "weather=FOG", "weather=RAIN"], False)]


def test_split_records_come_back_whole(spark, tmp_path):
    schema = "id long, tags array<string>, place struct<lat double, lon double>, more array<int>"
    rows = [(1, ["b", None, "a"], (1.0, None), [3]), (1, [], None, None), (1, [], None, None), (None, None, (None, None), []), (5, ["é, \n"], (0.0, 2.0), [1, 1])]
    records = spark.createDataFrame(rows, schema)
    nested.write_nested(records, str(tmp_path / "tables"))
    back = nested.read_nested(spark, str(tmp_path / "tables"), records.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, records.collect()))
    elements = nested.read_elements(spark, str(tmp_path / "tables"), ["tags"], ["id"]).collect()
    assert sorted((r.id, r.position, r.value or "") for r in elements) == [(1, 1, "b"), (1, 2, ""), (1, 3, "a"), (5, 1, "é, \n")]
