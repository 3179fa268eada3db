import pytest
from pyspark.sql import functions as F

from lakecrawl.operators.mapping import MappingEntry, MappingError, apply_mapping, default_mapping, validate_mappings


def entries(*rows):
    return [MappingEntry(i + 1, *r) for i, r in enumerate(rows)]


@pytest.fixture
def nested(spark):
    return spark.createDataFrame(
        [(1, {"lat": 1.5, "lon": -2.0}, ["a", "b, c"], 9.0, 70000),
         (2, None, None, None, 5),
         (2, None, None, None, 5)],
        "id bigint, geo struct<lat:double,lon:double>, tags array<string>, lat double, big bigint",
    )


def test_apply_mapping_orders_renames_and_casts(nested):
    m = entries(("geo.lat", "double", "geo.lat", "double"), ("tags", "array", "tags", "string"),
                ("big", "long", "small", "short"), ("id", "long", "id", "int"))
    out = apply_mapping(nested, m)
    assert out.columns == ["geo.lat", "tags", "small", "id"]
    rows = out.collect()
    assert len(rows) == 3
    assert rows[0][0] == 1.5 and rows[0][1] == '["a","b, c"]' and rows[0][2] is None
    assert rows[1][0] is None and rows[1][1] is None and rows[1][2] == 5


def test_mapping_checked_before_any_read(nested):
    with pytest.raises(MappingError):
        apply_mapping(nested, entries(("nope", "string", "x", "string")))
    with pytest.raises(MappingError):
        apply_mapping(nested, entries(("id", "long", "x", "long"), ("lat", "double", "x", "double")))
    with pytest.raises(MappingError):
        apply_mapping(nested, entries(("ID", "long", "x", "long")))


def test_default_mapping_flattens_in_place(nested):
    out = default_mapping(nested)
    assert out.columns == ["id", "geo.lat", "geo.lon", "tags", "lat", "big"]
    assert out.filter(F.col("`geo.lat`").isNull()).count() == 2


def test_validate_mappings_lists_each_problem(spark, nested):
    m = spark.createDataFrame(
        [("d", 1, "id", "long", "a", "long"), ("d", 2, "ID", "long", "b", "long"),
         ("d", 3, "lat", "long", "a", "double"), ("d", 4, "geo.alt", "double", "c", "double"),
         ("d", 5, "tags", "array", "t", "text"), ("d", 6, "geo.lon", "double", "g", "double")],
        "dataset string, position int, source_path string, source_type string, target_name string, target_type string",
    )
    got = sorted(tuple(r) for r in validate_mappings(spark, m, {"d": nested}).collect())
    assert got == [
        ("d", 1, "duplicate_target"), ("d", 2, "missing_source"), ("d", 3, "duplicate_target"),
        ("d", 3, "wrong_source_type"), ("d", 4, "missing_source"), ("d", 5, "bad_target_type"),
    ]
