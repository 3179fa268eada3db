"""Jobs against DuckDB statements of the same results."""

import os
from pathlib import Path

import duckdb
import pytest

from lakecrawl.plans import reports

STATEMENTS = sorted(Path(reports.__file__).with_name("sql").glob("*.sql"))


def plain(value):
    """A value that compares equal whichever engine it comes from."""
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    return value.replace(tzinfo=None) if hasattr(value, "hour") else value


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    db = duckdb.connect()
    db.sql("SET TimeZone = 'UTC'")
    for file in Path(folder).glob("*.parquet"):
        db.sql(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return folder, db


@pytest.mark.parametrize("statement", STATEMENTS, ids=lambda p: p.stem)
def test_job_equals_its_statement(spark, tables, statement):
    folder, db = tables
    found = getattr(reports, statement.stem)(spark, folder).collect()
    expected = db.sql(statement.read_text()).fetchall()
    assert sorted(repr(plain(tuple(r))) for r in found) == sorted(repr(plain(r)) for r in expected)
