"""Jobs over the given parquet tables, including the copy with odd rows."""

import os

import pytest

from lakecrawl.plans import reports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tdir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("job", [
    "discover_datasets", "classify_file_format", "group_parts_by_header", "infer_csv_schema", "infer_json_schema",
    "table_stats", "estimate_table_stats", "detect_schema_changes", "quarantine_bad_csv_lines",
    "quarantine_malformed_json", "read_evolved_incidents", "diff_file_listings", "route_inbox_files",
    "dedupe_weather_readings", "upsert_incidents_by_id", "profile_columns_exact", "profile_columns_approx",
    "always_null_columns", "file_row_counts", "late_file_report", "parse_reading_times", "apply_weather_mapping",
    "validate_declared_mappings", "write_csv_round_trip",
])
def test_job_runs(spark, tdir, job):
    df = getattr(reports, job)(spark, tdir)
    df.collect()


def test_estimates_within_five_percent(spark, tables_dir):
    exact = {r.table_name: r for r in reports.table_stats(spark, tables_dir).collect()}
    est = {r.table_name: r for r in reports.estimate_table_stats(spark, tables_dir).collect()}
    assert set(exact) == set(est)
    for name, e in exact.items():
        if e.record_count:
            assert abs(est[name].est_record_count - e.record_count) <= 0.05 * e.record_count
            assert abs(est[name].est_avg_record_size - e.avg_record_size) <= 0.05 * e.avg_record_size


def test_round_trip_equals_input(spark, tables_dir):
    back = reports.write_csv_round_trip(spark, tables_dir)
    src = reports.default_mapping_incidents(spark, tables_dir)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
