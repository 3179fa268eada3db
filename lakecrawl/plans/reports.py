"""Ready-to-run jobs over a folder of Parquet tables.

Each function takes a session and the folder holding the tables
(``weather_readings``, ``crash_incidents``, ``landing_files``,
``landing_lines``, ``column_mappings``, ``routing_rules``) and returns a
DataFrame. Jobs that write output use a fresh folder under the session's
checkpoint folder.
"""

from __future__ import annotations

import functools
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakecrawl.functions.cells import cell_count, is_json_object
from lakecrawl.functions.json_text import array_to_json
from lakecrawl.operators import change_traces, crashes, curation, discovery, history, listing, nested, outages, profile, quality, schema_changes, stats
from lakecrawl.operators.mapping import MappingEntry, apply_mapping, default_mapping, mapping_entries, validate_mappings
from lakecrawl.plans.convert import output_schema
from lakecrawl.plans.crawl import CrawlResult, build_tables, count_tables, crawl, crawl_files
from lakecrawl.plans.file_tables import compact_tables, compacted_lines, sync_table
from lakecrawl.plans.incremental import csv_rows_by_header, json_rows_by_name
from lakecrawl.plans.landing import convert_declared, crawl_folder, describe_tables, read_published
from lakecrawl.session import read_table, work_dir
from lakecrawl.sinks.csv import read_csv, rename_dotted, write_csv
from lakecrawl.sinks.files import partition_value, write_partitions
from lakecrawl.sources.csv_parts import scan_csv_parts
from lakecrawl.streaming.status import follow_status, read_status

ROOT = "landing"
INCIDENT_ARRAYS = ["contributing_factor", "rdconfigur", "vehicle_type", "rdclass", "rdcharacter"]


def _listing(spark: SparkSession, tables_dir: str, crawl_no: int) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files").filter(F.col("crawl") == crawl_no)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")


def crawl_tables(spark: SparkSession, tables_dir: str, crawl_no: int = 1) -> CrawlResult:
    """Crawl one listing of the landing tree."""
    return crawl(spark, _listing(spark, tables_dir, crawl_no), _lines(spark, tables_dir), ROOT)


# -- discovery and inference -------------------------------------------------

def discover_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folders directly holding data files at crawl 1, with file and byte counts."""
    return discovery.discover_datasets(_listing(spark, tables_dir, 1))


def classify_file_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crawl-1 data file labelled csv, json or unknown by content, with its header."""
    return discovery.classify_files(_listing(spark, tables_dir, 1), _lines(spark, tables_dir)).select(
        "path", "classification", "header"
    )


def group_parts_by_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crawl-1 csv or json data file with the table it belongs to."""
    classified = discovery.classify_files(_listing(spark, tables_dir, 1), _lines(spark, tables_dir))
    return discovery.group_parts_by_header(classified, ROOT).filter(F.col("table_name").isNotNull()).select(
        "path", "table_name"
    )


def lowercase_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct crawl-1 csv header lower-cased, with name collisions flagged."""
    classified = discovery.classify_files(_listing(spark, tables_dir, 1), _lines(spark, tables_dir))
    return discovery.lowercase_headers(classified)


def _columns_of(spark: SparkSession, tables_dir: str, classification: str) -> DataFrame:
    files = crawl_files(_listing(spark, tables_dir, 1), _lines(spark, tables_dir), (classification,)).persist()
    return build_tables(spark, files, ROOT)[2].drop("sql_type")


def _counted_tables(spark: SparkSession, tables_dir: str, crawl_no: int) -> DataFrame:
    """Each table's figures at a crawl, without its schema."""
    files = crawl_files(_listing(spark, tables_dir, crawl_no), _lines(spark, tables_dir), ())
    return count_tables(files, ROOT)[1]


def infer_csv_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and types (bigint, double or string) of each crawl-1 csv table."""
    return _columns_of(spark, tables_dir, "csv")


def infer_json_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested column types of each crawl-1 json table, in document order."""
    return _columns_of(spark, tables_dir, "json")


def describe_catalog_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and types of every crawl-1 table, in order."""
    return crawl_tables(spark, tables_dir, 1).columns.drop("sql_type")


def table_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact record count and average record size per crawl-1 table."""
    return stats.table_stats(_counted_tables(spark, tables_dir, 1))


def estimate_table_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count and size per crawl-1 table, estimated from a part of large tables."""
    listing = _listing(spark, tables_dir, 1)
    lines = _lines(spark, tables_dir)
    classified = discovery.classify_files(listing, lines)
    grouped = discovery.group_parts_by_header(classified, ROOT).withColumn(
        "header_bytes",
        F.when(F.col("classification") == "csv", F.least(F.octet_length("header") + 1, F.col("size_bytes"))).otherwise(0),
    )
    return stats.estimate_table_stats(grouped, lines)


def crawl_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl 1's per-file result, saved as Parquet for the next crawl and read back."""
    result = crawl_tables(spark, tables_dir, 1)
    out = work_dir(spark, "crawl-1")
    result.save(out)
    saved = CrawlResult.load(spark, out)
    return saved.files.select(
        "path", "folder", "size_bytes", "modified_at", "classification", "header", "table_name", "record_count"
    )


def detect_schema_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Added, removed and retyped columns between crawl 1 and crawl 2."""
    one = crawl_tables(spark, tables_dir, 1)
    two = crawl_tables(spark, tables_dir, 2)
    return schema_changes.schema_changes(one.columns, two.columns)


def trace_schema_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl-2 files whose records show each schema change, with the first such line."""
    one, two = crawl_tables(spark, tables_dir, 1), crawl_tables(spark, tables_dir, 2)
    return change_traces.trace_changes(one.columns, two.columns, two.files, _lines(spark, tables_dir))


# -- quarantines and evolved reads --------------------------------------------

def _classified_lines(spark: SparkSession, tables_dir: str, crawl_no: int, classification: str) -> DataFrame:
    classified = discovery.classify_files(_listing(spark, tables_dir, crawl_no), _lines(spark, tables_dir))
    files = classified.filter(F.col("classification") == classification).select("path", "etag", "header")
    return _lines(spark, tables_dir).join(files, ["path", "etag"])


def table_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table's record count and average record size at both crawls."""
    at = [_counted_tables(spark, tables_dir, n).select("table_name", F.col("record_count").alias(f"record_count_{n}"), F.col("avg_record_size").alias(f"avg_record_size_{n}")) for n in (1, 2)]
    return at[0].join(at[1], "table_name", "full").select("table_name", "record_count_1", "record_count_2", "avg_record_size_1", "avg_record_size_2")


def weather_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's weather per day, with repeated and re-sent readings counted once."""
    return history.daily_weather(read_table(spark, tables_dir, "weather_readings"))


def incident_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each incident, written as a table and read back."""
    versions = history.record_history(read_table(spark, tables_dir, "crash_incidents"), "tamainid")
    out = work_dir(spark, "incident-history")
    versions.write.parquet(out)
    return spark.read.parquet(out)


def station_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each station was silent or had only dead outdoor sensors, and for how long."""
    return outages.station_outages(read_table(spark, tables_dir, "weather_readings"))


def crash_rates_by_rain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes per hour by how many of the stations' readings had rain."""
    return crashes.crash_rates_by_rain(read_table(spark, tables_dir, "weather_readings"), read_table(spark, tables_dir, "crash_incidents"))


def frequent_crash_traits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circumstances that at least one crash in twenty has together, with their injury share."""
    traits = work_dir(spark, "crash-traits")
    crashes.crash_traits(read_table(spark, tables_dir, "crash_incidents")).write.parquet(traits)
    return crashes.frequent_traits(spark.read.parquet(traits))


def split_nested_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents as a flat parent table and a child table per array, and all their elements."""
    out = work_dir(spark, "incident-tables")
    nested.write_nested(read_table(spark, tables_dir, "crash_incidents"), out)
    return nested.read_elements(spark, out, INCIDENT_ARRAYS, ["source_file", "tamainid"])


def follow_station_status(readings: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Bring the table of each station's latest weather up to date with a stream of readings."""
    columns = ["tempout", "outhum", "windspeed", "winddir", "bar", "rain"]
    follow_status(readings, out, checkpoint, "station_id", ["rowid", "source_file"], columns)
    return read_status(readings.sparkSession, out).select("station_id", F.col("rowid").alias("last_reading"), *columns, "n_rows")


def _set_aside(bad: DataFrame, good: DataFrame) -> DataFrame:
    """Write the good rows as CSV and the bad lines as a quarantine table, read back."""
    spark = bad.sparkSession
    write_csv(good, work_dir(spark, "converted-csv"))
    out = work_dir(spark, "quarantine")
    bad.write.parquet(out)
    return spark.read.schema(bad.schema).parquet(out)


def quarantine_bad_csv_lines_crawl2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl-2 csv data lines whose cell count differs from their own file's header."""
    return quarantine_bad_csv_lines(spark, tables_dir, 2)


def quarantine_bad_csv_lines(spark: SparkSession, tables_dir: str, crawl_no: int = 1) -> DataFrame:
    """Csv data lines of a crawl whose cell count differs from their header's.

    The other lines of weather files (those whose header has every column that the
    weather mapping reads) are converted with that mapping.
    """
    lines = _classified_lines(spark, tables_dir, crawl_no, "csv")
    entries = mapping_entries(read_table(spark, tables_dir, "column_mappings"), "weather")
    needed = F.array(*[F.lit(e.source_path.lower()) for e in entries])
    weather = lines.filter(F.size(F.array_except(needed, F.split(F.lower("header"), ","))) == 0)
    checked = lines.filter(F.col("line_no") > 1).select(
        "path", "line_no", "line",
        cell_count(F.col("line")).cast("int").alias("n_cells"),
        cell_count(F.col("header")).cast("int").alias("n_header"),
    )
    return _set_aside(checked.filter(F.col("n_cells") != F.col("n_header")), csv_rows_by_header(weather, entries))


def quarantine_malformed_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty lines of crawl-2 json files that are not one complete JSON object.

    The complete objects are converted with the incidents mapping.
    """
    lines = _classified_lines(spark, tables_dir, 2, "json")
    entries = mapping_entries(read_table(spark, tables_dir, "column_mappings"), "incidents")
    bad = lines.filter((F.col("line") != "") & ~is_json_object("line")).select("path", "line_no", "line")
    return _set_aside(bad, json_rows_by_name(lines, entries))


def incidents_schema(spark: SparkSession, tables_dir: str):
    """The incident record schema: crash_incidents' fields without ``source_file``."""
    df = read_table(spark, tables_dir, "crash_incidents")
    return StructType([f for f in df.schema.fields if f.name != "source_file"])


def read_evolved_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All crawl-2 incident records read with the merged schema (plus the
    ``speed_limit`` key added later); older records read it as null."""
    from pyspark.sql.types import IntegerType

    from lakecrawl.sources.json_lines import parse_json_lines

    schema = StructType(incidents_schema(spark, tables_dir).fields + [StructField("speed_limit", IntegerType())])
    lines = _classified_lines(spark, tables_dir, 2, "json").filter(F.col("path").rlike(r"^landing/incidents/[^/]+$"))
    parsed = parse_json_lines(lines, schema, keep=["path"])
    return parsed.select(*[f.name for f in schema.fields], F.col("path").alias("source_path"))


def sync_weather_files(spark: SparkSession, root: str, table: str, entries: list[MappingEntry]) -> DataFrame:
    """One table of all weather files under ``root``, in step with them.

    Weather files are those whose header has every source of the weather mapping, in any
    case and order. Rain is read as a fraction, ``arcint`` keeps its width, and
    ``solarrad``, which only newer loggers send, is added.
    """
    types = {"rain": "double", "arcint": "long"}
    wide = [replace(e, source_type=types.get(e.source_path, e.source_type), target_type=types.get(e.source_path, e.target_type)) for e in entries]
    wide.append(MappingEntry(len(entries) + 1, "solarrad", "double", "solarrad", "double"))
    required = [e.source_path for e in entries]
    return sync_table(spark, root, table, lambda lines: csv_rows_by_header(lines, wide, required))


def compact_table_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crawl-2 table's files rewritten as few large ones, and what these hold."""
    lines, listed = _lines(spark, tables_dir), _listing(spark, tables_dir, 2)
    files = discovery.group_parts_by_header(discovery.classify_files(listed, lines), ROOT)
    out = work_dir(spark, "compacted")
    after = compact_tables(spark, files, lines, out).groupBy("table_name").agg(F.count("*").alias("files_after"))
    held = compacted_lines(spark, out).groupBy("table_name", "line").agg(F.count("*").alias("n"))
    held = held.groupBy("table_name").agg(F.sum("n").alias("n_lines"), F.count("*").alias("n_distinct"))
    before = files.where("table_name IS NOT NULL").groupBy("table_name").agg(F.count("*").alias("files_before"))
    return before.join(after, "table_name", "left").join(held, "table_name", "left").select(
        "table_name", "files_before", "files_after", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"), F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct")
    )


def crawl_and_convert_folder(spark: SparkSession, root: str, mappings: dict[str, list[MappingEntry]]) -> DataFrame:
    """Crawl a folder, convert each subfolder's table by its mapping into one shared output,
    and report how full each output column is when read back.

    The descriptions of the registered tables are kept beside the crawl's result.
    """
    state, out = work_dir(spark, "declared-crawl"), work_dir(spark, "declared-csv")
    result, _ = crawl_folder(spark, root, state, "declared", name="declared")
    describe_tables(spark, result, "declared").write.parquet(f"{state}/descriptions")
    convert_declared(spark, result, root, mappings, out)
    parts = []
    for dataset, entries in mappings.items():
        rows = read_published(spark, out, entries)
        columns = profile.profile_exact(rows).select(
            F.lit(dataset).alias("dataset"), F.col("position").cast("int").alias("position"), "column_name", "data_type",
            "n_rows", (F.col("n_rows") - F.col("null_count")).alias("n_filled"), F.col("distinct_count").alias("n_distinct"),
        )
        parts.append(columns)
    return functools.reduce(DataFrame.unionByName, parts)


# -- listings and routing ------------------------------------------------------

def diff_file_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects added, removed or changed between the crawl-1 and crawl-2 listings."""
    return listing.diff_listings(_listing(spark, tables_dir, 1), _listing(spark, tables_dir, 2))


def list_prefix_files(spark: SparkSession, tables_dir: str, prefix: str = "landing/incidents/") -> DataFrame:
    """Objects under a prefix at crawl 2, without the folder marker."""
    return listing.list_prefix(_listing(spark, tables_dir, 2), prefix)


def routing_rules(spark: SparkSession, tables_dir: str) -> list[tuple[int, str, str]]:
    """The routing rules, a small configuration table, as tuples."""
    rows = read_table(spark, tables_dir, "routing_rules").select("rule_order", "pattern", "dataset").collect()
    return [(r.rule_order, r.pattern, r.dataset) for r in rows]


def inbox_files(spark: SparkSession, tables_dir: str, crawl_no: int = 1) -> DataFrame:
    """Files with content directly in the flat upload folder, but for job markers."""
    listed = _listing(spark, tables_dir, crawl_no).filter(F.col("size_bytes") > 0)
    return listed.filter(F.col("path").rlike(r"^landing/inbox/[^/_][^/]*$"))


def route_inbox_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each inbox file with the dataset of the first rule matching its name."""
    routed = listing.route_by_name(inbox_files(spark, tables_dir), routing_rules(spark, tables_dir))
    return routed.select("path", "dataset")


def convert_routed_inbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox files routed to datasets by name and converted by their dataset's mapping, with
    each file's outcome.

    A file that doesn't fit its dataset is rejected: a weather file has to be csv with every
    source of the mapping in its header, an incident file has to hold JSON lines. Rows are
    counted when the datasets' outputs are read back.
    """
    lines, mappings = _lines(spark, tables_dir), read_table(spark, tables_dir, "column_mappings")
    entries = {dataset: mapping_entries(mappings, dataset) for dataset in ("weather", "incidents")}
    inbox = inbox_files(spark, tables_dir)
    heads = lines.where("line_no = 1").select("path", "etag", F.col("line").alias("head"))
    routed = listing.route_by_name(inbox, routing_rules(spark, tables_dir)).join(heads, ["path", "etag"], "left")
    needed = F.array(*[F.lit(e.source_path.lower()) for e in entries["weather"]])
    kind = discovery.classify(F.col("head"))
    fits = {"weather": (kind == "csv") & (F.size(F.array_except(needed, discovery.header_names(F.col("head")))) == 0), "incidents": kind == "json"}
    accepted = functools.reduce(lambda a, b: a | b, [(F.col("dataset") == d) & F.coalesce(ok, F.lit(False)) for d, ok in fits.items()])
    status = F.when(F.col("dataset").isNull(), "unrouted").when(accepted, "converted").otherwise("rejected")
    routed = routed.select("path", "etag", "dataset", status.alias("status"))

    out, counts = work_dir(spark, "inbox-csv"), []
    for dataset, to_rows in (("weather", csv_rows_by_header), ("incidents", json_rows_by_name)):
        files = routed.where((F.col("dataset") == dataset) & (F.col("status") == "converted")).select("path", "etag")
        write_csv(to_rows(lines.join(files, ["path", "etag"], "left_semi"), entries[dataset]), f"{out}/{dataset}")
        schema = StructType(output_schema(entries[dataset]).fields + [StructField("source_path", StringType())])
        counts.append(read_csv(spark, f"{out}/{dataset}", schema, multi_line=True).groupBy(F.col("source_path").alias("path")).agg(F.count("*").alias("n")))
    return routed.join(counts[0].unionByName(counts[1]), "path", "left").select("path", "dataset", "status", F.coalesce("n", F.lit(0)).cast("long").alias("rows_written"))


# -- weather and incident records ---------------------------------------------

def weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_readings")


def incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crash_incidents")


def dedupe_weather_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather rows with exact repeats removed."""
    return curation.dedupe_rows(weather(spark, tables_dir))


def _curate(spark: SparkSession, df: DataFrame, keys: list[str], name: str) -> DataFrame:
    table = curation.CuratedTable(spark, work_dir(spark, name), keys, "source_file")
    return table.merge(df)


def upsert_incidents_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated incidents: per tamainid, the row from the latest file."""
    return _curate(spark, incidents(spark, tables_dir), ["tamainid"], "curated-incidents")


def upsert_weather_by_station_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated weather: per station and reading time, the row from the latest file."""
    return _curate(spark, weather(spark, tables_dir), ["station_id", "rowid"], "curated-weather")


def profile_columns_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, null count, distinct count and numeric range of every weather column."""
    return profile.profile_exact(weather(spark, tables_dir)).drop("n_rows")


def profile_columns_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact null counts and estimated distinct counts of the scalar incident columns."""
    return profile.profile_approx(incidents(spark, tables_dir))


def always_null_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident columns null in every row."""
    return quality.always_null_columns(incidents(spark, tables_dir))


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows and repeats per input file of both datasets."""
    return quality.file_row_counts(weather(spark, tables_dir), "weather").unionByName(
        quality.file_row_counts(incidents(spark, tables_dir), "incidents")
    )


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather files whose readings start before the day in their name."""
    return quality.late_files(weather(spark, tables_dir))


def parse_reading_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both weather timestamps parsed, with a flag where they disagree."""
    return quality.reading_times(weather(spark, tables_dir), ["source_file", "rowid"])


def cast_narrow_arcint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """arcint narrowed to smallint, null where it does not fit."""
    return quality.narrow_to_smallint(weather(spark, tables_dir), "arcint", ["source_file", "rowid"])


def narrow_cast_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather rows whose arcint does not fit a smallint."""
    return quality.narrow_cast_violations(weather(spark, tables_dir), "arcint", ["source_file", "station_id", "rowid"])


def flatten_geo_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """geo_location lifted to two top-level columns next to lat and lon."""
    df = incidents(spark, tables_dir).select(
        "tamainid", "source_file", "lat", "lon",
        F.col("geo_location.lat").alias("geo_location.lat"), F.col("geo_location.lon").alias("geo_location.lon"),
    )
    return rename_dotted(df)


def arrays_to_json_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incident array column as one compact JSON string."""
    df = incidents(spark, tables_dir)
    return df.select("tamainid", "source_file", *[array_to_json(F.col(c)).alias(c) for c in INCIDENT_ARRAYS])


def default_mapping_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents with the default mapping (struct leaves lifted, arrays as JSON)."""
    return rename_dotted(default_mapping(incidents(spark, tables_dir)))


def apply_weather_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """weather_readings with the declared weather mapping applied."""
    entries = mapping_entries(read_table(spark, tables_dir, "column_mappings"), "weather")
    return apply_mapping(weather(spark, tables_dir), entries)


def validate_declared_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every faulty entry of the declared mappings, with its problem."""
    w, i = weather(spark, tables_dir), incidents(spark, tables_dir)
    return validate_mappings(
        spark, read_table(spark, tables_dir, "column_mappings"), {"weather": w, "stations": w, "incidents": i}
    )


def write_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default-mapped incidents written as CSV and read back unchanged."""
    df = default_mapping(incidents(spark, tables_dir))
    out = work_dir(spark, "round-trip")
    write_csv(df, out, mode="overwrite")
    return rename_dotted(read_csv(spark, out, df.schema, multi_line=True))


def partition_weather_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converted weather rows written as CSV under ``station_id=<id>/day=<date>``
    folders, counted per folder when read back.

    Rows are shuffled on (station, day), so the hot station's rows spread over
    as many tasks as it has days; each task writes its folders one after the
    other.
    """
    from lakecrawl.operators.mapping import mapping_columns

    w = weather(spark, tables_dir)
    entries = mapping_entries(read_table(spark, tables_dir, "column_mappings"), "weather")
    mapped = w.select(F.col("station_id"), *mapping_columns(entries, w.schema)).withColumn(
        "day", F.substring("rowid", 1, 10)
    )
    out = work_dir(spark, "weather-by-day")
    write_partitions(mapped, out, ["station_id", "day"])
    back = scan_csv_parts(spark, out, output_schema(entries), source_col="file")
    return back.groupBy(partition_value("file", "station_id").alias("station_id"), partition_value("file", "day").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("n_rows"))
