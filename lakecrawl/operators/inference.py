"""Schema inference as Spark aggregations, summarised per file version.

Each file version gets a compact summary per column path: the kinds of value
seen, the integer range and the earliest position. A table's schema is the
merge of its files' summaries, so a re-crawl only summarises new or changed
files and merges again. The summaries are a few rows per column and file;
only the merged per-table rows (one per column) reach the driver, where the
type names are assembled.

CSV rules: a column is ``bigint`` if every non-empty cell is an integer within
64 bits, else ``double`` if every one is a decimal number, else ``string``;
``string`` when no cell is non-empty. Names are line 1's cells lower-cased.

JSON rules: ``int`` if all values are integers within 32 bits, ``bigint`` if
some exceed that, ``double`` once a fraction occurs, ``string`` for text,
mixed kinds and all-null fields; arrays and structs by the same rules inside,
fields in document order (smallest position within a record).
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, IntegerType, LongType, StringType, StructType

from lakecrawl.functions.cells import CELL_BIGINT, CELL_DOUBLE, CELL_EMPTY, CELL_STRING, cell_kinds, is_json_object

SUMMARY_COLUMNS = ["path", "etag", "col_path", "position", "kinds", "min_int", "max_int"]

_CSV_KIND = {CELL_EMPTY: "empty", CELL_BIGINT: "bigint", CELL_DOUBLE: "double", CELL_STRING: "string"}

KINDS = ("empty", "null", "boolean", "int", "bigint", "bigint_overflow", "double", "string", "object", "array")

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1

DIGEST = "path string, etag string, first_line string, line_count long, object_count long, shapes array<struct<cells int, records long, kinds array<tinyint>>>"
#: So many files are summed up before a task hands them over.
FILES_HELD = 2000


def digest_lines(lines: DataFrame, kinds: bool = True) -> DataFrame:
    """Per file version: ``first_line``, ``line_count``, ``object_count`` and ``shapes``.

    A shape stands for the lines behind the first that have the same number of ``cells``: how
    many there are, and the widest kind of each cell (only if ``kinds`` is true). So it need not
    be known yet whether the file is a csv file and how many cells its header has. Each task
    gives one row per file, and no line is shuffled.
    """
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    names = [c.split()[0] for c in DIGEST.split(", ", 5)]
    shape = pa.struct([("cells", pa.int32()), ("records", pa.int64()), ("kinds", pa.list_(pa.int8()))])
    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.list_(shape)]

    def rows(held):
        found = [(*file, first, n, objects, [{"cells": k, "records": of[0], "kinds": of[1].tolist()} for k, of in shapes.items()]) for file, (first, n, objects, shapes) in held.items()]
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in enumerate(types)], names)

    def digest(batches):
        held: dict[tuple[str, str], list] = {}
        for batch in batches:
            path, etag, line_no, line, is_object = batch.columns
            if not len(path):
                continue
            # Lines of one file mostly follow one another, so each run of them is summed up at once.
            other = pc.or_(pc.not_equal(path[1:], path[:-1]), pc.not_equal(etag[1:], etag[:-1]))
            starts = np.flatnonzero(np.r_[True, other.to_numpy(zero_copy_only=False)])
            lengths = np.diff(np.r_[starts, len(path)])
            run = np.repeat(np.arange(len(starts)), lengths)
            files = [held.setdefault(key, [None, 0, 0, {}]) for key in zip(path.take(pa.array(starts)).to_pylist(), etag.take(pa.array(starts)).to_pylist())]
            for file, n, objects in zip(files, lengths.tolist(), np.add.reduceat(is_object.to_numpy(zero_copy_only=False).astype(int), starts).tolist()):
                file[1], file[2] = file[1] + n, file[2] + objects
            number = line_no.fill_null(0).to_numpy()
            for row in np.flatnonzero(number == 1).tolist():
                files[run[row]][0] = line[row].as_py()
            # A file that is known to hold JSON has no cells.
            cut = np.array([not (file[0] or "").startswith("{") for file in files])[run]
            chosen = np.flatnonzero((number > 1) & cut & line.is_valid().to_numpy(zero_copy_only=False))
            cells = pc.split_pattern(line.take(pa.array(chosen)), ",")
            widths, offsets = pc.list_value_length(cells).to_numpy(), cells.offsets.to_numpy()
            ranks = cell_kinds(cells.flatten()) if kinds else None
            for width in np.unique(widths).tolist():
                same = np.flatnonzero(widths == width)
                own = run[chosen[same]]
                begins = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
                widest = np.maximum.reduceat(ranks[offsets[same][:, None] + np.arange(width)], begins) if kinds else np.zeros((len(begins), 0), np.int8)
                for at, n, most in zip(own[begins].tolist(), np.diff(np.r_[begins, len(own)]).tolist(), widest):
                    n_before, before = files[at][3].get(width, (0, most))
                    files[at][3][width] = n_before + n, np.maximum(before, most)
            if len(held) >= FILES_HELD:
                yield rows(held)
                held = {}
        yield rows(held)

    parts = lines.where("path IS NOT NULL AND etag IS NOT NULL").select("path", "etag", F.col("line_no").cast("long"), "line", is_json_object("line").alias("is_object")).mapInArrow(digest, DIGEST)
    return parts.groupBy("path", "etag").agg(
        F.max("first_line").alias("first_line"), F.sum("line_count").alias("line_count"), F.sum("object_count").alias("object_count"),
        F.flatten(F.collect_list("shapes")).alias("shapes"),
    )


def csv_fields(header: Column, shapes: Column) -> Column:
    """The summaries of a csv file's columns, from its header and the shapes of its records."""
    widest = lambda i: F.coalesce(F.array_max(F.transform(shapes, lambda shape: shape["kinds"][i])), F.lit(CELL_EMPTY))
    kind = F.array(*[F.lit(_CSV_KIND[rank]) for rank in sorted(_CSV_KIND)])
    return F.transform(F.split(header, ",", -1), lambda name, i: F.struct(
        F.array(F.lower(name)).alias("col_path"), (i + 1).cast("int").alias("position"), F.array(kind[widest(i).cast("int")]).alias("kinds"),
        F.lit(None).cast("bigint").alias("min_int"), F.lit(None).cast("bigint").alias("max_int"),
    ))


class _Field:
    """What a batch's records hold at one place: kinds of value, integer range, position."""

    __slots__ = ("position", "kinds", "low", "high", "inside")

    def __init__(self):
        self.position, self.kinds, self.low, self.high, self.inside = 1 << 30, set(), None, None, {}

    def child(self, step: str, position: int) -> _Field:
        field = self.inside.get(step)
        if field is None:
            field = self.inside[step] = _Field()
        field.position = min(field.position, position)
        return field

    def add(self, value) -> None:
        kind = _KIND_OF[type(value)]
        if kind == "int":
            if not -(2**63) <= value < 2**63:
                kind = "bigint_overflow"
            else:
                self.low, self.high = (value, value) if self.low is None else (min(self.low, value), max(self.high, value))
        self.kinds.add(kind)
        if kind == "object":
            for position, (name, inner) in enumerate(value.items(), 1):
                self.child(name, position).add(inner)
        elif kind == "array":
            for inner in value:
                self.child("[]", 0).add(inner)

    def rows(self, above: tuple[str, ...] = ()):
        for step, field in self.inside.items():
            yield [*above, step], field.position, sorted(field.kinds), field.low, field.high
            yield from field.rows((*above, step))


_KIND_OF = {type(None): "null", bool: "boolean", int: "int", float: "double", str: "string", dict: "object", list: "array"}


def covers(kind: DataType, field: _Field) -> bool:
    """Whether a column of type ``kind`` can hold what a field has, by the JSON rules above.

    Nulls fit every type, a number also a wider one. Structs and arrays are compared part
    by part; a part that ``kind`` lacks does not fit, even when it is null."""
    kinds = field.kinds - {"null"}
    if not kinds:
        return True
    if kinds <= {"int", "double", "bigint_overflow"}:
        if kinds != {"int"}:
            return isinstance(kind, DoubleType)
        narrow = (IntegerType,) if INT32_MIN <= field.low and field.high <= INT32_MAX else ()
        return isinstance(kind, (LongType, DoubleType, *narrow))
    if kinds == {"object"}:
        return isinstance(kind, StructType) and all(name in kind.names and covers(kind[name].dataType, inner) for name, inner in field.inside.items())
    if kinds == {"array"}:
        return isinstance(kind, ArrayType) and all(covers(kind.elementType, inner) for inner in field.inside.values())
    return isinstance(kind, BooleanType if kinds == {"boolean"} else StringType)


def value_fits(kind: DataType, value) -> bool:
    """Whether a column of type ``kind`` can hold one parsed JSON value; see :func:`covers`."""
    field = _Field()
    field.add(value)
    return covers(kind, field)


def json_file_summaries(records: DataFrame) -> DataFrame:
    """Per json file version and field path: kinds, integer range, position.

    ``records`` holds ``(path, etag, line)`` for lines that are complete objects. Each
    line is parsed once, at whatever depth it nests, and each batch of lines gives a few
    rows per file and field, which are merged after that. An element of an array has the
    path step ``[]`` and position 0. A line that only a lenient parser reads, such as one in
    single quotes, adds no fields.
    """

    def summarise(batches):
        for batch in batches:
            files: dict[tuple[str, str], _Field] = {}
            for path, etag, line in zip(*(column.to_pylist() for column in batch.columns)):
                try:
                    record = json.loads(line, strict=False)
                except (ValueError, RecursionError):
                    continue
                files.setdefault((path, etag), _Field()).add(record)
            found = [(*file, *row) for file, field in files.items() for row in field.rows()]
            columns = [pa.array(x, kind) for x, kind in zip(zip(*found) if found else [[]] * len(kinds), kinds)]
            yield pa.RecordBatch.from_arrays(columns, SUMMARY_COLUMNS)

    import pyarrow as pa

    kinds = [pa.string(), pa.string(), pa.list_(pa.string()), pa.int32(), pa.list_(pa.string()), pa.int64(), pa.int64()]
    parts = records.select("path", "etag", "line").mapInArrow(
        summarise, "path string, etag string, col_path array<string>, position int, kinds array<string>, min_int long, max_int long"
    )
    return parts.groupBy("path", "etag", "col_path").agg(
        F.min("position").alias("position"), F.array_distinct(F.flatten(F.collect_set("kinds"))).alias("kinds"),
        F.min("min_int").alias("min_int"), F.max("max_int").alias("max_int"),
    ).select(*SUMMARY_COLUMNS)


def merge_summaries(files: DataFrame) -> DataFrame:
    """Merge the ``fields`` of files into one row per table and column path.

    CSV columns are told apart by position too, so that two cells of a header
    with the same name stay two columns.
    """
    fields = files.select("table_name", "classification", F.explode("fields").alias("field")).select("table_name", "classification", "field.*")
    cell = F.when(F.col("classification") == "csv", F.col("position")).alias("cell")
    return fields.groupBy("table_name", "classification", "col_path", cell).agg(
        F.min("position").alias("position"),
        F.array_compact(F.array(*[F.max(F.when(F.array_contains("kinds", k), F.lit(k))) for k in KINDS])).alias("kinds"),
        F.min("min_int").alias("min_int"),
        F.max("max_int").alias("max_int"),
    )


def _csv_type(kinds: set[str]) -> str:
    for name in ("string", "double", "bigint"):
        if name in kinds:
            return name
    return "string"


def quote_name(name: str) -> str:
    """A name as SQL reads it, whatever signs it holds."""
    return "`" + name.replace("`", "``") + "`"


def _json_type(node: dict, written=str) -> str:
    """The type of a merged JSON value; ``written`` gives the form of field names."""
    kinds = set(node["kinds"]) - {"null"}
    if not kinds:
        return "string"
    if kinds <= {"int", "double", "bigint_overflow"}:
        if "double" in kinds or "bigint_overflow" in kinds:
            return "double"
        lo, hi = node["min_int"], node["max_int"]
        return "int" if lo is not None and lo >= INT32_MIN and hi <= INT32_MAX else "bigint"
    if len(kinds) > 1:
        return "string"
    (kind,) = kinds
    if kind == "object":
        fields = sorted(node["children"].items(), key=lambda kv: (kv[1]["position"], kv[0]))
        if not fields:
            return "struct<>"
        return "struct<" + ",".join(f"{written(name)}:{_json_type(child, written)}" for name, child in fields) + ">"
    if kind == "array":
        elem = node["children"].get("[]")
        return "array<" + (_json_type(elem, written) if elem else "string") + ">"
    return kind


def assemble_columns(merged_rows: list) -> list[tuple[str, int, str, str, str]]:
    """``(table_name, position, column_name, data_type, sql_type)`` from merged rows.

    ``data_type`` names nested fields plainly, ``sql_type`` in quotes.

    ``merged_rows`` are the collected rows of :func:`merge_summaries`: one per
    table and column path, so their number is the size of the schemas.
    """
    out = []
    trees: dict[str, dict] = {}
    for r in merged_rows:
        if r["classification"] == "csv":
            dtype = _csv_type(set(r["kinds"]))
            out.append((r["table_name"], r["position"], r["col_path"][0], dtype, dtype))
            continue
        node = trees.setdefault(r["table_name"], {"children": {}})
        for step in r["col_path"]:
            node = node["children"].setdefault(step, {"children": {}, "kinds": [], "position": 0, "min_int": None, "max_int": None})
        node.update(kinds=r["kinds"], position=r["position"], min_int=r["min_int"], max_int=r["max_int"])
    for table, root in trees.items():
        fields = sorted(root["children"].items(), key=lambda kv: (kv[1]["position"], kv[0]))
        for i, (name, node) in enumerate(fields, start=1):
            out.append((table, i, name, _json_type(node), _json_type(node, quote_name)))
    return out
