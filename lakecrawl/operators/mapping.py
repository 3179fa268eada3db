"""Declared column mappings: select, rename, order and cast in one projection.

A mapping is an ordered list of entries ``(source_path, source_type,
target_name, target_type)``. A dot in ``source_path`` addresses a struct field;
``target_name`` is a literal name and may itself contain a dot. Mappings are
configuration, a few dozen rows, so they are brought to the driver to build
one ``select``; the data itself never leaves the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from lakecrawl.functions.casts import TARGET_TYPES, safe_cast, spark_type_name
from lakecrawl.functions.json_text import array_to_json, quoted

# Which declared source types accept which Spark types (by simpleString prefix).
SOURCE_TYPE_MATCHES = {
    "long": ("bigint", "int"),
    "int": ("bigint", "int"),
    "short": ("smallint",),
    "double": ("double",),
    "string": ("string",),
    "array": ("array<",),
    "struct": ("struct<",),
    "boolean": ("boolean",),
}


class MappingError(ValueError):
    """A mapping that cannot be applied to its input; raised before any job runs."""


@dataclass(frozen=True)
class MappingEntry:
    position: int
    source_path: str
    source_type: str
    target_name: str
    target_type: str


def mapping_entries(mappings: DataFrame, dataset: str) -> list[MappingEntry]:
    """The entries of one dataset's mapping in position order."""
    rows = (
        mappings.filter(F.col("dataset") == dataset)
        .select("position", "source_path", "source_type", "target_name", "target_type")
        .dropDuplicates(["position"])
        .orderBy("position")
        .collect()
    )
    return [MappingEntry(**r.asDict()) for r in rows]


def schema_paths(schema: StructType) -> list[tuple[str, str]]:
    """Every addressable path of a schema with its type name: top-level columns
    and, through structs, their fields as ``parent.child``."""
    out: list[tuple[str, str]] = []

    def walk(prefix: str, dtype: DataType) -> None:
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                path = f"{prefix}.{f.name}" if prefix else f.name
                out.append((path, f.dataType.simpleString()))
                walk(path, f.dataType)

    walk("", schema)
    return out


def _resolve(schema: StructType, source_path: str) -> tuple[Column, DataType] | None:
    dtype: DataType = schema
    ref: Column | None = None
    for part in source_path.split("."):
        if not isinstance(dtype, StructType):
            return None
        match = [f for f in dtype.fields if f.name == part]
        if not match:
            return None
        dtype = match[0].dataType
        ref = F.col(quoted(part)) if ref is None else ref.getField(part)
    return ref, dtype


def type_matches(source_type: str, actual: str) -> bool:
    """Whether a declared source type accepts a column's actual Spark type."""
    accepted = SOURCE_TYPE_MATCHES.get(source_type)
    if accepted is None:
        return False
    return any(actual == a or (a.endswith("<") and actual.startswith(a)) for a in accepted)


def mapping_problems(entries: list[MappingEntry], schema: StructType) -> list[tuple[int, str]]:
    """(position, problem) for every faulty entry, judged against ``schema``."""
    problems: list[tuple[int, str]] = []
    targets: dict[str, int] = {}
    for e in entries:
        targets[e.target_name] = targets.get(e.target_name, 0) + 1
    for e in entries:
        resolved = _resolve(schema, e.source_path)
        if resolved is None:
            problems.append((e.position, "missing_source"))
        elif not type_matches(e.source_type, resolved[1].simpleString()):
            problems.append((e.position, "wrong_source_type"))
        if targets[e.target_name] > 1:
            problems.append((e.position, "duplicate_target"))
        if e.target_type not in TARGET_TYPES:
            problems.append((e.position, "bad_target_type"))
    return problems


def check_mapping(entries: list[MappingEntry], schema: StructType) -> None:
    """Raise ``MappingError`` listing every problem, or return quietly."""
    if not entries:
        raise MappingError("the mapping has no entries")
    problems = mapping_problems(entries, schema)
    if problems:
        detail = ", ".join(f"position {p}: {what}" for p, what in problems)
        raise MappingError(f"mapping cannot be applied: {detail}")


def mapping_columns(entries: list[MappingEntry], schema: StructType, on_error: str = "null") -> list[Column]:
    """One output column per entry, in entry order."""
    check_mapping(entries, schema)
    cols = []
    for e in entries:
        ref, dtype = _resolve(schema, e.source_path)
        target = spark_type_name(e.target_type)
        if isinstance(dtype, (ArrayType, StructType)):
            if target != "string":
                raise MappingError(f"position {e.position}: a nested value can only become a string")
            value = array_to_json(ref) if isinstance(dtype, ArrayType) else F.to_json(ref)
        elif dtype.simpleString() == target:
            value = ref
        else:
            value = safe_cast(ref, target, on_error, label=e.source_path)
        cols.append(value.alias(e.target_name))
    return cols


def apply_mapping(df: DataFrame, entries: list[MappingEntry], on_error: str = "null") -> DataFrame:
    """Select, name, order and cast ``df``'s columns by ``entries``.

    The row count is unchanged and unlisted columns are dropped. The mapping is
    checked first, so a faulty one fails before any row is read. A value that
    does not fit its target type is null, or fails the job with
    ``on_error="fail"``.
    """
    return df.select(*mapping_columns(entries, df.schema, on_error))


def validate_mappings(
    spark: SparkSession, mappings: DataFrame, inputs: dict[str, DataFrame]
) -> DataFrame:
    """One row ``(dataset, position, problem)`` per faulty mapping entry.

    ``inputs`` maps each dataset name to the DataFrame its mapping reads. The
    schemas become a small DataFrame of paths and types, and the checks are
    joins and window counts over the mapping table.
    """
    schema_rows = [
        (dataset, path, dtype)
        for dataset, df in inputs.items()
        for path, dtype in schema_paths(df.schema)
    ]
    fields = spark.createDataFrame(schema_rows, "dataset string, source_path string, actual_type string")
    entries = mappings.select("dataset", "position", "source_path", "source_type", "target_name", "target_type")
    entries = entries.filter(F.col("dataset").isin(list(inputs))).dropDuplicates(["dataset", "position"])
    joined = entries.join(fields, ["dataset", "source_path"], "left")
    from pyspark.sql import Window

    same_target = Window.partitionBy("dataset", "target_name")
    matches = F.lit(False)
    for declared, accepted in SOURCE_TYPE_MATCHES.items():
        ok = F.lit(False)
        for a in accepted:
            ok = ok | (F.col("actual_type").startswith(a) if a.endswith("<") else (F.col("actual_type") == a))
        matches = matches | ((F.col("source_type") == declared) & ok)
    checks = joined.select(
        "dataset",
        "position",
        F.array(
            F.when(F.col("actual_type").isNull(), F.lit("missing_source")),
            F.when(F.col("actual_type").isNotNull() & ~matches, F.lit("wrong_source_type")),
            F.when(F.count(F.lit(1)).over(same_target) > 1, F.lit("duplicate_target")),
            F.when(~F.col("target_type").isin(list(TARGET_TYPES)), F.lit("bad_target_type")),
        ).alias("problems"),
    )
    return (
        checks.select("dataset", "position", F.explode("problems").alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def default_mapping(df: DataFrame) -> DataFrame:
    """The mapping used when none is declared: scalars kept, struct leaves lifted
    to ``parent.leaf`` columns in place, arrays turned into JSON text in place."""
    from lakecrawl.functions.json_text import flat_columns

    return df.select(*flat_columns(df.schema))
