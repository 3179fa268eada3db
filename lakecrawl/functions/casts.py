"""Type conversions that never wrap around.

A value that does not fit its target type becomes null (the default) or fails
the job (``on_error="fail"``). Both are plain Catalyst expressions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Target type names accepted in mappings, with the Spark type each stands for.
TARGET_TYPES = {
    "string": "string",
    "double": "double",
    "long": "bigint",
    "int": "int",
    "short": "smallint",
}


def spark_type_name(mapping_type: str) -> str:
    """The Spark SQL type name for a mapping type name (``long`` -> ``bigint``)."""
    try:
        return TARGET_TYPES[mapping_type]
    except KeyError as exc:
        raise ValueError(f"unsupported target type {mapping_type!r}") from exc


def safe_cast(col: Column, target: str, on_error: str = "null", label: str = "value") -> Column:
    """Cast ``col`` to the Spark type ``target``.

    ``try_cast`` returns null on overflow or bad text whatever the ANSI setting,
    so 65535 narrowed to smallint is null, never -1. With ``on_error="fail"``
    the job raises on the first value that does not convert.
    """
    converted = col.try_cast(target)
    if on_error == "null":
        return converted
    if on_error == "fail":
        return F.when(
            col.isNotNull() & converted.isNull(),
            F.raise_error(F.concat(F.lit(f"cannot convert {label} to {target}: "), col.cast("string"))),
        ).otherwise(converted)
    raise ValueError(f"on_error must be 'null' or 'fail', not {on_error!r}")


def fits_smallint(col: Column) -> Column:
    """True where a non-null integer lies within -32768..32767."""
    return col.between(-32768, 32767)
