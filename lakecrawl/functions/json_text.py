"""Nested values as flat text: arrays to compact JSON, structs to dotted leaves."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def array_to_json(col: Column) -> Column:
    """An array as one compact JSON string such as ``["A","B, C"]``.

    Order and repeats are kept, a null element is ``null``, an empty array is
    ``[]`` and a null array stays null. Non-ASCII letters are written as they are.
    """
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.to_json(col))


def quoted(name: str) -> str:
    """Back-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def flat_columns(schema: StructType, keep: list[str] | None = None) -> list[Column]:
    """The default mapping: scalars kept, struct leaves lifted to ``parent.leaf``
    columns in place, arrays turned into JSON text in place.

    A null struct gives null leaves. ``keep`` limits the output to those
    top-level columns, in schema order.
    """
    out: list[Column] = []
    for field in schema.fields:
        if keep is not None and field.name not in keep:
            continue
        ref = F.col(quoted(field.name))
        out.extend(_flatten(ref, field.name, field.dataType))
    return out


def _flatten(ref: Column, name: str, dtype) -> list[Column]:
    if isinstance(dtype, StructType):
        cols: list[Column] = []
        for sub in dtype.fields:
            cols.extend(_flatten(ref.getField(sub.name), f"{name}.{sub.name}", sub.dataType))
        return cols
    if isinstance(dtype, ArrayType):
        return [array_to_json(ref).alias(name)]
    return [ref.alias(name)]
