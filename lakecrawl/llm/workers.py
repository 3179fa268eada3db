"""Python workers that give memory back.

A worker outlives its task and shares the executor's memory limit with others, so what
the allocators keep for later would add up.
"""

from __future__ import annotations

import contextlib
import ctypes
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def release() -> None:
    """Return freed memory to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(AttributeError, OSError):
        ctypes.CDLL(None).malloc_trim(0)


def map_column(function, kind: str, column: Column) -> Column:
    """Apply a function of an Arrow array to a column."""

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            yield function(array)
            del array
            release()

    return F.arrow_udf(run, kind)(column)


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``df.mapInArrow`` that releases memory at the end."""

    def run(batches):
        yield from function(batches)
        release()

    return df.mapInArrow(run, schema)
