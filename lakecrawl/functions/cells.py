"""Cell-level helpers for delimited text lines and JSON-lines records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds of a CSV cell, ordered so that the widest kind of a column wins.
CELL_EMPTY, CELL_BIGINT, CELL_DOUBLE, CELL_STRING = 0, 1, 2, 3

INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"


def split_cells(line: Column, delimiter: str = ",") -> Column:
    """The delimiter-separated pieces of a line, unquoted, trailing empties kept."""
    return F.split(line, _regex_escape(delimiter), -1)


def cell_count(line: Column, delimiter: str = ",") -> Column:
    """Number of cells of a line: its delimiters plus one."""
    return F.size(split_cells(line, delimiter))


def cell_kind(cell: Column) -> Column:
    """Rank a cell: empty, a 64-bit integer, a decimal number, or other text.

    Text is tested with a pattern before any cast, because casts accept forms
    such as ``1d`` or `` 5`` that a crawler must read as text.
    """
    return (
        F.when(cell == "", F.lit(CELL_EMPTY))
        .when(cell.rlike(INTEGER_TEXT) & cell.try_cast("bigint").isNotNull(), F.lit(CELL_BIGINT))
        .when(cell.rlike(DECIMAL_TEXT), F.lit(CELL_DOUBLE))
        .otherwise(F.lit(CELL_STRING))
    )


def cell_kinds(cells):
    """:func:`cell_kind` for an Arrow array of cells inside a task, as a numpy array."""
    import numpy as np
    import pyarrow.compute as pc

    coded = cells.dictionary_encode()
    texts = coded.dictionary
    like = lambda pattern: pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    kinds = np.full(len(texts), CELL_STRING, np.int8)
    # In Spark's patterns, $ also stands before a line break at the end, which a cast to bigint trims if it is ASCII.
    kinds[like(DECIMAL_TEXT[:-1] + r"(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$")] = CELL_DOUBLE
    whole = like(INTEGER_TEXT[:-1] + r"(\r\n|[\n\r])?$")
    for i in np.flatnonzero(whole & (pc.binary_length(texts).to_numpy() > 18)).tolist():
        whole[i] = -(2**63) <= int(texts[i].as_py()) < 2**63
    kinds[whole] = CELL_BIGINT
    kinds[pc.equal(texts, "").to_numpy(zero_copy_only=False)] = CELL_EMPTY
    return kinds[coded.indices.to_numpy()]


def json_object_test(column: str) -> str:
    """SQL that is true when a text column holds exactly one complete JSON object.

    The text has to stay one value both as an array's only element and as an object's
    only field, which rules out anything before or after it. Spark's JSON functions decide
    what a value is, so single quotes and raw tabs inside strings pass.
    """
    return (
        f"coalesce(ltrim({column}) LIKE '{{%' AND json_array_length(concat('[', {column}, ']')) = 1"
        f" AND size(json_object_keys(concat('{{\"r\":', {column}, '}}'))) = 1, false)"
    )


def is_json_object(column: str) -> Column:
    """:func:`json_object_test` as a column."""
    return F.expr(json_object_test(column))


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)
