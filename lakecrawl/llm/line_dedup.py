"""Removal of lines that several documents share, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecrawl.llm.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def without_positions(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the sorted 0-based positions in ``dropped``.

    Joins the stretches between dropped positions, so the work is linear in the
    number of lines.
    """
    edges = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    stretch = lambda i: F.slice(lines, F.get(edges, i - 1) + 2, F.get(edges, i) - F.get(edges, i - 1) - 1)
    return F.flatten(F.transform(F.sequence(F.lit(1), F.size(edges) - 1), stretch))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Keep each widely shared line only in the document with the smallest id.

    Lines are compared by :func:`line_key`. A key of at least ``min_chars``
    characters that occurs in at least ``min_docs`` documents loses all its lines
    except those in the smallest id that holds it. The other lines stay in order.

    Returns every input row and column with the new text, plus ``n_lines`` (before
    dropping) and ``n_dropped``, which replace columns of the same name. A null text
    counts as one empty line and comes back empty. Rows with a null id keep their
    lines and don't count as documents. Rows with the same id are one document.

    Only keys and positions are exploded and shuffled; each text moves once, to
    meet the positions it loses. Counts are combined before the shuffle, and both sides
    of the join are written tables, so Spark can split a line that a third of all
    documents hold among tasks.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), F.posexplode(F.split(text, "\n")).alias("pos", "line"))
        .select("id", "version", "pos", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select("id", "version", "pos", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2"))
    )
    lines = materialize(lines, "lines")
    shared = (
        lines.groupBy("h1", "h2", "id").agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2").agg(F.count("*").alias("n_docs"), F.min("id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
    )
    shared = materialize(shared, "shared-lines")
    dropped = (
        lines.join(shared, ["h1", "h2"]).where(F.col("id") > F.col("keeper"))
        .groupBy("id", "version").agg(F.sort_array(F.collect_set("pos")).alias("dropped"))
    )
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("version"))
    found = rows.join(dropped, ["id", "version"], "left")
    parts = F.split("text", "\n")
    kept = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(without_positions(parts, F.col("dropped")), "\n"))
    others = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    out = found.select(
        *others, kept.alias(text_col), F.size(parts).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
    return out.select(*docs.columns, *[c for c in ("n_lines", "n_dropped") if c not in docs.columns])
