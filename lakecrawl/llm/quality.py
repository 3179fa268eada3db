"""Quality rules whose cutoffs are proven on labelled documents to spare good ones."""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecrawl.llm.bpe import row_slices
from lakecrawl.llm.scratch import materialize
from lakecrawl.llm.words import column_bytes, marked, mix, ngrams, row_of, span_hashes, words
from lakecrawl.llm.workers import map_column

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 8
LEVELS = 64
#: Each rule's value lies from 0 (harmless) to 1; a document fails above the cutoff.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "repeated_lines": "try_divide(10 * n_dup_lines, n_words)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "long_words": "try_divide(word_chars, 32 * n_words)",
}


def _per_row(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(positions, offsets))


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Marks all values that occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def _counts(raw: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    starts, ends, firsts = words(raw, offsets)
    inside = np.zeros(len(raw) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    chars = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & ((raw & 0xC0) != 0x80)
    cuts = marked(len(raw), offsets, np.flatnonzero(raw == 10) + 1)
    lines, line_ends = cuts[:-1], cuts[1:].copy()
    line_ends -= (raw[line_ends - 1] == 10) if len(line_ends) else 0
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, lines)
    lines, line_ends = lines[with_word], line_ends[with_word]
    rows = np.searchsorted(offsets, lines, "right") - 1
    keys = span_hashes(raw, lines, line_ends, lower=False) ^ mix(rows.astype(np.uint64))
    distinct = rows[np.unique(keys, return_index=True)[1]]
    dup_lines = np.bincount(rows, minlength=len(offsets) - 1) - np.bincount(distinct, minlength=len(offsets) - 1)
    grams, at = ngrams(span_hashes(raw, starts, ends, lower=False), firsts, WINDOW)
    at = at[_repeats(grams ^ mix(row_of(firsts)[at].astype(np.uint64)))]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + WINDOW, -1)
    repeated = np.flatnonzero(np.cumsum(cover) > 0)
    return [np.diff(firsts), _per_row(np.flatnonzero(chars), offsets), _per_row(np.flatnonzero(SYMBOLS[raw]), offsets), dup_lines, _per_row(repeated, firsts)]


def text_counts(text: Column) -> Column:
    """Words, characters in words, symbols, lines that repeat an earlier one, and words
    inside 8-word runs that occur more than once. A null text counts as empty."""

    def counts(texts: pa.Array) -> pa.Array:
        raw, offsets = column_bytes(texts)
        parts = [_counts(raw[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in row_slices(offsets)]
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0)] * len(COUNTS)
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns], list(COUNTS))

    return map_column(counts, f"struct<{','.join(f'{c}:long' for c in COUNTS)}>", text)


@functools.cache
def chance_of_at_most(k: int, n: int, rate: float) -> float:
    """The exact binomial probability of at most ``k`` hits in ``n`` draws."""
    log = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(rate) + (n - i) * math.log1p(-rate) for i in range(k + 1)]
    top = max(log)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in log))


def _p_value(k: Column, n: Column, rate: float) -> Column:
    @F.arrow_udf("double")
    def chance(hits: pa.Array, draws: pa.Array) -> pa.Array:
        return pa.array([chance_of_at_most(a, b, rate) for a, b in zip(hits.to_pylist(), draws.to_pylist())], pa.float64())

    return chance(k, n)


def _level(value: str) -> Column:
    return F.least(F.lit(LEVELS), F.ceil(F.coalesce(F.expr(value), F.lit(0.0)) * LEVELS)).cast("int")


def certified_cutoffs(labelled: DataFrame, risk: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """The strictest cutoff of each rule and stratum that provably spares good documents.

    ``labelled`` has a stratum, the counts of :func:`text_counts` and ``good``. With
    probability 1 - ``doubt`` no stratum loses more than a share ``risk`` of its good
    documents to all rules together: each rule may take an equal part of it, and a
    cutoff counts only if its exact binomial p-value stays below ``doubt`` divided by
    the number of cutoffs tried in all strata. Where the labels can't prove any cutoff
    the rule has none, so small strata keep everything.
    """
    levels = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), _level(v).alias("level")) for r, v in RULES.items()])).alias("x")
    seen = labelled.where("good").select("stratum", levels).groupBy("stratum", "x.rule", "x.level").count()
    every = seen.select("stratum", "rule").distinct().select("*", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"))
    above = Window.partitionBy("stratum", "rule").orderBy("level").rowsBetween(1, Window.unboundedFollowing)
    full = every.unionByName(every.select("stratum", "rule", F.lit(LEVELS).alias("level")).distinct()).join(seen, ["stratum", "rule", "level"], "left").fillna(0, ["count"])
    tried = full.select("*", F.coalesce(F.sum("count").over(above), F.lit(0)).alias("lost"), F.sum("count").over(Window.partitionBy("stratum", "rule")).alias("n"))
    tried = tried.where((F.col("level") < LEVELS) & (F.col("lost") < F.col("n") * risk / len(RULES)))
    tests = F.lit(float(len(RULES) * LEVELS)) * F.col("strata")
    strata = seen.agg(F.greatest(F.count_distinct("stratum"), F.lit(1)).alias("strata"))
    proven = tried.crossJoin(F.broadcast(strata)).where(_p_value(F.col("lost"), F.col("n"), risk / len(RULES)) <= doubt / tests)
    return proven.groupBy("stratum", "rule").agg(F.min("level").alias("cutoff"))


def judge_documents(docs: DataFrame, labels: DataFrame, risk: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """Counts and verdict per document: doc_id, the counts, base_failed, kept.

    ``docs`` has doc_id, text and lang, the stratum; ``labels`` has doc_id and quality.
    A document fails the base rule with under 20 words or over 30 % repeated words. The
    others are kept unless a certified cutoff of their stratum rejects them. Documents
    labelled both ways don't count for the cutoffs. Null languages are one stratum.
    """
    counts = materialize(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), text_counts(F.col("text")).alias("c")).select("doc_id", "stratum", "c.*"), "text-counts")
    counts = counts.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    good = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("low"), F.max("quality").alias("high")).where("low = high").select("doc_id", (F.col("low") == 1).alias("good"))
    cutoffs = certified_cutoffs(counts.where(~F.col("base_failed")).join(good, "doc_id"), risk, doubt)
    limits = materialize(cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits")), "cutoffs")
    over = [F.coalesce(_level(v) > F.col("limits")[r], F.lit(False)) for r, v in RULES.items()]
    failed = functools.reduce(lambda a, b: a | b, over)
    return counts.join(limits, "stratum", "left").select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & ~failed).alias("kept"))
