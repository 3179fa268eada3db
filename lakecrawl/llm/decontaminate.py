"""Search for benchmark items inside training documents, also as edited copies."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecrawl.llm.bpe import row_slices
from lakecrawl.llm.scratch import materialize
from lakecrawl.llm.words import column_bytes, mix, ngrams, row_of, runs, span_hashes, words
from lakecrawl.llm.workers import map_batches

SEED_WORDS = 3
BLOCK_BYTES = 16 << 20
#: About how many candidates, words or seeds a task looks at together.
TOGETHER = 1 << 19
MISMATCH = GAP = 0.5


@dataclass
class Items:
    """Word hashes of a block of benchmark items, their seeds, and which words lead to them.

    ``numbers`` holds each word's place in the sorted ``vocabulary``. ``led`` holds the items
    that each word of the vocabulary leads to, from ``led_starts`` on."""

    ids: list[int]
    words: np.ndarray
    firsts: np.ndarray
    vocabulary: np.ndarray
    numbers: np.ndarray
    seeds: np.ndarray
    seed_firsts: np.ndarray
    seed_places: np.ndarray
    led: np.ndarray
    led_starts: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[str], least: float = 0.5) -> Items:
        """An item of n words can score ``least`` only with least * n of them, so of its
        n - least * n + 1 rarest words a passage has to hold one: only these lead to it."""
        raw, offsets = column_bytes(pa.array(texts, pa.string()))
        starts, ends, firsts = words(raw, offsets)
        hashes = span_hashes(raw, starts, ends)
        grams, at = ngrams(hashes, firsts, SEED_WORDS)
        vocabulary, numbers = np.unique(hashes, return_inverse=True)
        item, size = row_of(firsts), np.diff(firsts)
        held = np.unique(numbers * max(1, len(ids)) + item) // max(1, len(ids))
        order = np.lexsort((np.bincount(held, minlength=len(vocabulary))[numbers], item))
        rare = order[np.arange(len(order)) - firsts[item] < (size - np.ceil(least * size - 1e-9).astype(np.int64) + 1)[item]]
        led = np.unique(numbers[rare] * max(1, len(ids)) + item[rare])
        word, led = np.divmod(led, max(1, len(ids)))
        return cls(ids, hashes, firsts, vocabulary, numbers, grams, np.searchsorted(at, firsts), at - firsts[item[at]], led, np.searchsorted(word, np.arange(len(vocabulary) + 1)))


def align(passage: np.ndarray, item: np.ndarray) -> float:
    """The best local alignment (Smith-Waterman) of two word sequences, as a share of the
    item: 1 for each equal word, less 0.5 for each word changed, added or left out."""
    steps = GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        new = np.maximum(row - GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1, -MISMATCH))
        row = np.maximum.accumulate(new + steps) - steps
        best = max(best, row.max())
    return best / max(len(item), 1)


def reachable(shared: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The most words that :func:`align` can count for each item, given which of its words
    the passage has at all. Any other word inside the aligned part costs 0.5 or more."""
    item = row_of(firsts)
    gain = np.where(shared, 1, -min(MISMATCH, GAP))
    before = np.cumsum(gain) - gain
    before -= before[firsts[:-1]][item]
    apart = item * (2.0 * np.diff(firsts).max(initial=0))
    lowest = np.minimum.accumulate(before - apart) + apart
    return np.maximum(np.maximum.reduceat(before + gain - lowest, firsts[:-1]), 0)


def _chunks(sizes: np.ndarray, most: int = TOGETHER):
    """Runs of elements whose sizes add up to about ``most``, or one larger element."""
    ends, low = np.cumsum(sizes), 0
    while low < len(sizes):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + most, "right")))
        yield slice(low, high)
        low = high


def _candidates(items: Items, number: np.ndarray, firsts: np.ndarray):
    """Pairs of row and item, as row * items + item, that some word leads to, in chunks."""
    known = np.flatnonzero(number < len(items.vocabulary))
    held = np.unique(row_of(firsts)[known] * len(items.vocabulary) + number[known])
    row, word = np.divmod(held, max(1, len(items.vocabulary)))
    sizes = items.led_starts[word + 1] - items.led_starts[word]
    for part in _chunks(sizes):
        yield np.unique(np.repeat(row[part], sizes[part]) * len(items.ids) + items.led[runs(items.led_starts[word[part]], sizes[part])])


def _passages(items: Items, hashes: np.ndarray, firsts: np.ndarray, least: float) -> dict[tuple[int, int], float]:
    """Score of each pair of row and item that shares a seed and scores at least ``least``;
    the best place counts. Pairs are handled in chunks, so their number takes no memory."""
    best: dict[tuple[int, int], float] = {}
    if not len(items.seeds):
        return best
    number = np.minimum(np.searchsorted(items.vocabulary, hashes), len(items.vocabulary) - 1)
    number[items.vocabulary[number] != hashes] = len(items.vocabulary)
    grams, at = ngrams(hashes, firsts, SEED_WORDS)
    inside = np.flatnonzero(np.isin(grams, items.seeds))
    grams, at = grams[inside], at[inside]
    of_row = mix(grams ^ mix(row_of(firsts)[at].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(of_row, kind="stable")
    of_row, at = of_row[order], at[order]
    for pairs in _candidates(items, number, firsts):
        row, item = np.divmod(pairs, len(items.ids))
        for part in _chunks(np.diff(items.firsts)[item]):
            r, i = row[part], item[part]
            count = np.diff(items.seed_firsts)[i]
            seed = runs(items.seed_firsts[i], count)
            wanted = mix(items.seeds[seed] ^ mix(np.repeat(r, count).astype(np.uint64) + np.uint64(1)))
            low, high = np.searchsorted(of_row, wanted), np.searchsorted(of_row, wanted, "right")
            found = np.flatnonzero(high > low)
            pair, hits = np.repeat(np.arange(len(r)), count)[found], (high - low)[found]
            for some in _chunks(hits):
                begin = at[runs(low[found[some]], hits[some])] - np.repeat(items.seed_places[seed[found[some]]], hits[some])
                which = np.repeat(pair[some], hits[some])
                _score(items, hashes, firsts, number, r[which], i[which], begin, least, best)
    return best


def _score(items: Items, hashes: np.ndarray, firsts: np.ndarray, number: np.ndarray, row: np.ndarray, item: np.ndarray, begin: np.ndarray, least: float, best: dict) -> None:
    """Align items around the places where they would begin, and keep the best scores."""
    order = np.lexsort((begin, item, row))
    row, item, begin = row[order], item[order], begin[order]
    pairs = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (item[1:] != item[:-1])]))
    length = np.diff(items.firsts)[item[pairs]]
    own = items.numbers[runs(items.firsts[item[pairs]], length)]
    edges = np.concatenate([[0], np.cumsum(length)])
    present, shared = np.zeros(len(items.vocabulary) + 1, bool), np.zeros(len(own), bool)
    rows = np.flatnonzero(np.diff(row[pairs], prepend=-1))
    for a, b in zip(rows.tolist(), [*rows[1:].tolist(), len(pairs)]):
        r = row[pairs[a]]
        present[number[firsts[r] : firsts[r + 1]]] = True
        present[-1] = False
        shared[edges[a] : edges[b]] = present[own[edges[a] : edges[b]]]
        present[number[firsts[r] : firsts[r + 1]]] = False

    ends = np.append(pairs[1:], len(row))
    for p in np.flatnonzero(reachable(shared, edges) >= least * length).tolist():
        r, i, n = int(row[pairs[p]]), int(item[pairs[p]]), int(length[p])
        begins, words_of = begin[pairs[p] : ends[p]], own[edges[p] : edges[p + 1]]
        margin = int(np.ceil(max(0.0, 1 - least) * n / GAP))
        heads = np.flatnonzero(np.diff(begins, prepend=begins[0] - n - 1) > n)
        for a, b in zip(heads.tolist(), [*heads[1:].tolist(), len(begins)]):
            low, high = max(firsts[r], begins[a] - margin), min(firsts[r + 1], begins[b - 1] + n + margin)
            present[number[low:high]] = True
            most = reachable(present[words_of], np.array([0, n]))[0] / n
            present[number[low:high]] = False
            if most >= least and most > best.get((r, i), 0):
                score = align(hashes[low:high], items.words[items.firsts[i] : items.firsts[i + 1]])
                if score >= least:
                    best[r, i] = max(best.get((r, i), 0), score)


def _hashed(texts: pa.Array):
    """Word hashes of a column, a few megabytes at a time: first row, hashes, row starts."""
    raw, offsets = column_bytes(texts)
    for low, high in row_slices(offsets):
        piece, rows = raw[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        starts, ends, firsts = words(piece, rows)
        yield low, span_hashes(piece, starts, ends), firsts


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy: doc_id, item_id, score.

    The rarest words of an item lead to it, as many as a copy cannot lack altogether, so
    items that merely share everyday phrases with a text are not looked at. There every
    run of three words is a seed. Around each seed the passage is aligned with the whole
    item, and pairs that score at least ``least`` are returned, the best place for each. A
    passage is left unaligned only if the words it shares with the item cannot reach
    ``least`` in any order. A copy
    edited so densely that no three words in a row remain is not found. Words compare
    with A-Z in lower case.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Null texts match
    nothing, nor do items of under three words. Rows with the same id are told apart
    only by their scores. All documents are read once for each block of about 16 MB of
    items; only a block's own items pass through the driver. Nothing is shuffled, so
    frequent passages are no hot spots.
    """
    schema = "doc_id long, item_id long, score double"
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, leaks = int(size // BLOCK_BYTES) + 1, None
    texts = docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for block in range(blocks):
        chosen = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull() & (F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block))
        rows = sorted(chosen.select("item_id", "text").distinct().collect())
        items = Items.of([r[0] for r in rows], [r[1] for r in rows], least)

        def search(batches, items=items):
            for batch in batches:
                ids, out = batch.column(0), []
                for low, hashes, firsts in _hashed(batch.column(1)):
                    out += [(ids[low + r].as_py(), items.ids[i], s) for (r, i), s in _passages(items, hashes, firsts, least).items()]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["doc_id", "item_id", "score"])

        part = map_batches(texts, search, schema)
        leaks = part if leaks is None else leaks.unionByName(part)
    return leaks


def drop_leaked(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without the documents that :func:`find_leaks` reports."""
    leaked = materialize(find_leaks(docs, benchmark, least).select("doc_id").distinct(), "leaked")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
