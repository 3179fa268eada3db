"""Word pairs and triples that occur together more often than their parts suggest."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecrawl.llm.bpe import row_slices
from lakecrawl.llm.scratch import materialize
from lakecrawl.llm.words import IS_SPACE, column_bytes, mix, row_of, runs, span_hashes, words
from lakecrawl.llm.workers import map_batches, release

U = np.uint64
SLICE_BYTES = 8 << 20
#: A task sorts about so many suffixes at a time; words with more occurrences are dealt to several.
TOGETHER = 1 << 20
#: Bits of the map of frequent words that every task gets.
MAP_BITS = 1 << 26
ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[[10, 11, 12, 13, *b".,;:!?"]] = True
APART = IS_SPACE | ENDS_PIECE
SMALL = np.arange(256, dtype=np.uint8)
SMALL[65:91] += 32
UNKNOWN = "und"


def frequent_starts(suffixes: np.ndarray, groups: np.ndarray, weight: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word runs that start at least ``least`` suffixes of a group.

    ``suffixes`` has a row per word place and a column per suffix, ``groups`` the first
    suffix of each group and the number of all; zero stands for no word. Multikey quicksort
    of pointers: a range is parted by a pivot word into lesser, equal and greater suffixes.
    The weight of the equal ones is the run's count, and they go on with the next word.
    Parts lighter than ``least`` are abandoned. All ranges of a round are parted at once.

    Returns a suffix for each run, its words less one, and its count.
    """
    order = np.arange(suffixes.shape[1])
    low, high, depth = groups[:-1], groups[1:], np.zeros(len(groups) - 1, np.int64)
    found = []
    while len(low):
        size = high - low
        part, at = np.repeat(np.arange(len(low)), size), runs(low, size)
        pointer, pivot = order[at], suffixes[depth, order[low + size // 2]]
        word, middle = suffixes[depth[part], pointer], pivot[part]
        side = (word >= middle).astype(np.int64) + (word > middle)
        kind = 3 * part + side
        count = np.bincount(kind, minlength=3 * len(low))
        heavy = np.bincount(kind, weight[pointer], 3 * len(low)).astype(np.int64)
        starts = np.cumsum(count) - count + np.repeat(low - (np.cumsum(size) - size), 3)
        for s in range(3):
            chosen = np.flatnonzero(side == s)
            before = np.cumsum(count[s::3]) - count[s::3]
            order[starts[kind[chosen]] + np.arange(len(chosen)) - before[part[chosen]]] = pointer[chosen]
        kept = np.flatnonzero(heavy >= least)
        equal, of = kept % 3 == 1, kept // 3
        kept, equal, of = (x[~equal | (pivot[of] != 0)] for x in (kept, equal, of))
        found.append((order[starts[kept[equal]]], depth[of[equal]], heavy[kept[equal]]))
        depth = depth[of] + equal
        more = depth < len(suffixes)
        low, high, depth = starts[kept[more]], starts[kept[more]] + count[kept[more]], depth[more]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _slices(batch: pa.RecordBatch):
    """Slices of a batch of (lang, text): bytes, start and end of each word, its number (the
    same for equal words of one language), its row, and whether the next word is in its piece."""
    lang = batch.column(0).dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in lang.dictionary.to_pylist()], U)
    raw, offsets = column_bytes(batch.column(1))
    for low, high in row_slices(offsets, SLICE_BYTES):
        piece, rows = raw[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        starts, ends, firsts = words(piece, rows, APART)
        if not len(starts):
            continue
        row = row_of(firsts)
        ended = np.cumsum(ENDS_PIECE[piece], dtype=np.int32)[starts]
        joined = np.append((ended[1:] == ended[:-1]) & (row[1:] == row[:-1]), False)
        number = mix(span_hashes(piece, starts, ends) ^ salts[lang.indices.to_numpy()[low:high]][row])
        yield piece, starts, ends, number, row + low, joined


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (a number for a word of one language), lang, text and n for every word of
    ``texts`` (lang, text)."""

    def count(batches):
        for batch in batches:
            for piece, starts, ends, number, row, _ in _slices(batch):
                distinct, first, n = np.unique(number, return_index=True, return_counts=True)
                size = ends[first] - starts[first]
                letters = SMALL[piece[runs(starts[first], size)]]
                edges = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                text = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(edges), pa.py_buffer(letters)])
                lang = batch.column(0).take(pa.array(row[first]))
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), lang, text, pa.array(n)], ["word", "lang", "text", "n"])

    parts = map_batches(texts, count, "word long, lang string, text string, n long")
    return parts.groupBy("word").agg(F.min("lang").alias("lang"), F.min("text").alias("text"), F.sum("n").alias("n"))


def _map_of(frequent: DataFrame) -> np.ndarray:
    """A bit for each frequent word, at its number modulo the size of the map."""
    bit = F.pmod("word", F.lit(MAP_BITS)) + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(bit).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    out = np.zeros(MAP_BITS // 8, np.uint8)
    for k, bits in parts:
        out[(k - 1) * len(bits) : k * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _held(names: np.ndarray, counts: np.ndarray, word: np.ndarray) -> np.ndarray:
    """How often each word occurs if it is among ``names``, else 0."""
    if not len(names):
        return np.zeros(len(word), np.int64)
    at = np.minimum(np.searchsorted(names, word), len(names) - 1)
    return np.where(names[at] == word, counts[at], 0)


def _packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """A binary value for the numbers between each two edges."""
    at = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(values))])


def count_phrases(texts: DataFrame, frequent: DataFrame, least: int, together: int = TOGETHER) -> DataFrame:
    """Pairs and triples of words that occur at least ``least`` times: a, b, c (0 in
    pairs) and n. ``frequent`` has the words that do, with their numbers and n.

    Each word with its next two goes to the task of its word, where the suffixes are sorted
    and counted. A word with more than ``together`` occurrences is dealt by its second word
    too, and by the third where that is as frequent; such suffixes are counted before they
    are sent. Suffixes end at words that are surely too rare.
    """
    known = _map_of(frequent)
    often = sorted(frequent.where(F.col("n") > together).select("word", "n").collect())
    names, counts = np.array([r[0] for r in often], np.int64).view(U), np.array([r[1] for r in often], np.int64)
    by_name = np.argsort(names)
    names, counts = names[by_name], counts[by_name]

    def deal(batches):
        for batch in batches:
            for _, _, _, number, _, joined in _slices(batch):
                bit = (number % U(MAP_BITS)).astype(np.int64)
                good = np.concatenate([known[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1, [False, False]])
                place = np.flatnonzero(good[: len(number)] & joined & good[1 : len(number) + 1])
                number, joined = np.append(number, U(0)), np.append(joined, False)
                a, b = number[place], number[place + 1]
                c = np.where(joined[place + 1] & good[place + 2], number[np.minimum(place + 2, len(number) - 1)], U(0))
                n, deep = np.ones(len(a), np.uint32), np.zeros(len(a), bool)
                n_a, n_b = _held(names, counts, a), _held(names, counts, b)
                both = np.flatnonzero((n_a > 0) & (n_b > 0))
                if len(both):
                    # The pair is counted with its word's other pairs, the triple apart from them.
                    pair, triple = mix(a[both] * U(3) ^ b[both]), mix(mix(a[both] * U(3) ^ b[both]) * U(5) ^ c[both])
                    _, p, pairs = np.unique(pair, return_index=True, return_counts=True)
                    _, t, triples = np.unique(triple, return_index=True, return_counts=True)
                    whole = c[both[t]] != 0
                    t, triples = t[whole], triples[whole]
                    rest = np.ones(len(a), bool)
                    rest[both] = False
                    row = np.concatenate([np.flatnonzero(rest), both[p], both[t]])
                    a, b, c, n_a, n_b = (x[row] for x in (a, b, c, n_a, n_b))
                    n, deep = np.concatenate([n[rest], pairs, triples]).astype(np.uint32), np.arange(len(row)) >= len(row) - len(t)
                    c[len(row) - len(t) - len(p) : len(row) - len(t)] = 0
                share = mix(b) % (1 + n_a // together).astype(U)
                last = np.where(deep, 1 + mix(c) % (1 + np.minimum(n_a, n_b) // together).astype(U), U(0))
                route = np.where(n_a > 0, mix(mix(a ^ share) + last), a)
                order = np.argsort(route)
                route = route[order]
                edges = np.flatnonzero(np.concatenate([[True], route[1:] != route[:-1], [True]])) if len(route) else np.zeros(1, np.int64)
                first = order[edges[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(route[edges[:-1]].view(np.int64)), pa.array(a[first].view(np.int64)), pa.array(deep[first]), *(_packed(x[order], edges) for x in (b, c, n))],
                    ["route", "a", "deep", "b", "c", "n"],
                )
            release()

    def count(batches):
        held, size = [], 0

        def settle(rows: pa.Table, last: bool):
            """Count the groups of sorted rows, but for the last one unless nothing follows."""
            route, lead = (rows.column(c).to_numpy() for c in ("route", "a"))
            new = np.flatnonzero(np.concatenate([[True], route[1:] != route[:-1]]))
            done = len(route) if last else new[-1]
            if not done:
                return None, rows
            b, c, n = (np.frombuffer(column_bytes(rows.column(k).slice(0, done).combine_chunks())[0], kind) for k, kind in (("b", U), ("c", U), ("n", np.uint32)))
            edges = column_bytes(rows.column("b").slice(0, done).combine_chunks())[1] // 8
            groups = np.append(edges[new[new < done]], edges[-1])
            suffix, depth, total = frequent_starts(np.stack([b, c]), groups, n, least)
            row = np.searchsorted(edges, suffix, "right") - 1
            good = (depth == 1) | ~rows.column("deep").to_numpy()[row]
            suffix, depth, total, row = (x[good] for x in (suffix, depth, total, row))
            third = np.where(depth == 1, c[suffix], U(0))
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (lead[row], b[suffix], third, total)], ["a", "b", "c", "n"]), rows.slice(done)

        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= 20 * together:
                found, rest = settle(pa.Table.from_batches(held), False)
                if found:
                    yield found
                held = rest.to_batches()
                size = rest.nbytes
                release()
        if size:
            yield settle(pa.Table.from_batches(held), True)[0]

    dealt = map_batches(texts, deal, "route long, a long, deep boolean, b binary, c binary, n binary")
    return map_batches(dealt.repartition("route").sortWithinPartitions("route"), count, "a long, b long, c long, n long")


def _number(column) -> F.Column:
    return F.col(column).cast("decimal(18,0)")


def find_collocations(docs: DataFrame, least: int = 10, cover_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language.

    ``docs`` has lang (null: ``und``) and text; other columns are ignored. Words compare
    with A-Z in lower case, and a phrase doesn't reach over ``.,;:!?`` or a line's end. With
    a phrase cut in two parts that occur l and r times, its score is 1,000,000 * a * a /
    (l * r), rounded down, where a is its own count; the lowest cut counts, then the first.
    Phrases under ``least`` occurrences are left out, and pairs of which a triple holds at
    least ``cover_percent`` of the occurrences.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score, by score, a
    and phrase. Counts are exact, but for words that share a number of 64 bits.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    all_words = materialize(count_words(texts), "words")
    frequent = all_words.where(F.col("n") >= least)
    phrases = materialize(count_phrases(texts, frequent, least), "phrases")
    pairs = phrases.where("c = 0").select("a", "b", "n")

    def word(side: str) -> DataFrame:
        return frequent.select(F.col("word").alias(side), F.col("text").alias(f"text_{side}"), F.col("n").alias(f"n_{side}"), *(["lang"] if side == "a" else []))

    triples = (
        phrases.where("c != 0").join(pairs.withColumnRenamed("n", "n_ab"), ["a", "b"])
        .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("n_bc")), ["b", "c"])
    )
    inside = phrases.where("c != 0").select("n", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("c").alias("b")))).alias("pair"))
    covered = inside.groupBy("pair.a", "pair.b").agg(F.max("n").alias("longer"))
    loose = pairs.join(covered, ["a", "b"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < cover_percent * F.col("n")))
    nothing = F.lit(None).cast("long")
    rows = triples.select("a", "b", "c", "n", "n_ab", "n_bc").unionByName(loose.select("a", "b", F.lit(0).cast("long").alias("c"), "n", nothing.alias("n_ab"), nothing.alias("n_bc")))
    named = rows.join(word("a"), "a").join(word("b"), "b").join(word("c"), "c", "left")

    def cut(k: int, left: str, right: str) -> F.Column:
        score = F.lit(1_000_000).cast("decimal(7,0)") * (_number("n") * _number("n"))
        return F.struct(F.call_function("div", score, _number(left) * _number(right)).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))

    lowest = F.when(F.col("c") == 0, cut(1, "n_a", "n_b")).otherwise(F.least(cut(1, "n_a", "n_bc"), cut(2, "n_ab", "n_c")))
    scored = named.select("lang", F.concat_ws(" ", "text_a", "text_b", "text_c").alias("phrase"), F.col("n").alias("a"), lowest.alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each of 64 parts of a language come first, so that no task sorts them all.
    some = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*best)
    ranked = scored.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    sizes = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
