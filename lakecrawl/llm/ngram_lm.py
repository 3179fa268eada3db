"""A trigram language model over all documents, kept in compact tries by last word."""

from __future__ import annotations

import itertools
import mmap

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecrawl.llm.bpe import ROWS_BYTES, row_slices
from lakecrawl.llm.scratch import materialize, sample_rows
from lakecrawl.llm.words import column_bytes, mix, span_hashes, words
from lakecrawl.llm.workers import map_batches, release

U = np.uint64
#: How many of a hash's 8 bytes are kept for a word and for the two words before it.
WIDTHS = (7, 4, 3)
START, END = U(0x5BD1E995A1B2C300), U(0x2545F4914F6CDD00)
BUCKET_TOKENS = 1 << 20
SCORED_TOGETHER = 1 << 19
SAMPLE_ROWS = 5_000
MAX_FREQUENT = 100_000
#: Counts of one word and of two words of context, beside a prior worth this many words.
ONE, TWO, PRIOR = 1.0, 4.0, 8.0
STEP = 1 / 2048
CHILD_BITS = 32
#: Bytes of text that are dealt to the buckets together.
DEALT_BYTES = 8 << 20


def mapped(array: np.ndarray) -> np.ndarray:
    """A copy in memory pages of its own, which go back to the system with the last use."""
    if not array.size:
        return array
    out = np.frombuffer(mmap.mmap(-1, array.nbytes), array.dtype).reshape(array.shape)
    out[...] = array
    return out


class EliasFano:
    """A growing sequence of numbers: low bytes as they are, the rest in unary.

    A number's rest is the count of zeros before its one. The ones before every eighth
    64-bit word are kept, so reading a number touches eight words at most.
    """

    def __init__(self, values: np.ndarray):
        apart = int(values[-1]) // len(values)
        self.low_bits = 8 * max(0, -(-(apart.bit_length() - 3) // 8))
        high = (values >> self.low_bits).astype(np.int64)
        bits = np.zeros(-(-(len(values) + int(high[-1]) + 1) // 512) * 512, bool)
        bits[high + np.arange(len(values))] = True
        unary = np.packbits(bits, bitorder="little").view("<u8")
        ones = np.bitwise_count(unary).reshape(-1, 8).sum(1, dtype=np.int64)
        self.unary, self.before = mapped(unary), mapped((np.cumsum(ones) - ones).astype(np.uint32))
        self.lows = mapped(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.low_bits // 8])

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        block = np.searchsorted(self.before, index, "right") - 1
        rest, word = index - self.before[block].astype(np.int64), block * 8
        for _ in range(7):
            ones = np.bitwise_count(self.unary[word])
            on = (rest >= ones) & (word < block * 8 + 7)
            rest, word = rest - ones * on, word + on
        bits, place = self.unary[word], np.zeros(len(index), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count(bits & U((1 << width) - 1))
            on = rest >= ones
            rest, place, bits = rest - ones * on, place + width * on, bits >> (U(width) * on)
        out = 64 * word + place - index
        for k in range(self.low_bits // 8 - 1, -1, -1):
            out = out << 8 | self.lows[index, k]
        return out


def successor(words: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted number in its own sorted range of ``words``, or -1."""
    at, end = low.copy(), high.copy()
    left = np.flatnonzero(at < end)
    while left.size:
        middle = (at[left] + end[left]) // 2
        less = words[middle] < wanted[left]
        at[left[less]] = middle[less] + 1
        end[left[~less]] = middle[~less]
        left = left[at[left] < end[left]]
    inside = np.minimum(at, len(words) - 1)
    return np.where((at < high) & (words[inside] == wanted), inside, -1) if len(words) else at - at - 1


def quantise(logarithms: np.ndarray) -> np.ndarray:
    """Logarithms from -16 to 16 in 16 bits."""
    return np.round((logarithms + 16) / STEP).astype(np.uint16)


class Trie:
    """N-grams by last word, then the word before it, then the one before that.

    Each level has the words of all nodes, sorted inside each parent's range, and an
    Elias-Fano sequence of where these ranges start. A word is searched only among the
    successors of its context. Nodes hold two quantised logarithms: the weight of the last
    word after the node's context, and the total weight of whatever follows the node's words.
    """

    def __init__(self, grams: np.ndarray, asked: np.ndarray, known: list[tuple[np.ndarray, np.ndarray]], total: int):
        """``grams``: three columns of word hashes, last word first, a row per training token.

        ``known`` holds sorted words and word pairs whose counts in the whole corpus
        replace those in ``grams``. ``asked`` has n-grams to be scored that may hold such
        words without a training token here; they get nodes too, but count as no token."""
        learned = len(grams)
        grams = np.concatenate([grams, known_grams(asked, known[0][0])])
        parent = np.zeros(len(grams), np.int64)
        self.words, self.pointers, self.weights, self.followers = [], [], [], []
        weight = follower = None
        for depth in range(3):
            key = (parent.astype(np.uint64) << U(CHILD_BITS) | grams[:, depth] >> U(64 - CHILD_BITS)) if depth else grams[:, 0]
            distinct, first, which = np.unique(key, return_index=True, return_inverse=True)
            count = np.bincount(which[:learned], minlength=len(distinct))
            if depth < 2 and len(known[depth][0]):
                names, totals = known[depth]
                own = gram_keys(grams[first], depth)
                at = np.minimum(np.searchsorted(names, own), len(names) - 1)
                count = np.where(names[at] == own, totals[at], count)
            above = parent[first] if depth else None
            if depth == 0:
                self.words.append(mapped(distinct))
                self.counts = mapped(count)
                weight, follower = PRIOR * (count + 1.0) / (2 * total + 1), PRIOR + ONE * count
            else:
                self.words.append(mapped(distinct.astype(np.uint32)))
                children = np.bincount(above, minlength=len(self.words[depth - 1]))
                self.pointers.append(EliasFano(np.concatenate([[0], np.cumsum(children)])))
                weight = weight[above] + (ONE, TWO)[depth - 1] * count
                follower = follower[above] + TWO * count if depth == 1 else None
            self.weights.append(mapped(quantise(np.log10(weight))))
            if follower is not None:
                self.followers.append(mapped(quantise(np.log10(follower))))
            parent = which
        self.unseen = quantise(np.log10(np.array([PRIOR / (2 * total + 1), PRIOR])))

    def score(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each row the log weight of its last word, that of all its followers, and
        how often the word was seen."""
        n = len(grams)
        node = successor(self.words[0], np.zeros(n, np.int64), np.full(n, len(self.words[0])), grams[:, 0])
        weight, follower, counts = np.full(n, self.unseen[0]), np.full(n, self.unseen[1]), np.zeros(n, np.int64)
        seen = np.flatnonzero(node >= 0)
        node = node[seen]
        counts[seen] = self.counts[node]
        for depth in range(3):
            if depth:
                pointers = self.pointers[depth - 1]
                node = successor(self.words[depth], pointers[node], pointers[node + 1], (grams[seen, depth] >> U(64 - CHILD_BITS)).astype(np.uint32))
                seen, node = seen[node >= 0], node[node >= 0]
            weight[seen] = self.weights[depth][node]
            if depth < 2:
                follower[seen] = self.followers[depth][node]
        return weight * STEP - 16, follower * STEP - 16, counts


def gram_keys(grams: np.ndarray, depth: int) -> np.ndarray:
    """One number for the last ``depth + 1`` words."""
    return grams[:, 0] if depth == 0 else mix(grams[:, 0] ^ (grams[:, 1] * U(0x9E3779B97F4A7C15)))


def known_grams(grams: np.ndarray, names: np.ndarray) -> np.ndarray:
    """One of the n-grams for each last pair of words whose last word is among ``names``."""
    if not len(names) or not len(grams):
        return grams[:0]
    at = np.minimum(np.searchsorted(names, grams[:, 0]), len(names) - 1)
    found = np.flatnonzero(names[at] == grams[:, 0])
    return grams[found[np.unique(gram_keys(grams[found], 1), return_index=True)[1]]]


def _token_grams(texts: pa.Array, size: int = ROWS_BYTES):
    """Slices of a column: first row, tokens with their two predecessors, row of each token."""
    raw, offsets = column_bytes(texts)
    for low, high in row_slices(offsets, size):
        piece, rows = raw[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        starts, ends, firsts = words(piece, rows)
        at = firsts[1:]
        tokens = np.insert(span_hashes(piece, starts, ends), at, END)
        begins = firsts[:-1] + np.arange(high - low)
        row = np.repeat(np.arange(high - low), np.diff(firsts) + 1)
        before = np.concatenate([[START], tokens[:-1]])
        before[begins] = START
        earlier = np.concatenate([[START], before[:-1]])
        earlier[begins] = START
        yield low, np.stack([x >> U(64 - 8 * w) << U(64 - 8 * w) for x, w in zip((tokens, before, earlier), WIDTHS)], 1), row


def _frequent(texts: DataFrame, buckets: int, rows: int) -> tuple[int, int, list[tuple[np.ndarray, np.ndarray]]]:
    """Training tokens and documents, and exact counts of words and word pairs that would
    fill a bucket alone. A sample only says which ones to count."""

    def sampled(batches):
        parts = [g for b in batches for _, g, _ in _token_grams(b.column(0))]
        grams = np.concatenate(parts) if parts else np.zeros((0, 3), U)
        for depth in (0, 1):
            keys, n = np.unique(gram_keys(grams, depth), return_counts=True)
            often = np.flatnonzero((n >= 8) & (n * buckets >= len(grams)))
            often = often[np.argsort(-n[often], kind="stable")][:MAX_FREQUENT]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(often), depth)), pa.array(keys[often].view(np.int64))], ["depth", "gram"])

    found = map_batches(sample_rows(texts, "doc_id", rows).select("text"), sampled, "depth long, gram long").collect()
    wanted = [np.sort(np.array([r.gram for r in found if r.depth == d], np.int64).view(U)) for d in (0, 1)]

    def count(batches):
        totals, tokens, docs = [np.zeros(len(w), np.int64) for w in wanted], 0, 0
        for batch in batches:
            docs += batch.num_rows
            for _, grams, _ in _token_grams(batch.column(0)):
                tokens += len(grams)
                for depth, names in enumerate(wanted):
                    if len(names):
                        keys = gram_keys(grams, depth)
                        at = np.minimum(np.searchsorted(names, keys), len(names) - 1)
                        totals[depth] += np.bincount(at[names[at] == keys], minlength=len(names))
        gram = np.concatenate([[tokens, docs], *totals])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(gram))), pa.array(gram)], ["i", "n"])

    sums = {r.i: r.n for r in map_batches(texts.where("train").select("text"), count, "i long, n long").groupBy("i").agg(F.sum("n").alias("n")).collect()}
    exact = np.array([sums.get(i + 2, 0) for i in range(sum(map(len, wanted)))], np.int64)
    cut = len(wanted[0])
    return sums.get(0, 0), sums.get(1, 0), [*zip(wanted, (exact[:cut], exact[cut:]))]


def _pack(hashes: np.ndarray, column: int) -> bytes:
    """The bytes that are kept of the hashes in a column of n-grams."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - WIDTHS[column] :].tobytes()


def _unpack(data: bytes, column: int) -> np.ndarray:
    out = np.zeros((len(data) // WIDTHS[column], 8), np.uint8)
    out[:, 8 - WIDTHS[column] :] = np.frombuffer(data, np.uint8).reshape(-1, WIDTHS[column])
    return out.view("<u8")[:, 0]


def _planes(numbers: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each number: first the lowest of all, then the next.

    Most numbers are small, so the later bytes are runs of zeros that compress to nothing.
    """
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T[:width].tobytes()


def _from_planes(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 4), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view("<u4")[:, 0].astype(np.int64)


def score_documents(docs: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Log10 probabilities of whole texts under a smoothed trigram model.

    ``docs`` has doc_id, text and ``train``; the model learns from all rows where it is
    true. Tokens are words with A-Z in lower case and one end per text. With c the
    training counts, P(w | u v) is c(u v w) * TWO + c(v w) * ONE + PRIOR * P(w), divided by
    the same sum over all followers of u v. The dividend needs only n-grams that end in
    w and the divisor only those that end in v, so each token is scored in the bucket of
    its own word and the logarithms add up. Frequent words and pairs have their exact
    counts sent ahead and are dealt to buckets by one word of context more; these counts
    hold in every bucket, also where none of its training tokens has the word or pair.

    ``docs`` is read three times and has to give the same rows in the same order, as a
    written table does. Returns doc_id, n_tokens, n_known, train_tokens, base_score (add-one unigrams) and
    score. A null text has the end token alone. Texts of rows with the same doc_id are
    added up.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("train", F.lit(False)).alias("train"))
    chars = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(chars // (6 * BUCKET_TOKENS)) + 1
    total, train_docs, known = _frequent(texts, buckets, rows)
    frequent = [names for names, _ in known]

    def deal(batches):
        slices = itertools.count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            ids, train = batch.column(0), batch.column(2).to_numpy(zero_copy_only=False)
            for low, grams, row in _token_grams(batch.column(1), DEALT_BYTES):
                keys, often = gram_keys(grams, 0), np.ones(len(grams), bool)
                for depth, names in enumerate(frequent):
                    own = gram_keys(grams, depth)
                    often &= names[np.minimum(np.searchsorted(names, own), len(names) - 1)] == own if len(names) else False
                    keys = np.where(often, mix(own ^ grams[:, depth + 1]), keys)
                bucket = (mix(keys) % U(buckets)).astype(np.int64)
                order = np.lexsort((grams[:, 0], bucket))
                edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
                number, tokens, rows = next(slices), np.bincount(row), []
                for a, b in zip(edges.tolist(), edges[1:].tolist()):
                    part = order[a:b]
                    word = grams[part, 0]
                    new = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
                    learn = np.packbits(train[row[part] + low]).tobytes()
                    rows.append((
                        int(bucket[part[0]]), number, *((None, None) if rows else (ids.slice(low, len(tokens)).to_pylist(), _planes(tokens, 4))), learn, _planes(row[part], 3),
                        _pack(word[new], 0), _planes(np.diff(np.append(new, len(word))), 4), _pack(grams[part, 1], 1), _pack(grams[part, 2], 2),
                    ))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), packed.types)], schema=packed)

    packed = pa.schema([("bucket", pa.int64()), ("slice", pa.int64()), ("doc_ids", pa.list_(pa.int64())), *((c, pa.binary()) for c in ("tokens", "train", "place", "word", "runs", "near", "far"))])

    def score(table: pa.Table) -> pa.Table:
        """One row for each slice of texts: what its tokens in this bucket add to each text."""
        release()
        grams, places, learn = [], [], []
        for place, train, word, runs, near, far in zip(*(table.column(c).to_pylist() for c in ("place", "train", "word", "runs", "near", "far"))):
            places.append(_from_planes(place, 3))
            grams.append(np.stack([np.repeat(_unpack(word, 0), _from_planes(runs, 4)), _unpack(near, 1), _unpack(far, 2)], 1))
            learn.append(np.unpackbits(np.frombuffer(train, np.uint8), count=len(places[-1])).astype(bool))
        sizes, grams, learn = [len(p) for p in places], np.concatenate(grams), np.concatenate(learn)
        trie = Trie(grams[learn], grams[~learn], known, total)
        own = len(np.setdiff1d(grams[learn, 0], frequent[0]))
        weight, follower, seen = (np.concatenate(x) for x in zip(*(trie.score(grams[a : a + SCORED_TOGETHER]) for a in range(0, len(grams), SCORED_TOGETHER))))
        gains = np.where(grams[:, 0] == END, weight, weight - follower), np.log10(seen + 1.0), seen > 0
        out = []
        for low, size, place in zip(np.cumsum([0, *sizes]).tolist(), sizes, places):
            near = np.flatnonzero(np.bincount(place))
            sums = [np.bincount(place, gain[low : low + size])[near] for gain in gains]
            out.append((_planes(near, 3), sums[0].tobytes(), sums[1].tobytes(), _planes(sums[2].astype(np.int64), 4), 0 if out else own))
        columns = [pa.array(x, t) for x, t in zip(zip(*out), [*[pa.binary()] * 4, pa.int64()])]
        return pa.Table.from_arrays([*(table.column(c) for c in ("slice", "doc_ids", "tokens")), *columns], ["slice", "doc_ids", "tokens", "place", "weight", "base", "known", "vocabulary"])

    def add(table: pa.Table) -> pa.Table:
        """Sums for each text of a slice, and the number of words under a null id and no tokens."""
        rows = table.to_pylist()
        (ids, tokens), = ((r["doc_ids"], _from_planes(r["tokens"], 4)) for r in rows if r["tokens"] is not None)
        sums = np.zeros((3, len(ids) + 1))
        for r in rows:
            near = _from_planes(r["place"], 3)
            for total, gain in zip(sums, (np.frombuffer(r["weight"]), np.frombuffer(r["base"]), _from_planes(r["known"], 4))):
                total[near] += gain
        texts, words = np.append(np.ones(len(ids)), 0.0), np.append(np.zeros(len(ids)), float(sum(r["vocabulary"] for r in rows)))
        return pa.Table.from_arrays([pa.array([*ids, None], pa.int64()), *map(pa.array, (*sums, np.append(tokens, 0.0), texts, words))], ["doc_id", *sum_names])

    sum_names = ("weight", "base", "known", "tokens", "texts", "vocabulary")
    dealt = map_batches(texts, deal, "bucket long, slice long, doc_ids array<long>, tokens binary, train binary, place binary, word binary, runs binary, near binary, far binary")
    scored = dealt.groupBy("bucket").applyInArrow(score, "slice long, doc_ids array<long>, tokens binary, place binary, weight binary, base binary, known binary, vocabulary long")
    parts = scored.groupBy("slice").applyInArrow(add, "doc_id long, " + ", ".join(f"{c} double" for c in sum_names))
    sums = materialize(parts.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in sum_names]), "scores")
    distinct = (sums.agg(F.sum("vocabulary")).first()[0] or 0) + int(np.count_nonzero(known[0][1]))
    first = float(np.log10(PRIOR + (ONE + TWO) * train_docs))
    return sums.where("tokens > 0").select(
        "doc_id", F.col("tokens").cast("long").alias("n_tokens"), F.col("known").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), (F.col("weight") - F.col("texts") * first).alias("score"),
    )
