"""Near duplicates: an exact Jaccard join over shingles of five words."""

from __future__ import annotations

import functools
import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecrawl.llm.bpe import row_slices
from lakecrawl.llm.components import connected_components
from lakecrawl.llm.scratch import materialize, sample_rows
from lakecrawl.llm.words import column_bytes, mix, ngrams, row_of, span_hashes, words
from lakecrawl.llm.workers import map_batches, release

U = np.uint64
WORDS = 5
PERCENT = 75
BUCKET_SHINGLES = 3 << 20
SAMPLE_ROWS = 5_000
MAX_FREQUENT = 100_000
HASH_BITS = 48
MARKS = 8
#: Terms of frequent shingles sort behind all others.
FREQUENT = 1 << 14


def shingles(texts: pa.Array):
    """Slices of a column: first row, number of rows, and distinct shingle hashes with
    their rows, sorted by hash. A text of fewer than five words is one shingle."""
    raw, offsets = column_bytes(texts)
    for low, high in row_slices(offsets):
        piece, rows = raw[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        starts, ends, firsts = words(piece, rows)
        hashes, count = span_hashes(piece, starts, ends), np.diff(firsts)
        grams, at = ngrams(hashes, firsts, WORDS)
        keys, row = [grams], [row_of(firsts)[at]]
        for size in range(1, WORDS):
            grams, at = ngrams(hashes, firsts, size)
            own = row_of(firsts)[at]
            keys.append(grams[count[own] == size])
            row.append(own[count[own] == size])
        keys, row = np.concatenate(keys) >> U(64 - HASH_BITS), np.concatenate(row)
        order = np.lexsort((row, keys))
        keys, row = keys[order], row[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
        yield low, high - low, keys[new], row[new]


def _pack(numbers: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each number."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view("<u8")[:, 0]


def _frequent(docs: DataFrame, buckets: int, rows: int) -> np.ndarray:
    """Shingles that would fill a bucket alone, rarer ones first, found in a sample."""

    def sampled(batches):
        parts = [k for b in batches for _, _, k, _ in shingles(b.column(0))]
        keys, n = np.unique(np.concatenate([np.zeros(0, U), *parts]), return_counts=True)
        often = np.flatnonzero((n >= 8) & (n * buckets * 8 >= n.sum()) | (n >= 100))
        often = often[np.argsort(-n[often], kind="stable")][:MAX_FREQUENT]
        yield pa.RecordBatch.from_arrays([pa.array(keys[often].astype(np.int64)), pa.array(n[often])], ["gram", "n"])

    found = map_batches(sample_rows(docs, "doc_id", rows).select("text"), sampled, "gram long, n long").collect()
    return np.array([r.gram for r in sorted(found, key=lambda r: (r.n, r.gram))], U)


def repeated_shingles(docs: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Per document: doc_id, n (distinct shingles) and ``terms``, those that other
    documents hold too, rare ones first.

    ``terms`` is null where under ``PERCENT`` of the shingles are repeated, since no
    other document can then be similar. A term's high bits rank it by its number of
    documents, so terms compare and sort alike everywhere. Shingles meet in buckets by
    hash, packed as bytes; frequent ones are known beforehand and need not meet.
    ``marks`` has one bit per hash value modulo its length, set where an odd number of
    terms falls; two sets differ in at least as many terms as bits.
    """
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(chars // (6 * BUCKET_SHINGLES)) + 1
    often = _frequent(docs, buckets, rows)
    by_hash = np.argsort(often)
    columns = [("slice", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("place", pa.binary()), ("keys", pa.binary())]
    dealt_schema, met_schema = pa.schema([("bucket", pa.int64()), *columns]), pa.schema(columns)

    def deal(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for low, n, keys, row in shingles(batch.column(1)):
                own = ids[low : low + n]
                name = int(np.bitwise_xor.reduce(mix(own.astype(np.int64).view(U) * U(31) + np.arange(n, dtype=U))).view(np.int64))
                known = np.zeros(len(keys), bool)
                ranked = keys[:0]
                if len(often):
                    at = by_hash[np.minimum(np.searchsorted(often, keys, sorter=by_hash), len(often) - 1)]
                    known = often[at] == keys
                    ranked = keys[known] | (FREQUENT + at[known] * (FREQUENT - 1) // len(often)).astype(U) << U(HASH_BITS)
                rows = [(name % buckets, name, own, np.bincount(row, minlength=n), _pack(row[known], 3), ranked.astype("<u8").tobytes())]
                keys, row = keys[~known], row[~known]
                bucket = np.minimum(keys // U((1 << HASH_BITS) // buckets), U(buckets - 1)).astype(np.int64)
                edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
                for a, b in zip(edges.tolist(), edges[1:].tolist()):
                    near, place = np.unique(row[a:b], return_inverse=True)
                    rows.append((int(bucket[a]), name, own[near], None, _pack(place, 3), _pack(keys[a:b], 6)))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), dealt_schema.types)], schema=dealt_schema)

    def meet(table: pa.Table) -> pa.Table:
        """The shingles of one bucket that several documents hold, by slice again."""
        release()
        rows = table.drop_columns("bucket").to_pylist()
        out = [tuple(r.values()) for r in rows if r["sizes"] is not None]
        rows = [r for r in rows if r["sizes"] is None]
        keys = [_unpack(r["keys"], 6) for r in rows]
        every = np.concatenate([np.zeros(0, U), *keys])
        distinct, which, df = np.unique(every, return_inverse=True, return_counts=True)
        ends = np.cumsum([0, *map(len, keys)])
        for r, own, low, high in zip(rows, keys, ends, ends[1:]):
            count = df[which[low:high]]
            kept = count > 1
            if kept.any():
                near, place = np.unique(_unpack(r["place"], 3)[kept], return_inverse=True)
                terms = own[kept] | np.minimum(count[kept], FREQUENT - 1).astype(U) << U(HASH_BITS)
                out.append((r["slice"], np.array(r["doc_ids"])[near], None, _pack(place, 3), terms.astype("<u8").tobytes()))
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*out) if out else [[]] * 5, met_schema.types)], schema=met_schema)

    def assemble(table: pa.Table) -> pa.Table:
        """The documents of one slice with the terms found in all buckets."""
        rows = table.to_pylist()
        ids, first = np.unique(np.concatenate([r["doc_ids"] for r in rows if r["sizes"] is not None]).astype(np.int64), return_index=True)
        n = np.concatenate([r["sizes"] for r in rows if r["sizes"] is not None]).astype(np.int64)[first]
        doc = np.searchsorted(ids, np.concatenate([np.array(r["doc_ids"], np.int64)[_unpack(r["place"], 3).astype(np.int64)] for r in rows]))
        terms = np.concatenate([np.frombuffer(r["keys"], "<u8") for r in rows])
        order = np.lexsort((terms, doc))
        doc, terms = doc[order], terms[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (terms[1:] != terms[:-1])
        count = np.bincount(doc[new], minlength=len(ids))
        similar = (n > 0) & (100 * count >= PERCENT * n)
        kept = new & similar[doc]
        starts = np.concatenate([[0], np.cumsum(np.where(similar, count, 0))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(starts, mask=np.append(~similar, False)), pa.array(terms[kept].astype(np.int64)))
        marks = np.zeros((len(ids), 64 * MARKS), np.uint8)
        np.add.at(marks, (doc[kept], (mix(terms[kept]) % U(64 * MARKS)).astype(np.int64)), 1)
        marks = pa.FixedSizeListArray.from_arrays(pa.array(np.packbits(marks & 1, axis=1).view(np.int64).ravel()), MARKS)
        return pa.Table.from_arrays([pa.array(ids), pa.array(n), lists, marks.cast(pa.list_(pa.int64()))], ["doc_id", "n", "terms", "marks"])

    packed = "slice long, doc_ids array<long>, sizes array<long>, place binary, keys binary"
    dealt = map_batches(docs.where("doc_id IS NOT NULL").select("doc_id", "text"), deal, f"bucket long, {packed}")
    met = dealt.groupBy("bucket").applyInArrow(meet, packed)
    return materialize(met.groupBy("slice").applyInArrow(assemble, "doc_id long, n long, terms array<long>, marks array<long>"), "shingles")


def _distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The Jaccard distance of each pair (a, b). The terms of the smaller document are
    looked up in the larger one by binary search."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("terms").alias(f"terms_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")

    def probe(batches):
        for batch in batches:
            total = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            shared = np.zeros(batch.num_rows, np.int64)
            for i, (x, y) in enumerate(zip(batch.column("terms_a"), batch.column("terms_b"))):
                few, many = sorted((x.values.to_numpy(), y.values.to_numpy()), key=len)
                found = np.minimum(np.searchsorted(many, few), len(many) - 1)
                shared[i] = np.count_nonzero(many[found] == few)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(1 - shared / (total - shared))], ["a", "b", "distance"])

    return map_batches(both, probe, "a long, b long, distance double")


def near_duplicates(docs: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Groups of similar documents: doc_id, n_shingles, component_id.

    Two documents link when they share 75 % of their distinct 5-word shingles (words
    have A-Z in lower case; a shorter text is one shingle). ``component_id`` is the
    smallest id that links reach. Texts without words link with nothing. ``docs`` has
    doc_id and text; rows with the same id have to be copies and give one row. Rows with
    a null id have no name to link by and give no row.

    The join is a T-occurrence search in the manner of DivideSkip. A similar document
    has to occur in T = 75 % of a document's inverted lists. So at least one of the
    shortest lists, all but T - 1, must hold it: these are merged by a shuffle, and the
    long lists are only probed for the documents found, by binary search. Documents
    with too few lists that anyone else is on drop out first.

    Large groups would give all pairs, so links are found in steps that keep every
    group connected. Documents with the same terms form a class. Whatever links to one
    of them links to the smallest too, since that shares as much and adds less; so
    those linked to the smallest are done, and the others are compared with the
    smallest of other classes only. In each short list every document first meets two hubs
    that the whole list agrees on, one of them the member with the least text of its
    own, which joins most of a group of near copies. Documents that share a short list
    have met the same hubs, so the pairs left to compare meet at a hub: members of
    different groups whose distances from it differ by no more than similar documents'
    may (the triangle inequality) and whose own text and marks don't set them apart.
    """
    all_docs = repeated_shingles(docs, rows)
    sets = all_docs.where("terms IS NOT NULL").select("*", F.size("terms").alias("shared"), F.xxhash64("terms").alias("class"))
    least = sets.groupBy("shared", "class").agg(F.min(F.struct("n", "doc_id")).alias("least"))
    linked = 100 * F.col("shared") >= PERCENT * (F.col("n") + F.col("least.n") - F.col("shared"))
    placed = sets.select("doc_id", "n", "shared", "class").join(least, ["shared", "class"])
    placed = placed.select("doc_id", "class", F.col("least.doc_id").alias("first"), linked.alias("linked"), (F.col("doc_id") == F.col("least.doc_id")).alias("leads"))
    placed = materialize(placed, "classes")
    copies = placed.where("linked AND NOT leads").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    heads = materialize(all_docs.join(placed.where("leads OR NOT linked").select("doc_id", "class", "leads"), "doc_id"), "distinct-sets")

    needed = F.ceil(F.col("n") * PERCENT / 100)
    short = F.slice("terms", F.lit(1), (F.size("terms") - needed + 1).cast("int"))
    lists = materialize(heads.select("doc_id", "n", "class", "leads", (1 - F.size("terms") / F.col("n")).alias("own"), F.explode(short).alias("term")), "short-lists")
    hub = lambda order: F.min(F.when(F.col("leads"), F.struct(order, "doc_id")))["doc_id"]
    hubs = lists.groupBy("term").agg(F.array(hub(F.col("own")), hub(F.xxhash64("doc_id"))).alias("hubs"), F.count("*").alias("length")).where("length > 1").select("term", F.explode("hubs").alias("b"))
    tried = lists.join(hubs, "term").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()
    tried = materialize(_distances(tried, heads), "hub-distances")
    near = F.col("distance") <= 1 - PERCENT / 100

    groups = connected_components(tried.where(near))
    about = heads.select("doc_id", "n", "class", "leads", "marks", (F.col("n") - F.size("terms")).alias("own")).join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("part", F.coalesce("component", "doc_id"))
    spokes = materialize(tried.select(F.col("a").alias("doc_id"), F.col("b").alias("hub"), "distance").join(about.drop("component"), "doc_id"), "spokes")
    left, right = (spokes.select("hub", *[F.col(c).alias(f"{c}_{s}") for c in ("doc_id", "n", "class", "part", "leads", "own", "marks", "distance")]) for s in ("a", "b"))
    close = (100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b")) & (F.abs(F.col("distance_a") - F.col("distance_b")) <= 1.000001 - PERCENT / 100)
    bits = [F.bit_count(F.get("marks_a", F.lit(i)).bitwiseXOR(F.get("marks_b", F.lit(i)))) for i in range(MARKS)]
    close &= (100 + PERCENT) * functools.reduce(operator.add, bits, F.col("own_a") + F.col("own_b")) <= (100 - PERCENT) * (F.col("n_a") + F.col("n_b"))
    apart = (F.col("part_a") != F.col("part_b")) & (F.col("class_a") != F.col("class_b"))
    found = left.join(right.where("leads_b"), "hub").where(close & apart & (~F.col("leads_a") | (F.col("doc_id_a") < F.col("doc_id_b"))))
    more = materialize(_distances(found.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct(), heads).where(near), "late-links")

    links = copies.unionByName(tried.where(near).select("a", "b")).unionByName(more.select("a", "b"))
    labels = connected_components(links)
    return all_docs.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document of the smallest id of each group. Rows with a null
    id stay."""
    extra = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(materialize(extra, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)
