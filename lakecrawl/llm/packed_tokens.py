"""Token ids in compact files: one wavelet matrix per shard.

A wavelet matrix stores one bit plane per binary digit of the ids. With the number of
ones before each block it answers from the same file: which token stands at a place,
how often a token occurs before a place, and where its k-th occurrence is.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import posixpath
import uuid
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecrawl.llm.bpe import FragmentEncoder, byte_of_symbol, list_column, row_slices, split_at
from lakecrawl.llm.scratch import materialize
from lakecrawl.llm.words import IS_SPACE, column_bytes, marked
from lakecrawl.llm.workers import map_batches
from lakecrawl.session import work_dir

MAGIC = b"WVMX0001"
BLOCK = 512
SHARD_TOKENS = 1 << 22
#: About how many bytes of text a token stands for; it only sets the number of partitions.
TOKEN_BYTES = 4
#: How the vocabulary splits lower-case text, and words that need no Unicode rules beforehand.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
PLAIN = "[!-~\u00a1-\u012f\u0131-\u017f]*"


class WaveletMatrix:
    """Rank, select and access over the bit planes of a token sequence."""

    def __init__(self, size: int, bits: int, zeros: np.ndarray, planes: np.ndarray, ones: np.ndarray):
        self.size, self.bits, self.zeros, self.planes, self.ones = size, bits, zeros, planes, ones

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        size, bits = len(tokens), max(1, int(tokens.max(initial=0)).bit_length())
        blocks = size // BLOCK + 1
        planes, ones, zeros = np.zeros((bits, blocks * BLOCK // 8), np.uint8), np.zeros((bits, blocks), np.uint32), np.zeros(bits, np.int64)
        for k in range(bits):
            bit = (tokens >> (bits - 1 - k)) & 1 == 1
            packed = np.packbits(bit)
            planes[k, : len(packed)] = packed
            ones[k, 1:] = np.cumsum(np.bitwise_count(planes[k]).reshape(blocks, -1).sum(1))[:-1]
            tokens = np.concatenate([tokens[~bit], tokens[bit]])
            zeros[k] = size - np.count_nonzero(bit)
        return cls(size, bits, zeros, planes, ones)

    def _rank(self, k: int, at: np.ndarray) -> np.ndarray:
        """The number of ones before each place of plane ``k``."""
        block, byte = at // BLOCK, at // 8
        count = self.ones[k][block].astype(np.int64)
        for step in range(BLOCK // 8):
            inside = block * (BLOCK // 8) + step
            count += np.where(inside < byte, np.bitwise_count(self.planes[k][np.minimum(inside, len(self.planes[k]) - 1)]), 0)
        rest = self.planes[k][np.minimum(byte, len(self.planes[k]) - 1)] >> (8 - at % 8).astype(np.uint8)
        return count + np.where(at % 8, np.bitwise_count(rest), 0)

    def access(self, at) -> np.ndarray:
        """The tokens at the given places."""
        at, out = np.atleast_1d(np.asarray(at, np.int64)), np.zeros(np.size(at), np.int64)
        for k in range(self.bits):
            bit = (self.planes[k][at // 8] >> (7 - at % 8).astype(np.uint8)) & 1
            ones = self._rank(k, at)
            at = np.where(bit, self.zeros[k] + ones, at - ones)
            out = out << 1 | bit
        return out

    def _range(self, token: int, end: int) -> tuple[int, int]:
        low, high = np.int64(0), np.int64(end)
        for k in range(self.bits):
            ones = self._rank(k, np.array([low, high]))
            low, high = self.zeros[k] + ones if token >> (self.bits - 1 - k) & 1 else np.array([low, high]) - ones
        return int(low), int(high)

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before ``end``."""
        if token >> self.bits:
            return 0
        low, high = self._range(token, self.size if end is None else end)
        return high - low

    def find(self, token: int, k: int) -> int:
        """The place of the k-th occurrence (from 0) of a token, or -1."""
        if not 0 <= k < self.count(token):
            return -1
        low, high = 0, self.size
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(token, middle) > k else (middle, high)
        return low

    def tokens(self) -> np.ndarray:
        """The whole sequence, put back plane by plane from the last to the first."""
        out = np.zeros(self.size, np.uint32)
        for k in range(self.bits - 1, -1, -1):
            bit, up = np.unpackbits(self.planes[k], count=self.size).view(bool), np.empty_like(out)
            up[~bit] = out[: self.zeros[k]]
            up[bit] = out[self.zeros[k] :] | np.uint32(1 << (self.bits - 1 - k))
            out = up
        return out


def to_bytes(doc_ids: np.ndarray, sizes: np.ndarray, tokens: np.ndarray) -> bytes:
    """File layout: magic, (size, bits, documents), zeros per plane, document ids, tokens
    per document, ones before each block, bit planes; all little-endian."""
    m = WaveletMatrix.build(tokens)
    head = np.array([m.size, m.bits, len(doc_ids)], "<i8")
    return b"".join([MAGIC, *(x.tobytes() for x in (head, m.zeros.astype("<i8"), doc_ids.astype("<i8"), sizes.astype("<i8"), m.ones.astype("<u4"), m.planes))])


def from_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, tokens per document and the wavelet matrix of one file."""
    if data[:8] != MAGIC:
        raise ValueError("not a file of packed tokens")
    size, bits, docs = np.frombuffer(data, "<i8", 3, 8).tolist()
    at, blocks = 32, size // BLOCK + 1

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(data, kind, count, at)
        at += out.nbytes
        return out

    zeros, doc_ids, sizes = take("<i8", bits), take("<i8", docs), take("<i8", docs)
    ones = take("<u4", bits * blocks).reshape(bits, -1)
    return doc_ids, sizes, WaveletMatrix(size, bits, zeros, take("u1", bits * blocks * BLOCK // 8).reshape(bits, -1), ones)


def word_coder(vocab: str):
    """Encodes many words at once with a lower-case vocabulary that marks word ends.

    A zero byte stands for the mark, so a plain byte-pair encoder can merge it with the
    last letter first, as the vocabulary does. This covers Latin letters and common
    signs; words with any other character go through the tokenizers library.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import regex
    import tiktoken
    from tokenizers import Tokenizer

    library, spec, byte = Tokenizer.from_str(vocab), json.loads(vocab), byte_of_symbol()
    special = {t["content"] for t in spec["added_tokens"]}
    mark = spec["model"]["end_of_word_suffix"]
    ranks = {bytes(byte[c] for c in t.removesuffix(mark)) + b"\0" * t.endswith(mark): i for t, i in spec["model"]["vocab"].items() if t not in special}
    fast = tiktoken.Encoding("words", pat_str=r"\n|[^\x00\n]+\x00", mergeable_ranks=ranks, special_tokens={})
    pieces, plain = regex.compile(PIECES), regex.compile(PLAIN)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        odd = [i for i, w in enumerate(words) if "<|" in w or not (w.isascii() and w.isprintable() or plain.fullmatch(w))]
        found = [library.encode(words[i], add_special_tokens=False).ids for i in odd]
        for i in odd:
            words[i] = ""
        ids, sizes = split_at(np.array(fast.encode_ordinary(pieces.sub("\\g<0>\0", "\n".join(words).lower())), np.int32), ranks[b"\n"])
        count = np.array([len(x) for x in found], np.int64)
        ids = np.insert(ids, np.repeat((np.cumsum(sizes) - sizes)[odd], count), [*itertools.chain(*found)]) if odd else ids
        sizes[odd] = count
        return ids, sizes

    return encode


@functools.lru_cache(1)
def word_encoder(vocab: str) -> FragmentEncoder:
    return FragmentEncoder(word_coder(vocab))


def encode_words_column(texts: pa.Array, vocab: str, end_id: int) -> pa.Array:
    """Token ids of an Arrow column of texts, for a tokenizer that drops white space, each
    text followed by ``end_id``.

    Such a tokenizer never joins characters across white space, so each distinct word
    is encoded once. A null or empty text has the end id alone.
    """
    encoder = word_encoder(vocab)
    raw, offsets = column_bytes(texts)
    parts, row_ends, total = [], [], 0
    for low, high in row_slices(offsets):
        piece, rows = raw[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        space = np.concatenate([[True], IS_SPACE[piece]])
        edges = marked(len(piece), np.flatnonzero(space[1:] != space[:-1]), rows)
        starts, ends = edges[:-1], edges[1:]
        word = ~IS_SPACE[piece[starts]]
        starts, ends = starts[word], ends[word]
        found, sizes = encoder.encode(piece, starts, ends)
        at = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, rows[1:])]
        parts.append(np.insert(found, at, end_id))
        row_ends.append(at + np.arange(1, len(at) + 1) + total)
        total += len(parts[-1])
    return list_column(np.concatenate([np.zeros(0, np.int32), *parts]), np.concatenate([np.zeros(0, np.int64), *row_ends]))


def write_packed(docs: DataFrame, encode: Callable[[pa.Array], pa.Array], folder: str, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Write the token ids of ``doc_id`` and ``text`` as packed files in ascending order of doc_id.

    Documents are range-partitioned and sorted by id, and ``encode`` turns their texts
    into lists of ids in the task that writes them, since texts take less room in a
    shuffle than ids. A file closes once it has ``shard_tokens`` tokens, so memory is
    bounded, and a document stays whole. Each file appears under its final name only
    when complete, so a task can run again. Rows with a null doc_id have no place in this
    order and are left out. Returns one row per file: path, shard, nth, tokens.
    """
    docs = docs.where("doc_id IS NOT NULL")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = docs.select("doc_id", "text").repartitionByRange(int(size // (TOKEN_BYTES * shard_tokens)) + 1, "doc_id").sortWithinPartitions("doc_id")

    def save(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        shard, nth, held, size = TaskContext.get().partitionId(), 0, [], 0

        def close():
            data = to_bytes(*(np.concatenate(x) for x in zip(*held)))
            name = f"shard-{shard:06d}-{nth:06d}.wvm"
            partial = posixpath.join(root, f".{name}.{uuid.uuid4().hex}")
            with store.open_output_stream(partial) as out:
                out.write(data)
            store.move(partial, posixpath.join(root, name))
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "shard": [shard], "nth": [nth], "tokens": [size]}, schema)

        schema = pa.schema([("path", pa.string()), ("shard", pa.int64()), ("nth", pa.int64()), ("tokens", pa.int64())])
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(zero_copy_only=False), encode(batch.column(1))
            at = lists.offsets.to_numpy().astype(np.int64)
            values = lists.values.to_numpy(zero_copy_only=False)
            for low, high in row_slices(at, shard_tokens // 4):
                held.append((ids[low:high], np.diff(at[low : high + 1]), values[at[low] : at[high]].astype(np.uint32)))
                size += int(at[high] - at[low])
                if size >= shard_tokens:
                    yield close()
                    nth, held, size = nth + 1, [], 0
        if held:
            yield close()

    return materialize(map_batches(ordered, save, "path string, shard long, nth long, tokens long"), "packed-files")


def read_packed(files: DataFrame) -> DataFrame:
    """Documents of packed files: doc_id, start (tokens of all documents before it),
    n_tokens and ids_crc32, the checksum of the ids as little-endian 32-bit numbers."""
    before = Window.orderBy("shard", "nth").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def load(batches):
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name) as f:
                    doc_ids, sizes, matrix = from_bytes(f.read())
                ends, tokens = np.cumsum(sizes), matrix.tokens().astype("<u4")
                sums = [zlib.crc32(tokens[b - n : b]) for b, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (doc_ids, start + ends - sizes, sizes, sums)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = placed.repartition(max(1, files.count()), "path")
    return map_batches(spread, load, "doc_id long, start long, n_tokens long, ids_crc32 long")


def pack_documents(docs: DataFrame, vocab: str, end_id: int = 1, folder: str | None = None) -> DataFrame:
    """Encode all texts, write them as packed files and return the table of files.

    ``docs`` has doc_id and text. Rows with the same doc_id follow each other.
    """
    encode = functools.partial(encode_words_column, vocab=vocab, end_id=end_id)
    return write_packed(docs, encode, folder or work_dir(docs.sparkSession, "packed-tokens"))
