"""BPE encoding and decoding of text columns by fragments that no token can span."""

from __future__ import annotations

import functools
import itertools
import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecrawl.llm.words import IS_SPACE, column_bytes, marked, span_hashes
from lakecrawl.llm.workers import map_column

ROWS_BYTES = 1 << 20
CACHED_FRAGMENTS = 200_000
JOINED_FRAGMENTS = 20_000
SEPARATOR = "\uffff|cut|\uffff"
#: How byte-level vocabularies split text into words before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space beyond ASCII, by the UTF-8 bytes that start it and the last byte.
WIDE_SPACE = {b"\xc2": (0x85, 0xA0), b"\xe1\x9a": (0x80,), b"\xe2\x80": (*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF), b"\xe2\x81": (0x9F,), b"\xe3\x80": (0x80,)}


def vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_of_symbol() -> dict[str, int]:
    """The byte that each printable symbol of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes follow in
    order from U+0100.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.lru_cache(1)
def token_bytes(vocab: str) -> list[bytes]:
    """The bytes of each token id; special tokens stand for their own text."""
    spec, byte = json.loads(vocab), byte_of_symbol()
    special = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    ids = {i: t for t, i in spec["model"]["vocab"].items()}
    return [special[i] if i in special else bytes(byte[c] for c in ids.get(i, "")) for i in range(max([*ids, *special]) + 1)]


@functools.lru_cache(1)
def never_together(vocab: str) -> np.ndarray:
    """For each pair of bytes, whether no token holds the two side by side."""
    never = np.ones((256, 256), bool)
    for token in token_bytes(vocab):
        never[list(token[:-1]), list(token[1:])] = False
    return never


def split_at(ids: np.ndarray, separator: int) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` without the separators, and the number of ids between them."""
    cuts = np.flatnonzero(ids == separator)
    return np.delete(ids, cuts), np.diff(np.concatenate([[-1], cuts, [len(ids)]])) - 1


def byte_level_coder(vocab: str):
    """Encodes many fragments at once with a byte-level vocabulary: all ids, ids of each.

    The fragments are joined by a special token of their own, which splits the text.
    """
    import tiktoken

    special = {t["content"]: t["id"] for t in json.loads(vocab)["added_tokens"]}
    ranks = {token: i for i, token in enumerate(token_bytes(vocab)) if i not in special.values()}
    separator = len(ranks) + len(special)
    coder = tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special | {SEPARATOR: separator})

    def encode(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if any(SEPARATOR in x for x in parts):
            found = [coder.encode(x, allowed_special=special.keys(), disallowed_special=()) for x in parts]
            return np.array([*itertools.chain(*found)], np.int32), np.array([len(x) for x in found])
        return split_at(np.array(coder.encode(SEPARATOR.join(parts), allowed_special="all"), np.int32), separator)

    return encode


class FragmentEncoder:
    """Encodes spans of text, each distinct span once; forgets them when there are many."""

    def __init__(self, coder):
        self.coder = coder
        self.forget()

    def forget(self) -> None:
        self.seen: dict[int, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, parts: list[str]) -> None:
        for low in range(0, len(parts), JOINED_FRAGMENTS):
            ids, sizes = self.coder(parts[low : low + JOINED_FRAGMENTS])
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def encode(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the spans in order, and the number of ids of each span."""
        if len(self.seen) > CACHED_FRAGMENTS:
            self.forget()
        distinct, first, which = np.unique(span_hashes(raw, starts, ends, lower=False), return_index=True, return_inverse=True)
        slots = np.fromiter(map(self.seen.get, distinct.tolist(), itertools.repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(slots < 0)
        if len(new):
            text = raw.tobytes()
            slots[new] = np.arange(len(self.seen), len(self.seen) + len(new))
            self.seen.update(zip(distinct[new].tolist(), slots[new].tolist()))
            self._learn([text[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        slot = slots[which]
        return gather(self.ids, self.ends, slot), (self.ends[slot + 1] - self.ends[slot])


def gather(values: np.ndarray, ends: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The runs ``values[ends[s]:ends[s + 1]]`` of all slots, one after the other."""
    sizes = ends[slots + 1] - ends[slots]
    shift = ends[slots] - (np.cumsum(sizes) - sizes)
    return values[np.repeat(shift, sizes) + np.arange(sizes.sum())]


def certain_cuts(raw: np.ndarray, never: np.ndarray) -> np.ndarray:
    """Positions where the text can be cut without changing its tokens.

    No token holds the two bytes around a cut. A cut also has to leave the split into
    words as it is: it lies between characters, not after white space (how a run of
    spaces splits depends on what follows) and not before an apostrophe (which can
    start a contraction).
    """
    if len(raw) < 2:
        return np.zeros(0, np.int64)
    left, right = raw[:-1], raw[1:]
    cut = never[left, right] & ((right & 0xC0) != 0x80) & ~IS_SPACE[left] & (right != ord("'"))
    for lead, lasts in WIDE_SPACE.items():
        at = np.flatnonzero(raw[: len(raw) - len(lead)] == lead[0])
        for k in range(1, len(lead)):
            at = at[raw[at + k] == lead[k]]
        last = at + len(lead)
        last = last[np.isin(raw[last], lasts)]
        cut[last[last < len(cut)]] = False
    return np.flatnonzero(cut) + 1


def _specials(raw: np.ndarray, names: list[bytes]) -> list[tuple[int, int]]:
    """Where special tokens stand in the text."""
    text, found = raw.tobytes(), []
    for name in names:
        at = text.find(name)
        while at >= 0:
            found.append((at, at + len(name)))
            at = text.find(name, at + len(name))
    return sorted(found)


def row_slices(offsets: np.ndarray, size: int = ROWS_BYTES):
    """Runs of rows with about ``size`` bytes each, or a single larger row."""
    low = 0
    while low < len(offsets) - 1:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, high
        low = high


def list_column(values: np.ndarray, row_ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], row_ends]).astype(np.int32)), pa.array(values))


def encode_column(texts: pa.Array, vocab: str) -> pa.Array:
    """The token ids of each text of an Arrow column; see :func:`encode`."""
    never, encoder = never_together(vocab), byte_level_encoder(vocab)
    names = [t["content"].encode() for t in json.loads(vocab)["added_tokens"]]
    raw, offsets = column_bytes(texts)
    parts, row_ends, total = [], [], 0
    for low, high in row_slices(offsets):
        piece, rows = raw[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        cuts = [certain_cuts(piece, never), rows]
        if special := [(a, b) for a, b in _specials(piece, names) if np.searchsorted(rows, a, "right") == np.searchsorted(rows, b, "left")]:
            a, b = np.array(special).T
            inside = np.searchsorted(a, cuts[0], "left") > np.searchsorted(b, cuts[0], "right")
            cuts = [cuts[0][~inside], rows, a, b]
        edges = marked(len(piece), *cuts)
        found, sizes = encoder.encode(piece, edges[:-1], edges[1:])
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(edges, rows[1:])]
        parts.append(found)
        row_ends.append(ends + total)
        total += len(found)
    return list_column(np.concatenate([np.zeros(0, np.int32), *parts]), np.concatenate([np.zeros(0, np.int64), *row_ends]))


def encode(text: Column, vocab: str) -> Column:
    """Token ids of a text column, as the tokenizers library encodes it without added tokens.

    ``vocab`` is the text of a byte-level BPE tokenizer file. Text is cut where two
    bytes meet that no token holds side by side; the fragments are encoded on their
    own, each distinct one once, and joined. Special tokens written out in a text get
    their own ids. A null or empty text has no ids.
    """

    return map_column(lambda texts: encode_column(texts, vocab), "array<int>", text)


@functools.lru_cache(1)
def byte_level_encoder(vocab: str) -> FragmentEncoder:
    return FragmentEncoder(byte_level_coder(vocab))


@functools.lru_cache(1)
def _token_table(vocab: str) -> tuple[np.ndarray, np.ndarray]:
    tokens = token_bytes(vocab)
    return np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in tokens])])


def decode_column(column: pa.Array, vocab: str) -> pa.Array:
    """The text of each list of token ids of an Arrow column; see :func:`decode`."""
    data, ends = _token_table(vocab)
    column = column.fill_null([]) if column.null_count else column
    at = column.offsets.to_numpy()
    out = []
    for low, high in row_slices(at.astype(np.int64), ROWS_BYTES // 4):
        slots = column.values.to_numpy(zero_copy_only=False)[at[low] : at[high]].astype(np.int64)
        text = gather(data, ends, slots).tobytes()
        sizes = np.concatenate([[0], np.cumsum(ends[slots + 1] - ends[slots])])[at[low : high + 1] - at[low]].tolist()
        out += [text[a:b].decode(errors="replace") for a, b in itertools.pairwise(sizes)]
    return pa.array(out, pa.string())


def decode(ids: Column, vocab: str) -> Column:
    """The text of a column of token ids; bytes that form no character become U+FFFD."""

    return map_column(lambda column: decode_column(column, vocab), "string", ids)


def encode_documents(docs: DataFrame, vocab: str, text_col: str = "text") -> DataFrame:
    """Adds ``ids``, the token ids of each text, and ``decoded``, their text.

    Both replace columns of the same name. A null text has no ids and decodes to an
    empty text.
    """

    def both(texts: pa.Array) -> pa.Array:
        ids = encode_column(texts, vocab)
        return pa.StructArray.from_arrays([ids, decode_column(ids, vocab)], ["ids", "decoded"])

    coded = map_column(both, "struct<ids:array<int>,decoded:string>", F.col(text_col))
    others = [c for c in docs.columns if c not in ("ids", "decoded")]
    return docs.select(*others, coded.alias("ids and text")).select(*others, "`ids and text`.*")
