"""Web pages as WARC archives in seekable Zstandard files, and single records back from them."""

from __future__ import annotations

import base64
import posixpath
import struct
import uuid
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecrawl.llm.scratch import materialize
from lakecrawl.llm.workers import map_batches
from lakecrawl.session import work_dir

FRAME_BYTES = 1 << 20
FILE_BYTES = 256 << 20
#: Bytes of records that one task reads.
TASK_BYTES = 32 << 20
#: The magic numbers of a skippable frame and of the seek table's last bytes.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
RESPONSE, REVISIT = "response", "revisit"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, path string, frame int, offset int, length int"


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The frame that ends a seekable file: compressed and plain size of each frame."""
    body = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def frame_places(file) -> list[tuple[int, int]]:
    """Start and size of each compressed frame, from the seek table of an open file."""
    size = file.size()
    file.seek(size - 9)
    count, flags, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end of the file")
    entry = 12 if flags & 0x80 else 8
    file.seek(size - 9 - count * entry)
    table, at, places = file.read(count * entry), 0, []
    for k in range(count):
        (length,) = struct.unpack_from("<I", table, k * entry)
        places.append((at, length))
        at += length
    return places


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(urn: str) -> int | None:
    number = urn.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def to_record(page_id: int | None, url: str | None, payload: bytes, sha1: str, original: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's size, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "about:blank")
    fields = [
        ("WARC-Type", REVISIT if revisit else RESPONSE), ("WARC-Record-ID", _urn(page_id)), ("WARC-Date", date), ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()),
        *([("WARC-Refers-To", _urn(original)), ("WARC-Profile", SAME_PAYLOAD)] if revisit else []),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block))),
    ]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def from_record(data: bytes) -> dict:
    """What a record says: page, address, type, payload with size and digest, and the page
    that a revisit refers to. A revisit has no payload of its own."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = _fields(head)
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    revisit = fields["WARC-Type"] == REVISIT
    return {
        "page_id": _page_of(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "refers_to": _page_of(fields["WARC-Refers-To"]) if revisit else None,
        "payload_bytes": int(_fields(http)["Content-Length"]), "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(),
        "payload": None if revisit else payload,
    }


class _Bundle:
    """One file being written: records gather in a frame, full frames are appended."""

    def __init__(self, folder: str):
        self.store, root = fs.FileSystem.from_uri(folder)
        self.store.create_dir(root, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        self.path, self.final, self.partial = f"{folder}/{name}", posixpath.join(root, name), posixpath.join(root, f".{name}")
        self.out, self.sizes, self.written = self.store.open_output_stream(self.partial, compression=None), [], 0
        self.frame, self.rows = bytearray(), []

    def add(self, page_id: int | None, record: bytes) -> None:
        self.rows.append((page_id, self.path, len(self.sizes), len(self.frame), len(record)))
        self.frame += record

    def close_frame(self) -> pa.RecordBatch:
        data = zstandard.ZstdCompressor(write_checksum=True).compress(bytes(self.frame))
        self.out.write(data)
        self.sizes.append((len(data), len(self.frame)))
        self.written += len(data)
        kinds = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32())
        rows = pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*self.rows), kinds)], ["page_id", "path", "frame", "offset", "length"])
        self.frame, self.rows = bytearray(), []
        return rows

    def close(self) -> None:
        self.out.write(seek_table(self.sizes))
        self.out.close()
        self.store.move(self.partial, self.final)


def write_archives(pages: DataFrame, folder: str | None = None, least_shared: int = 1000) -> DataFrame:
    """Write every page as a WARC record and return the index of the records.

    ``pages`` has page_id, url and html; other columns are ignored. A null html is an
    empty payload, a null url becomes ``about:blank``. Of pages with equal payloads of at
    least ``least_shared`` bytes, the one with the largest page_id is a response that has
    the payload, and the others revisit it. Rows that repeat that page_id are responses too.

    The index has page_id, path, frame, offset (inside the frame) and length. Each task
    writes files of its own, in frames of about 1 MB, and only the index says which files
    count: a file that it doesn't name was left by a task that was run again.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = folder or work_dir(pages.sparkSession, "archives")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    shared = rows.where(F.octet_length("html") >= least_shared).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    # Read from a written table, the pages of a payload that very many share can be split among tasks.
    shared = materialize(shared.select("digest", "original"), "shared-payloads")
    revisit = F.coalesce(F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original")), F.lit(False))
    marked = rows.join(shared, "digest", "left").select("page_id", "url", "html", "digest", "original", revisit.alias("revisit"))

    def save(batches):
        bundle = None
        for batch in batches:
            for page_id, url, text, *rest in zip(*(column.to_pylist() for column in batch.columns)):
                bundle = bundle or _Bundle(folder)
                bundle.add(page_id, to_record(page_id, url, text.encode(), *rest, date))
                if len(bundle.frame) >= FRAME_BYTES:
                    yield bundle.close_frame()
                    if bundle.written >= FILE_BYTES:
                        bundle.close()
                        bundle = None
        if bundle:
            if bundle.rows:
                yield bundle.close_frame()
            bundle.close()

    return materialize(map_batches(marked, save, INDEX), "archive-index")


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that rows of an index name: page_id, url, record_type, refers_to,
    payload_bytes, payload_digest and payload (null for revisits, or without ``payloads``).

    Only frames that hold such a record are read, each once. Size and digest are those of
    the full payload, also for revisits.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    placed = index.select("path", "frame", "offset", "length").repartition(int(size // TASK_BYTES) + 1, "path", "frame").sortWithinPartitions("path", "frame", "offset")
    kinds = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]

    def load(batches):
        path, number, file, places, plain, found, size = None, None, None, [], b"", [], 0
        for batch in batches:
            for where, frame, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
                if where != path:
                    if file:
                        file.close()
                    store, name = fs.FileSystem.from_uri(where)
                    file, path, number = store.open_input_file(name), where, None
                    places = frame_places(file)
                if frame != number:
                    start, packed = places[frame]
                    file.seek(start)
                    plain, number = zstandard.ZstdDecompressor().decompress(file.read(packed)), frame
                row = from_record(plain[offset : offset + length])
                size += length
                found.append(row if payloads else row | {"payload": None})
                if size >= 8 * FRAME_BYTES:
                    yield pa.RecordBatch.from_pylist(found, pa.schema(kinds))
                    found, size = [], 0
        if file:
            file.close()
        if found:
            yield pa.RecordBatch.from_pylist(found, pa.schema(kinds))

    return map_batches(placed, load, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
