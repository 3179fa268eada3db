"""Pages written to archives and read back, as a whole and one by one."""

import hashlib

import zstandard

from lakecrawl.llm import warc


def test_pages_come_back_with_shared_payloads_stored_once(spark, tmp_path):
    long, other = "<p>é</p>" * 200, "x" * 999
    rows = [
        (1, "http://a/1", long, 1), (5, "http://a/5", long, 2), (3, None, long, 3), (2, "http://a/ b\r\nX: y", other, 4),
        (4, "u", other, 5), (6, "u", None, 6), (7, "u", "", 7), (None, "u", "lone", 8), (8, "u", "a\r\n\r\nb" * 9, 9), (9, "u", "z" * 3_000_000, 10),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path int").repartition(3)
    index = warc.write_archives(pages, str(tmp_path / "archives"))
    found = {r.page_id: r for r in warc.read_records(index).collect()}
    assert len(found) == len(rows) == index.count()
    for page_id, _, html, _ in rows:
        payload, r = (html or "").encode(), found[page_id]
        revisit = page_id in (1, 3)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 5) if revisit else ("response", None))
        assert r.payload == (None if revisit else payload)
    assert found[2].url == "http://a/%20b%0D%0AX:%20y"
    assert [bytes(r.payload) for r in warc.read_records(index.where("page_id = 8")).collect()] == [b"a\r\n\r\nb" * 9]


def test_any_zstandard_reader_opens_the_files(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", "t" * i) for i in range(50)], "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, str(tmp_path))
    (file,) = tmp_path.glob("*.warc.zst")
    with file.open("rb") as f:
        text = zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\n") == 50


def test_no_pages_give_no_files(spark, tmp_path):
    index = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path))
    assert index.count() == 0 and warc.read_records(index).count() == 0
    assert not list(tmp_path.glob("*.zst"))
