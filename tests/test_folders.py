"""Crawls of real folders; the files' contents are made up for the tests."""

import io
import os
import random
from lakecrawl.sources.text_files import lines_of_block, list_tree, read_lines


def write(path, text, time=1_500_000_000):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, (time, time))


def test_blocks_give_each_line_once():
    rnd = random.Random(2)
    for _ in range(300):
        data = bytes(rnd.choices(b"a\nbc", k=rnd.randrange(1, 40)))
        lines = data.split(b"\n")[: None if data[-1:] != b"\n" else -1]
        for size in (1, 3, 7, 50):
            found = [x for s in range(0, len(data), size) for part in lines_of_block(io.BytesIO(data), s, min(s + size, len(data)), rnd.choice([1, 4, 99])) for x in part]
            assert found == lines, (data, size)


def test_lines_are_numbered_across_blocks(spark, tmp_path):
    text = "\n".join(f"line {i} é\r" for i in range(500))
    write(tmp_path / "deep er" / "a%20b.txt", text)
    write(tmp_path / "b.txt", "one\n\nthree\n")
    write(tmp_path / "skipped.txt", "not listed")
    files = list_tree(spark, str(tmp_path)).where("path NOT LIKE 'skipped%'")
    found = read_lines(spark, str(tmp_path), files, block=700).collect()
    lines = {(r.path, r.line_no): r.line for r in found}
    assert len(lines) == len(found)
    assert lines == {("deep er/a%20b.txt", i + 1): x for i, x in enumerate(text.split("\n"))} | {("b.txt", 1): "one", ("b.txt", 2): "", ("b.txt", 3): "three"}
