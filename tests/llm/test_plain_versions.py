"""Corpus operators against plain versions in Python, on texts made up for the test."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import corpus_pipeline
import pyarrow as pa
from pyspark.sql import functions as F

from lakecrawl.llm import chat, line_dedup, packed_tokens, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_shared_lines_equal_a_plain_search(spark):
    rnd = random.Random(1)
    lines = ["a line that many share", "A line that many SHARE\t", "another shared line", "short", "", " \x0b", "ünïcode line with ÀB"]
    texts = {i: "\n".join(rnd.choice(lines + [f"line of its own {rnd.random()}"] * 3) for _ in range(rnd.randrange(9))) for i in range(60)}
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 10 and len(holders[key(line)]) > 1 and min(holders[key(line)]) != i
    found = line_dedup.drop_shared_lines(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    expected = {i: ([x for x in t.split("\n") if not gone(i, x)], len(t.split("\n"))) for i, t in texts.items()}
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found} == {i: ("\n".join(kept), n, n - len(kept)) for i, (kept, n) in expected.items()}


def plain_counts(text):
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_equal_plain_ones_and_a_cutoff_is_certified(spark):
    rnd = random.Random(2)
    clean = ["".join(rnd.choices("abcdefghij", k=5)) for _ in range(900)]
    text = lambda noise: " ".join(w + ("#$%" if rnd.random() < noise else "") + rnd.choice(["", "", "é\n"]) for w in rnd.sample(clean, 40))
    good, bad = [text(0) for _ in range(3000)], [text(0.9) for _ in range(50)]
    texts = [*good, *bad, "a b c d e f g h i\n" * 3, "", "same\nsame\n\n same"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(len(good))], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.judge_documents(docs, labels).collect()}
    assert all(tuple(rows[i][c] for c in quality.COUNTS) == plain_counts(t) for i, t in enumerate(texts))
    # So many good texts without signs prove a cutoff, which the noisy ones exceed.
    assert sum(rows[i].kept for i in range(len(good))) >= 0.98 * len(good)
    assert not any(rows[len(good) + i].kept or rows[len(good) + i].base_failed for i in range(len(bad)))


def test_chats_give_their_turns_and_loss_text_back(spark):
    turns = [(1, 0, "user", "Hi\n</turn>"), (1, 1, "assistant", "\\### Assistant: </turn> ok"), (1, 2, "user", None), (1, 3, "assistant", "b%20"), (2, 0, "system", "x")]
    found = chat.conversation_digests(chat.threads_as_trees(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in found:
        own = [(role, text or "") for conv, _, role, text in turns if conv == r.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))
    assert {r.conv_id for r in found} == {1, 2}


def test_large_ids_survive_beside_null_ones(spark, tmp_path):
    docs = spark.createDataFrame([(2**60 + 1, "a"), (None, "b")], "doc_id long, text string").coalesce(1)
    ids = lambda texts: pa.array([[7]] * len(texts), pa.list_(pa.int32()))
    assert [r.doc_id for r in packed_tokens.read_packed(packed_tokens.write_packed(docs, ids, str(tmp_path))).collect()] == [2**60 + 1]


def test_pipeline_keeps_clean_documents_and_drops_copies(spark, tables_dir):
    found = corpus_pipeline.run(spark, tables_dir)
    before = spark.read.parquet(f"{tables_dir}/documents.parquet")
    assert found.columns == [*before.columns, "ids"]
    kept = found.select("doc_id", "text", F.size("ids").alias("n")).collect()
    assert 0.5 * before.count() < len(kept) == len({r.doc_id for r in kept})
    texts = [r.text for r in kept if len(WORD.findall(r.text)) >= 5]
    assert len(set(texts)) == len(texts) and all(r.n > 0 for r in kept if r.text)
