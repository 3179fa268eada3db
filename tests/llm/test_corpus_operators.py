"""Each operator against a plain version or an exact round trip, on rows made up for the test."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakecrawl.llm import bpe, chat, decontaminate, jaccard, language, line_dedup, ngram_lm, packed_tokens, quality, shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rnd, n):
    return " ".join("".join(rnd.choices("abcdefgh", k=3)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(7)
    base, long = prose(rnd, 80), prose(rnd, 5000)
    words = base.split()
    near = [" ".join("new" if i == k else w for i, w in enumerate(words)) for k in (3, 40, 79)]
    odd = [None, "", " \t\n", "one", "ONE", "a b c d", "a b c d", base, base.upper(), *near, long, long + " end", "x\ny\n" + base, "<|endoftext|> it's  ünï 中文"]
    return odd + [prose(rnd, 60) for _ in range(20)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_shared_lines_stay_in_first_document(spark):
    rows = [(1, "A shared line \nown", 5), (2, "own\n a SHARED line\nown", 6), (3, None, None), (4, "a shared line\na shared line", 7)]
    found = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines int")).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found} == {1: ("A shared line \nown", 2, 0), 2: ("own\nown", 3, 1), 3: ("", 1, 0), 4: ("", 2, 2)}


def test_shards_are_even_and_gapless(docs, texts):
    rows = shards.assign_shards(docs, 4).collect()
    size = {i: len((t or "").encode()) + 1 for i, t in enumerate(texts)}
    assert {r.doc_id: r.size for r in rows} == size
    for s in range(4):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
        assert abs(sum(r.size for r in rows if r.shard == s) - sum(size.values()) / 4) <= 2 * max(size.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_equal_the_library(texts, name):
    from tokenizers import Tokenizer

    vocab, rnd = bpe.vocabulary(name, os.environ["TOKENIZER_DIR"]), random.Random(1)
    parts = ["a", "É", "İ", "中", "́", "1", "'s", "'", "!", "<|endoftext|>", "<|", " ", "  ", "\n", " ", "\x1c", "\x00", "'ll", "😀"]
    texts = texts + ["".join(rnd.choices(parts, k=rnd.randint(0, 12))) for _ in range(3000)]
    library = Tokenizer.from_str(vocab)
    wanted = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    column = pa.array(texts, pa.string())
    if name.startswith("word"):
        assert packed_tokens.encode_words_column(column, vocab, 1).to_pylist() == [w + [1] for w in wanted]
    else:
        ids = bpe.encode_column(column, vocab)
        assert ids.to_pylist() == wanted
        assert bpe.decode_column(ids, vocab).to_pylist() == [t or "" for t in texts]


def test_wavelet_matrix_answers_like_the_plain_sequence():
    tokens = np.random.default_rng(3).integers(0, 40, 3000).astype(np.uint32)
    _, _, m = packed_tokens.from_bytes(packed_tokens.to_bytes(np.array([5]), np.array([3000]), tokens))
    assert (m.tokens() == tokens).all() and (m.access(np.arange(3000)) == tokens).all()
    assert [m.count(t, 1777) for t in range(50)] == [int((tokens[:1777] == t).sum()) for t in range(50)]
    assert [m.find(7, k) for k in range(5)] == np.flatnonzero(tokens == 7)[:5].tolist() and m.find(45, 0) == -1


def test_language_model_beats_chance_and_counts_tokens(docs, texts):
    rows = {r.doc_id: r for r in ngram_lm.score_documents(docs.withColumn("train", F.col("doc_id") % 2 == 1)).collect()}
    assert {i: r.n_tokens for i, r in rows.items()} == {i: len(WORD.findall(t or "")) + 1 for i, t in enumerate(texts)}
    copy = texts.index(texts[8].lower())
    assert rows[copy].score > rows[copy].base_score


@pytest.mark.parametrize("apart", [0, 1, 5, 90, 70_000])
def test_packed_sequences_give_their_numbers_back(apart):
    steps = np.random.default_rng(2).integers(0, apart + 1, 3000)
    steps[700:1500] = 0
    values = np.cumsum(steps)
    packed, asked = ngram_lm.EliasFano(values), np.array([2999, 0, 1499, 3, 3])
    assert (packed[np.arange(3000)] == values).all() and (packed[asked] == values[asked]).all()


@pytest.mark.parametrize("bucket_tokens", [ngram_lm.BUCKET_TOKENS, 5])
def test_language_model_equals_plain_counts(spark, monkeypatch, bucket_tokens):
    from collections import Counter

    monkeypatch.setattr(ngram_lm, "BUCKET_TOKENS", bucket_tokens)
    rnd = random.Random(11)
    texts = [" ".join(rnd.choices(["the", "of", "and", "cat", "dog", "sat"], k=rnd.randint(0, 30))) for _ in range(60)]
    texts += ["cat " + " ".join(f"new{i} the of" for i in range(9)), "sat cat of rare the"]
    tokens = [["<1>", "<2>", *t.split(), "</>"] for t in texts]
    grams = [[tuple(t[i - 2 : i + 1]) for i in range(2, len(t))] for t in tokens]
    learned = [g for i, gs in enumerate(grams) if i % 3 for g in gs]
    three, two, one = Counter(learned), Counter(g[1:] for g in learned), Counter(g[2] for g in learned)
    after_two, after_one = Counter(g[:2] for g in learned), Counter(g[1] for g in learned)
    base = lambda w: (one[w] + 1) / (2 * len(learned) + 1)
    chance = lambda g: (ngram_lm.TWO * three[g] + ngram_lm.ONE * two[g[1:]] + ngram_lm.PRIOR * base(g[2])) / (ngram_lm.TWO * after_two[g[:2]] + ngram_lm.ONE * after_one[g[1]] + ngram_lm.PRIOR)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("train", F.col("doc_id") % 3 > 0)
    for r in ngram_lm.score_documents(docs).collect():
        wanted = [np.log10(chance(g)) for g in grams[r.doc_id]]
        assert r.score == pytest.approx(sum(wanted), abs=0.001 * len(wanted))
        assert r.n_known == sum(one[g[2]] > 0 for g in grams[r.doc_id])
        assert r.base_score == pytest.approx(sum(np.log10((one[g[2]] + 1) / (len(learned) + len(one) + 1)) for g in grams[r.doc_id]))


def test_leaks_equal_alignments_of_all_pairs():
    rnd = random.Random(8)
    stem = "which of the following is the most likely".split()
    items = [stem + prose(rnd, rnd.randint(2, 30)).split() for _ in range(60)] + [["a", "b"], ["same"] * 6, []]
    texts = [[]]
    for item in items * 2:
        copy = [w for w in item if rnd.random() > 0.1]
        copy = [rnd.choice("xyz") if rnd.random() < 0.3 else w for w in copy]
        texts.append(prose(rnd, 20).split() + stem * rnd.randint(0, 3) + copy + prose(rnd, 5).split())
    hashed = lambda rows: decontaminate.Items.of([*range(len(rows))], [" ".join(r) for r in rows], 0.5)
    block, held = hashed(items), hashed(texts)
    runs_of = lambda words: {tuple(words[i : i + 3]) for i in range(len(words) - 2)}
    expected = {}
    for r, text in enumerate(texts):
        for i, item in enumerate(items):
            score = decontaminate.align(held.words[held.firsts[r] : held.firsts[r + 1]], block.words[block.firsts[i] : block.firsts[i + 1]])
            if score >= 0.5 and runs_of(text) & runs_of(item):
                expected[r, i] = score
    found = decontaminate._passages(block, held.words, held.firsts, 0.5)
    assert len(expected) > 50 and set(found) <= set(expected)
    assert {k: expected[k] for k in found} == found
    assert len(set(expected) - set(found)) <= len(expected) // 50, set(expected) - set(found)


def test_leaks_are_found_when_edited(spark):
    rnd = random.Random(5)
    item = prose(rnd, 30)
    edited = " ".join("else" if i % 9 == 4 else w for i, w in enumerate(item.split()))
    docs = spark.createDataFrame([(1, prose(rnd, 50) + " " + item), (2, edited.upper() + " " + prose(rnd, 50)), (3, prose(rnd, 90)), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (8, None), (7, "two words")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect()} == {(1, 9), (2, 9)}
    assert {r.doc_id for r in decontaminate.drop_leaked(docs, items).collect()} == {3, 4}


@pytest.mark.parametrize("copies", [0, 3])
@pytest.mark.parametrize("step", [4, 5])
def test_leaks_are_found_when_every_few_words_are_changed(spark, step, copies):
    # The items and their edited copies are made up for the test.
    rnd = random.Random(8)
    items = {i: prose(rnd, 38) for i in range(4)}
    rows = []
    for i, item in items.items():
        edited = " ".join("else" if k % step == step - 1 else w for k, w in enumerate(item.split()))
        rows.append((10 * i, f"{prose(rnd, 60)} {edited} {prose(rnd, 60)}"))
        rows += [(100 + 10 * i + k, item) for k in range(copies)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame([*items.items()], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(d, d % 100 // 10) for d, _ in rows}


def test_seeded_search_equals_aligning_everything():
    rnd = random.Random(4)
    some = lambda n: " ".join(rnd.choices("a b c d e f g h i j k l".split(), k=n))
    items = decontaminate.Items.of([0, 1, 2], [some(12), some(20), some(5)])
    texts = pa.array([some(rnd.randint(0, 60)) for _ in range(80)])
    for _, hashes, firsts in decontaminate._hashed(texts):
        found = decontaminate._passages(items, hashes, firsts, 0.5)
        for r in range(len(texts)):
            text = hashes[firsts[r] : firsts[r + 1]]
            for i in range(3):
                item = items.words[items.firsts[i] : items.firsts[i + 1]]
                seeds = [set(zip(x.tolist(), x[1:].tolist(), x[2:].tolist())) for x in (text, item)]
                score = decontaminate.align(text, item)
                if (r, i) in found:
                    assert 0.5 <= found[r, i] <= score
                elif score >= 0.75:
                    assert not seeds[0] & seeds[1]


def test_quality_counts_and_exact_bound(docs, spark):
    text = "a b c d e f g h\n# b c\n# b c\na b c d e f g h"
    counts = spark.createDataFrame([(text,)], "t string").select(quality.text_counts(F.col("t")).alias("c")).first().c
    assert tuple(counts) == (22, 22, 2, 2, 16)
    assert quality.chance_of_at_most(0, 10, 0.1) == pytest.approx(0.9**10) and quality.chance_of_at_most(10, 10, 0.1) == pytest.approx(1)
    judged = quality.judge_documents(docs, spark.createDataFrame([(20, 1)], "doc_id long, quality int"))
    assert all(r.kept != r.base_failed for r in judged.collect())


def test_languages_use_text_and_surroundings(spark):
    rnd = random.Random(2)
    say = lambda letters: " ".join("".join(rnd.choices(letters, k=5)) for _ in range(40))
    rows = [(i, say("abcde") if i % 2 else say("vwxyz"), "xx" if i % 2 else "yy", "h") for i in range(40)]
    rows += [(90, say("abcde"), None, None), (91, None, "xx", "h"), (92, "", None, None)]
    found = {r.doc_id: r for r in language.identify_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(found[i].language == ("xx" if i % 2 else "yy") for i in range(40)) and found[90].language == "xx"
    assert not found[91].accepted and not found[92].accepted


def test_every_labelled_language_is_known_and_others_are_rejected(spark):
    # The languages are made up for the test: each has letters of its own.
    rnd = random.Random(3)
    say = lambda letters: " ".join("".join(rnd.choices(letters, k=5)) for _ in range(60))
    labelled = [(i, say("abcde"), "xx") for i in range(300)] + [(i, say("vwxyz"), "yy") for i in range(300, 303)]
    docs = spark.createDataFrame(labelled, "id long, text string, lang string")
    model = language.train(docs, 20)
    assert list(model[0]) == ["xx", "yy"]
    new = [(1, say("abcde")), (2, say("vwxyz")), (3, say("жзийк")), (4, say("0123456789")), (5, "abc")]
    none = F.lit(None).cast("string")
    found = language.identify(spark.createDataFrame(new, "id long, text string"), model, F.col("text"), none, none, none).collect()
    assert {r.id: r.language for r in found if r.accepted} == {1: "xx", 2: "yy", 5: "xx"}


def test_reply_trees_give_every_branch_and_read_back(spark):
    odd = "\\### user: </turn>\n<\\/turn> #### ok"
    rows = [(1, 1, None, "user", odd, 1.0), (1, 2, 1, "assistant", odd, 1.0), (1, 3, 1, "assistant", None, 5.0), (1, 4, 3, None, "x", 5.0), (2, 7, 99, "user", "lost parent", None)]
    trees = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    found = {(r.tree_id, r["rank"]): [(t.role, t.text, t.loss) for t in r.turns] for r in chat.parse_conversations(chat.format_conversations(trees)).collect()}
    first = ("user", odd, False)
    assert found == {(1, 1): [first, ("assistant", "", True), ("", "x", False)], (1, 2): [first, ("assistant", odd, True)], (2, 1): [("user", "lost parent", False)]}


def test_empty_tables(docs, spark):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        jaccard.near_duplicates(none), line_dedup.drop_shared_lines(none), shards.assign_shards(none), language.identify_documents(none),
        quality.judge_documents(none, labels), decontaminate.find_leaks(none, items), ngram_lm.score_documents(none.withColumn("train", F.lit(True))),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_packed_files_read_back_in_order(docs, texts, tmp_path):
    import zlib

    vocab = bpe.vocabulary("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])
    wanted, start = {}, 0
    for i, ids in enumerate(packed_tokens.encode_words_column(pa.array(texts, pa.string()), vocab, 1).to_pylist()):
        wanted[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    encode = lambda column: packed_tokens.encode_words_column(column, vocab, 1)
    files = packed_tokens.write_packed(docs, encode, f"file://{tmp_path}/packed", shard_tokens=1000)
    assert files.count() > 2
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in packed_tokens.read_packed(files).collect()} == wanted
