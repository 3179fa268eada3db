"""Collocations against plain counts of all word runs."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from lakecrawl.llm import collocations


def plain(rows, least, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for w, c in f.items() if len(w) == 1)
        often = {w: c for w, c in f.items() if len(w) > 1 and c >= least}
        found = []
        for w, a in often.items():
            if any(len(x) > len(w) and 100 * c >= 50 * a and w in (x[:2], x[1:]) for x, c in often.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[w[:k]] * f[w[k:]]), k, f[w[:k]], f[w[k:]]) for k in range(1, len(w)))
            found.append((-score, -a, " ".join(w).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def made_up(rnd, docs=300):
    letters = ["a", "B", "the", "of", "été", "x-y", "Zz", "zz", "q", "r"]
    rows = [(rnd.choice(["en", "EN", None]), "".join(rnd.choice(letters) + rnd.choice([" ", " ", "\t", "  ", ". ", "\n"]) for _ in range(rnd.randrange(60)))) for _ in range(docs)]
    return [*rows, ("en", None), ("en", ""), ("fr", " ., "), ("en", "one"), *[("en", "all rights of the x")] * 20]


def test_collocations_equal_plain_counts(spark, monkeypatch):
    rows = made_up(random.Random(3))
    docs = spark.createDataFrame([(i, *r, "n") for i, r in enumerate(rows)], "doc_id long, lang string, text string, word string").repartition(4)
    expected = plain(rows, 10, 50)
    found = collocations.find_collocations(docs, top=50)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == expected
    # With so low a limit nearly all words are dealt by their second and third word too.
    few = collocations.count_phrases
    monkeypatch.setattr(collocations, "count_phrases", lambda *args: few(*args, together=100))
    assert sorted(tuple(r) for r in collocations.find_collocations(docs, top=50).collect()) == expected
    assert collocations.find_collocations(docs.where("false")).count() == 0


def test_frequent_starts_equal_counts():
    rnd = np.random.default_rng(1)
    suffixes = rnd.integers(0, 6, (2, 5000)).astype(np.uint64)
    suffixes[1, suffixes[0] == 0] = 0
    groups, weight = np.array([0, 0, 700, 701, 5000]), rnd.integers(1, 4, 5000)
    expected = Counter()
    for g, (low, high) in enumerate(zip(groups, groups[1:])):
        for i in range(low, high):
            b, c = suffixes[:, i].tolist()
            expected[g, b] += int(weight[i]) if b else 0
            expected[g, b, c] += int(weight[i]) if b and c else 0
    at, depth, total = collocations.frequent_starts(suffixes, groups, weight, 40)
    found = {(int(np.searchsorted(groups, i, "right")) - 1, *suffixes[: d + 1, i].tolist()): int(t) for i, d, t in zip(at, depth, total)}
    assert found == {k: n for k, n in expected.items() if n >= 40} and len(found) == len(at)
