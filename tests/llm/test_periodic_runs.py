"""Runs of words against a search at every distance, on random words made up for the test."""

from __future__ import annotations

import random

from funnelscope.llm import periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        equal = [i + period < len(words) and words[i] == words[i + period] for i in range(len(words) - period + 1)]
        start = 0
        for i, same in enumerate(equal):
            if not same:
                if i + period - start >= max(12, 2 * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_words(rng):
    words = []
    while len(words) < rng.randint(0, 80):
        if words and rng.random() < 0.4:
            start = rng.randrange(len(words))
            words += words[start : rng.randint(start + 1, len(words))] * rng.randint(1, 4)
        else:
            words.append(f"w{rng.randint(0, rng.choice([1, 2, 5, 50]))}")
    return words[:150]


def test_runs_match_a_plain_search(monkeypatch):
    rng = random.Random(2)
    for tree_words in (1, 40, 1 << 15):
        monkeypatch.setattr(periodic_runs, "TREE_WORDS", tree_words)
        texts = [[w.encode() for w in repetitive_words(rng)] for _ in range(400)]
        for words, runs in zip(texts, periodic_runs.runs_of_texts(texts)):
            assert sorted(map(tuple, runs.tolist())) == plain_runs(words)
            assert runs.tolist() == sorted(runs.tolist(), key=lambda r: (r[0], r[2]))


def test_table_of_texts(spark):
    song = "la " * 20_000 + "end"
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, song), (5, song), (6, "a b c  d\te f " * 2), (None, "x " * 12), (7, "x " * 11)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, runs int")
    got = periodic_runs.periodic_runs(docs)
    want = {1: "", 2: "", 3: "", 4: "one two", 5: "la end", 6: "a b c d e f", 7: " ".join("x" * 11), None: "x"}
    assert sorted((r.doc_id or 0, r.collapsed) for r in got.collect()) == sorted((i or 0, want[i]) for i, _ in rows)
    about = {r.doc_id: r for r in periodic_runs.summary(got).collect()}
    assert tuple(about[5][1:6]) == (1, 0, 20_000, 1, 20_000_000)
    assert tuple(about[6][1:6]) == (1, 0, 12, 6, 2000)
    assert tuple(about[7][1:6]) == (0, None, None, None, None)
    assert about[1].runs_sha256 == about[1].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert periodic_runs.summary(periodic_runs.periodic_runs(docs.limit(0))).count() == 0
