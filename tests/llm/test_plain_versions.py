"""URL rules, repeated passages, source mix and shards against plain Python that tries every case."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest

from funnelscope.llm import mixing, span_dedup, tree_shards, url_rules


def test_url_rules_match_a_search_of_all_rules(spark):
    random = np.random.default_rng(3)
    hosts, paths = ["org", "a.org", "b.a.org", "xa.org", "com"], ["", "/", "/x", "/x/", "/x/y", "/xy"]
    rules = [(str(h), str(p), str(v)) for h, p, v in zip(random.choice(hosts, 9), random.choice(paths, 9), random.choice(["allow", "block"], 9))]
    urls = [f"http://{h}{p}{end}" for h in [*hosts, "A.ORG", "c.b.a.org", "net"] for p in [*paths, "/X", "/x/y/z"] for end in ("", "?/x", "#/x")]

    def judge(url: str) -> tuple:
        rest = url.split("://")[1].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))

    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), table).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == {u: judge(u) for u in urls}


def test_repeats_are_those_that_a_search_of_all_windows_finds(spark):
    random = np.random.default_rng(4)
    vocabulary = np.array([f"w{i}" for i in range(3000)])

    def prose(n: int) -> list[str]:
        return [w + "." if i % 11 == 10 else str(w) for i, w in enumerate(random.choice(vocabulary, n))]

    passages = [prose(n) for n in (15, 60, 90, 140)]  # the first is a stock phrase
    texts = [prose(40) + passages[i % 4] + prose(50) + passages[(i * 3 + 1) % 4] + prose(30) for i in range(12)] + [prose(200) for _ in range(6)]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.text.split() for r in span_dedup.remove_repeated_spans(table).collect()}

    seen: set[tuple[str, ...]] = set()
    for i, words in enumerate(texts):
        windows = [tuple(words[k : k + 12]) for k in range(len(words) - 11)]
        repeated = np.zeros(len(words), bool)
        for k, window in enumerate(windows):
            if window in seen:
                repeated[k : k + 12] = True
            seen.add(window)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated, [0]])))
        left = iter(got[i])
        stays = np.zeros(len(words), bool)
        at = next(left, None)
        for k, word in enumerate(words):
            if not repeated[k]:
                while at != word:  # words of a passage that stay at its ends
                    at = next(left)
                stays[k], at = True, next(left, None)
        assert stays[~repeated].all()
        lost = len(words) - len(got[i])
        long = sum(b - a for a, b in zip(edges[::2], edges[1::2]) if b - a >= 50)
        n_long = sum(b - a >= 50 for a, b in zip(edges[::2], edges[1::2]))
        assert long - 24 * n_long <= lost <= long


@pytest.mark.parametrize("sizes", [{"a": 900, "b": 400, "c": 100, None: 50}, {"a": 10, "b": 3000}, {None: 70}])
def test_targets_share_the_excess_by_weight(spark, sizes):
    rows = [(i, source, "x " * 10) for source, words in sizes.items() for i in range(words // 10)]
    got = {r.source: r._target for r in mixing.draws(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    left, full = 1.5 * sum(sizes.values()), {}
    while True:
        open_ = [n for n in names if n not in full]
        share = {n: left * weights[n] / sum(weights[m] for m in open_) for n in open_}
        above = [n for n in open_ if share[n] > 2 * sizes[n]]
        if not above:
            break
        for n in above:
            full[n] = 2 * sizes[n]
            left -= full[n]
    assert got == pytest.approx(share | full)


def test_shards_hold_every_document_once(spark):
    random = np.random.default_rng(6)
    texts = [None, "", *("é" * int(n) for n in random.integers(1, 400, 600))]
    rows = [(i, t, "ab"[i % 2], None) for i, t in enumerate(texts)]
    got = tree_shards.shard(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), 7).collect()
    raw = {i: (t or "").encode() for i, t in enumerate(texts)}
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {i: (len(b) + 8, zlib.crc32(b)) for i, b in raw.items()} and len(got) == len(texts)
    total, slots = defaultdict(int), defaultdict(list)
    for r in got:
        total[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert total.keys() == set(range(7)) and max(total.values()) - min(total.values()) <= 2 * 808
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
