"""Each operator on small made-up rows, against plain Python; NULL, empty and repeated rows included."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from funnelscope.llm import (
    backoff_scores, graph_search, jaccard_join, mixing, packing, quality_rules, span_dedup, token_counts, tree_shards, url_rules,
)

DDL = "doc_id long, text string, lang string, source string, n_chars long, _size int"  # `_size`: a clashing name
RANDOM = np.random.default_rng(5)
VOCABULARY = [f"w{i}" for i in range(400)]


def _text(n: int) -> str:
    words = RANDOM.choice(VOCABULARY, n)
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(words))


BASE = _text(120)
TEXTS = [None, "", " \n ", "one", "Two words", BASE, BASE, BASE.replace("w1 ", "new ", 1), BASE + " end", _text(9000), "É <|endoftext|> 中文 \u00a0 x"]
TEXTS += [_text(int(n)) for n in RANDOM.integers(30, 200, 60)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None][i % 2], ["a", "b", None][i % 3], 1, 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DDL).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DDL)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_longest_rule_judges_a_url(spark):
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    urls = {"http://A.org/xy?q": "a.org/x", "http://b.a.org/x": "a.org/x", "http://ba.org/x#": "org/", "http://org": None, "a.org/x": None, None: None, "x://?": None}
    pages = spark.createDataFrame([(u, "old") for u in urls] * 2, "url string, rule string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(urls)
    assert all(r.rule == urls[r.url] and r.verdict == ("block" if r.rule == "a.org/x" else "allow") for r in got)


def test_quality_counts_and_safe_cutoffs(spark, docs, empty):
    def repeats(words):
        at = defaultdict(list)
        for i in range(len(words) - 2):
            at[tuple(words[i : i + 3])].append(i)
        return len({i + k for places in at.values() if len(places) > 1 for i in places for k in range(3)})

    for r in quality_rules.measure(docs).collect():
        words = (r.text or "").encode().split()
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(len(w.decode()) for w in words), repeats(words))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.judge(empty, labels).count() == 0
    assert all(r.kept == (not r.base_failed) for r in quality_rules.judge(docs, labels).collect())
    value = spark.range(1).select(quality_rules.at_most(*(quality_rules.F.lit(x).cast("long") for x in (2, 300)), 0.02)).first()[0]
    assert math.isclose(value, sum(math.comb(300, i) * 0.02**i * 0.98 ** (300 - i) for i in range(3)))


def test_few_hundred_labels_are_enough_for_a_cutoff(spark):
    # Made-up texts: bad ones are full of symbols; in "long", all words exceed every cutoff for their length.
    text = lambda i, more, bad: " ".join(f"{'#' * bad}{more}{i}w{k}" for k in range(60))
    rows = [(1000 * s + i, text(i, more, i >= 300), lang, int(i < 300)) for s, (lang, more) in enumerate({"short": "", "long": "x" * 30}.items()) for i in range(320)]
    rows += [(5000 + i, text(i, "", i >= 50), "few", int(i < 50)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    # At this level, 282 good labels are enough even where one rule has to be left out.
    got = quality_rules.judge(docs.drop("quality"), docs.select("doc_id", "quality"), quality_rules.Risk(significance=0.2)).join(docs.select("doc_id", "quality"), "doc_id").collect()
    assert all(r.kept == (r.quality == 1 or r.lang == "few") for r in got)


def test_near_copies_match_all_pairs(docs, empty):
    got = {r.doc_id: r for r in jaccard_join.near_copies(docs, size=3, percent=80).collect()}
    sets = {i: set(jaccard_join.shingle_hashes(t or "", 3).tolist()) for i, t in enumerate(TEXTS)}
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    assert {i: r.component_id for i, r in got.items()} == root and root[8] == 5
    assert all(r.n_shingles == len(sets[i]) for i, r in got.items())
    assert jaccard_join.near_copies(empty).count() == 0


def test_repeated_spans_stay_once(spark, empty):
    shared = "The first shared sentence has a few words. The second shared sentence has some more."
    rows = [(1, f"Start. {shared} End."), (2, f"Other. {shared} Rest."), (3, None), (4, "Alone."), (1, f"Start. {shared} End.")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = span_dedup.remove_repeated_spans(table, least_passage=12).collect()
    assert sorted((r.doc_id, r.text or "") for r in got) == sorted(
        [(1, rows[0][1]), (1, rows[0][1]), (2, "Other. Rest."), (3, ""), (4, "Alone.")])
    kept = span_dedup.remove_repeated_spans(table).collect()  # 15 shared words are a stock phrase
    assert sorted((r.doc_id, r.text or "", r.n_removed) for r in kept) == sorted((i, t or "", 0) for i, t in rows)
    assert span_dedup.remove_repeated_spans(empty).count() == 0


def test_repeated_passages_go_whatever_their_sentences(spark):
    some = lambda n: RANDOM.choice(10**6, n)
    passages = {  # made-up words, without marks, in one-word sentences, in one-word lines
        "plain": " ".join(f"a{i}" for i in some(60)), "marks": " ".join(f"b{i}." for i in some(60)), "lines": "\n".join(f"c{i}" for i in some(60))}
    own = lambda: " ".join(f"d{i}" for i in some(30))
    rows = [(10 * k + i, f"{own()} {p} {own()}") for k, p in enumerate(passages.values()) for i in range(2)]
    got = {r.doc_id: r.text for r in span_dedup.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, passage in enumerate(passages.values()):
        before, after = dict(rows)[10 * k + 1].split(), got[10 * k + 1].split()
        assert got[10 * k] == dict(rows)[10 * k]
        assert len(set(passage.split()) & set(after)) <= 30 and set(before) - set(passage.split()) <= set(after)


def test_mix_meets_its_targets(docs, empty):
    got = mixing.draws(docs.filter("doc_id <> 9")).collect()  # without the one that is most of its source
    for source in ("a", "b", None):
        rows = [r for r in got if r.source == source]
        taken = sum(r._size * len(r._shards) for r in rows)
        assert rows[0]._target - 40 <= taken <= rows[0]._target and max(len(r._shards) for r in rows) <= 2
    dealt = mixing.split_blocks([50, 3, 0, 20], 5, seed=1)
    assert dealt.sum(axis=0).tolist() == [50, 3, 0, 20] and np.ptp(dealt.sum(axis=1)) <= 1
    assert mixing.mixed(empty).count() == 0
    uses = {r.doc_id: len(r._shards) for r in mixing.draws(docs).collect()}
    mix = mixing.mixed(docs.withColumn("_key", docs.doc_id))
    assert Counter(r.doc_id for r in mix.collect()) == Counter({i: n for i, n in uses.items() if n}) and mix.columns == [*docs.columns, "_key"]


def test_shards_have_near_equal_bytes(docs, empty):
    got = tree_shards.shard(docs.filter("doc_id <> 9"), 4).collect()
    sizes = [sum(r.size for r in got if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) < 0.1 * sum(sizes) / 4
    for s in range(4):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    assert tree_shards.shard(empty, 4).count() == 0


def test_shards_of_one_source_are_as_equal(spark):
    same = spark.range(40_000).selectExpr("id as doc_id", "lpad(id, 92, 'x') as text", "'a' as source", "'en' as lang")
    sizes = [r.bytes for r in tree_shards.shard(same, 2).groupBy("shard").agg({"size": "sum"}).toDF("shard", "bytes").collect()]
    assert len(sizes) == 2 and abs(sizes[0] - sizes[1]) <= 4 * 100


def test_packing_keeps_every_token(docs, empty):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer("word_bpe_49k.json")).encode
    make = lambda rows: packing.pack(packing.tokenize(rows, tokenizer("word_bpe_49k.json"), 1, 512, id_bytes=2), 512)
    got = make(docs).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(got, key=lambda r: r.piece):
        texts[r.doc_id] += np.frombuffer(r.ids, "<u2").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert dict(texts) == {i: encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(TEXTS)}
    for places in map(sorted, sequences.values()):
        assert [p[0] for p in places] == [sum(p[1] for p in places[:i]) for i in range(len(places))] and sum(places[-1]) <= 512
    assert len(sequences) <= 1 + math.ceil(sum(map(len, texts.values())) / 512)
    assert make(empty).count() == 0


def test_pipeline_returns_token_ids(spark, docs):
    import corpus_pipeline

    got = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert got and all(len(r.ids) == 2 * r.length for r in got)


def test_token_counts_equal_the_tokenizer(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    encode = Tokenizer.from_file(path).encode
    for most in (0, 300, 300_000):
        got = token_counts.count_tokens(docs, path, most_common=most).collect()
        assert {r.doc_id: r.n_tokens for r in got} == {i: len(encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    assert token_counts.count_tokens(empty, path).count() == 0


def test_corpus_scores_match_plain_counts(docs, empty):
    words = [(t or "").encode().lower().split() for t in TEXTS]
    one, two = Counter(w for ws in words for w in ws), Counter(p for ws in words for p in zip(ws, ws[1:]))
    total = sum(one.values())
    for r in backoff_scores.score(docs).collect():
        w = words[r.doc_id]
        if not w:
            assert r.score is None
            continue
        pairs = [two[p] / one[p[0]] if two[p] > 1 else 0.4 * one[p[1]] / total for p in zip(w, w[1:])]
        assert math.isclose(r.score, (math.log(one[w[0]] / total) + sum(map(math.log, pairs))) / len(w))
    assert backoff_scores.score(empty).count() == 0


def test_scores_do_not_depend_on_the_words_held_in_memory(spark, docs):
    long = "x" * 70
    # Made-up words: unseen, repeated, and too long for the table.
    odd = spark.createDataFrame([(100, f"{long} w1 {long} w1 rare"), (101, f"rare {long}y rare {long}y zq"), (102, "zq1 zq2 zq3")], "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(odd)
    words = {r.doc_id: (r.text or "").encode().lower().split() for r in rows.collect()}
    one, two = Counter(w for ws in words.values() for w in ws), Counter(p for ws in words.values() for p in zip(ws, ws[1:]))
    total = sum(one.values())
    for size in (0, 150, 200_000):
        got = {r.doc_id: r.score for r in backoff_scores.score(rows, vocabulary_size=size).collect()}
        assert got.keys() == words.keys()
        for i, w in words.items():
            pairs = [two[p] / one[p[0]] if two[p] > 1 else 0.4 * one[p[1]] / total for p in zip(w, w[1:])]
            assert not w and got[i] is None or math.isclose(got[i], (math.log(one[w[0]] / total) + sum(map(math.log, pairs))) / len(w))


def test_graph_finds_most_neighbours(spark):
    vectors = RANDOM.normal(size=(3000, 16)) * RANDOM.uniform(0.5, 2, (3000, 1))
    vectors[100:400] = vectors[100]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]  # made-up faulty vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = defaultdict(list)
    for r in graph_search.nearest(table, table.filter("vec_id % 100 = 0"), 10, shard_rows=1000).collect():
        found[r.query_id].append((r.rank, r.vec_id))
    hits = 0
    for i in range(0, 3000, 100):
        score = vectors @ vectors[i]
        score[i] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -score))[:10]) & {v for _, v in found[i]})
    assert len(found) == 30 and hits >= 0.9 * 300
    assert graph_search.nearest(table.limit(0), table, 10).count() == 0


def test_large_sets_that_differ_too_much_are_not_compared(spark):
    rng = np.random.default_rng(3)
    shared, own = rng.integers(0, 2**62, 400), rng.integers(0, 2**62, (2, 100))

    def pair(n_own: int):
        sets = [np.concatenate([shared, x[:n_own]]) for x in own]
        return tuple((len(s), 0, jaccard_join.parities(s).tolist()) for s in sets)

    kind = "struct<n: long, own: long, parity: array<long>>"
    pairs = spark.createDataFrame([pair(100), pair(45)], f"x {kind}, y {kind}")  # similarities 0.67 and 0.82
    assert [r[0] for r in pairs.select(jaccard_join._may_link("x", "y", 80)).collect()] == [False, True]


def test_shingles_with_the_same_nodes_count_once(spark):
    rows = [(1, [10, 11, 12]), (2, [10, 11, 12]), (3, [12, 13])]
    first = spark.createDataFrame([(node, 9, 0, [0], shingles) for node, shingles in rows], "node long, n long, own long, parity array<long>, first0 array<long>")
    got = sorted((r.shingle, r.node, r.crowd) for r in jaccard_join._entries(first).collect())
    assert got == [(10, 1, 2), (10, 2, 2), (12, 1, 3), (12, 2, 3), (12, 3, 3)]
