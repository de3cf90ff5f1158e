"""What each stage of the corpus pipeline does to documents made for the test."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline

RANDOM = np.random.default_rng(8)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(n: int) -> str:
    return " ".join(f"w{i}" + ("." if k % 12 == 11 else "") for k, i in enumerate(RANDOM.integers(0, 10**6, n)))


def _table(spark, texts: dict):
    return spark.createDataFrame([(i, t, "en", "ab"[i % 2], None if t is None else len(t)) for i, t in texts.items()], SCHEMA)


def _run(spark, name: str, texts: dict, folder: str = "") -> list:
    out = dict(corpus_pipeline.STAGES)[name](spark, _table(spark, texts), folder)
    assert out.columns == corpus_pipeline.COLUMNS
    return out.collect()


def test_rejected_documents_go(spark, tmp_path):
    texts = {i: _prose(80) for i in range(600)} | {i: " ".join(["<$#*>"] * 60 + [_prose(20)]) for i in range(600, 900)} | {900: "short", 901: None}
    labels = [(i, int(i < 600), 0) for i in range(0, 900)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id for r in _run(spark, "quality rules", texts, str(tmp_path))}
    assert got <= set(range(600)) and len(got) >= 0.97 * 600


def test_one_document_of_near_copies_stays(spark):
    text = _prose(200)
    texts = {3: text, 5: text, 7: text + " end", 8: _prose(200), 9: None, 10: ""}
    got = {r.doc_id: r.text for r in _run(spark, "near copies", texts)}
    assert {3, 8} <= got.keys() and not {5, 7} & got.keys() and got[3] == text


def test_repeated_passage_is_cut_from_later_documents(spark):
    passage, alone = _prose(84), _prose(100)
    texts = {1: f"{_prose(36)} {passage}", 2: f"{_prose(36)} {passage} {_prose(36)}", 3: passage, 4: alone, 5: None}
    got = {r.doc_id: r for r in _run(spark, "repeated passages", texts)}
    assert got[1].text == texts[1] and got[4].text == alone and got[5].text is None
    assert len(got[2].text.split()) <= 72 + 24 and got[2].n_chars == len(got[2].text)
    assert 3 not in got or len(got[3].text.split()) <= 24


def test_mix_repeats_whole_documents(spark):
    texts = {i: _prose(50) for i in range(60)}
    got = _run(spark, "source mix", texts)
    times = Counter(r.doc_id for r in got)
    assert all(r.text == texts[r.doc_id] for r in got) and max(times.values()) == 2 and abs(len(got) - 90) <= 2


@pytest.mark.parametrize("name", ["near copies", "repeated passages", "source mix"])
def test_empty_table(spark, name):
    assert _run(spark, name, {}) == []
