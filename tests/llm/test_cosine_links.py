"""Near copies among vectors against a comparison of all pairs, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from funnelscope.llm import cosine_links

DDL = "vec_id long, vector array<double>, key string"  # `key`: a clashing name


def brute_force(rows, least):
    usable = {i: v for i, v, _ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    unit = {i: np.array(v) / max(map(abs, v)) for i, v in usable.items()}
    near = {i: set() for i in unit}
    for i, a in unit.items():
        for j, b in unit.items():
            if i != j and len(a) == len(b) and a @ b >= least * np.sqrt((a @ a) * (b @ b)):
                near[i].add(j)
    root = {i: i for i, _, _ in rows}
    for _ in rows:
        root |= {i: min([root[i], *(root[j] for j in near[i])]) for i in near}
    return {i: (len(near.get(i, ())), root[i], root[i] == i and i is not None) for i, _, _ in rows}


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(3)
    found = [None, [], [0.0] * 24, [1.0, None] * 12, [math.nan] * 24, [math.inf] * 24, [1.0], [2.0], [-1.0], [1e200, 1e200], [1e-200, 1e-200]]
    for size in (1, 2, 40):
        center = random.normal(size=24)
        found += [center.tolist()] * 3 + [(center * 3).tolist()]
        found += [(center + random.normal(size=24) * spread).tolist() for spread in np.linspace(0, 0.6, size)]
    found += random.normal(size=(150, 24)).tolist()
    return [(i, v, "x") for i, v in enumerate(found)] + [(None, [1.0, 2.0], "x")]


@pytest.mark.parametrize("own_rows, hashes", [(1024, None), (7, None), (1024, 2)])
def test_near_vectors_are_linked(spark, rows, monkeypatch, own_rows, hashes):
    monkeypatch.setattr(cosine_links, "OWN_ROWS", own_rows)
    monkeypatch.setattr(cosine_links, "ALL_ROWS", 3 * own_rows)
    got = cosine_links.near_vectors(spark.createDataFrame(rows, DDL), 0.9, hashes).collect()
    want = brute_force(rows, 0.9)
    assert len(got) == len(rows)
    assert all(r.n_links <= want[r.vec_id][0] for r in got)
    assert sum(r.n_links for r in got) >= 0.97 * sum(n for n, _, _ in want.values())
    assert sum((r.component_id, r.kept) == want[r.vec_id][1:] for r in got) >= 0.97 * len(rows)
    if hashes is None:
        assert {r.vec_id: r.n_links for r in got if r.vec_id is None or r.vec_id < 11} == {i: want[i][0] for i in [None, *range(11)]}


def test_no_vectors(spark):
    assert cosine_links.near_vectors(spark.createDataFrame([], DDL)).count() == 0


def test_recall_at_the_threshold():
    random = np.random.default_rng(4)
    a = random.normal(size=(2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = random.normal(size=a.shape)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.9 * a + math.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1, keepdims=True)
    for hashes in (1, 2, 3):
        x, y = cosine_links.buckets(a, hashes), cosine_links.buckets(b, hashes)
        assert (cosine_links._first_shared(x, y) != cosine_links.NONE).mean() > 0.97
