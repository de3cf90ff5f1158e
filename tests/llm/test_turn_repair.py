"""Repaired conversations against a search for the cheapest edits; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from funnelscope.llm import turn_repair

DDL = "conv_id long, turn long, role string, text string, place int"  # `place`: a clashing name
EMPTY = hashlib.sha256(b"").hexdigest()


def cheapest(turns):
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, state, left = heapq.heappop(heap)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(turns) and state in ("", "a"):
            return cost, audit, hashlib.sha256("\n".join(left).encode()).hexdigest()
        following = "assistant" if state == "u" else "user"
        heapq.heappush(heap, (cost + 3, audit + "I", i, following[0], (*left, f"{following}:")))
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state, left))
            if text.strip() and turns[i] not in turns[:i]:
                open_end = 0 if text.strip()[-1] in ".!?" else 3
                heapq.heappush(heap, (cost + 3 + open_end, audit + "R", i + 1, following[0], (*left, f"{following}:{text}")))
                if role[:1] == following[0] or (role[:1] == "s" and state == ""):
                    heapq.heappush(heap, (cost + open_end, audit + "K", i + 1, role[0], (*left, f"{role}:{text}")))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    found = []
    for conv_id, size in enumerate([*range(12), 12, 150]):
        for turn in range(size):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool"])
            text = rng.choice([" ", "", "Yes.", f"Answer {turn}.", f"Question {turn}?\n", f"Cut off {turn}"])
            found += [(conv_id, None if turn == 3 else turn, role, text, 0)] * rng.choice([1, 1, 1, 3])
    return found


@pytest.mark.parametrize("block_bits", [0, 3, 12])
def test_cheapest_repair(spark, rows, monkeypatch, block_bits):
    monkeypatch.setattr(turn_repair, "BLOCK_BITS", block_bits)
    extra = [(50, 1, None, None, 0), (None, 1, "user", "Lost.", 0)]
    turns = spark.createDataFrame(rows + extra, DDL).repartition(5)
    got = {r.conv_id: r for r in turn_repair.summary(spark.range(60).withColumnRenamed("id", "conv_id"), turns).collect()}
    assert len(got) == 60
    for conv_id in {r[0] for r in rows}:
        kept = sorted((r for r in rows if r[0] == conv_id), key=lambda r: (r[1] is not None, r[1] or 0, r[2], r[3]))
        r = got[conv_id]
        assert (r.cost, r.audit, r.repaired_sha256) == cheapest([(role, text) for _, _, role, text, _ in kept])
    assert tuple(got[50])[1:] == (0, 1, 0, 0, 0, 4, "D", EMPTY)
    assert tuple(got[59])[1:] == (0, 0, 0, 0, 0, 0, "", EMPTY)


def test_no_turns(spark):
    turns = spark.createDataFrame([], DDL)
    assert turn_repair.summary(turns, turns).count() == 0
