"""Forecasts and level shifts against plain loops over the same weeks."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations
from statistics import median

import numpy as np
import pytest

from funnelscope.operators import series
from funnelscope.operators.feed import current_rows
from tests.conftest import feed_df, feed_row

MONDAY = dt.date(2025, 1, 6)


def _forecast(y: list[float]) -> list[tuple[float, float]]:
    """(forecast, margin) for the next four weeks, by trying every pair of steps."""
    def run(a, b):
        level, trend, states, errors = y[0], 0.0, [(y[0], 0.0)], 0.0
        for value in y[1:]:
            e = value - level - trend
            level, trend = level + trend + a * e, trend + a * b * e
            states.append((level, trend))
            errors += e * e
        return errors, states

    runs = [run(a / 10, b / 10) for a in range(1, 10) for b in range(6)]
    states = min(runs, key=lambda r: r[0])[1]
    out = []
    for h in range(1, 5):
        missed = sorted(abs(y[t + h] - level - h * trend) for t, (level, trend) in enumerate(states[:-h]))
        out.append((states[-1][0] + h * states[-1][1], missed[math.ceil(0.8 * len(missed) - 1e-9) - 1]))
    return out


def test_forecast_follows_a_line_and_needs_eight_weeks(spark):
    rows = [feed_row(MONDAY + dt.timedelta(days=7 * i), "a", 1, 1, 1, 1, 1, 100, 0, funnel_id=f) for f, n in ((1, 8), (2, 7)) for i in range(n)]
    got = series.revenue_forecast(feed_df(spark, rows)).collect()
    assert [(r.funnel_id, r.forecast, r.low, r.high) for r in got] == [(1, 100, 100, 100)] * 4
    assert series.revenue_forecast(feed_df(spark, [])).count() == 0


def _cheapest_cuts(values: list[float]) -> list[int]:
    """Of all ways to cut the series, the one with the least total, fewest segments, earliest cuts."""
    n, y = len(values), [math.log1p(v) for v in values]
    if n < 8:
        return [0]
    price = 4 * max(median((b - a) ** 2 for a, b in zip(y, y[1:])), 1e-4) * math.log(n)
    found = []
    for k in range(n // 4):
        for cuts in combinations(range(4, n - 3), k):
            ends = [0, *cuts, n]
            if all(b - a >= 4 for a, b in zip(ends, ends[1:])):
                total = sum(sum((v - np.mean(y[a:b])) ** 2 for v in y[a:b]) + price for a, b in zip(ends, ends[1:]))
                found.append((total, k, cuts))
    least = min(found)[0]
    return [0, *min(f[1:] for f in found if f[0] <= least + 1e-9)[1]]


def test_segments_are_the_cheapest_of_all():
    random = np.random.default_rng(5)
    tried = [[3.0] * 16, [0.0] * 8 + [9.0] * 8, [1.0] * 7]
    for n in (8, 11, 14, 17):
        for _ in range(12):
            levels = np.repeat(random.choice([0, 5, 50, 400], 5), 4)[:n]
            tried.append((levels * random.uniform(0.8, 1.25, n)).round().tolist())
    for values in tried:
        assert series.segment_starts(np.array(values)) == _cheapest_cuts(values)
