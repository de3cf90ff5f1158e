"""The best split of a budget: right shares, and no better one nearby."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from funnelscope.operators import response
from funnelscope.operators.feed import current_rows
from tests.conftest import feed_df, feed_row


def test_lone_channel_keeps_its_spend(spark):
    rows = [feed_row(dt.date(2025, 1, 6) + dt.timedelta(days=7 * i), "a", 1, 1, 1, 1, 1, 50, 20) for i in range(4)]
    r = response.best_budget_split(feed_df(spark, rows)).first()
    assert (r.response, r.best_spend, r.expected_revenue) == (0.35, pytest.approx(20), pytest.approx(50))
    assert response.best_budget_split(feed_df(spark, [])).count() == 0


def test_equal_peers_go_by_funnel(spark):
    """Funnel 1 doubles its spend; nine others stay level, all with the same return before but different growth."""
    rows = []
    for funnel in range(1, 11):
        for i in range(26):
            later = i >= 13
            spend = 20 if later and funnel == 1 else 10
            revenue = (100 if funnel == 1 else 50 + funnel) if later else 50
            rows.append(feed_row(dt.date(2025, 1, 1) + dt.timedelta(days=7 * i), "a", 1, 1, 1, 1, 1, revenue, spend, funnel_id=funnel))
    r, = response.budget_rise_effect(feed_df(spark, rows)).collect()
    assert (r.funnel_id, r.quarter, r.n_peers, r.growth) == (1, dt.date(2025, 4, 1), 5, pytest.approx(2))
    assert r.peer_growth == pytest.approx(np.mean([(50 + f) / 50 for f in range(2, 7)]))
    assert response.budget_rise_effect(feed_df(spark, [])).count() == 0
