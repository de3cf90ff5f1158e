"""Visits and credit per channel against plain loops."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from funnelscope.operators import visits

EVENTS = "event_id long, ts timestamp, user_id long, event_type string, value double, props string"


def _chance(steps: dict, removed: str | None = None) -> float:
    """The chance of buying, by following the steps until next to nothing is on its way."""
    on_the_way, bought = {"start": 1.0}, 0.0
    while sum(on_the_way.values()) > 1e-13:
        after = defaultdict(float)
        for place, share in on_the_way.items():
            total = sum(steps[place].values())
            for to, n in steps[place].items():
                if to == "bought":
                    bought += share * n / total
                elif to not in ("lost", removed):
                    after[to] += share * n / total
        on_the_way = after
    return bought


def test_visits_cross_midnight_and_copies_count_once(spark):
    def event(i, minute, kind, props, value=1.0):
        return i, dt.datetime(2025, 1, 5, 23, 0) + dt.timedelta(minutes=minute), 1, kind, value, props

    # Made-up events: one visit from Sunday 23:50 over midnight, and the next after a gap of more than 30 minutes.
    rows = [event(1, 50, "view", '{"k": 7}'), event(2, 80, "purchase", '{"k": 8}', 2.5), event(2, 80, "purchase", '{"k": 8}', 2.5),
            event(3, 111, "purchase", "no json", None), (4, None, 1, "view", 1.0, None), (5, dt.datetime(2025, 1, 5), None, "view", 1.0, None)]
    found = {r.channel: r for r in visits.weekly_funnel(visits.visits(spark.createDataFrame(rows, EVENTS))).collect()}
    assert (found["7"].week, found["7"].visitors, found["7"].product_views, found["7"].purchases, float(found["7"].revenue)) == (dt.date(2024, 12, 30), 1, 1, 1, 2.5)
    assert (found[None].week, found[None].visitors, found[None].purchases, found[None].revenue) == (dt.date(2025, 1, 6), 1, 1, 0)


def test_nothing_bought_and_no_events(spark):
    rows = [(i, dt.datetime(2025, 1, 5, i), 1, "view", 1.0, '{"k": 1}') for i in range(3)]
    r, = visits.channel_attribution(visits.visits(spark.createDataFrame(rows, EVENTS))).collect()
    assert tuple(r) == ("1", 3, 0, None, None)
    assert visits.channel_attribution(visits.visits(spark.createDataFrame([], EVENTS))).count() == 0
