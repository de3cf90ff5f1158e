"""Properties on generated funnels, with many ties and repeated rows, against brute force."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from funnelscope.operators import aggregates as agg
from funnelscope.operators import insights, rows
from tests.conftest import feed_df, feed_row

CHANNELS = ["A", "B", "C", "D", "E", "a", " A"]
WEEKS = [dt.date(2025, 1, 6) + dt.timedelta(days=7 * i) for i in range(5)]

# Few distinct values on purpose, so ROAS, shares and orders tie often.
row_strategy = st.tuples(
    st.sampled_from(WEEKS), st.sampled_from(CHANNELS + [None]),
    st.integers(0, 3), st.sampled_from([0, 100, 200, 400]), st.sampled_from([0, 50, 100, 200]),
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def make(spark, spec):
    out = []
    for fid, (week, ch, visitors, revenue, spend) in enumerate(spec):
        out.append(feed_row(week, ch, visitors, visitors, 1, 1, 1, revenue, spend, funnel_id=1 + fid % 2,
                            batch_id=fid % 3))
    return feed_df(spark, out)


def brute_paid_roas(spec, funnel):
    acc = {}
    for i, (week, ch, v, rev, sp) in enumerate(spec):
        if 1 + i % 2 != funnel or ch is None or sp <= 0:
            continue
        r, s = acc.get(ch, (0, 0))
        acc[ch] = (r + rev, s + sp)
    return {ch: (r / s, s) for ch, (r, s) in acc.items()}


@SETTINGS
@given(st.lists(row_strategy, min_size=1, max_size=30))
def test_scores_sum_to_zero_and_ranks_average_ties(spark, spec):
    df = make(spark, spec)
    by_funnel = {}
    for r in insights.underinvestment_score(df).collect():
        by_funnel.setdefault(r.funnel_id, []).append(r)
    for rows_ in by_funnel.values():
        assert abs(sum(r.score for r in rows_)) < 1e-9
        for r in rows_:
            smaller = sum(1 for o in rows_ if o.roas < r.roas)
            equal = sum(1 for o in rows_ if o.roas == r.roas) - 1
            assert r.roas_rank == 1 + smaller + equal / 2


@SETTINGS
@given(st.lists(row_strategy, min_size=1, max_size=40), st.integers(1, 6))
def test_first_rows_equal_full_sort(spark, spec, k):
    df = make(spark, spec)
    order = ["week", "channel", "visitors", "revenue", "ad_spend", "batch_id"]
    got = rows.first_rows(df, ["funnel_id"], order, k).select("funnel_id", "row_no", *order).collect()
    all_rows = df.select("funnel_id", *order).collect()

    def key(r):
        return tuple((v is not None, v) for v in (r[c] for c in order))

    for funnel in (1, 2):
        want = sorted((r for r in all_rows if r.funnel_id == funnel), key=key)[:k]
        have = sorted((r for r in got if r.funnel_id == funnel), key=lambda r: r.row_no)
        assert [key(r) for r in have] == [key(r) for r in want]
        assert [r.row_no for r in have] == list(range(1, len(want) + 1))
