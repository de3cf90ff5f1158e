"""Golden values on a small funnel that fires every rule (values worked out by hand)."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest

from funnelscope.operators import aggregates as agg
from funnelscope.operators import anomalies as anom
from funnelscope.operators import insights, rows, trends
from funnelscope.plans import report
from tests.conftest import by, feed_df, golden_rows

D = dt.date.fromisoformat
approx = pytest.approx


def test_row_rates_guard_zero_denominators(golden):
    r = rows.row_unit_economics(rows.row_stage_rates(golden))
    social4 = [x for x in r.collect() if x.channel == "Social" and x.week == D("2025-03-24")][0]
    assert social4.purchase_rate is None and social4.aov is None and social4.roas == 0.0
    direct = [x for x in r.collect() if x.channel == "Direct"]
    assert all(x.roas is None for x in direct)


def test_period_kpis(golden):
    k = agg.period_kpis(golden).first()
    assert k.revenue == Decimal("52500") and k.ad_spend == Decimal("15700")
    assert k.cvr == approx(0.041824, abs=1e-6)
    assert k.blended_roas == approx(3.343949, abs=1e-6)


def test_funnel_stages_and_leak(golden):
    s = [r.total for r in agg.funnel_stages(golden).orderBy("stage_no").collect()]
    assert s == [15900, 11540, 3030, 1530, 665]
    leak = agg.biggest_leak(golden).first()
    assert (leak.step_no, leak.lost) == (2, 8510)
    drops = agg.funnel_dropoff(golden).collect()
    assert sum(r.lost for r in drops) == 15900 - 665


def test_channel_roas_definitions_differ(golden):
    perf = by(agg.channel_performance(golden), "channel")
    assert perf["Affiliate"].roas == 12.0 and perf["Direct"].roas is None
    assert perf["Newsletter"].roas == 20.0 and perf["Search"].roas == 2.2 and perf["Social"].roas == 1.6
    paid = by(agg.paid_channel_roas(golden), "channel")
    assert paid["Newsletter"].roas == 16.0 and paid["Search"].roas == approx(2.166667, abs=1e-6)
    assert paid["Social"].roas == 1.625 and "Direct" not in paid


def test_weekly_totals_and_revenue_change(golden):
    wk = trends.weekly_totals(golden).orderBy("week").collect()
    assert [int(r.revenue) for r in wk] == [15200, 14900, 11000, 11400]
    assert [round(r.roas, 6) for r in wk] == [5.241379, 5.321429, 2.75, 1.9]
    assert trends.revenue_change(golden).first().rev_change == -0.25


def test_matrices(golden):
    rev = by(trends.revenue_matrix(golden), "channel", "week")
    assert [int(rev[("Direct", D(w))].revenue) for w in ("2025-03-03", "2025-03-10", "2025-03-17", "2025-03-24")] \
        == [1000, 1000, 0, 1000]
    roas = by(trends.roas_matrix(golden), "channel", "week")
    assert [roas[("Newsletter", D(w))].roas for w in ("2025-03-03", "2025-03-10", "2025-03-17", "2025-03-24")] \
        == [20.0, None, 15.0, 15.0]
    assert not any(c == "Direct" for c, _ in roas)
    series = by(trends.roas_series(golden), "channel")["Newsletter"]
    assert series.series == [20.0, None, 15.0, 15.0] and len(series.weeks) == 4


def test_anomalies(golden):
    flags = anom.anomalies(golden).orderBy("seq").collect()
    got = [(r.rule, r.week, r.channel) for r in flags]
    assert got == [
        ("revenue_drop", D("2025-03-17"), None),
        ("cvr_drop", D("2025-03-17"), None),
        ("roas_floor", D("2025-03-24"), None),
        ("traffic_collapse", None, "Social"),
    ]
    assert flags[0].value == approx(-0.261745, abs=1e-6) and flags[1].value == approx(-0.298246, abs=1e-6)
    assert flags[2].value == approx(1.9)
    actions = anom.anomaly_actions(anom.anomalies(golden)).collect()
    assert len({a.action for a in actions}) == 4


def test_first_week_only_is_all_clear(spark):
    one = feed_df(spark, golden_rows(weeks={"2025-03-03"}))
    flags = anom.anomalies(one).collect()
    assert [(r.seq, r.rule) for r in flags] == [(1, "all_clear")]
    assert trends.revenue_change(one).count() == 0
    assert insights.period_snapshot(one).count() == 0
    assert insights.roas_shift(one).count() == 0


def test_two_weeks_change_is_zero(spark):
    two = feed_df(spark, golden_rows(weeks={"2025-03-03", "2025-03-10"}))
    assert {r.roas_change for r in insights.roas_shift(two).collect()} == {0.0}
    assert insights.biggest_decliner(two).first().channel == "Affiliate"


def test_three_weeks_share_a_week(spark):
    three = feed_df(spark, golden_rows(weeks={"2025-03-03", "2025-03-10", "2025-03-17"}))
    s = insights.period_slices(three).filter("week = DATE'2025-03-10'").groupBy("period").count().collect()
    assert {r.period for r in s} == {"early", "late"}


def test_gap_week_compares_with_previous_observed(spark):
    gap = feed_df(spark, golden_rows(weeks={"2025-03-03", "2025-03-17", "2025-03-24"}))
    wow = by(trends.week_over_week(gap), "week")
    assert wow[D("2025-03-17")].rev_wow == approx(11000 / 15200 - 1)


def test_revenue_drop_threshold_form(spark):
    rows_ = [feed_row_simple("2025-01-06", 100), feed_row_simple("2025-01-13", 85)]
    assert [r.rule for r in anom.wow_drop_flags(feed_df(spark, rows_)).collect()] == ["revenue_drop"]


def feed_row_simple(week, revenue):
    from tests.conftest import feed_row

    return feed_row(week, "Web", 100, 50, 20, 10, 5, revenue, 10)


def test_social_duplicate_rows_are_summed(spark):
    extra = golden_rows() + [golden_rows(weeks={"2025-03-24"})[-1][:4] + (400, 0, 0, 0, 0, Decimal(0),
                                                                           Decimal(0), 1, dt.datetime(2025, 4, 1))]
    assert anom.traffic_collapse_flags(feed_df(spark, extra)).count() == 0


def test_null_channel_counts_in_totals_only(spark):
    extra = golden_rows() + [golden_rows(weeks={"2025-03-03"})[0][:3] + (None,) + golden_rows()[0][4:]]
    df = feed_df(spark, extra)
    assert int(agg.period_kpis(df).first().revenue) == 52500 + 2400
    assert None not in {r.channel for r in agg.paid_channel_roas(df).collect()}
    assert int(trends.weekly_totals(df).orderBy("week").first().revenue) == 15200 + 2400


def feed_row_ch(channel, revenue, spend):
    from tests.conftest import feed_row

    return feed_row("2025-01-06", channel, 100, 50, 20, 10, 5, revenue, spend)


def test_labels(golden):
    k = {r.metric: r.label for r in report.kpi_labels(golden).collect()}
    assert k == {"revenue": "$52,500", "visitors": "15,900", "purchases": "665", "cvr": "4.18%",
                 "blended_roas": "3.3x"}
    c = by(report.channel_labels(golden), "channel")
    assert c["Newsletter"].roas_label == "16.0x" and c["Direct"].roas_label is None
    assert c["Search"].revenue_label == "$26,000"


def test_incremental_refresh_rebuilds_changed_funnels_only(spark):
    import tempfile

    from funnelscope.plans.report import current_reports, refresh_reports, report_struct

    state = tempfile.mkdtemp(prefix="refresh-")
    old = golden_rows(funnel_id=1) + golden_rows(funnel_id=2)
    first = refresh_reports(spark, feed_df(spark, old), state)
    assert sorted(r.funnel_id for r in first.collect()) == [1, 2]
    # Funnel 2 receives a late delivery; funnel 1 does not.
    late = [r[:11] + (7, dt.datetime(2025, 6, 1)) for r in golden_rows(funnel_id=2, weeks={"2025-03-24"})]
    second = refresh_reports(spark, feed_df(spark, old + late), state)
    assert [r.funnel_id for r in second.collect()] == [2]
    assert refresh_reports(spark, feed_df(spark, old + late), state).count() == 0
    schema = report_struct(feed_df(spark, old)).schema
    cur = {r.funnel_id: json.loads(r.report) for r in current_reports(spark, state, schema).collect()}
    assert cur[1]["totals"]["revenue"] == 52500 and cur[2]["totals"]["revenue"] == 52500 + 11400


def test_brief_mentions_leak_and_first_move(golden):
    from funnelscope.plans.brief import executive_brief

    text = executive_brief(golden).first().brief
    assert "$52,500" in text and "Product Views to Add to Cart" in text and "from Social to Newsletter" in text


def test_scratch_removes_only_its_intermediates(spark, golden):
    import os

    from funnelscope.plans import storage

    out = tempfile.mkdtemp(prefix="sheets-")
    with storage.Scratch(spark) as scratch:
        sheets = report.report_struct(golden, scratch=scratch)
        made = list(scratch.made)
        assert len(made) == 3 and all(os.path.isdir(p.replace("file:", "")) for p in made)
        report.write_reports(sheets, out)
    assert not any(os.path.exists(p.replace("file:", "")) for p in made)
    assert os.path.isdir(out)
