"""Reviews that combine several analyses, against values worked out by hand from the small built funnel."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from funnelscope.operators import aggregates as agg
from funnelscope.operators import anomalies as anom
from funnelscope.operators import campaigns, feed, health, trends
from funnelscope.plans import brief
from tests.conftest import by, feed_df, feed_row, golden_rows

WEEK_3 = dt.date(2025, 3, 17)
ADS = ("ad_id long, campaign_id long, funnel_id long, week date, channel string, campaign_name string, impressions long, "
       "clicks long, purchases long, revenue decimal(18,4), ad_spend decimal(18,4)")


def _ad(spark, rows):
    """`rows`: (ad, campaign, week, channel, name, revenue, spend) of funnel 1, with 100 impressions each."""
    from decimal import Decimal

    money = [(a, c, 1, w, ch, n, 100, 10, 1, None if r is None else Decimal(r), Decimal(s)) for a, c, w, ch, n, r, s in rows]
    return spark.createDataFrame(money, ADS)


def test_pause_list_names_the_weakest_ad(spark, golden):
    ads = _ad(spark, [(1, 7, WEEK_3, "Search", "a", 5, 10), (2, 7, WEEK_3, "Search", "a", 10, 20), (3, 7, WEEK_3, "Search", "a", 0, 0)])
    rows = by(campaigns.creative_pause_list(golden, ads), "week", "channel_rank")
    assert set(rows) == {(WEEK_3, 1), (WEEK_3, 2)}
    assert (rows[WEEK_3, 1].channel, rows[WEEK_3, 1].ad_id, rows[WEEK_3, 1].ad_roas) == ("Search", 2, 0.5)
    assert (rows[WEEK_3, 2].channel, rows[WEEK_3, 2].ad_id) == ("Newsletter", None)


def test_renamed_campaign_is_one_row(spark):
    w1, w2, w3 = (dt.date(2025, 3, d) for d in (3, 10, 17))
    ads = _ad(spark, [(1, 7, w1, "Search", "old", 30, 10), (1, 7, w1, "Search", "old", 30, 10), (2, 7, w2, "Search", "new", None, 10),
                      (1, 7, w3, "Search", None, 10, 0), (3, 8, w1, "Search", "b", 60, 30), (4, 9, w1, None, None, 5, 0)])
    rows = by(campaigns.campaign_performance(ads), "campaign_id")
    r = rows[7]
    assert (r.campaign_name, r.n_ads, r.first_week, r.last_week, r.impressions, r.revenue) == ("new", 2, w1, w3, 300, 40)
    assert (r.roas, r.channel_roas, rows[8].channel_roas) == (2, 2, 2)
    assert (rows[9].channel, rows[9].roas, rows[9].channel_roas) == (None, None, None)


def test_health_counts_each_funnel_once(spark):
    rows = feed_df(spark, golden_rows(1) + golden_rows(2, {"2025-03-03"}))
    funnels = spark.createDataFrame([(1, 10)], "funnel_id long, account_id long")
    accounts = spark.createDataFrame([(10, "Shop ")], "account_id long, account_name string")
    got = by(health.account_funnel_health(rows, funnels, accounts), "account_id")
    assert tuple(got[10]) == (10, "Shop ", 1, 1, 0, 1, 0, 0, 1)
    assert tuple(got[None]) == (None, None, 1, 0, 0, 1, 0, 0, 1)


def test_upload_differences_share_a_week(spark):
    sunday, wednesday, next_sunday = dt.date(2025, 3, 2), dt.date(2025, 3, 5), dt.date(2025, 3, 9)
    mine = feed_df(spark, [feed_row(sunday, "a", 10, 8, 6, 4, 2, 100, 10), feed_row(wednesday, None, 1, None, 0, 0, 0, None, 0)])
    theirs = feed_df(spark, [feed_row("2025-03-03", "a", 9, 8, 6, 4, 2, 90, 10), feed_row(next_sunday, "a", 5, 0, 0, 0, 0, 1, 0),
                             feed_row("2025-03-03", "a", 9, 8, 6, 4, 2, 90, 10, funnel_id=2)])
    rows = by(feed.upload_differences(mine, theirs), "funnel_id", "week")
    assert set(rows) == {(1, dt.date(2025, 3, 3)), (1, dt.date(2025, 3, 10))}
    both, missing = rows[1, dt.date(2025, 3, 3)], rows[1, dt.date(2025, 3, 10)]
    assert (both.side, both.visitors_diff, both.product_views_diff, both.revenue_diff) == ("both", 2, 0, 10)
    assert (missing.side, missing.visitors_diff, missing.revenue_diff) == ("feed", -5, -1)


def test_totals_by_hand(spark, golden):
    k = agg.account_kpis(golden).first()
    assert (k.n_funnels, k.revenue, k.visitors, k.purchases, k.ad_spend) == (1, 52500, 15900, 665, 15700)
    social = by(agg.account_channel_performance(golden), "channel")["Social"]
    assert (social.visitors, social.purchases, social.revenue, social.roas) == (3200, 65, 3900, 1.625)
    assert by(agg.channel_cvr(golden), "channel")["Social"].cvr_pct == 2.03125
    assert [r.channel for r in anom.traffic_collapse_flags(golden, channels=None).collect()] == ["Social"]


def test_fleet_summary_counts_funnels_and_advertisers(spark):
    rows = feed_df(spark, golden_rows(1) + golden_rows(2))
    owners = spark.createDataFrame([(1, 10), (2, 10)], "funnel_id long, account_id long")
    drop = by(anom.fleet_anomaly_summary(anom.anomalies(rows), owners), "rule", "week")["revenue_drop", WEEK_3]
    assert (drop.n_funnels, drop.n_accounts, drop.n_flags) == (2, 1, 2)


def test_restated_week_counts_once(spark):
    old = feed_row("2025-03-03", "a", 10, 8, 6, 4, 2, 100, 10)
    new = feed_row("2025-03-03", "a", 7, 6, 5, 4, 1, 70, 10, batch_id=2, loaded_at=dt.datetime(2025, 4, 1))
    week = trends.weekly_totals(feed.current_rows(feed_df(spark, [old, new, new]))).first()
    assert (week.visitors, week.revenue) == (7, 70)


def test_brief_has_all_parts(spark, golden, tmp_path):
    r = brief.write_briefs(golden, f"{tmp_path}/briefs").first()
    flags = anom.anomalies(golden).orderBy("seq").collect()
    assert [(f.rule, f.week, f.channel) for f in r.flags] == [(f.rule, f.week, f.channel) for f in flags]
    assert r.actions == [anom.ACTIONS[f.rule] for f in flags] and 1 <= len(r.moves) <= 3
    heads = re.findall(r"\*\*(.+?)\*\*", r.brief)
    assert heads == ["The Headline", "What the Data Is Telling Us", "Three Moves for Next Week", "Assumptions & Checks"]
    moves = r.brief.split("**")[6].strip().splitlines()
    assert len(moves) == 3 and all(re.fullmatch(r"- [^→]+ → [^→]*\d[^→]*", m) for m in moves)


def test_brief_of_a_funnel_without_figures(spark):
    empty = feed_df(spark, [feed_row("2025-03-03", None, None, None, None, None, None, None, None)])
    r = brief.executive_brief(empty).first()
    assert (r.flags, r.actions, r.moves) == ([], [], []) and "earned $0" in r.brief
