"""Anomaly rules over weekly totals, and the ordered flag list.

Rules emit typed flags `(rule, week, channel, value, threshold)`; text is a
final projection. Comparisons are strict and an undefined value never fires.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.exprs import fixed, ratio
from funnelscope.operators.aggregates import Keys, period_extent, totals
from funnelscope.operators.trends import week_over_week, weekly_totals
from funnelscope.settings import ALL_CLEAR, DEFAULT_KEYS, DEFAULTS, RULE_ORDER, Thresholds

FLAG_COLUMNS = ("rule", "week", "channel", "value", "threshold")


def _flag(rule: str, value, threshold: float):
    return F.struct(
        F.lit(rule).alias("rule"),
        F.col("week").alias("week"),
        F.lit(None).cast("string").alias("channel"),
        value.cast("double").alias("value"),
        F.lit(float(threshold)).alias("threshold"),
    )


def wow_drop_flags(df: DataFrame, keys: Keys = DEFAULT_KEYS, t: Thresholds = DEFAULTS) -> DataFrame:
    """revenue_drop when rev_wow < -15%, cvr_drop when cvr_wow < -10%, per week."""
    wow = week_over_week(df, keys)
    flags = wow.select(
        *keys,
        F.explode(F.array(_flag("revenue_drop", F.col("rev_wow"), t.revenue_drop),
                          _flag("cvr_drop", F.col("cvr_wow"), t.cvr_drop))).alias("f"),
    ).select(*keys, "f.*")
    return flags.filter(F.col("value") < F.col("threshold"))


def weekly_rule_flags(df: DataFrame, keys: Keys = DEFAULT_KEYS, t: Thresholds = DEFAULTS) -> DataFrame:
    """The three weekly rules (revenue drop, CVR drop, ROAS floor) in one pass.

    Weekly totals are computed once and one window over them gives the
    previous week; every rule then fires when its value is below its threshold.
    """
    wow = week_over_week(df, keys)
    flags = wow.select(
        *keys,
        F.explode(F.array(_flag("revenue_drop", F.col("rev_wow"), t.revenue_drop),
                          _flag("cvr_drop", F.col("cvr_wow"), t.cvr_drop),
                          _flag("roas_floor", F.col("roas"), t.roas_floor))).alias("f"),
    ).select(*keys, "f.*")
    return flags.filter(F.col("value") < F.col("threshold"))


def roas_floor_flags(df: DataFrame, keys: Keys = DEFAULT_KEYS, t: Thresholds = DEFAULTS) -> DataFrame:
    """roas_floor when a week's blended ROAS is below the floor; zero-spend weeks never fire."""
    wk = weekly_totals(df, keys).filter(F.col("roas") < F.lit(t.roas_floor))
    return wk.select(*keys, _flag("roas_floor", F.col("roas"), t.roas_floor).alias("f")).select(*keys, "f.*")


def traffic_collapse_flags(df: DataFrame, keys: Keys = DEFAULT_KEYS, t: Thresholds = DEFAULTS,
                           channels: Sequence[str] | None = ("Social",),
                           weeks: DataFrame | None = None) -> DataFrame:
    """Flag a channel whose last-week visitors fell below ratio x its first-week visitors.

    Visitors are summed per week first, and the channel needs two such weeks.
    `channels=None` watches every labelled channel; labels match exactly.
    `weeks` (any table with the key's weeks, default `df`) gives n_weeks.
    """
    rows = df.filter(F.col("channel").isNotNull())
    if channels is not None:
        rows = rows.filter(F.col("channel").isin(list(channels)))
    weekly = totals(rows, [*keys, "channel", "week"], ("visitors",))
    ends = weekly.groupBy(*keys, "channel").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("visitors", "week").alias("first_visitors"),
        F.max_by("visitors", "week").alias("last_visitors"),
    )
    # last < ratio * first, compared exactly in whole numbers: last * 10^4 < first * (ratio * 10^4).
    scale = 10_000
    num = int(round(t.collapse_ratio * scale))
    last_scaled = F.col("last_visitors").cast("decimal(38,0)") * F.lit(scale)
    first_scaled = F.col("first_visitors").cast("decimal(38,0)") * F.lit(num)
    fired = ends.filter((F.col("_n") >= 2) & (last_scaled < first_scaled))
    extent = period_extent(df if weeks is None else weeks, keys).select(*keys, "n_weeks")
    return fired.join(extent, list(keys), "inner").select(
        *keys,
        F.lit("traffic_collapse").alias("rule"),
        F.lit(None).cast("date").alias("week"),
        "channel",
        ratio(F.col("last_visitors") - F.col("first_visitors"), "first_visitors").alias("value"),
        F.lit(float(t.collapse_ratio)).alias("threshold"),
        "first_visitors", "last_visitors", "n_weeks",
    )


def _message(rule, week, channel, value, threshold):
    signed, size = [F.coalesce(F.concat(fixed(v * 100, 1), F.lit("%")), F.lit("an undefined share")) for v in (value, F.abs(value))]
    return (
        F.when(rule == "revenue_drop",
               F.concat(F.lit("Revenue fell "), size, F.lit(" week over week in the week of "),
                        F.date_format(week, "yyyy-MM-dd"), F.lit(".")))
        .when(rule == "cvr_drop",
              F.concat(F.lit("Conversion fell "), size, F.lit(" week over week in the week of "),
                       F.date_format(week, "yyyy-MM-dd"), F.lit(".")))
        .when(rule == "roas_floor",
              F.concat(F.lit("Blended ROAS was "), fixed(value, 2),
                       F.lit("x in the week of "), F.date_format(week, "yyyy-MM-dd"),
                       F.lit(", below the "), fixed(threshold, 1), F.lit("x floor.")))
        .when(rule == "traffic_collapse",
              F.concat(channel, F.lit(" traffic changed "), signed,
                       F.lit(" from its first to its last week.")))
        .otherwise(F.lit("No anomaly rule fired over the period."))
    )


def anomalies(df: DataFrame, keys: Keys = DEFAULT_KEYS, t: Thresholds = DEFAULTS,
              watched: Sequence[str] | None = None, spine: DataFrame | None = None,
              channel_rows: DataFrame | None = None) -> DataFrame:
    """All flags per key in report order, numbered by seq; one all_clear row when none fires.

    Order: weekly flags by week, and revenue, CVR, ROAS within a week; then
    collapse flags by channel. `spine` lists the keys to report on (default:
    the keys present in `df`). `df` may be weekly totals when `channel_rows`
    (rows with a channel) is given for the collapse rule.
    """
    watched = t.watched_channels if watched is None else watched
    order = F.create_map(*[x for i, r in enumerate(RULE_ORDER) for x in (F.lit(r), F.lit(i))])
    weekly = weekly_rule_flags(df, keys, t)
    collapse = traffic_collapse_flags(channel_rows if channel_rows is not None else df, keys, t, watched,
                                      weeks=df).select(*keys, *FLAG_COLUMNS)
    flags = weekly.unionByName(collapse).withColumn("_o", order[F.col("rule")])
    w = Window.partitionBy(*keys).orderBy(
        F.col("week").asc_nulls_last(), "_o", F.col("channel").asc_nulls_first()
    )
    numbered = flags.withColumn("seq", F.row_number().over(w).cast("int")).drop("_o")
    spine = df.select(*keys).distinct() if spine is None else spine.select(*keys).distinct()
    clear = spine.join(numbered.select(*keys).distinct(), list(keys), "left_anti").select(
        *keys, F.lit(1).alias("seq"), F.lit(ALL_CLEAR).alias("rule"), F.lit(None).cast("date").alias("week"),
        F.lit(None).cast("string").alias("channel"), F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("double").alias("threshold"),
    )
    out = numbered.unionByName(clear)
    return out.select(
        *keys, "seq", *FLAG_COLUMNS,
        _message(F.col("rule"), F.col("week"), F.col("channel"), F.col("value"), F.col("threshold")).alias("message"),
    )


# One recommended action per rule, in the team's own wording.
ACTIONS = {
    "revenue_drop": "See which of the largest channels lost revenue that week, and stop their ads that sell least.",
    "cvr_drop": "Find the step where more visitors than usual left, and mend it before buying more traffic.",
    "roas_floor": "Cap spend on the weak paid channels until return on ad spend recovers.",
    "traffic_collapse": "Pause that channel's paid spend and move the budget to stronger channels.",
}


def action_for(rule: Column) -> Column:
    """The recommended action for a rule code."""
    return F.create_map(*[F.lit(x) for pair in ACTIONS.items() for x in pair])[rule]


def anomaly_actions(flags: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """One action per flag of `anomalies`, repeats kept, none for all_clear."""
    return flags.filter(F.col("rule") != ALL_CLEAR).select(
        *keys, "seq", "rule", "week", action_for(F.col("rule")).alias("action")
    )


def fleet_anomaly_summary(flags: DataFrame, owners: DataFrame) -> DataFrame:
    """Funnels, advertisers and flags per (rule, week) across the fleet.

    `owners` maps funnel_id to account_id; it is one row per funnel, far
    smaller than the feed.
    """
    fired = flags.filter(F.col("rule") != ALL_CLEAR).join(owners, "funnel_id", "left")
    return fired.groupBy("rule", "week").agg(
        F.count_distinct("funnel_id").alias("n_funnels"),
        F.count_distinct("account_id").alias("n_accounts"),
        F.count_distinct("funnel_id", "seq").alias("n_flags"),
    )


# Reference SQL (DuckDB) for the flag columns of `anomalies`, without the free-text message.
ANOMALY_FLAGS_SQL = """
WITH t AS (
    SELECT funnel_id, week,
           CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue,
           CAST(coalesce(sum(ad_spend), 0) AS DOUBLE) AS ad_spend,
           CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors,
           CAST(coalesce(sum(purchases), 0) AS BIGINT) AS purchases
    FROM funnel_weeks GROUP BY funnel_id, week
), w AS (
    SELECT *, CASE WHEN visitors <> 0 THEN CAST(purchases AS DOUBLE) / CAST(visitors AS DOUBLE) END AS cvr,
              CASE WHEN ad_spend <> 0 THEN revenue / ad_spend END AS roas
    FROM t
), l AS (
    SELECT *, lag(revenue) OVER (PARTITION BY funnel_id ORDER BY week) AS p_rev,
              lag(cvr) OVER (PARTITION BY funnel_id ORDER BY week) AS p_cvr
    FROM w
), wk AS (
    SELECT funnel_id, week, CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors
    FROM funnel_weeks WHERE channel = 'Social' GROUP BY funnel_id, week
), e AS (
    SELECT funnel_id, count(*) AS n, arg_min(visitors, week) AS f, arg_max(visitors, week) AS la
    FROM wk GROUP BY funnel_id
), flags AS (
    SELECT funnel_id, 0 AS o, 'revenue_drop' AS rule, week, CAST(NULL AS VARCHAR) AS channel,
           revenue / p_rev - 1 AS value, CAST(-0.15 AS DOUBLE) AS threshold
    FROM l WHERE p_rev <> 0 AND revenue / p_rev - 1 < -0.15
    UNION ALL SELECT funnel_id, 1, 'cvr_drop', week, NULL, cvr / p_cvr - 1, CAST(-0.10 AS DOUBLE)
    FROM l WHERE p_cvr <> 0 AND cvr / p_cvr - 1 < -0.10
    UNION ALL SELECT funnel_id, 2, 'roas_floor', week, NULL, roas, CAST(2.0 AS DOUBLE) FROM w WHERE roas < 2
    UNION ALL SELECT funnel_id, 3, 'traffic_collapse', CAST(NULL AS DATE), 'Social',
           CASE WHEN f <> 0 THEN CAST(la - f AS DOUBLE) / CAST(f AS DOUBLE) END, CAST(0.8 AS DOUBLE)
    FROM e WHERE n >= 2 AND la * 5 < f * 4
), numbered AS (
    SELECT funnel_id, CAST(row_number() OVER (PARTITION BY funnel_id ORDER BY week NULLS LAST, o, channel) AS INTEGER)
               AS seq, rule, week, channel, value, threshold
    FROM flags
)
SELECT * FROM numbered
UNION ALL
SELECT DISTINCT funnel_id, 1, 'all_clear', CAST(NULL AS DATE), CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE),
       CAST(NULL AS DOUBLE)
FROM funnel_weeks WHERE funnel_id NOT IN (SELECT funnel_id FROM numbered)
"""
