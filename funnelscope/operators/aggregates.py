"""Grouped totals of a funnel table.

A funnel table has key columns (by default `funnel_id`; any list works, so
one job analyses many funnels or uploads at once), a `week` date, a nullable
`channel` label and the seven measures. Every operator here is a plain
partial-plus-final aggregate: Spark combines map-side before the shuffle, so a
key that holds a large share of the rows never lands whole in one task.

Aggregate rates are always ratios of sums, never means of per-row ratios.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.exprs import (
    half_even, is_paid, paid_ratio, pct, ratio, sum_long, sum_money,
)
from funnelscope.settings import DEFAULT_KEYS, MEASURES, MONEY_COLUMNS, STAGE_NAMES, STAGES

Keys = Sequence[str]


def totals(df: DataFrame, group: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """Sum measures per group; NULL measures count as 0, money stays decimal(28,4)."""
    aggs = [sum_money(m) if m in MONEY_COLUMNS else sum_long(m) for m in measures]
    return df.groupBy(*group).agg(*aggs)


def cell_totals(df: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Reduce a funnel table to one row per (keys, week, channel, paid).

    The result has the same columns as a funnel table, so every aggregate
    operator gives the same answer on it as on the raw rows. Splitting by the
    paid flag keeps revenue of unpaid rows out of paid figures. Reports build
    this once and derive all their sections from it.
    """
    return totals(df.withColumn("paid", is_paid()), [*keys, "week", "channel", "paid"])


def period_extent(df: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Distinct week dates and the first and last week per key."""
    weeks = df.select(*keys, "week").distinct()
    return weeks.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
    )


def period_kpis(df: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Period totals with overall conversion and blended return on ad spend.

    Blended ROAS includes revenue of unpaid rows and is 0 when nothing was spent.
    """
    t = totals(df, keys, ("revenue", "visitors", "purchases", "ad_spend"))
    return t.select(
        *keys, "revenue", "visitors", "purchases", "ad_spend",
        ratio("purchases", "visitors").alias("cvr"),
        F.coalesce(paid_ratio("revenue", "ad_spend"), F.lit(0.0)).alias("blended_roas"),
    )


def stage_totals(df: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    return totals(df, keys, STAGES)


def funnel_stages(df: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Five stage totals per key, each as a share of the stage before."""
    t = stage_totals(df, keys)
    rows = [
        F.struct(
            F.lit(i + 1).alias("stage_no"),
            F.lit(name).alias("stage"),
            F.col(stage).alias("total"),
            (F.lit(1.0) if i == 0 else ratio(stage, STAGES[i - 1])).alias("pct_of_previous"),
        )
        for i, (stage, name) in enumerate(zip(STAGES, STAGE_NAMES))
    ]
    return t.select(*keys, F.inline(F.array(*rows)))


def funnel_dropoff(df: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Visitors lost at each adjacent stage step, as a count and a share."""
    t = stage_totals(df, keys)
    rows = [
        F.struct(
            F.lit(i + 1).alias("step_no"),
            F.lit(f"{STAGE_NAMES[i]} → {STAGE_NAMES[i + 1]}").alias("step"),
            F.col(STAGES[i]).alias("from_n"),
            F.col(STAGES[i + 1]).alias("to_n"),
            (F.col(STAGES[i]) - F.col(STAGES[i + 1])).alias("lost"),
            ratio(F.col(STAGES[i]) - F.col(STAGES[i + 1]), STAGES[i]).alias("drop_pct"),
        )
        for i in range(len(STAGES) - 1)
    ]
    return t.select(*keys, F.inline(F.array(*rows)))


def biggest_leak(df: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """The step losing the most visitors in count; the earliest step wins a tie."""
    steps = funnel_dropoff(df, keys)
    best = steps.groupBy(*keys).agg(
        F.max_by(
            F.struct("step_no", "step", "from_n", "to_n", "lost", "drop_pct"),
            F.struct(F.col("lost"), -F.col("step_no")),
        ).alias("b")
    )
    return best.select(*keys, "b.*")


def _labelled(df: DataFrame) -> DataFrame:
    """Rows with a channel label; NULL labels stay in totals but not per channel."""
    return df.filter(F.col("channel").isNotNull())


def channel_cvr(df: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Visitors, purchases and conversion percent per channel label."""
    t = totals(_labelled(df), [*keys, "channel"], ("visitors", "purchases"))
    return t.withColumn("cvr_pct", pct("purchases", "visitors"))


def channel_performance(df: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Per channel over all rows, with display rounding.

    CVR percent and order value to 2 places, ROAS to 1 place and only with
    spend. This ROAS counts revenue of the channel's unpaid weeks.
    """
    t = totals(_labelled(df), [*keys, "channel"], ("visitors", "purchases", "revenue", "ad_spend"))
    return t.select(
        *keys, "channel", "visitors", "purchases", "revenue", "ad_spend",
        half_even(pct("purchases", "visitors"), 2).alias("cvr_pct"),
        half_even(ratio("revenue", "purchases"), 2).alias("aov"),
        half_even(paid_ratio("revenue", "ad_spend"), 1).alias("roas"),
    )


def paid_channel_roas(df: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Return on ad spend per channel over paid rows only, unrounded."""
    paid = _labelled(df).filter(F.col("ad_spend") > 0)
    t = totals(paid, [*keys, "channel"], ("revenue", "ad_spend"))
    return t.withColumn("roas", ratio("revenue", "ad_spend"))


def account_kpis(df: DataFrame, account_names: DataFrame | None = None) -> DataFrame:
    """Period totals per advertiser across all its funnels.

    `account_names` is an optional (account_id, account_name) lookup; it is
    joined after aggregation, so the join side is one row per account.
    """
    t = df.groupBy("account_id").agg(
        F.count_distinct("funnel_id").alias("n_funnels"),
        sum_money("revenue"), sum_long("visitors"), sum_long("purchases"), sum_money("ad_spend"),
    )
    if account_names is not None:
        t = t.join(account_names.select("account_id", "account_name"), "account_id", "left")
    else:
        t = t.withColumn("account_name", F.lit(None).cast("string"))
    return t.select(
        "account_id", "account_name", "n_funnels", "revenue", "visitors", "purchases", "ad_spend",
        ratio("purchases", "visitors").alias("cvr"),
        F.coalesce(paid_ratio("revenue", "ad_spend"), F.lit(0.0)).alias("blended_roas"),
    )


def account_channel_performance(df: DataFrame) -> DataFrame:
    """Per advertiser and exact channel label, across all the advertiser's funnels."""
    t = _labelled(df).groupBy("account_id", "channel").agg(
        F.count_distinct("funnel_id").alias("n_funnels"),
        sum_long("visitors"), sum_long("purchases"), sum_money("revenue"), sum_money("ad_spend"),
    )
    return t.select(
        "account_id", "channel", "n_funnels", "visitors", "purchases", "revenue", "ad_spend",
        pct("purchases", "visitors").alias("cvr_pct"),
        paid_ratio("revenue", "ad_spend").alias("roas"),
    )


def channel_roas_benchmark(df: DataFrame, keys: Keys = DEFAULT_KEYS, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of per-funnel paid ROAS for each channel label.

    percentile_approx keeps a bounded sketch per group and merges sketches
    across partitions, so a label used by every funnel is still a partial
    aggregate. With the default accuracy the rank error is at most n / 10000,
    and every quartile is one of the observed values.
    """
    values = paid_channel_roas(df, keys)
    q = values.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_funnels"),
        F.percentile_approx("roas", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return q.select(
        "channel", "n_funnels",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
    )
