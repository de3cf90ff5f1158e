"""Early/late period comparison: slices, ROAS shift, spend share and scores.

The early slice is a key's first two distinct weeks and the late slice its
last two, over all rows, paid or not. With two or three weeks the slices
share weeks, so slice membership is a small (key, week, period) table joined
to the rows, never a single CASE. That table has at most four rows per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.exprs import average_rank, ratio
from funnelscope.operators.aggregates import Keys, paid_channel_roas, period_extent, totals
from funnelscope.settings import DEFAULT_KEYS


def slice_weeks(df: DataFrame, keys: Keys = DEFAULT_KEYS, n: int = 2) -> DataFrame:
    """(keys, week, period, n_weeks) for the first n ('early') and last n ('late') weeks."""
    weeks = df.select(*keys, "week").distinct()
    k = Window.partitionBy(*keys)
    ranked = weeks.select(
        *keys, "week",
        F.row_number().over(k.orderBy(F.col("week").asc())).alias("_a"),
        F.row_number().over(k.orderBy(F.col("week").desc())).alias("_d"),
        F.count(F.lit(1)).over(k).alias("n_weeks"),
    ).filter((F.col("_a") <= n) | (F.col("_d") <= n))
    labels = F.array_compact(F.array(
        F.when(F.col("_a") <= n, F.lit("early")), F.when(F.col("_d") <= n, F.lit("late"))
    ))
    return ranked.select(*keys, "week", F.explode(labels).alias("period"), "n_weeks")


def period_slices(df: DataFrame, keys: Keys = DEFAULT_KEYS, n: int = 2) -> DataFrame:
    """Rows of the early and late weeks, labelled; a row in both slices appears twice."""
    s = slice_weeks(df, keys, n).drop("n_weeks")
    return df.join(s, [*keys, "week"], "inner").select(*df.columns, "period")


def _paid_slice_totals(df: DataFrame, keys: Keys, n: int) -> DataFrame:
    """Paid revenue and spend per (keys, channel, period) for keys with two weeks or more."""
    s = slice_weeks(df, keys, n).filter(F.col("n_weeks") >= 2).drop("n_weeks")
    paid = df.filter(F.col("channel").isNotNull() & (F.col("ad_spend") > 0))
    return totals(paid.join(s, [*keys, "week"], "inner"), [*keys, "channel", "period"], ("revenue", "ad_spend"))


def roas_shift(df: DataFrame, keys: Keys = DEFAULT_KEYS, n: int = 2) -> DataFrame:
    """Late minus early paid ROAS per channel paid in both slices."""
    t = _paid_slice_totals(df, keys, n)
    early = t.filter(F.col("period") == "early").select(
        *keys, "channel", ratio("revenue", "ad_spend").alias("early_roas"))
    late = t.filter(F.col("period") == "late").select(
        *keys, "channel", ratio("revenue", "ad_spend").alias("late_roas"))
    both = early.join(late, [*keys, "channel"], "inner")
    return both.withColumn("roas_change", F.col("late_roas") - F.col("early_roas"))


def spend_share(df: DataFrame, keys: Keys = DEFAULT_KEYS, n: int = 2) -> DataFrame:
    """Each paid channel's ROAS and share of paid spend in the late slice."""
    late = _paid_slice_totals(df, keys, n).filter(F.col("period") == "late")
    funnel_spend = F.sum("ad_spend").over(Window.partitionBy(*keys))
    return late.select(
        *keys, "channel",
        ratio("revenue", "ad_spend").alias("roas"),
        ratio("ad_spend", funnel_spend).alias("spend_share"),
    )


def underinvestment_score(df: DataFrame, keys: Keys = DEFAULT_KEYS, n: int = 2) -> DataFrame:
    """ROAS rank minus spend-share rank among late paid channels; ties share averaged ranks."""
    s = spend_share(df, keys, n)
    ranked = s.select(
        "*",
        average_rank("roas", keys).alias("roas_rank"),
        average_rank("spend_share", keys).alias("share_rank"),
    )
    return ranked.withColumn("score", F.col("roas_rank") - F.col("share_rank"))


def biggest_decliner(df: DataFrame, keys: Keys = DEFAULT_KEYS, n: int = 2) -> DataFrame:
    """The channel with the smallest ROAS change, even if positive; ties to the smallest label."""
    shift = roas_shift(df, keys, n)
    best = shift.groupBy(*keys).agg(
        F.min_by(F.struct("channel", "early_roas", "late_roas", "roas_change"),
                 F.struct("roas_change", "channel")).alias("b")
    )
    return best.select(*keys, "b.*")


def underinvested_channel(df: DataFrame, keys: Keys = DEFAULT_KEYS, n: int = 2) -> DataFrame:
    """The top-scored late paid channel with its recent and whole-period paid ROAS."""
    scores = underinvestment_score(df, keys, n)
    best = scores.groupBy(*keys).agg(
        F.min_by(F.struct("channel", "score", "roas", "spend_share"),
                 F.struct(-F.col("score"), F.col("channel"))).alias("b")
    ).select(*keys, "b.*")
    period = paid_channel_roas(df, keys).select(*keys, "channel", F.col("roas").alias("period_roas"))
    return best.join(period, [*keys, "channel"], "left").select(
        *keys, "channel", "score",
        F.col("roas").alias("recent_roas"), "period_roas",
        (F.lit(100.0) * F.col("spend_share")).alias("spend_share_pct"),
    )


def period_snapshot(df: DataFrame, keys: Keys = DEFAULT_KEYS, n: int = 2) -> DataFrame:
    """Headline story per key with two weeks or more: revenue change, decliner and hero."""
    from funnelscope.operators.trends import revenue_change

    change = revenue_change(df, keys)
    extent = period_extent(df, keys).select(*keys, "n_weeks")
    dec = biggest_decliner(df, keys, n).select(
        *keys, F.col("channel").alias("decliner"),
        F.col("early_roas").alias("decliner_early_roas"), F.col("late_roas").alias("decliner_late_roas"))
    hero = underinvested_channel(df, keys, n).select(
        *keys, F.col("channel").alias("hero_channel"), F.col("recent_roas").alias("hero_recent_roas"),
        F.col("period_roas").alias("hero_period_roas"), F.col("spend_share_pct").alias("hero_spend_share_pct"))
    out = change.join(extent, list(keys), "inner").join(dec, list(keys), "left").join(hero, list(keys), "left")
    return out.select(
        *keys, "rev_change", "first_rev", "last_rev", "n_weeks",
        F.lit(n).cast("int").alias("recent_window_weeks"),
        "decliner", "decliner_early_roas", "decliner_late_roas",
        "hero_channel", "hero_recent_roas", "hero_period_roas", "hero_spend_share_pct",
    )
