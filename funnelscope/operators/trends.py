"""Weekly series: trends, week-over-week change, grids and week-labelled arrays.

Each distinct week date is its own week; nothing is snapped to a calendar or
filled in. Windows run over weekly aggregates (one row per key and week), never
over raw rows, so a window partition is bounded by the number of weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.exprs import half_even, ratio
from funnelscope.operators.aggregates import Keys, totals
from funnelscope.settings import DEFAULT_KEYS


def revenue_trend(df: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Weekly revenue per channel label; absent pairs stay absent."""
    return totals(df.filter(F.col("channel").isNotNull()), [*keys, "week", "channel"], ("revenue",))


def roas_trend(df: DataFrame, keys: Keys = DEFAULT_KEYS, floor: float = 2.0) -> DataFrame:
    """Weekly ROAS per channel over paid rows, with a below-floor flag."""
    paid = df.filter(F.col("channel").isNotNull() & (F.col("ad_spend") > 0))
    t = totals(paid, [*keys, "week", "channel"], ("revenue", "ad_spend"))
    roas = ratio("revenue", "ad_spend")
    return t.withColumn("roas", roas).withColumn("below_floor", F.col("roas") < F.lit(floor))


def weekly_totals(df: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Totals over all channels per key and week, with conversion and blended ROAS."""
    t = totals(df, [*keys, "week"], ("revenue", "visitors", "purchases", "ad_spend"))
    return t.select(
        *keys, "week", "revenue", "visitors", "purchases", "ad_spend",
        ratio("purchases", "visitors").alias("cvr"),
        ratio("revenue", "ad_spend").alias("roas"),
    )


def _change(cur: str, window: Window):
    """current / previous - 1 in double; NULL without a usable previous value."""
    return F.try_divide(F.col(cur).cast("double"), F.lag(F.col(cur).cast("double")).over(window)) - 1.0


def week_over_week(df: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Weekly totals with change against the previous observed week (no gap filling)."""
    w = Window.partitionBy(*keys).orderBy("week")
    return weekly_totals(df, keys).select(
        "*",
        _change("revenue", w).alias("rev_wow"),
        _change("cvr", w).alias("cvr_wow"),
        _change("visitors", w).alias("visitors_wow"),
    )


def revenue_change(df: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Relative revenue change from the first to the last week; needs two weeks."""
    wk = weekly_totals(df, keys)
    ends = wk.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("revenue", "week").alias("first_rev"),
        F.max_by("revenue", "week").alias("last_rev"),
    ).filter(F.col("_n") >= 2)
    return ends.select(
        *keys, "first_rev", "last_rev",
        ratio(F.col("last_rev") - F.col("first_rev"), "first_rev").alias("rev_change"),
    )


def _week_list(weeks: DataFrame, keys: Keys) -> DataFrame:
    """One row per key with its sorted distinct weeks as an array."""
    return weeks.groupBy(*keys).agg(F.array_sort(F.collect_set("week")).alias("weeks"))


def _series(cells: DataFrame, weeks: DataFrame, keys: Keys, value: str, fill) -> DataFrame:
    """Week-labelled series per (key, channel) from sparse cells.

    Each channel's cells become a week -> value map that is looked up along
    the key's shared week list; the grid is never materialised by a join.
    """
    sparse = cells.groupBy(*keys, "channel").agg(
        F.map_from_entries(F.collect_list(F.struct("week", F.col(value).cast("double")))).alias("_m")
    )
    joined = sparse.join(_week_list(weeks, keys), list(keys), "inner")
    series = F.transform("weeks", lambda w: F.coalesce(F.element_at("_m", w), fill))
    return joined.select(*keys, "channel", "weeks", series.alias("series"))


def revenue_series(df: DataFrame, keys: Keys = DEFAULT_KEYS, weeks: DataFrame | None = None) -> DataFrame:
    """Per channel, revenue for every week of the key in week order, zero-filled.

    `weeks` is any table with the key's week dates (default `df`).
    """
    cells = revenue_trend(df, keys)
    weeks = (df if weeks is None else weeks).select(*keys, "week").distinct()
    return _series(cells, weeks, keys, "revenue", F.lit(0.0))


def roas_series(df: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Per paid channel, ROAS to 1 place for every week with a paid row; gaps stay NULL."""
    cells = roas_trend(df, keys).withColumn("roas1", half_even("roas", 1))
    weeks = cells.select(*keys, "week").distinct()
    return _series(cells, weeks, keys, "roas1", F.lit(None).cast("double"))


def _explode_series(series: DataFrame, keys: Keys, value: str) -> DataFrame:
    return series.select(
        *keys, "channel", F.inline(F.arrays_zip(F.col("weeks").alias("week"), F.col("series").alias(value)))
    )


def revenue_matrix(df: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Long form of the week x channel revenue grid, missing cells 0."""
    cells = revenue_trend(df, keys)
    weeks = df.select(*keys, "week").distinct()
    sparse = cells.groupBy(*keys, "channel").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "revenue"))).alias("_m")
    )
    joined = sparse.join(_week_list(weeks, keys), list(keys), "inner")
    zero = F.lit(0).cast("decimal(28,4)")
    return joined.select(
        *keys, "channel", F.explode("weeks").alias("week"), "_m"
    ).select(*keys, "week", "channel", F.coalesce(F.element_at("_m", F.col("week")), zero).alias("revenue"))


def roas_matrix(df: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Long form of the paid week x channel ROAS grid, rounded to 1 place, gaps NULL."""
    out = _explode_series(roas_series(df, keys), keys, "roas")
    return out.select(*keys, "week", "channel", "roas")
