"""From a raw event log to visits, the weekly funnel table, and credit per channel.

A visit is a user's run of events without a long gap. Visits are found day by day:
a user's day needs to know just the last event before it and the visit still open
then, which come from a table with one row per user and day. So a user who holds a
large share of the log is spread over as many tasks as they have active days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.exprs import monday_before
from funnelscope.plans.storage import write_and_read
from funnelscope.settings import MONEY_TYPE

GAP_MICROS = 30 * 60 * 1_000_000
# Event types and the funnel stages that they count for.
EVENT_STAGES = {"view": "product_views", "click": "add_to_cart", "signup": "checkout_starts", "purchase": "purchases"}


def _with_visit_start(events: DataFrame) -> DataFrame:
    """Adds `visit`: the time of the first event of the visit that an event belongs to."""
    by_day = Window.partitionBy("user_id").orderBy("day")
    in_day = Window.partitionBy("user_id", "day").orderBy("at")
    last = events.groupBy("user_id", "day").agg(F.max("at").alias("last"))
    before = last.select("user_id", "day", F.lag("last").over(by_day).alias("before"))
    gap = F.col("at") - F.coalesce(F.lag("at").over(in_day), F.col("before"))
    starts = events.join(before, ["user_id", "day"]).withColumn("start", F.when(gap.isNull() | (gap > GAP_MICROS), F.col("at")))
    starts = write_and_read(starts.drop("before"), "visit_starts")

    latest = starts.groupBy("user_id", "day").agg(F.max("start").alias("latest"))
    earlier = F.last("latest", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    still_open = latest.select("user_id", "day", earlier.alias("still_open"))
    own = F.last("start", ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return starts.withColumn("own", own).join(still_open, ["user_id", "day"]).withColumn("visit", F.coalesce("own", "still_open"))


def visits(events: DataFrame) -> DataFrame:
    """One row per visit: user_id, visit (start in microseconds), week, channel, stage counts and revenue.

    Identical rows count once, and rows without a user or time are left out. A gap of
    more than 30 minutes starts a new visit. Channel and week are those of the first
    event; the channel is the whole number `k` in `props`, or NULL.
    """
    rows = events.filter("user_id is not null and ts is not null").distinct()
    rows = rows.select(
        "user_id", "event_id", "event_type", "value",
        F.to_date("ts").alias("day"),
        F.unix_micros(F.col("ts").cast("timestamp")).alias("at"),
        F.from_json("props", "k bigint")["k"].alias("k"),
    )

    def count(event: str) -> Column:
        return F.count_if(F.coalesce(F.col("event_type") == event, F.lit(False)))

    first = F.min(F.struct("at", F.col("event_id").isNull(), "event_id", F.col("k").isNull(), "k", "day"))
    found = _with_visit_start(rows).groupBy("user_id", "visit").agg(
        first.alias("first"),
        *[count(event).alias(stage) for event, stage in EVENT_STAGES.items()],
        F.sum(F.when(F.col("event_type") == "purchase", F.col("value").cast(MONEY_TYPE))).alias("revenue"),
    )
    week = monday_before(F.col("first.day"))
    return found.select("user_id", "visit", week.alias("week"), F.col("first.k").cast("string").alias("channel"), *EVENT_STAGES.values(), "revenue")


def weekly_funnel(visited: DataFrame) -> DataFrame:
    """The weekly funnel table of the output of `visits`: one row per week and channel, without ad spend."""
    return visited.groupBy("week", "channel").agg(
        F.count(F.lit(1)).alias("visitors"),
        *[F.sum(stage).alias(stage) for stage in EVENT_STAGES.values()],
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_TYPE).alias("revenue"),
        F.lit(0).cast(MONEY_TYPE).alias("ad_spend"),
    )


def path_steps(visited: DataFrame) -> DataFrame:
    """How often paths step from one channel to the next: came_from, channel, ending and n.

    A path is a user's visits up to one with a purchase. `came_from` is NULL for the
    start of a path. Steps that end a path have an `ending`, bought or lost, and no
    `came_from` of their own: they leave `channel`.
    """
    in_order = Window.partitionBy("user_id").orderBy("visit")
    rows = visited.filter("channel is not null").select("user_id", "visit", "channel", (F.col("purchases") > 0).alias("bought"))
    came_from = F.when(~F.lag("bought").over(in_order), F.lag("channel").over(in_order))
    ending = F.when(F.col("bought"), "bought").when(F.lead("visit").over(in_order).isNull(), "lost")
    steps = rows.select(came_from.alias("came_from"), "channel", ending.alias("ending"))
    arrivals = steps.select("came_from", "channel", F.lit(None).cast("string").alias("ending"))
    endings = steps.filter("ending is not null").select(F.lit(None).cast("string").alias("came_from"), "channel", "ending")
    return arrivals.unionByName(endings).groupBy("came_from", "channel", "ending").agg(F.count(F.lit(1)).alias("n"))


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """Credit per channel from counted steps.

    The chance of buying is the chance without a visit to a channel plus that of
    reaching the channel times that of buying from there. Without the channel the second
    part is lost. All of it follows from one inverse, of a row and column per channel.
    """
    names = sorted(steps["channel"].unique())
    place = {name: i for i, name in enumerate(names)}
    to, n, ending = steps["channel"].map(place).to_numpy(), steps["n"].to_numpy(float), steps["ending"]
    between = np.zeros((len(names), len(names)))
    start, bought, lost = (np.zeros(len(names)) for _ in range(3))
    inner = (ending.isna() & steps["came_from"].notna()).to_numpy()
    np.add.at(between, (steps["came_from"][inner].map(place).to_numpy(int), to[inner]), n[inner])
    for total, chosen in ((start, ending.isna().to_numpy() & ~inner), (bought, (ending == "bought").to_numpy()), (lost, (ending == "lost").to_numpy())):
        np.add.at(total, to[chosen], n[chosen])
    leaving = between.sum(axis=1) + bought + lost
    visits_ahead = np.linalg.inv(np.eye(len(names)) - between / leaving[:, None])  # expected visits to each channel from each one
    buys = visits_ahead @ (bought / leaving)
    first = start / start.sum()
    reached = first @ visits_ahead / np.diag(visits_ahead)
    out = pd.DataFrame({"channel": names, "visits": (start + between.sum(axis=0)).astype("int64"), "last_touch": bought.astype("int64")})
    effect = reached * buys / (first @ buys) if bought.any() else np.full(len(names), np.nan)
    out["removal_effect"] = effect
    out["credit"] = bought.sum() * effect / effect.sum()
    return out.astype({"removal_effect": object, "credit": object}).where(out.notna(), None)


def channel_attribution(visited: DataFrame) -> DataFrame:
    """Credit for purchases per channel: visits, last_touch, removal_effect and credit.

    Only counted steps, at most one row for each pair of channels, come together in one task.
    """
    schema = "channel string, visits bigint, last_touch bigint, removal_effect double, credit double"
    return path_steps(visited).groupBy().applyInPandas(removal_effects, schema)
