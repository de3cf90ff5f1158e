"""How revenue responds to ad spend: the best split of a budget, and what past rises brought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.exprs import ratio
from funnelscope.operators.aggregates import Keys, cell_totals, paid_channel_roas, period_extent
from funnelscope.operators.trends import roas_trend
from funnelscope.plans.storage import write_and_read
from funnelscope.settings import DEFAULT_KEYS, DEFAULTS, Thresholds

RESPONSE_RANGE = (0.05, 0.95)
LEAST_POINTS = 3
SPEND_RANGE = (0.8, 1.5)  # of today's spend
HALVINGS = 60
LEAST_WEEKS = 8  # of a quarter
RISE = 1.5
LEVEL = (0.9, 1.1)
PEERS = 5


def _responses(df: DataFrame, keys: Keys, otherwise: float) -> DataFrame:
    """Per channel, by how many percent revenue grows with one percent more spend, as far as its weeks tell."""
    weeks = roas_trend(df, keys).filter("revenue > 0")
    slope = F.regr_slope(F.ln(F.col("revenue").cast("double")), F.ln(F.col("ad_spend").cast("double")))
    known = (F.count(F.lit(1)) >= LEAST_POINTS) & (F.min("ad_spend") < F.max("ad_spend"))
    found = weeks.groupBy(*keys, "channel").agg(F.when(known, slope).alias("slope"))
    within = F.least(F.greatest("slope", F.lit(RESPONSE_RANGE[0])), F.lit(RESPONSE_RANGE[1]))
    return found.select(*keys, "channel", F.when(F.col("slope").isNotNull(), within).otherwise(otherwise).alias("response"))


def _spend_at(level: Column, channel: Column) -> Column:
    """The spend at which a channel's next unit earns exp(level), within its range."""
    share = F.exp((channel["gain"] - level) / (1 - channel["response"]))
    return channel["weekly_spend"] * F.least(F.greatest(share, F.lit(SPEND_RANGE[0])), F.lit(SPEND_RANGE[1]))


def _common_level(channels: Column) -> Column:
    """The logarithm of the marginal return at which the channels together spend what they spend today."""
    today = F.aggregate(channels, F.lit(0.0), lambda total, c: total + c["weekly_spend"])
    gains = F.transform(channels, lambda c: c["gain"])
    around = F.struct((F.array_min(gains) - 1).alias("low"), (F.array_max(gains) + 1).alias("high"))

    def halve(bounds: Column, _: Column) -> Column:
        middle = (bounds["low"] + bounds["high"]) / 2
        too_much = F.aggregate(channels, F.lit(0.0), lambda total, c: total + _spend_at(middle, c)) > today
        return F.struct(F.when(too_much, middle).otherwise(bounds["low"]).alias("low"), F.when(too_much, bounds["high"]).otherwise(middle).alias("high"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), around, halve, lambda bounds: (bounds["low"] + bounds["high"]) / 2)


def best_budget_split(df: DataFrame, keys: Keys = DEFAULT_KEYS, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per key, the split of its weekly ad spend over its paid channels that earns most.

    A channel earns R * (x / S) ** b at spend x, where S and R are its spend and revenue
    a week today. b (`response`) is the slope of its weeks' revenue over spend, both as
    logarithms; with too few different weeks it is the marginal share that budget
    scenarios assume. At the best split all channels have the same marginal return, except
    those that have reached the least or most that a channel may get. That return is found by halving
    its range, over the few channels of a key.
    """
    cells = write_and_read(cell_totals(df, keys), "response_cells")
    a_week = [(F.col(c).cast("double") / F.col("n_weeks")).alias(f"weekly_{name}") for c, name in (("ad_spend", "spend"), ("revenue", "revenue"))]
    paid = paid_channel_roas(cells, keys).filter("revenue > 0").join(period_extent(cells, keys), list(keys)).select(*keys, "channel", *a_week)
    paid = paid.join(_responses(cells, keys, t.marginal_share), [*keys, "channel"])
    paid = paid.withColumn("gain", F.ln(F.col("weekly_revenue") * F.col("response") / F.col("weekly_spend")))
    channels = F.collect_list(F.struct("channel", "weekly_spend", "weekly_revenue", "response", "gain"))
    split = paid.groupBy(*keys).agg(channels.alias("channels")).withColumn("level", _common_level(F.col("channels")))
    out = split.select(*keys, "level", F.explode("channels").alias("c")).withColumn("best_spend", _spend_at(F.col("level"), F.col("c")))
    expected = F.col("c.weekly_revenue") * F.pow(F.col("best_spend") / F.col("c.weekly_spend"), F.col("c.response"))
    return out.select(*keys, "c.channel", "c.weekly_spend", "c.weekly_revenue", "c.response", "best_spend", expected.alias("expected_revenue"))


def _quarters(df: DataFrame) -> DataFrame:
    """Per funnel, channel and quarter, spend and revenue a week next to those of the quarter before."""
    by = ["funnel_id", "channel", "quarter"]
    rows = df.filter("channel is not null").withColumn("quarter", F.trunc("week", "quarter"))
    weeks = F.count_distinct("week")
    found = rows.groupBy(*by).agg(
        weeks.alias("weeks"),
        *[ratio(F.coalesce(F.sum(c), F.lit(0)), weeks).alias(name) for c, name in (("ad_spend", "spend"), ("revenue", "revenue"))],
    )
    found = found.filter(F.col("weeks") >= LEAST_WEEKS).drop("weeks")
    in_order = Window.partitionBy("funnel_id", "channel").orderBy("quarter")
    before = F.when(F.lag("quarter").over(in_order) == F.add_months("quarter", -3), F.lag(F.struct("spend", "revenue")).over(in_order))
    pairs = found.withColumn("before", before).filter("spend > 0 and before.spend > 0 and before.revenue > 0")
    size = F.col("before.revenue") / F.col("before.spend")
    return pairs.select("*", size.alias("roas_before"), (F.col("revenue") / F.col("before.revenue")).alias("growth"))


def _in_line(rises: DataFrame, peers: DataFrame) -> DataFrame:
    """Rises and peers in one order over the whole table, with the number of peer rows up to each.

    Peers with the same return before are one row, with those of the smallest funnel_id: no others can be
    among the nearest. The order is cut into ranges, so a channel that most funnels have spreads over many tasks.
    """
    place = ["channel", "quarter", "roas_before"]
    first = F.row_number().over(Window.partitionBy(*place).orderBy("funnel_id"))
    nearest = peers.withColumn("_n", first).filter(F.col("_n") <= PEERS).groupBy(*place).agg(F.collect_list(F.struct("funnel_id", "growth")).alias("peers"))
    rows = nearest.unionByName(rises.select(*place, "funnel_id"), allowMissingColumns=True)
    rows = rows.repartitionByRange(*place, F.coalesce("funnel_id", F.lit(-(2**63)))).sortWithinPartitions(*place, F.col("funnel_id").asc_nulls_first())
    rows = write_and_read(rows.withColumn("row", F.monotonically_increasing_id()), "rises_and_peers").withColumn("part", F.shiftright("row", 33))
    sizes = rows.groupBy("part").agg(F.count("peers").alias("size"))  # one row per range
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    so_far = F.count("peers").over(Window.partitionBy("part").orderBy("row"))
    return rows.join(sizes.select("part", before.alias("before")), "part").withColumn("number", so_far + F.col("before")).drop("row", "part", "before")


def budget_rise_effect(df: DataFrame) -> DataFrame:
    """For every rise of a channel's ad spend by half or more from one quarter to the next, the extra revenue it brought.

    It is compared with up to five funnels whose spend on the same channel stayed level in
    the same quarter, those nearest in return on ad spend before. Both quarters need eight
    weeks. Without such funnels the effect is NULL.
    """
    pairs = write_and_read(_quarters(df), "quarter_pairs")
    change = F.col("spend") / F.col("before.spend")
    rises = pairs.filter(F.col("spend") >= RISE * F.col("before.spend"))
    line = write_and_read(_in_line(rises, pairs.filter(change.between(*LEVEL))), "numbered_peers")

    key = ["funnel_id", "channel", "quarter"]
    # The nearest peers are among the five rows of peers before a rise and the five after it.
    near = F.explode(F.sequence(F.col("number") - PEERS + 1, F.col("number") + PEERS)).alias("number")
    wanted = line.filter("peers is null").select(*key, F.col("roas_before").alias("own"), near)
    peers = line.filter("peers is not null").select(F.col("channel").alias("_c"), F.col("quarter").alias("_q"), "roas_before", "peers", "number")
    found = wanted.join(peers, "number").filter("channel = _c and quarter = _q")
    distance = F.abs(F.col("roas_before") - F.col("own"))
    found = found.select(*key, distance.alias("distance"), F.explode("peers").alias("peer"))
    nearest = found.groupBy(*key).agg(F.slice(F.array_sort(F.collect_list(F.struct("distance", "peer"))), 1, PEERS).alias("nearest"))
    total = F.aggregate("nearest", F.lit(0.0), lambda s, p: s + p["peer"]["growth"])
    nearest = nearest.select(*key, F.size("nearest").alias("n_peers"), (total / F.size("nearest")).alias("peer_growth"))

    extra_spend = F.col("spend") - F.col("before.spend")
    extra_revenue = (F.col("growth") - F.col("peer_growth")) * F.col("before.revenue")
    return rises.join(nearest, key, "left").select(
        *key, extra_spend.alias("extra_spend"), "growth", F.coalesce("n_peers", F.lit(0)).alias("n_peers"), "peer_growth",
        extra_revenue.alias("extra_revenue"), (extra_revenue / extra_spend).alias("extra_roas"),
    )
