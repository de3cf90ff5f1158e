"""Ad platform figures per campaign, and the weakest ads of channels that lost revenue.

The ad table has one row per ad and week. A retried delivery repeats identical
rows, which count once. Its revenue is what the platforms attribute to an ad
and does not add up to the revenue of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.exprs import paid_ratio, ratio, sum_long, sum_money
from funnelscope.operators.aggregates import totals
from funnelscope.operators.anomalies import wow_drop_flags
from funnelscope.settings import DEFAULTS, Thresholds


def campaign_performance(ads: DataFrame) -> DataFrame:
    """Reach, sales, spend and return of each campaign, next to the return of all campaigns in its channel.

    A renamed campaign stays one row under its latest name. Rows without a
    channel form a group of their own. Returns are NULL without spend.
    """
    name = F.col("campaign_name")
    newest = F.when(name.isNotNull(), F.struct(F.coalesce(-F.unix_date("week"), F.lit(2**31 - 1)), name))
    campaigns = ads.distinct().groupBy("funnel_id", "channel", "campaign_id").agg(
        F.min_by(name, newest).alias("campaign_name"),
        F.count_distinct("ad_id").alias("n_ads"),
        F.min("week").alias("first_week"), F.max("week").alias("last_week"),
        sum_long("impressions"), sum_long("clicks"), sum_long("purchases"), sum_money("revenue"), sum_money("ad_spend"),
    )
    # One row per campaign by now, so a window holds the campaigns of one funnel and channel.
    channel = Window.partitionBy("funnel_id", "channel")
    return campaigns.select(
        "*",
        paid_ratio("revenue", "ad_spend").alias("roas"),
        paid_ratio(F.sum("revenue").over(channel), F.sum("ad_spend").over(channel)).alias("channel_roas"),
    )


def creative_pause_list(feed: DataFrame, ads: DataFrame, t: Thresholds = DEFAULTS, top: int = 2) -> DataFrame:
    """For each week with a revenue drop, its largest channels by revenue and the ad with the lowest return in each.

    Channels without a paid ad that week stay in the list with NULL ad columns.
    """
    drops = wow_drop_flags(feed, t=t).filter("rule = 'revenue_drop'").select("funnel_id", "week")
    sales = totals(feed.filter("channel is not null"), ["funnel_id", "week", "channel"], ("revenue",))
    place = F.row_number().over(Window.partitionBy("funnel_id", "week").orderBy(F.desc("revenue"), "channel"))
    channels = (
        sales.join(drops, ["funnel_id", "week"], "left_semi")
        .withColumn("channel_rank", place.cast("int"))
        .filter(F.col("channel_rank") <= top)
    )
    paid = ads.filter("ad_spend > 0").withColumn("ad_roas", ratio(F.coalesce("revenue", F.lit(0)), "ad_spend"))
    weakest = paid.groupBy("funnel_id", "week", "channel").agg(
        F.min_by(F.struct("ad_id", "campaign_id", "ad_spend", "ad_roas"),
                 F.struct("ad_roas", -F.col("ad_spend"), "ad_id")).alias("ad")
    )
    return channels.join(weakest, ["funnel_id", "week", "channel"], "left").select(
        "funnel_id", "week", "channel_rank", "channel", F.col("revenue").alias("channel_revenue"),
        "ad.ad_id", "ad.campaign_id", "ad.ad_spend", "ad.ad_roas",
    )
