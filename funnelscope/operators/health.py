"""How the funnels of each advertiser are doing, for account managers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.operators.aggregates import biggest_leak
from funnelscope.operators.anomalies import anomalies
from funnelscope.operators.budget import budget_reallocation
from funnelscope.settings import ALL_CLEAR, DEFAULTS, Thresholds

LEAKS = ("leak_views", "leak_cart", "leak_checkout", "leak_purchase")


def account_funnel_health(df: DataFrame, funnels: DataFrame, accounts: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per advertiser: its funnels, how many are flagged, leak most at each step, and have a budget move.

    Funnels that `funnels` does not list are counted under a NULL account_id.
    """
    flagged = anomalies(df, t=t).filter(F.col("rule") != ALL_CLEAR).select("funnel_id").distinct().withColumn("_flag", F.lit(1))
    moves = budget_reallocation(df, t=t).select("funnel_id").distinct().withColumn("_move", F.lit(1))
    owners = funnels.groupBy("funnel_id").agg(F.min("account_id").alias("account_id"))
    names = accounts.groupBy("account_id").agg(F.min("account_name").alias("account_name"))
    each = biggest_leak(df).select("funnel_id", "step_no")
    for side in (flagged, moves, owners):
        each = each.join(side, "funnel_id", "left")
    health = each.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_funnels"),
        F.count("_flag").alias("n_flagged"),
        *[F.count_if(F.col("step_no") == i).alias(name) for i, name in enumerate(LEAKS, 1)],
        F.count("_move").alias("n_with_move"),
    )
    return health.join(names, "account_id", "left").select(
        "account_id", "account_name", "n_funnels", "n_flagged", *LEAKS, "n_with_move")
