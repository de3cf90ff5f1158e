"""Looking back over all funnels: drops that many share, and what reports said at the time."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.exprs import funnel_monday, ratio
from funnelscope.operators.aggregates import totals
from funnelscope.settings import DEFAULTS, MONEY_SUM_TYPE, Thresholds

SEGMENT = ("market", "plan", "channel")
LEAST_PAIRS = 10
REPORT_DAYS = 14


def shared_drops(feed: DataFrame, funnels: DataFrame, accounts: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per week, the broadest mixes of market, plan and channel in which revenue fell in two thirds of the funnels.

    A funnel's channel takes part if it earned something the week before. NULL in market,
    plan or channel stands for all of them. A mix that a broader one explains is left out.
    """
    weekly = totals(feed.filter("channel is not null").withColumn("week", funnel_monday("week")), ["funnel_id", "channel", "week"], ("revenue",))
    in_order = Window.partitionBy("funnel_id", "channel").orderBy("week")
    previous = F.when(F.lag("week").over(in_order) == F.date_sub("week", 7), F.lag("revenue").over(in_order))
    pairs = weekly.withColumn("previous", previous).filter("previous > 0")
    places = funnels.join(accounts.select("account_id", "plan"), "account_id").select("funnel_id", "market", "plan").dropna()
    fell = (ratio("revenue", "previous") - 1.0 < F.lit(t.revenue_drop)).cast("long")
    pairs = pairs.join(places, "funnel_id").select("week", *SEGMENT, fell.alias("fell"))

    counted = pairs.groupBy("week", *SEGMENT).agg(F.count(F.lit(1)).alias("n"), F.sum("fell").alias("fell"))
    fixed = [set(names) for size in range(len(SEGMENT) + 1) for names in combinations(SEGMENT, size)]

    def only(names: set[str]) -> Column:
        return F.struct(*[(F.col(c) if c in names else F.lit(None).cast("string")).alias(c) for c in SEGMENT])

    segments = counted.select("week", "n", "fell", F.explode(F.array(*map(only, fixed))).alias("s")).groupBy("week", "s").agg(
        F.sum("n").alias("n_pairs"), F.sum("fell").alias("n_fell"))
    hit = segments.filter((F.col("n_pairs") >= LEAST_PAIRS) & (3 * F.col("n_fell") >= 2 * F.col("n_pairs"))).select("week", "s.*", "n_pairs", "n_fell")
    # Each hit is looked up under every broader mix; if one of them is hit too, the narrower one goes.
    broader = hit.select("week", F.struct(*SEGMENT).alias("own"), F.explode(F.array(*map(only, fixed))).alias("s")).filter(~F.col("s").eqNullSafe(F.col("own")))
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"h.{c}")) for c in SEGMENT]
    explained = broader.join(hit.select("week", *SEGMENT).alias("h"), [F.col("h.week") == broader["week"], *same], "left_semi")
    explained = explained.select(F.col("week").alias("_week"), F.col("own").alias("_own")).distinct()
    unexplained = [F.col("week") == F.col("_week"), *[F.col(c).eqNullSafe(F.col(f"_own.{c}")) for c in SEGMENT]]
    return hit.join(explained, unexplained, "left_anti").select("week", *SEGMENT, "n_pairs", "n_fell")


def _alerts(now: Column, before: Column, t: Thresholds) -> Column:
    """The weekly rules that fire for one week's totals against those of the week before, in alphabetical order."""
    def change(a: Column, b: Column) -> Column:
        return F.try_divide(a.cast("double"), b.cast("double")) - 1.0

    rules = {
        "cvr_drop": change(ratio(now["purchases"], now["visitors"]), ratio(before["purchases"], before["visitors"])) < t.cvr_drop,
        "revenue_drop": change(now["revenue"], before["revenue"]) < t.revenue_drop,
        "roas_floor": ratio(now["revenue"], now["ad_spend"]) < t.roas_floor,
    }
    return F.array_compact(F.array(*[F.when(fires, F.lit(rule)) for rule, fires in rules.items()]))


def report_hindsight(feed: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per funnel and week, revenue and alerts as its report had them 14 days after the week's date, and as they are today.

    A report knew the deliveries that had arrived: the newest one of each week. A
    funnel's deliveries, a few for each of its weeks, are gathered as an array of their
    totals, in which every week looks up its own figures and those of the latest earlier week.
    """
    delivery = ["funnel_id", "week", "loaded_at", "batch_id"]
    sums = ("revenue", "visitors", "purchases", "ad_spend")
    versions = totals(feed.distinct(), delivery, sums)
    known = F.collect_list(F.struct(*delivery[1:], *sums)).alias("known")
    weeks = versions.groupBy("funnel_id").agg(known).withColumn("week", F.explode(F.array_distinct(F.transform("known", lambda v: v["week"]))))
    made_at = F.date_add("week", REPORT_DAYS).cast("timestamp")

    def newest(earlier: bool, then: bool) -> Column:
        def fits(v: Column) -> Column:
            of_week = v["week"] < F.col("week") if earlier else v["week"] == F.col("week")
            return of_week & (v["loaded_at"] < made_at) if then else of_week

        return F.array_max(F.filter("known", fits))

    found = weeks.select("funnel_id", "week", *[
        newest(earlier, then).alias(f"{side}_{when}") for when, then in (("then", True), ("now", False)) for side, earlier in (("own", False), ("before", True))
    ])
    return found.select(
        "funnel_id", "week",
        *[F.col(f"own_{when}.revenue").cast(MONEY_SUM_TYPE).alias(f"revenue_{when}") for when in ("then", "now")],
        *[_alerts(F.col(f"own_{when}"), F.col(f"before_{when}"), t).alias(f"alerts_{when}") for when in ("then", "now")],
    )
