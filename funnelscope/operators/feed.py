"""Connector feed hygiene: resolving deliveries, profiling faults, spotting split labels.

A delivery is the set of rows sharing a batch_id; a retried delivery repeats
identical rows and a restatement re-sends a funnel-week with a newer
delivery. Resolution keeps, per (funnel, week), only the newest delivery and
counts its identical rows once. It is a pure function of the set of rows,
so deliveries can be merged in any order or in several runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from funnelscope.functions.exprs import funnel_monday
from funnelscope.operators.aggregates import totals
from funnelscope.settings import DEFAULTS, MEASURES, STAGES


def current_rows(feed: DataFrame) -> DataFrame:
    """The feed as it currently stands: newest delivery per funnel-week, copies counted once.

    Rows meet the newest delivery of their funnel-week by funnel and week alone.
    So they are shuffled once: retried copies are already together for the final
    distinct, and so are the cells of later sums. Rows without a funnel, week,
    time or batch belong to no delivery.
    """
    best = feed.groupBy("funnel_id", "week").agg(F.max(F.struct("loaded_at", "batch_id")).alias("_newest"))
    newest = (F.struct("loaded_at", "batch_id") >= F.col("_newest")) & F.col("loaded_at").isNotNull() & F.col("batch_id").isNotNull()
    return feed.join(best.hint("shuffle_hash"), ["funnel_id", "week"]).filter(newest).select(*feed.columns).distinct()


def merge_deliveries(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge newly arrived delivery rows into a resolved feed.

    Only funnel-weeks touched by the new rows are re-resolved; the rest of the
    current table passes through untouched. Because resolution is
    order-independent, merging deliveries one by one or all at once gives
    the same table.
    """
    new_rows = new_rows.select(*current.columns)
    touched = new_rows.select("funnel_id", "week").distinct()
    untouched = current.join(touched, ["funnel_id", "week"], "left_anti")
    redo = current.join(touched, ["funnel_id", "week"], "left_semi").unionByName(new_rows)
    return untouched.unionByName(current_rows(redo))


def upload_differences(uploaded: DataFrame, feed: DataFrame) -> DataFrame:
    """Per funnel and week, what the uploaded rows add up to minus what the feed does.

    Only funnels with uploaded rows are compared. Sources date a week by its
    Sunday, Monday or a day within it, so every date stands for its Sunday to
    Saturday week, named by the Monday. NULL measures and missing sides are 0.
    """
    monday = funnel_monday("week")
    theirs = feed.join(uploaded.select("funnel_id").distinct(), "funnel_id", "left_semi")
    sides = [
        rows.select("funnel_id", monday.alias("week"), F.lit(name).alias("_side"), *[(F.col(m) * sign).alias(m) for m in MEASURES])
        for rows, name, sign in ((uploaded, "upload", 1), (theirs, "feed", -1))
    ]
    per_side = totals(sides[0].unionByName(sides[1]), ["funnel_id", "week", "_side"])
    return per_side.groupBy("funnel_id", "week").agg(
        F.when(F.count(F.lit(1)) == 2, F.lit("both")).otherwise(F.max("_side")).alias("side"),
        *[F.sum(m).cast(per_side.schema[m].dataType).alias(f"{m}_diff") for m in MEASURES],
    )


def quality_profile(feed: DataFrame, t=DEFAULTS) -> DataFrame:
    """Per funnel, counts of repeats, restatements, NULLs, negatives, rising stages, empty and late rows.

    Identical rows are first collapsed to one row with a copy count (a
    map-side combined aggregate, so a large group of copies never reaches one
    task whole); every count is then a weighted sum over distinct rows.
    """
    copies = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_c"))
    any_null = F.lit(False)
    for m in MEASURES:
        any_null = any_null | F.col(m).isNull()
    any_neg = F.lit(False)
    for m in MEASURES:
        any_neg = any_neg | F.coalesce(F.col(m) < 0, F.lit(False))
    rising = F.lit(False)
    for prev, nxt in zip(STAGES, STAGES[1:]):
        rising = rising | F.coalesce(F.col(nxt) > F.col(prev), F.lit(False))
    deadline_micros = (F.unix_date("week").cast("bigint") + 7 + t.late_days) * 86_400_000_000
    late = F.unix_micros("loaded_at") > deadline_micros

    def weighted(cond):
        return F.sum(F.when(cond, F.col("_c")).otherwise(0)).cast("bigint")

    per_funnel = copies.groupBy("funnel_id").agg(
        F.sum("_c").cast("bigint").alias("n_rows"),
        (F.sum("_c") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        weighted(F.col("channel").isNull()).alias("null_channel_rows"),
        weighted(any_null).alias("null_measure_rows"),
        weighted(any_neg).alias("negative_rows"),
        weighted(rising).alias("rising_stage_rows"),
        weighted(F.coalesce(F.col("visitors") == 0, F.lit(False))).alias("zero_visitor_rows"),
        weighted(F.coalesce(late, F.lit(False))).alias("late_rows"),
    )
    batches = copies.select("funnel_id", "week", "batch_id").distinct()
    restated = batches.groupBy("funnel_id", "week").agg(F.count(F.lit(1)).alias("_b")).filter(F.col("_b") > 1)
    restated = restated.groupBy("funnel_id").agg(F.count(F.lit(1)).alias("restated_weeks"))
    out = per_funnel.join(restated, "funnel_id", "left")
    return out.select(
        "funnel_id", "n_rows", "repeated_rows",
        F.coalesce("restated_weeks", F.lit(0)).cast("bigint").alias("restated_weeks"),
        "null_channel_rows", "null_measure_rows", "negative_rows", "rising_stage_rows",
        "zero_visitor_rows", "late_rows",
    )


@F.pandas_udf(StringType())
def canonical_label(labels):
    """NFKC form, outer white space removed, inner runs collapsed to one space, lower case."""
    import unicodedata

    return labels.map(lambda s: None if s is None else " ".join(unicodedata.normalize("NFKC", s).split()).lower())


def label_variants(feed: DataFrame) -> DataFrame:
    """Per funnel, raw channel labels that share a canonical form with another raw label.

    Labels are first reduced to distinct (funnel, label) counts; the Python
    normalisation then runs once per distinct label of the whole feed, not
    per row.
    """
    counts = feed.filter(F.col("channel").isNotNull()).groupBy("funnel_id", "channel").agg(
        F.count(F.lit(1)).alias("n_rows"))
    labels = counts.select("channel").distinct()
    canon = labels.select("channel", canonical_label(F.col("channel")).alias("canonical"))
    j = counts.join(canon, "channel", "inner")
    n_variants = F.count(F.lit(1)).over(Window.partitionBy("funnel_id", "canonical"))
    return j.withColumn("_v", n_variants).filter(F.col("_v") >= 2).select(
        "funnel_id", "channel", "canonical", F.col("n_rows").cast("bigint"))
