"""Display labels, the per-funnel JSON fact sheet and its incremental refresh.

The fact sheet is assembled from the operator outputs: each section becomes
rows of (key, struct), the rows of all sections are unioned, and one grouping
per key collects them into the document. Every section is bounded by
weeks x channels of one funnel, not by its row count, so a very large funnel
still yields a small document. All sections derive from one cell-level
aggregate of the input, written once to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from funnelscope.functions.exprs import (
    fixed, grouped_whole, half_even, money_label, paid_ratio, pct, ratio, sum_long, sum_money,
)
from funnelscope.operators.aggregates import (
    Keys, cell_totals, channel_performance, paid_channel_roas, period_kpis, totals,
)
from funnelscope.operators.anomalies import FLAG_COLUMNS, traffic_collapse_flags, weekly_rule_flags
from funnelscope.operators.budget import budget_reallocation
from funnelscope.operators.trends import revenue_series, roas_series
from funnelscope.plans.storage import Scratch, has_files, write_and_read
from funnelscope.settings import ALL_CLEAR, DEFAULT_KEYS, DEFAULTS, RULE_ORDER, STAGE_NAMES, STAGES, Thresholds

NOTES = (
    "period_aggregate_roas in by_channel divides all of a channel's revenue by its spend, "
    "including revenue from weeks without spend. roas_trend_by_channel and the budget "
    "opportunities use paid rows only (ad_spend > 0). Budget gains are rough weekly estimates "
    "from a marginal return assumption, not forecasts; test a move before scaling it."
)


def kpi_labels(df: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """The five period totals as display strings, one row per metric."""
    k = period_kpis(df, keys)
    rows = [
        ("revenue", money_label("revenue")),
        ("visitors", grouped_whole("visitors")),
        ("purchases", grouped_whole("purchases")),
        ("cvr", F.concat(fixed(F.col("cvr") * 100.0, 2), F.lit("%"))),
        ("blended_roas", F.concat(fixed("blended_roas", 1), F.lit("x"))),
    ]
    arr = F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("label")) for m, v in rows])
    return k.select(*keys, F.inline(arr))


def channel_labels(df: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Revenue, conversion and paid ROAS of each channel as display strings."""
    perf = channel_performance(df, keys)
    paid = paid_channel_roas(df, keys).select(*keys, "channel", F.col("roas").alias("paid_roas"))
    j = perf.join(paid, [*keys, "channel"], "left")
    return j.select(
        *keys, "channel",
        money_label("revenue").alias("revenue_label"),
        F.concat(fixed(pct("purchases", "visitors"), 1), F.lit("%")).alias("cvr_label"),
        F.concat(fixed("paid_roas", 1), F.lit("x")).alias("roas_label"),
    )


def report_struct(df: DataFrame, keys: Keys = DEFAULT_KEYS, t: Thresholds = DEFAULTS,
                  spine: DataFrame | None = None, scratch: Scratch | None = None) -> DataFrame:
    """One row per key with the fact sheet as a nested struct column `report`.

    The source is scanned and shuffled once, into a cell aggregate per
    (key, week, channel, paid) written to the shared folder. Two much smaller
    levels are written from it, per (key, week) and per (key, channel, paid),
    and each section reads the smallest level that has its columns: only the
    week x channel series and the collapse rule read the cells again.

    Sections are not joined: each becomes rows of (key, one struct column),
    the rows are unioned and one grouping per key assembles the document.
    With a `scratch` scope the written levels are removed when it ends, so
    the result must be written before then.
    """
    cells = write_and_read(cell_totals(df, keys), "report_cells", scratch)
    weekly = write_and_read(totals(cells, [*keys, "week"]), "report_weekly", scratch)
    chan = write_and_read(totals(cells.filter(F.col("channel").isNotNull()), [*keys, "channel", "paid"]),
                          "report_channels", scratch)

    # Extent, totals and the biggest leak from one aggregation of the weekly level.
    summary = weekly.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_weeks"), F.min("week").alias("first_week"), F.max("week").alias("last_week"),
        *[sum_long(s) for s in STAGES], sum_money("revenue"), sum_money("ad_spend"),
    )
    steps = F.array(*[
        F.struct((F.col(STAGES[i]) - F.col(STAGES[i + 1])).alias("lost"), F.lit(-(i + 1)).alias("neg_step"),
                 F.lit(f"{STAGE_NAMES[i]} → {STAGE_NAMES[i + 1]}").alias("step"),
                 ratio(F.col(STAGES[i]) - F.col(STAGES[i + 1]), STAGES[i]).alias("drop_pct"))
        for i in range(len(STAGES) - 1)
    ])
    leak = F.array_max(steps)
    head = summary.select(*keys, F.struct(
        "n_weeks", "first_week", "last_week",
        F.struct(
            F.bround("revenue", 0).cast("decimal(28,0)").alias("revenue"),
            F.bround("ad_spend", 0).cast("decimal(28,0)").alias("total_ad_spend"),
            F.col("visitors"), F.col("purchases"),
            half_even(ratio("purchases", "visitors") * 100.0, 2).alias("overall_cvr_pct"),
            half_even(F.coalesce(paid_ratio("revenue", "ad_spend"), F.lit(0.0)), 1).alias("blended_roas"),
        ).alias("totals"),
        F.struct(leak["step"].alias("step"), half_even(leak["drop_pct"] * 100.0, 1).alias("drop_pct")).alias(
            "funnel_leak"),
    ).alias("_head"))

    order = F.create_map(*[x for i, r in enumerate(RULE_ORDER) for x in (F.lit(r), F.lit(i))])
    flags = weekly_rule_flags(weekly, keys, t).unionByName(
        traffic_collapse_flags(cells, keys, t, t.watched_channels, weeks=weekly).select(*keys, *FLAG_COLUMNS))
    flag_items = flags.select(*keys, F.struct(
        F.col("week").isNull().alias("_late"), F.col("week").alias("_w"), order[F.col("rule")].alias("_o"),
        F.col("channel").alias("_c"), F.struct(*FLAG_COLUMNS).alias("v"),
    ).alias("_flag"))
    chan_items = channel_performance(chan, keys).select(*keys, F.struct(
        "channel", "visitors", "purchases", "revenue", "ad_spend", "cvr_pct",
        F.col("roas").alias("period_aggregate_roas")).alias("_chan"))

    def entries(series: DataFrame, name: str) -> DataFrame:
        return series.select(*keys, F.struct(
            F.col("channel"), F.struct(F.col("weeks"), F.col("series").alias("values"))).alias(name))

    rev_items = entries(revenue_series(cells, keys, weeks=weekly), "_rev")
    roas_items = entries(roas_series(cells, keys), "_roas")
    move_items = budget_reallocation(chan, keys, t, weeks=weekly).select(*keys, F.struct(
        "seq", "from_channel", "from_roas", "to_channel", "to_roas", "weekly_move", "gain_low", "gain_base",
        "gain_high", "confidence").alias("_move"))

    parts = [head, flag_items, chan_items, rev_items, roas_items, move_items]
    if spine is not None:
        parts.append(spine.select(*keys).distinct())
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    doc = rows.groupBy(*keys).agg(
        F.max("_head").alias("_head"),
        F.array_sort(F.collect_list("_flag")).alias("_flags"),
        F.array_sort(F.collect_list("_chan")).alias("by_channel"),
        F.map_from_entries(F.array_sort(F.collect_list("_rev"))).alias("revenue_trend_by_channel"),
        F.map_from_entries(F.array_sort(F.collect_list("_roas"))).alias("roas_trend_by_channel"),
        F.array_sort(F.collect_list("_move")).alias("budget_opportunities"),
    )
    clear = F.array(F.struct(
        F.lit(ALL_CLEAR).alias("rule"), F.lit(None).cast("date").alias("week"),
        F.lit(None).cast("string").alias("channel"), F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("double").alias("threshold")))
    report = F.struct(
        F.coalesce(F.col("_head.n_weeks"), F.lit(0).cast("bigint")).alias("period_weeks"),
        F.concat(F.date_format("_head.first_week", "yyyy-MM-dd"), F.lit(" to "),
                 F.date_format("_head.last_week", "yyyy-MM-dd")).alias("date_range"),
        F.col("_head.totals").alias("totals"),
        F.col("by_channel"),
        F.col("revenue_trend_by_channel"),
        F.col("roas_trend_by_channel"),
        F.when(F.size("_flags") == 0, clear).otherwise(F.transform("_flags", lambda x: x["v"])).alias("anomalies"),
        F.col("_head.funnel_leak").alias("funnel_leak"),
        F.col("budget_opportunities"),
        F.lit(NOTES).alias("notes"),
    )
    return doc.select(*keys, report.alias("report"))


def report_json(df: DataFrame, keys: Keys = DEFAULT_KEYS, t: Thresholds = DEFAULTS,
                spine: DataFrame | None = None, scratch: Scratch | None = None) -> DataFrame:
    """The fact sheet as one JSON string per key; undefined numbers are JSON null."""
    s = report_struct(df, keys, t, spine, scratch)
    return s.select(*keys, F.to_json("report", {"ignoreNullFields": "false"}).alias("report"))


def write_reports(sheets: DataFrame, out_dir: str) -> None:
    """Write fact sheets as JSON lines: one document per key and line, `{<keys>, "report": {...}}`.

    `sheets` is the output of `report_struct`. Many documents share a file, so
    the folder holds a number of files bounded by the write tasks, not by the
    number of funnels. Undefined numbers are written as JSON null.
    """
    sheets.write.mode("overwrite").option("ignoreNullFields", "false").json(out_dir)


def read_reports(spark: SparkSession, out_dir: str, schema, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Read documents written by `write_reports` back as (keys, report JSON string)."""
    docs = spark.read.schema(schema).json(out_dir)
    return docs.select(*keys, F.to_json("report", {"ignoreNullFields": "false"}).alias("report"))


def refresh_reports(spark: SparkSession, feed: DataFrame, state_dir: str, t: Thresholds = DEFAULTS,
                    since=None) -> DataFrame:
    """Rebuild the fact sheets of funnels that received rows since the stored high-water mark.

    State lives in `state_dir`: `mark` holds the high-water marks of finished
    runs, and `reports/run=<mark>` the documents a run rebuilt. A funnel is
    rebuilt over all its rows, old and new; its current document is the one of
    the newest run that rebuilt it (`current_reports`), so other funnels'
    documents are never rewritten. The run folder is named by the new mark, so
    a run stopped before it recorded its mark is repeated into the same folder
    and nothing is skipped or duplicated. Returns the rebuilt funnels with
    their max_loaded_at and document. An explicit `since` replaces the stored mark.
    """
    state = state_dir.rstrip("/")
    if since is None:
        if has_files(spark, f"{state}/mark"):
            since = spark.read.parquet(f"{state}/mark").agg(F.max("since")).first()[0]
    marks = feed.groupBy("funnel_id").agg(F.max("loaded_at").alias("max_loaded_at"))
    changed = marks if since is None else marks.filter(F.col("max_loaded_at") > F.lit(since))
    changed = changed.checkpoint(eager=True)
    new_mark = changed.agg(F.max("max_loaded_at").alias("since"))
    mark_micros = new_mark.select(F.unix_micros("since")).first()[0]
    if mark_micros is None:
        return changed.withColumn("report", F.lit(None).cast("string")).limit(0)
    rows = feed.join(changed.select("funnel_id"), "funnel_id", "left_semi")
    run_dir = f"{state}/reports/run={mark_micros}"
    with Scratch(spark) as scratch:
        sheets = report_struct(rows, ("funnel_id",), t, scratch=scratch)
        schema = sheets.schema
        write_reports(sheets, run_dir)
    new_mark.write.mode("append").parquet(f"{state}/mark")
    fresh = read_reports(spark, run_dir, schema)
    return fresh.join(changed, "funnel_id", "inner").select("funnel_id", "max_loaded_at", "report")


def current_reports(spark: SparkSession, state_dir: str, schema) -> DataFrame:
    """The newest document of every funnel across all refresh runs."""
    with_run = StructType([*schema.fields, StructField("run", LongType())])
    docs = spark.read.schema(with_run).json(f"{state_dir.rstrip('/')}/reports")
    newest = docs.groupBy("funnel_id").agg(F.max_by("report", "run").alias("report"))
    return newest.select("funnel_id", F.to_json("report", {"ignoreNullFields": "false"}).alias("report"))
