"""Feed resolution, fault profile, label variants, quartiles and the streaming jobs."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from funnelscope.operators import aggregates as agg
from funnelscope.operators import anomalies as anom
from funnelscope.operators import feed as feed_ops
from funnelscope.operators import trends
from funnelscope.streaming import feed_stream
from tests.conftest import feed_df, feed_row, golden_rows

T = dt.datetime(2025, 3, 11, 9, 0)


def same(a, b):
    cols = a.columns
    return a.exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a).count() == 0


def deliveries(spark):
    """Week 1 delivered, retried (copies), then restated with one channel fewer; week 2 delivered once."""
    first = [feed_row("2025-03-03", ch, 100, 50, 20, 10, 5, 500, 50, batch_id=1, loaded_at=T)
             for ch in ("A", "B")]
    retry = list(first)
    restated = [feed_row("2025-03-03", "A", 120, 60, 25, 12, 6, 600, 60, batch_id=2,
                         loaded_at=T + dt.timedelta(days=3))]
    week2 = [feed_row("2025-03-10", "A", 90, 40, 20, 10, 4, 400, 40, batch_id=3, loaded_at=T + dt.timedelta(days=7))]
    return first, retry, restated, week2


def test_current_rows_keep_newest_delivery_once(spark):
    first, retry, restated, week2 = deliveries(spark)
    cur = feed_ops.current_rows(feed_df(spark, first + retry + restated + week2)).collect()
    assert sorted((r.week.day, r.channel, r.batch_id) for r in cur) == [(3, "A", 2), (10, "A", 3)]


def test_merge_in_any_order_gives_same_table(spark):
    first, retry, restated, week2 = deliveries(spark)
    everything = feed_ops.current_rows(feed_df(spark, first + retry + restated + week2))
    step = feed_ops.current_rows(feed_df(spark, restated))
    for part in (week2, first, retry):
        step = feed_ops.merge_deliveries(step, feed_df(spark, part))
    assert same(step, everything)


def test_quality_profile_counts(spark):
    first, retry, restated, week2 = deliveries(spark)
    # A deliberately faulty row made up for the test: no channel, no spend, negative revenue, late.
    odd = feed_row("2025-03-10", None, 0, 5, 1, 1, 1, -3, None, batch_id=3, loaded_at=T + dt.timedelta(days=60))
    p = feed_ops.quality_profile(feed_df(spark, first + retry + restated + week2 + [odd])).first()
    assert (p.n_rows, p.repeated_rows, p.restated_weeks) == (7, 2, 1)
    assert (p.null_channel_rows, p.null_measure_rows, p.negative_rows) == (1, 1, 1)
    assert (p.rising_stage_rows, p.zero_visitor_rows, p.late_rows) == (1, 1, 1)


def test_label_variants(spark):
    # Made-up labels: the same channel written in several spellings, plus another language.
    labels = ["Social", "social", " SOCIAL ", "Ｓｏｃｉａｌ", "Soziale Medien", "Paid  Search", "Paid Search", "Email"]
    rows = [feed_row("2025-03-03", ch, 1, 1, 1, 1, 1, 1, 1) for ch in labels]
    rows.append(feed_row("2025-03-03", "social", 1, 1, 1, 1, 1, 1, 1, funnel_id=2))
    out = {(r.funnel_id, r.channel): r for r in feed_ops.label_variants(feed_df(spark, rows)).collect()}
    assert {c for f, c in out if f == 1} == {"Social", "social", " SOCIAL ", "Ｓｏｃｉａｌ", "Paid  Search", "Paid Search"}
    assert out[(1, "Ｓｏｃｉａｌ")].canonical == "social" and out[(1, "Paid  Search")].canonical == "paid search"
    assert not any(f == 2 for f, _ in out)


def test_benchmark_quartiles_within_rank_tolerance(spark):
    rows = []
    for fid in range(1, 302):
        rows.append(feed_row("2025-03-03", "Social", 10, 5, 2, 1, 1, fid * 7 % 101 + 1, 10, funnel_id=fid))
    df = feed_df(spark, rows)
    values = sorted(r.roas for r in agg.paid_channel_roas(df).collect())
    q = agg.channel_roas_benchmark(df).first()
    n = len(values)
    assert q.n_funnels == n
    for p, got in ((0.25, q.p25), (0.5, q.p50), (0.75, q.p75)):
        target = math.ceil(p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
    assert q.p25 <= q.p50 <= q.p75


def _land(df, folder, name):
    df.write.mode("overwrite").parquet(f"{folder}/arrival={name}")


def test_stream_totals_survive_restart_and_late_rows(spark):
    rows = golden_rows()
    # A late restated delivery for the first week arrives after everything else.
    late = [feed_row("2025-03-03", "Social", 10, 5, 1, 1, 1, 50, 5, batch_id=9, loaded_at=T + dt.timedelta(days=90))]
    work = tempfile.mkdtemp(prefix="stream-")
    land, out, ckpt = f"{work}/land", f"{work}/out", f"{work}/ckpt"
    _land(feed_df(spark, rows[:10]), land, "a")
    feed_stream.start_weekly_totals(feed_stream.delivery_stream(spark, land), out, ckpt, with_alerts=True) \
        .awaitTermination()
    _land(feed_df(spark, rows[10:]), land, "b")
    _land(feed_df(spark, late), land, "c")
    # A new query on the same checkpoint continues where the first stopped.
    feed_stream.start_weekly_totals(feed_stream.delivery_stream(spark, land), out, ckpt, with_alerts=True) \
        .awaitTermination()
    whole = feed_df(spark, rows + late)
    assert same(feed_stream.current_totals(spark, out), trends.weekly_totals(whole))
    batch_alerts = anom.wow_drop_flags(whole).unionByName(anom.roas_floor_flags(whole))
    assert same(feed_stream.current_alerts(spark, out), batch_alerts)


def test_stream_totals_with_snapshots(spark):
    rows = golden_rows()
    work = tempfile.mkdtemp(prefix="snap-")
    land, out, ckpt = f"{work}/land", f"{work}/out", f"{work}/ckpt"
    for i in range(0, len(rows), 4):
        _land(feed_df(spark, rows[i:i + 4]), land, f"{i:03d}")
    stream = feed_stream.delivery_stream(spark, land, files_per_batch=1)
    feed_stream.start_weekly_totals(stream, out, ckpt, with_alerts=True, compact_every=2).awaitTermination()
    assert spark.read.parquet(f"{out}/snapshots").select("batch").distinct().count() >= 2
    whole = feed_df(spark, rows)
    assert same(feed_stream.current_totals(spark, out), trends.weekly_totals(whole))
    assert same(feed_stream.current_alerts(spark, out),
                anom.wow_drop_flags(whole).unionByName(anom.roas_floor_flags(whole)))


def test_money_types_stay_decimal(spark):
    df = feed_df(spark, golden_rows())
    t = trends.weekly_totals(df)
    assert dict(t.dtypes)["revenue"] == "decimal(28,4)"
    assert t.agg(F.sum("revenue")).first()[0] == Decimal("52500.0000")


def test_stream_readers_before_any_arrival(spark):
    out = tempfile.mkdtemp(prefix="empty-")
    assert feed_stream.current_totals(spark, out).count() == 0
    assert feed_stream.current_alerts(spark, out).count() == 0


def test_batches_do_not_grow_with_the_number_of_files(spark, tmp_path):
    rows = [feed_row("2025-03-03", "a", 1, 1, 1, 1, 1, 1, 1, funnel_id=i) for i in range(12)]
    feed_df(spark, rows).repartition(12, "funnel_id").write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/in")
    stream = feed_stream.delivery_stream(spark, f"{tmp_path}/in")
    feed_stream.start_weekly_totals(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint", with_alerts=True).awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out/totals").select("batch").distinct().count() == 1
    assert feed_stream.current_totals(spark, f"{tmp_path}/out").count() == 12
