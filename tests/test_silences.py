"""Alerts for silent funnels: opened while the funnel is silent, closed after it, also across restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from funnelscope.streaming import feed_stream, silence_stream
from tests.conftest import feed_df, feed_row


def _row(funnel: int, day: int, week: int):
    at = dt.datetime(2025, 1, 1) + dt.timedelta(days=day)
    return feed_row(dt.date(2025, 1, 6) + dt.timedelta(days=7 * week), "a", 1, 1, 1, 1, 1, 1, 1, funnel_id=funnel, loaded_at=at)


def test_alert_opens_while_silent_and_closes_later(spark, tmp_path):
    def arrive(number, rows):
        feed_df(spark, rows).write.parquet(f"{tmp_path}/in/arrival={number}")
        stream = feed_stream.delivery_stream(spark, f"{tmp_path}/in")
        silence_stream.start_silence_alerts(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
        found = silence_stream.silences(spark, f"{tmp_path}/out").orderBy("funnel_id", "silent_since").collect()
        return [(r.funnel_id, (r.silent_since - dt.datetime(2025, 1, 1)).days, r.resumed_at and (r.resumed_at - dt.datetime(2025, 1, 1)).days, r.last_week) for r in found]

    week = [dt.date(2025, 1, 6) + dt.timedelta(days=7 * i) for i in range(9)]
    assert arrive(1, [_row(1, 0, 1), _row(1, 0, 1), _row(1, 1, 0), _row(2, 10, 0)]) == []
    assert arrive(2, [_row(2, 15, 1)]) == []  # 14 days after the last delivery of funnel 1, not more
    assert arrive(3, [_row(2, 16, 2)]) == [(1, 1, None, week[1])]
    assert arrive(4, [_row(2, 20, 3)]) == [(1, 1, None, week[1])]
    assert arrive(5, [_row(1, 25, 0), _row(1, 40, 5), _row(2, 41, 3)]) == [(1, 1, 25, week[1]), (1, 25, 40, week[1]), (2, 20, 41, week[3])]


def test_files_of_one_arrival_are_in_no_order(spark, tmp_path):
    for day in (0, 110, 10, 100, 20, 90, 30, 80, 40, 70, 50, 60):  # a delivery every ten days, one file each
        feed_df(spark, [_row(1, day, 0)]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    stream = feed_stream.delivery_stream(spark, f"{tmp_path}/in")
    silence_stream.start_silence_alerts(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    assert silence_stream.silences(spark, f"{tmp_path}/out").count() == 0


def test_silence_counts_to_the_microsecond_without_python_workers(spark, tmp_path):
    rows = [_row(1, 0, 0), _row(2, 14, 0), _row(3, 14, 0)]
    deliveries = feed_df(spark, rows).withColumn("loaded_at", F.expr("loaded_at + if(funnel_id = 2, INTERVAL 1 MICROSECOND, INTERVAL 0 MICROSECOND)"))
    deliveries.write.parquet(f"{tmp_path}/in")
    query = silence_stream.start_silence_alerts(feed_stream.delivery_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    assert [(r.funnel_id, r.resumed_at) for r in silence_stream.silences(spark, f"{tmp_path}/out").collect()] == [(1, None)]
    known = spark.range(0).selectExpr("id AS funnel_id", "id AS silent_since", "int(id) AS last_week", "false AS alerted")
    plan = silence_stream.gaps(deliveries, known)._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
