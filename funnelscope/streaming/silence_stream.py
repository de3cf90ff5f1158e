"""Alerts for funnels that stop delivering.

The latest arrival time seen in any funnel is the stream's clock. The last delivery of each funnel is kept
from one micro-batch to the next. When the clock has passed it by more than the allowed time, an open alert
is written, though the funnel itself has sent nothing. Its next delivery writes the same alert again, closed.

Restarts: the checkpoint records which micro-batches are done. One that is repeated after a stop finds the
last deliveries as they were before it and overwrites its own alerts, so none is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelscope.plans.storage import has_files

SILENT_DAYS = 14
SILENT_MICROS = SILENT_DAYS * 86_400_000_000
ALERTS = "funnel_id bigint, silent_since bigint, resumed_at bigint, last_week int"


def gaps(deliveries: DataFrame, known: DataFrame) -> DataFrame:
    """Each funnel's silences that new deliveries end, and its last delivery, which has no resumed_at yet.

    `known` has the last deliveries before these, and whether they have an open alert; times are in microseconds.
    """
    arrivals = deliveries.groupBy("funnel_id", F.unix_micros("loaded_at").alias("silent_since")).agg(
        F.unix_date(F.max("week")).alias("last_week")).withColumn("alerted", F.lit(False))
    rows = arrivals.withColumn("known", F.lit(None).cast("bigint")).unionByName(known.withColumn("known", F.col("silent_since")))
    funnel = Window.partitionBy("funnel_id")
    in_order = funnel.orderBy("silent_since")
    found = rows.select(
        "funnel_id", "silent_since", F.lead("silent_since").over(in_order).alias("resumed_at"),
        F.max("last_week").over(in_order).alias("last_week"), "alerted", F.max("known").over(funnel).alias("known"))
    ended = (F.col("resumed_at") - F.col("silent_since") > SILENT_MICROS) & (F.col("silent_since") >= F.coalesce("known", "silent_since"))
    return found.filter(F.col("resumed_at").isNull() | ended).drop("known")


def start_silence_alerts(deliveries: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that writes alerts under `out_dir`; `deliveries` must arrive in order of loaded_at."""
    out = out_dir.rstrip("/")

    def silent(last: DataFrame) -> Column:
        """Whether the clock has passed a delivery by more than the allowed time."""
        return F.lit(last.agg(F.max("silent_since")).first()[0]).cast("bigint") - F.col("silent_since") > SILENT_MICROS

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Two folders take turns: a batch reads the one before it and replaces the one before that.
        before, after = f"{out}/last/{(batch_id + 1) % 2}", f"{out}/last/{batch_id % 2}"
        known = spark.createDataFrame([], ALERTS)
        if batch_id > 0:
            known = spark.read.schema(ALERTS).parquet(before).filter("resumed_at IS NULL")
        known = known.select("funnel_id", "silent_since", "last_week", silent(known).alias("alerted"))
        gaps(batch, known).write.mode("overwrite").parquet(after)
        found = spark.read.schema(f"{ALERTS}, alerted boolean").parquet(after)
        opened = F.col("resumed_at").isNull() & ~F.col("alerted") & silent(found)
        found.filter(F.col("resumed_at").isNotNull() | opened).drop("alerted").write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id}")

    writer = deliveries.select("funnel_id", "loaded_at", "week").writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def silences(spark: SparkSession, out_dir: str) -> DataFrame:
    """All silences so far: funnel_id, silent_since, resumed_at (NULL while one lasts) and last_week."""
    alerts = f"{out_dir.rstrip('/')}/alerts"
    written = spark.read.schema(ALERTS).parquet(alerts) if has_files(spark, alerts) else spark.createDataFrame([], ALERTS)
    last = written.groupBy("funnel_id", "silent_since").agg(F.max("resumed_at").alias("resumed_at"), F.max("last_week").alias("last_week"))
    times = [F.timestamp_micros(c).alias(c) for c in ("silent_since", "resumed_at")]
    return last.select("funnel_id", *times, F.date_from_unix_date("last_week").alias("last_week"))
