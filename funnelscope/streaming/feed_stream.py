"""Continuous weekly totals and alerts as connector deliveries arrive.

Deliveries land as Parquet files in a folder; Structured Streaming picks them
up in arrival order. A stateful aggregation keyed by (funnel_id, week) keeps
running totals with no watermark, because a delivery may restate or add to
any week, months late. Each micro-batch emits the (funnel, week) totals it
changed ("update" mode), and `foreachBatch` writes them as a version keyed by
the micro-batch id. The current table is the newest version of each key.

Restarts: the checkpoint records which files and micro-batches are done; a
micro-batch that is replayed after a stop overwrites its own
`batch=<id>` partition, so nothing is lost or counted twice.

Compaction: every few micro-batches the newest totals are written as a
snapshot; readers start from the latest snapshot and apply only the versions
written after it, so a read does not grow with the stream's history.

Alerts: after writing a batch's totals, the funnels it touched are
re-evaluated over their current weekly totals, and their complete alert set
is written as a new version. An alert that no longer holds disappears from
the funnel's newest version; one that starts to hold appears in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelscope.functions.exprs import ratio, sum_long, sum_money
from funnelscope.operators.anomalies import FLAG_COLUMNS, weekly_rule_flags
from funnelscope.plans.storage import has_files
from funnelscope.settings import DEFAULTS, Thresholds
from funnelscope.sources.tables import FEED_SCHEMA

TOTAL_COLUMNS = ("revenue", "visitors", "purchases", "ad_spend")
ALERT_SCHEMA = "funnel_id BIGINT, rule STRING, week DATE, channel STRING, value DOUBLE, threshold DOUBLE"
# Layout of written totals: one row per (funnel, week) and version, partitioned by batch and bucket.
VERSION_SCHEMA = (
    "funnel_id BIGINT, week DATE, revenue DECIMAL(28,4), visitors BIGINT, purchases BIGINT, "
    "ad_spend DECIMAL(28,4), batch INT, bucket INT"
)


def delivery_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Connector rows as a stream over Parquet files landing in `source_dir`.

    Files land directly in the folder or in `key=value` subfolders (for example
    `arrival=<n>/`), which Spark discovers as partitions. A micro-batch takes all
    files that have landed since the last one, so that the number of batches
    does not grow with the number of files, and files of one delivery, which are
    in no order among themselves, stay together. `files_per_batch` limits it.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source_dir)


def running_totals(deliveries: DataFrame) -> DataFrame:
    """Stateful per (funnel, week) sums; every row counts, repeats and restatements included."""
    return deliveries.groupBy("funnel_id", "week").agg(
        sum_money("revenue"), sum_long("visitors"), sum_long("purchases"), sum_money("ad_spend"))


def _versions(path: str) -> str:
    return f"{path.rstrip('/')}/totals"


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}/snapshots"


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("funnel_id"), F.lit(buckets)).cast("int")


def _latest_versions(spark: SparkSession, out_dir: str, only_buckets: list[int] | None = None,
                     before: int | None = None) -> DataFrame:
    """Newest (funnel, week) totals: the latest snapshot plus the versions written after it.

    Versions and snapshots are partitioned by funnel bucket; `only_buckets`
    limits the read to those partitions, and `before` to snapshots of earlier
    batches, so that a repeated batch does not read the snapshot it replaces.
    """

    def pruned(df: DataFrame) -> DataFrame:
        return df if only_buckets is None else df.filter(F.col("bucket").isin(only_buckets))

    versions = spark.createDataFrame([], VERSION_SCHEMA)
    if has_files(spark, _versions(out_dir)):
        versions = pruned(spark.read.schema(VERSION_SCHEMA).parquet(_versions(out_dir)))
    last = None
    if has_files(spark, _snapshots(out_dir)):
        snaps = spark.read.schema(VERSION_SCHEMA).parquet(_snapshots(out_dir))
        snaps = snaps if before is None else snaps.filter(F.col("batch") < before)
        last = snaps.agg(F.max("batch")).first()[0]
    if last is not None:
        base = pruned(snaps.filter(F.col("batch") == last))
        versions = base.unionByName(versions.filter(F.col("batch") > last))
    latest = versions.groupBy("funnel_id", "week").agg(
        F.max_by(F.struct(*TOTAL_COLUMNS, "bucket"), F.col("batch")).alias("t"))
    return latest.select("funnel_id", "week", "t.*")


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Newest version of every (funnel, week) total, with conversion and blended ROAS."""
    return _latest_versions(spark, out_dir).select(
        "funnel_id", "week", *TOTAL_COLUMNS,
        ratio("purchases", "visitors").alias("cvr"),
        ratio("revenue", "ad_spend").alias("roas"),
    )


def _write_version(df: DataFrame, path: str, batch_id: int, partition_by: str | None = None) -> None:
    if partition_by:
        # Rebalancing gives each bucket one file, or several if it is large.
        df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by).parquet(
            f"{path}/batch={batch_id}")
    else:
        df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _alerts_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/alerts"


def _touched_alerts(spark: SparkSession, out_dir: str, touched: DataFrame, t: Thresholds,
                    buckets: list[int]) -> DataFrame:
    """Complete alert set of each touched funnel; a funnel with none keeps a marker row.

    Only the buckets of the touched funnels are read.
    """
    totals = _latest_versions(spark, out_dir, buckets).join(touched, "funnel_id", "left_semi")
    flags = weekly_rule_flags(totals, ("funnel_id",), t)
    return touched.join(flags, "funnel_id", "left").select("funnel_id", *FLAG_COLUMNS)


def start_weekly_totals(deliveries: DataFrame, out_dir: str, checkpoint_dir: str,
                        with_alerts: bool = False, t: Thresholds = DEFAULTS,
                        available_now: bool = True, compact_every: int = 20,
                        buckets: int = 16) -> StreamingQuery:
    """Start the stream that maintains weekly totals (and optionally alerts) under `out_dir`.

    `available_now=True` processes everything that has landed and stops;
    otherwise the query keeps running and picks up new deliveries. Every
    `compact_every` micro-batches the current totals are written as a
    snapshot, so reading them costs the snapshot plus recent versions only.
    Versions and snapshots are partitioned into `buckets` funnel buckets, and
    the alert refresh of a micro-batch reads only the buckets it touched; raise
    `buckets` with the number of funnels so a bucket stays a small read.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("bucket", _bucket(buckets))
        _write_version(batch, _versions(out_dir), batch_id, "bucket")
        if compact_every and batch_id % compact_every == compact_every - 1:
            # Snapshot the current totals so later reads skip the older versions.
            _write_version(_latest_versions(spark, out_dir, before=batch_id), _snapshots(out_dir), batch_id, "bucket")
        if with_alerts:
            # From the written version: each look at the batch itself would compute its totals again.
            batch = spark.read.schema("funnel_id BIGINT, bucket INT").parquet(f"{_versions(out_dir)}/batch={batch_id}")
            touched = batch.select("funnel_id").distinct()
            # At most `buckets` values: the partitions this batch's funnels live in.
            hit = [r["bucket"] for r in batch.select("bucket").distinct().collect()]
            _write_version(_touched_alerts(spark, out_dir, touched, t, hit), _alerts_path(out_dir), batch_id)

    writer = (running_totals(deliveries).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alerts in force: for each funnel, the alert set of the newest batch that touched it."""
    if not has_files(spark, _alerts_path(out_dir)):  # no micro-batch has changed any total yet
        return spark.createDataFrame([], ALERT_SCHEMA)
    a = spark.read.parquet(_alerts_path(out_dir))
    newest = a.groupBy("funnel_id").agg(F.max("batch").alias("batch"))
    live = a.join(newest, ["funnel_id", "batch"], "left_semi").filter(F.col("rule").isNotNull())
    return live.select("funnel_id", *FLAG_COLUMNS)


def run_weekly_totals(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Process every delivery that has landed, then return the current weekly totals."""
    q = start_weekly_totals(delivery_stream(spark, source_dir), out_dir, checkpoint_dir)
    q.awaitTermination()
    return current_totals(spark, out_dir)


def run_anomaly_alerts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       t: Thresholds = DEFAULTS) -> DataFrame:
    """Process every delivery that has landed, then return the alerts in force."""
    q = start_weekly_totals(delivery_stream(spark, source_dir), out_dir, checkpoint_dir, with_alerts=True, t=t)
    q.awaitTermination()
    return current_alerts(spark, out_dir)
