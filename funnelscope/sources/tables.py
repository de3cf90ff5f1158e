"""Readers for the funnel tables stored as Parquet.

Each table is one Parquet dataset named `<name>.parquet` inside a data folder.
Readers only declare the scan; Catalyst prunes the columns and pushes the
filters of whatever query is built on top into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_COLUMNS = (
    "account_id", "funnel_id", "week", "channel", "visitors", "product_views", "add_to_cart",
    "checkout_starts", "purchases", "revenue", "ad_spend", "batch_id", "loaded_at",
)

# Schema of the connector feed, used to read landing deliveries as a stream.
FEED_SCHEMA = (
    "account_id BIGINT, funnel_id BIGINT, week DATE, channel STRING, visitors BIGINT, "
    "product_views BIGINT, add_to_cart BIGINT, checkout_starts BIGINT, purchases BIGINT, "
    "revenue DECIMAL(18,4), ad_spend DECIMAL(18,4), batch_id BIGINT, loaded_at TIMESTAMP"
)
UPLOAD_SCHEMA = "upload_id BIGINT, funnel_id BIGINT, file_name STRING, header STRING, uploaded_at TIMESTAMP"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of the data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def funnel_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connector feed: one row per delivered (funnel, week, channel) figure."""
    return read_table(spark, data_dir, "funnel_weeks").select(*FEED_COLUMNS)


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "funnels")


def ad_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly figures per ad, as the ad platforms attribute them."""
    return read_table(spark, data_dir, "ad_weeks")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event log of a site: one row per event of a user."""
    return read_table(spark, data_dir, "events")


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded CSV files: one row per file with its header line."""
    return read_table(spark, data_dir, "uploads")


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines 2.. of every uploaded CSV file, raw text."""
    return read_table(spark, data_dir, "upload_lines")
