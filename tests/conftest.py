from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

FEED_DDL = (
    "account_id BIGINT, funnel_id BIGINT, week DATE, channel STRING, visitors BIGINT, product_views BIGINT, "
    "add_to_cart BIGINT, checkout_starts BIGINT, purchases BIGINT, revenue DECIMAL(18,4), "
    "ad_spend DECIMAL(18,4), batch_id BIGINT, loaded_at TIMESTAMP"
)

# A 19-row funnel built for the tests: it fires every anomaly rule and has a
# missing cell (Direct, week 3), an unpaid week of a paid channel (Newsletter,
# week 2), zero denominators (Social, week 4) and ties in spend share.
GOLDEN_CSV = """\
2025-03-03,Affiliate,400,300,100,60,30,2400,200
2025-03-03,Direct,500,400,100,50,20,1000,0
2025-03-03,Newsletter,200,160,80,50,20,2000,100
2025-03-03,Search,2000,1500,400,200,100,8000,2000
2025-03-03,Social,1000,700,150,80,30,1800,600
2025-03-10,Affiliate,400,300,100,60,30,2400,200
2025-03-10,Direct,500,400,100,50,20,1000,0
2025-03-10,Newsletter,200,160,80,50,20,2000,0
2025-03-10,Search,2000,1500,400,200,100,8000,2000
2025-03-10,Social,900,600,120,60,25,1500,600
2025-03-17,Affiliate,400,300,100,60,30,2400,200
2025-03-17,Newsletter,200,160,80,50,20,3000,200
2025-03-17,Search,2400,1700,400,180,70,5000,3000
2025-03-17,Social,800,500,100,40,10,600,600
2025-03-24,Affiliate,400,300,100,60,30,2400,200
2025-03-24,Direct,500,400,100,50,20,1000,0
2025-03-24,Newsletter,200,160,80,50,20,3000,200
2025-03-24,Search,2400,1700,400,180,70,5000,5000
2025-03-24,Social,500,300,40,0,0,0,600
"""


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="funnelscope-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def feed_row(week, channel, v, pv, atc, co, p, rev, spend, funnel_id=1, account_id=10, batch_id=1,
             loaded_at=None):
    week = dt.date.fromisoformat(week) if isinstance(week, str) else week
    loaded_at = loaded_at or dt.datetime.combine(week, dt.time()) + dt.timedelta(days=8)
    money = [None if x is None else Decimal(str(x)) for x in (rev, spend)]
    return (account_id, funnel_id, week, channel, v, pv, atc, co, p, money[0], money[1], batch_id, loaded_at)


def golden_rows(funnel_id=1, weeks=None):
    out = []
    for line in GOLDEN_CSV.strip().splitlines():
        w, ch, *nums = line.split(",")
        if weeks is not None and w not in weeks:
            continue
        out.append(feed_row(w, ch, *[int(n) for n in nums], funnel_id=funnel_id))
    return out


def feed_df(spark, rows):
    return spark.createDataFrame(rows, FEED_DDL)


@pytest.fixture(scope="session")
def golden(spark):
    return feed_df(spark, golden_rows())


def by(df, *key_cols):
    """Collect rows into a dict keyed by the given columns."""
    out = {}
    for r in df.collect():
        k = tuple(r[c] for c in key_cols)
        out[k[0] if len(k) == 1 else k] = r
    return out
