"""Uploaded CSV files: scanning, validation, typing, loading and the CSV round trip.

Every file here is made up for the test; the corrupted cells (abc, blanks,
"1,200", negative values, impossible dates) are deliberate.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F
from funnelscope.sources import uploads as up
from tests.conftest import GOLDEN_CSV

HEADER = "week,channel,visitors,product_views,add_to_cart,checkout_starts,purchases,revenue,ad_spend"
UPLOAD_DDL = "upload_id BIGINT, funnel_id BIGINT, file_name STRING, header STRING, uploaded_at TIMESTAMP"
LINES_DDL = "upload_id BIGINT, line_no INT, line STRING"


def make_upload(spark, files):
    """files: list of (upload_id, funnel_id, header, [lines], uploaded_at)."""
    u = [(uid, fid, f"file_{uid}.csv", header, at) for uid, fid, header, _, at in files]
    ln = [(uid, i + 2, line) for uid, _, _, lines, _ in files for i, line in enumerate(lines)]
    return spark.createDataFrame(u, UPLOAD_DDL), spark.createDataFrame(ln, LINES_DDL)


def golden_lines():
    return GOLDEN_CSV.strip().splitlines()


T0 = dt.datetime(2025, 4, 1)


def test_scan_binds_by_name_and_keeps_text(spark):
    header = '"channel",week,visitors'
    # Made-up lines for the test: a quoted channel with a comma and a doubled quote.
    lines = ['"Email, ""VIP""",2025-01-06,10', "NA,2025-01-13", "", "\r"]
    u, ln = make_upload(spark, [(1, 7, header, lines, T0)])
    rows = sorted(up.csv_scan(u, ln).collect(), key=lambda r: r.line_no)
    assert [(r.channel, r.week, r.visitors, r.revenue) for r in rows] == [
        ('Email, "VIP"', "2025-01-06", "10", None), ("NA", "2025-01-13", None, None)]
    shape = up.upload_shape(u, ln).first()
    assert (shape.n_rows, shape.n_columns) == (2, 3)


def test_many_subfolders_are_listed_in_few_tasks(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for i in range(5 * cores):
        folder = tmp_path / "upload_id=99" / f"funnel_id={i}" / "uploaded_at=2025-04-01 10%3A30%3A00"
        folder.mkdir(parents=True)
        (folder / "a.csv").write_text(f"week\n{i}\n")
    spark.sparkContext.setJobGroup("listing", "list the files")
    u, ln = up.read_upload_files(spark, f"{tmp_path}/upload_id=99", 7)
    spark.sparkContext.setJobGroup("reading", "read the files")
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert sum(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * cores
    rows = u.collect()
    assert {r.funnel_id for r in rows} == set(range(5 * cores))
    assert {r.uploaded_at for r in rows} == {dt.datetime(2025, 4, 1, 10, 30)}
    assert len({r.upload_id for r in rows} - {99}) == 5 * cores  # the folder's own name says nothing about its files
    assert ln.count() == 5 * cores
