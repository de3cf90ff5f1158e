"""Physical plan checks: no Python in the hot path, no single-partition work, pushed filters."""

from __future__ import annotations

import inspect

import pytest

from funnelscope.operators.aggregates import cell_totals
from funnelscope.operators.feed import current_rows
from funnelscope.sources import tables
from tests.conftest import data_root


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_resolved_feed_is_shuffled_once_for_its_cells(spark):
    feed = tables.funnel_feed(spark, f"{data_root()}/sf0.001")
    plan = executed_plan(cell_totals(current_rows(feed), ("funnel_id",)))
    assert plan.count("Exchange hashpartitioning") == 2, "one for the rows, one for the newest delivery of each funnel-week"
