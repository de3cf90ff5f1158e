"""Row-level projections, filters and the ordered preview.

Per-row rates are narrow projections (no shuffle). They feed only the preview;
aggregate rates are computed from sums in `aggregates`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.exprs import paid_ratio, ratio
from funnelscope.settings import DEFAULT_KEYS, MEASURES

STAGE_RATES = (
    ("view_rate", "product_views", "visitors"),
    ("atc_rate", "add_to_cart", "product_views"),
    ("checkout_rate", "checkout_starts", "add_to_cart"),
    ("purchase_rate", "purchases", "checkout_starts"),
)


def stage_rate_columns() -> dict[str, Column]:
    return {name: ratio(num, den) for name, num, den in STAGE_RATES}


def unit_economics_columns() -> dict[str, Column]:
    return {
        "overall_cvr": ratio("purchases", "visitors"),
        "aov": ratio("revenue", "purchases"),
        "roas": paid_ratio("revenue", "ad_spend"),
    }


def row_stage_rates(df: DataFrame) -> DataFrame:
    """Adds the four stage-to-stage rates; NULL on a 0 or NULL operand, never clamped."""
    return df.withColumns(stage_rate_columns())


def row_unit_economics(df: DataFrame) -> DataFrame:
    """Adds overall conversion, order value and ROAS (ROAS only with spend)."""
    return df.withColumns(unit_economics_columns())


def paid_rows(df: DataFrame) -> DataFrame:
    """Rows that carry ad spend; applied before any grouping."""
    return df.filter(F.col("ad_spend") > 0)


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], k: int, lead: int = 1) -> DataFrame:
    """The first k rows per key in `order` (ascending, NULLs first), numbered row_no.

    A plain row_number window would sort every row of a key in one task. This
    version keeps the work proportional to k:

    1. Count rows per (key, first `lead` order columns) cell, e.g. per
       (funnel, week): a map-side combined aggregate far smaller than the rows.
    2. A running count over the cells of each key marks the cells that can
       hold one of the first k rows; rows of other cells are dropped with a
       semi join before any wide sort.
    3. The survivors are cut to k per (key, input partition), which bounds
       the work for a cell that is itself very large, then to k per key.
    """
    lead = list(order[:lead])
    sort_cols = [F.col(c).asc_nulls_first() for c in order]
    cells = df.groupBy(*keys, *lead).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in lead]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    wanted = cells.withColumn("_before", F.coalesce(F.sum("_n").over(running), F.lit(0))).filter(
        F.col("_before") < k
    )
    on = [*keys, *lead]
    wanted = wanted.select(*[F.col(c).alias(f"_w_{c}") for c in on])
    cond = [F.col(c).eqNullSafe(F.col(f"_w_{c}")) for c in on]
    candidates = df.join(wanted, cond, "left_semi")
    part = candidates.withColumn("_part", F.spark_partition_id())
    local = part.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*sort_cols))
    ).filter(F.col("_r") <= k)
    ranked = local.withColumn(
        "row_no", F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    ).filter(F.col("row_no") <= k)
    return ranked.drop("_part", "_r")


PREVIEW_ORDER = ("week", "channel", *MEASURES, "batch_id", "loaded_at")


def enriched_preview(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, k: int = 12,
                     order: Sequence[str] = PREVIEW_ORDER) -> DataFrame:
    """First k rows per key in a fixed order, with all seven per-row rates."""
    order = [c for c in order if c in df.columns]
    top = first_rows(df, keys, order, k)
    out = top.withColumns({**stage_rate_columns(), **unit_economics_columns()})
    return out.select(
        *keys, F.col("row_no").cast("int").alias("row_no"), "week", "channel", *MEASURES,
        *[name for name, _, _ in STAGE_RATES], "overall_cvr", "aov", "roas",
    )
