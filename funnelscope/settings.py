"""Thresholds and constants used by the analyses.

All rule thresholds live in one frozen object so that a team can tune them
per run without touching the operators. The defaults are the values the
weekly funnel review uses.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The five funnel stages, in funnel order, with their display names.
STAGES = ("visitors", "product_views", "add_to_cart", "checkout_starts", "purchases")
STAGE_NAMES = ("Visitors", "Product Views", "Add to Cart", "Checkout", "Purchase")

# Money columns are kept as decimals so that sums do not depend on partition order.
MONEY_COLUMNS = ("revenue", "ad_spend")
MEASURES = STAGES + MONEY_COLUMNS
MONEY_TYPE = "decimal(18,4)"
MONEY_SUM_TYPE = "decimal(28,4)"

# The nine columns of the funnel upload format, in header order.
UPLOAD_COLUMNS = ("week", "channel") + MEASURES

# Anomaly rule codes in report order within a week; the collapse rule comes last.
RULE_ORDER = ("revenue_drop", "cvr_drop", "roas_floor", "traffic_collapse")
ALL_CLEAR = "all_clear"

DEFAULT_KEYS = ("funnel_id",)


@dataclass(frozen=True)
class Thresholds:
    """Rule thresholds and budget-scenario constants."""

    revenue_drop: float = -0.15
    cvr_drop: float = -0.10
    roas_floor: float = 2.0
    collapse_ratio: float = 0.8
    watched_channels: tuple[str, ...] = ("Social",)
    slice_weeks: int = 2
    preview_rows: int = 12
    top_scenarios: int = 3
    # Budget move: min(source_share * source weekly spend,
    #                  max(dest_share * dest weekly spend, dest_floor), move_cap)
    source_share: float = 0.20
    dest_share: float = 0.50
    dest_floor: float = 250.0
    move_cap: float = 1000.0
    # Marginal ROAS: min(marginal_share * dest roas, dest roas - source roas)
    marginal_share: float = 0.35
    gain_factors: tuple[float, float, float] = field(default=(0.50, 0.75, 1.0))
    # A delivery is late when it lands more than this many days after its week ends.
    late_days: int = 14


DEFAULTS = Thresholds()
