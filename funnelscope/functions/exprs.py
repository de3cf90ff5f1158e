"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. The helpers encode the few non-standard semantics the
analyses need: division that yields NULL instead of an error or infinity,
round-half-to-even on doubles, averaged ranks, and display formats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from funnelscope.settings import MONEY_SUM_TYPE


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den in double; NULL when either side is NULL or den is 0."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct(num: str | Column, den: str | Column) -> Column:
    """100 * num / den in double, evaluated left to right; NULL on a 0 denominator."""
    return F.try_divide(F.lit(100.0) * col(num).cast("double"), col(den).cast("double"))


def paid_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den only when den > 0, else NULL (return on ad spend)."""
    return F.when(col(den) > 0, ratio(num, den))


def half_even(x: str | Column, places: int = 0) -> Column:
    """Round a double half to even at `places` decimals (scale, rint, unscale)."""
    scale = float(10**places)
    return F.rint(col(x).cast("double") * F.lit(scale)) / F.lit(scale)


def whole(x: str | Column) -> Column:
    """Round half to even to a whole number, as bigint."""
    return F.rint(col(x).cast("double")).cast("bigint")


def sum_long(c: str) -> Column:
    """Sum of a count column; NULL inputs count as 0 and an empty group gives 0."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)


def sum_money(c: str) -> Column:
    """Sum of a money column as decimal(28,4); NULL inputs count as 0."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM_TYPE).alias(c)


def monday_before(day: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", col(day)).cast("date")


def funnel_monday(week: str | Column) -> Column:
    """The Monday of a week that its source dates by its Sunday, its Monday or a later day of it."""
    return F.date_add(col(week), F.lit(2) - F.dayofweek(col(week)))


def is_paid(spend: str | Column = "ad_spend") -> Column:
    """A paid row carries positive ad spend; NULL spend is unpaid."""
    return F.coalesce(col(spend) > 0, F.lit(False))


def average_rank(value: str, partition: Sequence[str]) -> Column:
    """Ascending rank with ties sharing the average of their positions.

    rank() gives 1 + the number of smaller values; adding half the number of
    other equal values yields the averaged rank.
    """
    ordered = Window.partitionBy(*partition).orderBy(F.col(value).asc())
    ties = Window.partitionBy(*partition, value)
    return F.rank().over(ordered).cast("double") + (F.count(F.lit(1)).over(ties) - 1) / 2.0


def fixed(x: str | Column, places: int) -> Column:
    """Text with exactly `places` decimals, no separators, rounded half to even; NULL stays NULL."""
    v = half_even(x, places)
    return F.when(v.isNotNull(), F.format_string(f"%.{places}f", v))


def grouped_whole(x: str | Column) -> Column:
    """Whole number with comma thousands separators, rounded half to even."""
    c = col(x)
    return F.format_number(F.bround(c, 0), 0)


def money_label(x: str | Column) -> Column:
    """'$' then the amount rounded half to even with thousands separators."""
    return F.concat(F.lit("$"), grouped_whole(x))


def clean_text_field(c: Column) -> Column:
    """An empty string becomes NULL; anything else stays as written."""
    return F.when(c != "", c)
