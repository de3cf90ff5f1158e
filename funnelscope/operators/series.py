"""Weekly series looked at as a whole: revenue forecasts and lasting shifts of traffic.

A series has one value a week, so it is short however large its funnel is. Series
are gathered as arrays, and many of them are worked through together in each batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.exprs import funnel_monday
from funnelscope.operators.aggregates import Keys, totals
from funnelscope.settings import DEFAULT_KEYS

LEAST_WEEKS = 8
HORIZONS = 4
LEVEL_STEPS = np.repeat(np.arange(1, 10) / 10, 6)  # with each of these, all of the next: the pairs that are tried
TREND_STEPS = np.tile(np.arange(6) / 10, 9)
HELD_SHARE = (4, 5)
SHORTEST_SEGMENT = 4
LEAST_NOISE = 1e-4
SAME = 1e-9


def _series(weekly: DataFrame, keys: Keys, value: Column) -> DataFrame:
    """Per key, `days` (week dates as day numbers, ascending) and `values`."""
    pairs = F.array_sort(F.collect_list(F.struct(F.unix_date("week").alias("day"), value.cast("double").alias("value"))))
    return weekly.groupBy(*keys).agg(pairs.alias("_s")).select(*keys, F.col("_s.day").alias("days"), F.col("_s.value").alias("values"))


def _key_schema(df: DataFrame, keys: Keys) -> str:
    return ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)


def smooth(values: np.ndarray, lengths: np.ndarray, level_step: np.ndarray, trend_step: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Level and trend after each week, and the sum of squared errors, of series in rows padded to one length.

    The steps have a column per way of smoothing, or a single one with a value per series.
    """
    shape = (len(values), level_step.shape[1])
    level, trend, errors = np.repeat(values[:, :1], shape[1], axis=1), np.zeros(shape), np.zeros(shape)
    levels, trends = [level], [trend]
    for t in range(1, values.shape[1]):
        error = np.where((t < lengths)[:, None], values[:, t : t + 1] - level - trend, 0.0)
        going_on = np.where((t < lengths)[:, None], trend, 0.0)
        level = level + (going_on + level_step * error)
        trend = trend + level_step * trend_step * error
        errors = errors + error * error
        if shape[1] == 1:
            levels.append(level)
            trends.append(trend)
    return np.stack(levels, 1)[..., 0], np.stack(trends, 1)[..., 0], errors


def revenue_forecast(df: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Expected revenue for each of the next four weeks, with a range that held for 80 % of past forecasts.

    Weeks count from Monday, and a week without rows repeats the one before. Level and
    trend follow the series by the pair of steps whose forecasts for the next week had
    the least squared error. Keys with fewer than eight weeks have no rows.
    """
    weekly = totals(df.withColumn("week", funnel_monday("week")), [*keys, "week"], ("revenue",))
    series = _series(weekly, keys, F.col("revenue"))

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first, last = (batch["days"].map(lambda d, i=i: d[i]).to_numpy(np.int64) for i in (0, -1))
            lengths = (last - first) // 7 + 1
            long = lengths >= LEAST_WEEKS
            batch, lengths, last = batch[long].reset_index(drop=True), lengths[long], last[long]
            if batch.empty:
                continue
            values = np.zeros((len(batch), lengths.max()))
            for row, days, figures in zip(values, batch["days"], batch["values"]):
                held = np.repeat(figures, np.diff([*days, days[-1] + 7]) // 7)
                row[: len(held)] = held
            *_, errors = smooth(values, lengths, LEVEL_STEPS[None], TREND_STEPS[None])
            best = errors.argmin(axis=1)
            levels, trends, _ = smooth(values, lengths, LEVEL_STEPS[best][:, None], TREND_STEPS[best][:, None])
            rows, end = np.arange(len(batch)), lengths - 1
            for h in range(1, HORIZONS + 1):
                missed = np.abs(values[:, h:] - (levels + h * trends)[:, :-h])
                missed[np.arange(missed.shape[1]) >= (lengths - h)[:, None]] = np.inf
                held = -(-(lengths - h) * HELD_SHARE[0] // HELD_SHARE[1]) - 1
                margin = np.sort(missed, axis=1)[rows, held]
                expected = levels[rows, end] + h * trends[rows, end]
                week = last + 7 * h
                yield batch[list(keys)].assign(horizon=h, day=week, forecast=expected, low=expected - margin, high=expected + margin)

    out = series.mapInPandas(forecast, f"{_key_schema(series, keys)}, horizon int, day int, forecast double, low double, high double")
    return out.select(*keys, "horizon", F.date_from_unix_date("day").alias("week"), "forecast", "low", "high")


def segment_starts(values: np.ndarray) -> list[int]:
    """Where the segments of a series of traffic begin that fit its logarithm best, each segment at a price."""
    n = len(values)
    if n < 2 * SHORTEST_SEGMENT:
        return [0]
    y = np.log1p(values)
    price = 4 * max(np.median(np.diff(y) ** 2), LEAST_NOISE) * np.log(n)
    y = y - y.mean()
    sums, squares = np.concatenate([[0], np.cumsum(y)]), np.concatenate([[0], np.cumsum(y * y)])
    total, count, next_cut = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    total[n] = 0
    for i in range(n - SHORTEST_SEGMENT, -1, -1):  # the best way to cut what begins at i
        ends = np.arange(i + SHORTEST_SEGMENT, n + 1)
        costs = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i) + price + total[ends]
        ends, costs = ends[costs <= costs.min() + SAME], costs[costs <= costs.min() + SAME]
        best = np.lexsort((ends, count[ends]))[0]
        total[i], count[i], next_cut[i] = costs[best], count[ends[best]] + 1, ends[best]
    starts = [0]
    while next_cut[starts[-1]] < n:
        starts.append(int(next_cut[starts[-1]]))
    return starts


def level_shifts(df: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Per channel, the stretches of weeks between lasting changes of its traffic.

    One row per stretch, at least four weeks long: its number, extent, mean visitors a
    week (`level`) and relative `change` against the one before, NULL for the first and
    after a level of 0. Weeks are the feed's own dates; sums below 0 count as 0.
    """
    by = [*keys, "channel"]
    weekly = totals(df.filter("channel is not null"), [*by, "week"], ("visitors",))
    series = _series(weekly, by, F.greatest("visitors", F.lit(0)))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row, (days, values) in enumerate(zip(batch["days"], batch["values"])):
                starts = segment_starts(values)
                before = None
                for number, (start, end) in enumerate(zip(starts, [*starts[1:], len(values)]), 1):
                    level = float(np.mean(values[start:end]))
                    found.append((row, number, days[start], days[end - 1], end - start, level, level / before - 1 if before else None))
                    before = level
            out = pd.DataFrame(found, columns=["row", "segment_no", "first_day", "last_day", "n_weeks", "level", "change"])
            out["change"] = out["change"].astype(object).where(out["change"].notna(), None)
            yield pd.concat([batch[by].iloc[out["row"]].reset_index(drop=True), out.drop(columns="row")], axis=1)

    schema = f"{_key_schema(series, by)}, segment_no int, first_day int, last_day int, n_weeks int, level double, change double"
    first, last = (F.date_from_unix_date(f"{side}_day").alias(f"{side}_week") for side in ("first", "last"))
    return series.mapInPandas(cut, schema).select(*by, "segment_no", first, last, "n_weeks", "level", "change")
