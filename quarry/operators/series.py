"""Models that run through a series day by day: exponential smoothing and lasting changes.

A series has one value a day, so it fits in one row as a list.  Spark deals
the rows to tasks; each task works on many series at once with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

LEVEL_GAIN, TREND_GAIN, SEASON_GAIN = 0.1, 0.001, 0.05


def in_rows(df: DataFrame, keys: list[str], day: str, value: Column) -> DataFrame:
    """``keys``, ``first_day`` and ``values``, the values of a series in order of days, one row a series."""
    days = F.sort_array(F.collect_list(F.struct(F.col(day).alias("d"), value.alias("v"))))
    return df.groupBy(*keys).agg(F.min(day).alias("first_day"), F.transform(days, lambda x: x["v"]).alias("values"))


def smooth(values: np.ndarray, lengths: np.ndarray, season: int = 7, horizon: int = 7) -> tuple[np.ndarray, ...]:
    """Forecasts after the last day, and count, absolute and signed sum of past errors, per series and horizon.

    ``values`` has a row for each series, filled up with NaN behind its end.
    The first season sets level and season; each later day corrects level,
    trend and season by a part of that day's error.  A past forecast counts if
    its day has a value and the season before it had no gap.
    """
    n = len(values)
    first = values[:, :season]
    known = ~np.isnan(first)
    level = np.where(known, first, 0).sum(1) / np.maximum(known.sum(1), 1)
    trend, seasonal = np.zeros(n), np.where(known, first - level[:, None], 0)
    steps = np.arange(1, horizon + 1)
    made = np.full((horizon + 1, n, horizon), np.nan)  # forecasts of the latest days, by day
    count, size, signed = (np.zeros((n, horizon)) for _ in range(3))
    final = np.zeros((n, horizon))
    gaps = np.isnan(values)
    for t in range(season - 1, values.shape[1]):
        if t >= season:
            actual = values[:, t]
            for h in steps:
                error = made[(t - h) % (horizon + 1), :, h - 1] - actual if t - h >= season - 1 else np.full(n, np.nan)
                scored = ~np.isnan(error)
                count[scored, h - 1] += 1
                size[scored, h - 1] += np.abs(error[scored])
                signed[scored, h - 1] += error[scored]
            error = np.nan_to_num(actual - (level + trend + seasonal[:, t % season]))
            level = level + trend + LEVEL_GAIN * error
            trend = trend + TREND_GAIN * error
            seasonal[:, t % season] += SEASON_GAIN * error
        forecast = level[:, None] + trend[:, None] * steps + seasonal[:, (t + steps) % season]
        final[lengths == t + 1] = forecast[lengths == t + 1]
        whole = ~gaps[:, t - season + 1 : t + 1].any(1)
        made[t % (horizon + 1)] = np.where(whole[:, None], forecast, np.nan)
    return final, count, size, signed


def smoothing_forecast(series: DataFrame, key: str, season: int = 7, horizon: int = 7) -> DataFrame:
    """Forecast and past errors of each series (see :func:`in_rows`) that covers a season, one row a horizon."""
    ship_package(series.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["values"].map(len).to_numpy()
            values = np.full((len(batch), max(lengths, default=0)), np.nan)
            for row, own in zip(values, batch["values"]):
                row[: len(own)] = own
            final, count, size, signed = smooth(values, lengths, season, horizon)
            scored = np.where(count > 0, count, np.nan)
            yield pd.DataFrame(
                {
                    key: batch[key].repeat(horizon).to_numpy(),
                    "horizon": np.tile(np.arange(1, horizon + 1), len(batch)),
                    "length": lengths.repeat(horizon),
                    "forecast": final.ravel(),
                    "n": count.ravel().astype(int),
                    "mae": (size / scored).ravel(),
                    "bias": (signed / scored).ravel(),
                    "first_day": batch["first_day"].repeat(horizon).to_numpy(),
                }
            )

    kind = series.schema[key].dataType.simpleString()
    schema = f"{key} {kind}, horizon int, length int, forecast double, n bigint, mae double, bias double, first_day date"
    out = series.where(F.size("values") >= season).mapInPandas(run, schema)
    day = F.date_add("first_day", F.col("length") - 1 + F.col("horizon"))
    return out.select(key, "horizon", day.alias("day"), "forecast", "n", *[F.nanvl(c, F.lit(None)).alias(c) for c in ("mae", "bias")])


def segments(x: np.ndarray, least: int) -> list[int]:
    """Starts of the consecutive segments of at least ``least`` days that fit ``x`` best.

    Each has a least-squares line of its own.  Every segment after the first
    costs as much as 3 v ln(n) of squared residuals, where v is half the mean
    squared difference between neighbours.  Dynamic programming over the end
    of the last segment finds the exact optimum; ties go to fewer segments.
    """
    n = len(x)
    x = x - x.mean()
    days = np.arange(n)
    sums, squares, moments = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x, x * days))
    penalty = 1.5 * np.mean(np.diff(x) ** 2) * np.log(n) if n > 1 else 0.0
    tie = 1e-10 * squares[-1]
    best, parts, previous = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    best[0] = 0
    for end in range(min(least, n), n + 1):
        start = np.array([0, *range(least, end - least + 1)])
        m = end - start
        total = sums[end] - sums[start]
        slant = moments[end] - moments[start] - (start + end - 1) / 2 * total
        residual = squares[end] - squares[start] - total**2 / m - slant**2 * 12 / np.maximum(m * (m * m - 1.0), 1)
        cost = best[start] + np.maximum(residual, 0) + np.where(start > 0, penalty, 0)
        near = np.flatnonzero(cost <= cost.min() + tie)
        chosen = near[np.lexsort((cost[near], parts[start[near]]))[0]]
        best[end], previous[end], parts[end] = cost[chosen], start[chosen], parts[start[chosen]] + 1
    found, at = [], n
    while at > 0:
        at = previous[at]
        found.append(int(at))
    return found[::-1]


def change_points(series: DataFrame, key: str, least: int = 14) -> DataFrame:
    """Segments of each series (see :func:`in_rows`): their days, level and slope, and the jump at their start."""
    ship_package(series.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, x in zip(batch[key], batch["values"]):
                starts, ended = segments(np.asarray(x, dtype=float), least), None
                for start, end in zip(starts, [*starts[1:], len(x)]):
                    days = np.arange(end - start) - (end - start - 1) / 2
                    own = np.asarray(x[start:end], dtype=float)
                    slope = float(days @ (own - own.mean()) / max(days @ days, 1))
                    level = float(own.mean() + slope * days[0])
                    rows.append((name, start, end - 1, level, slope, None if ended is None else level - ended))
                    ended = level + slope * (end - start)
            yield pd.DataFrame(rows, columns=[key, "first", "last", "level", "slope", "jump"])

    kind = series.schema[key].dataType.simpleString()
    out = series.select(key, "values").mapInPandas(run, f"{key} {kind}, first int, last int, level double, slope double, jump double")
    dated = out.join(series.select(key, "first_day"), key)
    jump = F.nanvl("jump", F.lit(None))
    return dated.select(
        key, F.date_add("first_day", F.col("first")).alias("first_day"), F.date_add("first_day", F.col("last")).alias("last_day"), "level", "slope", jump.alias("jump")
    )
