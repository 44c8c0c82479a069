"""Smoothing forecasts and change points against plain loops."""

import datetime as dt
import math

import numpy as np
import pytest

from quarry.operators import series
from quarry.plans import daily_sales

DAY = dt.date(2024, 1, 1)


def smoothed(sales):
    """Forecast, count, mean absolute and mean error for horizons 1 to 7, day by day."""
    known = [s for s in sales[:7] if s is not None]
    level, trend = sum(known) / len(known) if known else 0, 0
    season = [0 if s is None else s - level for s in sales[:7]]
    errors = {h: [] for h in range(1, 8)}
    for t in range(6, len(sales)):
        if t > 6:
            e = 0 if sales[t] is None else sales[t] - (level + trend + season[t % 7])
            level, trend = level + trend + 0.1 * e, trend + 0.001 * e
            season[t % 7] += 0.05 * e
        forecast = {h: level + h * trend + season[(t + h) % 7] for h in errors}
        if None not in sales[t - 6 : t + 1]:
            for h in errors:
                if t + h < len(sales) and sales[t + h] is not None:
                    errors[h].append(forecast[h] - sales[t + h])
    return {h: (forecast[h], len(e), np.mean(np.abs(e)) if e else None, np.mean(e) if e else None) for h, e in errors.items()}


def test_smoothing_forecast(spark, sf001):
    history = {}
    for r in daily_sales.regularized(spark, sf001).orderBy("store_id", "day").collect():
        history.setdefault(r["store_id"], []).append(r)
    got = daily_sales.smoothing_forecast(spark, sf001).collect()
    assert len(got) == 7 * sum(len(rows) >= 7 for rows in history.values())
    want = {store: smoothed([r["sales"] for r in rows]) for store, rows in history.items() if len(rows) >= 7}
    for r in got:
        assert tuple(r)[3:] == pytest.approx(want[r["store_id"]][r["horizon"]])
        assert r["day"] == history[r["store_id"]][-1]["day"] + dt.timedelta(days=r["horizon"])


def test_smoothing_of_short_and_empty_series(spark):
    stores = {1: [10.0] * 7 + [20.0], 2: [None] * 9, 3: [1.0] * 6, 4: [5.0] * 7}
    rows = [(s, DAY + dt.timedelta(days=i), v) for s, values in stores.items() for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "store_id long, day date, sales double")
    got = {(r["store_id"], r["horizon"]): r for r in series.smoothing_forecast(series.in_rows(df, ["store_id"], "day", df["sales"]), "store_id").collect()}
    assert {s for s, _ in got} == {1, 2, 4}
    assert tuple(got[1, 1])[2:] == pytest.approx((dt.date(2024, 1, 9), 11.01, 1, 10, -10))
    assert got[1, 7]["forecast"] == pytest.approx(11.57) and got[1, 7]["mae"] is None
    assert (got[2, 3]["forecast"], got[2, 3]["n"]) == (0, 0)


def cheapest(x, least):
    """Lowest cost over all divisions, by plain recursion on fitted lines."""
    n, v = len(x), np.mean(np.diff(x) ** 2) / 2
    fit = lambda a, b: np.sum((x[a:b] - np.polyval(np.polyfit(range(b - a), x[a:b], 1), range(b - a))) ** 2)
    best = {0: 0.0}
    for end in range(least, n + 1):
        best[end] = min(best[s] + fit(s, end) + (3 * v * math.log(n) if s else 0) for s in best if s == 0 or end - s >= least)
    return best[n]


def test_change_points_cost_least():
    rng = np.random.default_rng(12)
    for n in (14, 27, 30, 60, 75):
        x = rng.normal(0, 3, n).cumsum() * (n % 2) + rng.normal(50, 2, n) + 30 * (np.arange(n) > n // 2)
        starts = series.segments(x, 14)
        v = np.mean(np.diff(x) ** 2) / 2
        cost = 3 * v * math.log(n) * (len(starts) - 1)
        for a, b in zip(starts, [*starts[1:], n]):
            assert b - a >= 14
            cost += np.sum((x[a:b] - np.polyval(np.polyfit(range(b - a), x[a:b], 1), range(b - a))) ** 2)
        assert cost == pytest.approx(cheapest(x, 14))


def test_jump_and_steady_series(spark):
    stores = {1: [10.0] * 20 + [20.0] * 20, 2: [7.0] * 50, 3: [float(i) for i in range(40)]}
    rows = [(s, DAY + dt.timedelta(days=i), v) for s, values in stores.items() for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "store_id long, day date, sales double")
    got = series.change_points(series.in_rows(df, ["store_id"], "day", df["sales"]), "store_id").orderBy("store_id", "first_day").collect()
    assert [r["store_id"] for r in got] == [1, 1, 2, 3]
    assert tuple(got[0])[1:5] == pytest.approx((DAY, dt.date(2024, 1, 20), 10, 0)) and got[0]["jump"] is None
    assert tuple(got[1])[3:] == pytest.approx((20, 0, 10)) and tuple(got[3])[3:5] == pytest.approx((0, 1))


def test_segments_cover_every_day(spark, sf001):
    covered = daily_sales.change_points(spark, sf001).selectExpr("store_id", "explode(sequence(first_day, last_day)) AS day")
    days = daily_sales.decomposition(spark, sf001).where("seasonal IS NOT NULL").select("store_id", "day")
    assert covered.exceptAll(days).isEmpty() and days.exceptAll(covered).isEmpty()
