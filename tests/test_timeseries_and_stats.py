"""Time-series operators and the Welch t-test on small rows with known answers."""

import datetime as dt

import pytest

from quarry.operators import timeseries as ts
from quarry.operators.hypothesis import welch_t_test


def _series(spark, values, store=1, start=dt.date(2024, 1, 1)):
    rows = [(store, start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "store_id long, day date, sales double")


def test_moving_average_and_forecast(spark):
    df = _series(spark, [1.0, 2.0, 3.0, 4.0, 5.0])
    ma = ts.moving_average(df, ["store_id"], "day", "sales", window=3)
    assert [r["moving_avg"] for r in ma.orderBy("day").collect()] == [None, None, 2.0, 3.0, 4.0]
    fc = ts.moving_average_forecast(ma, ["store_id"], "day", "sales", horizon=2).where("kind = 'Forecast'").orderBy("day").collect()
    assert [r["value"] for r in fc] == [4.0, 4.0]
    assert fc[0]["day"] == dt.date(2024, 1, 6)


def test_moving_average_needs_full_window(spark):
    df = _series(spark, [1.0, None, 3.0, 4.0, 5.0, 6.0])
    ma = [r["moving_avg"] for r in ts.moving_average(df, ["store_id"], "day", "sales", 3).orderBy("day").collect()]
    assert ma == [None, None, None, None, 4.0, 5.0]


def test_decomposition_recovers_trend_and_season(spark):
    values = [10.0 + t + (t % 7 - 3) for t in range(21)]
    out = ts.seasonal_decompose(_series(spark, values), ["store_id"], "day", "sales").orderBy("day").collect()
    for t, r in enumerate(out):
        if 3 <= t <= 17:
            assert r["trend"] == pytest.approx(10 + t)
            assert r["residual"] == pytest.approx(0, abs=1e-9)
        else:
            assert r["trend"] is None
        assert r["seasonal"] == pytest.approx(t % 7 - 3)


def test_decomposition_fills_gaps_and_rejects_short_series(spark):
    gap = _series(spark, [1.0, None, 3.0] + [4.0] * 12, store=1)
    short = _series(spark, [1.0] * 10, store=2)
    out = ts.seasonal_decompose(gap.unionByName(short), ["store_id"], "day", "sales")
    rows = {(r["store_id"], r["day"]): r for r in out.collect()}
    assert rows[(1, dt.date(2024, 1, 2))]["value"] == pytest.approx(2.0)
    assert all(r["trend"] is None and r["seasonal"] is None for k, r in rows.items() if k[0] == 2)


def test_regularize_and_weekday_profile(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 5.0), (1, dt.date(2024, 1, 4), 7.0)], "store_id long, day date, sales double"
    )
    reg = ts.regularize_daily(df, ["store_id"], "day", "sales")
    assert reg.count() == 4
    prof = {r["weekday"]: r for r in ts.weekday_profile(reg, ["store_id"], "day", "sales").collect()}
    assert len(prof) == 7 and prof[0]["day_name"] == "Monday" and prof[0]["mean_sales"] == 5.0
    assert prof[1]["n_days"] == 0 and prof[1]["mean_sales"] is None


def test_latest_load_keeps_null_restatement(spark):
    rows = [(1, dt.date(2024, 1, 1), 5.0, dt.datetime(2024, 1, 2)), (1, dt.date(2024, 1, 1), None, dt.datetime(2024, 1, 3))]
    df = spark.createDataFrame(rows, "store_id long, day date, sales double, loaded_at timestamp_ntz")
    assert ts.latest_load(df, ["store_id"], "day", "sales", "loaded_at").first()["sales"] is None


def test_welch_t_test_example(spark):
    a, b = [1.0, 2.0, 3.0, 4.0], [2.0, 4.0, 6.0, 8.0]

    def var(x):
        m = sum(x) / len(x)
        return sum((v - m) ** 2 for v in x) / (len(x) - 1)

    stats = spark.createDataFrame(
        [("e", 4, sum(a) / 4, var(a), 4, sum(b) / 4, var(b)), ("flat", 3, 1.0, 0.0, 3, 1.0, 0.0), ("tiny", 1, 1.0, None, 5, 2.0, 1.0)],
        "experiment string, n_a long, mean_a double, var_a double, n_b long, mean_b double, var_b double",
    )
    out = {r["experiment"]: r for r in welch_t_test(stats, ["experiment"]).collect()}
    e = out["e"]
    assert e["t_stat"] == pytest.approx(-1.732051, abs=1e-6)
    assert e["df"] == pytest.approx(4.411765, abs=1e-6)
    assert e["p_value"] == pytest.approx(0.1516, abs=1e-4)
    assert e["reject_null"] is False and e["higher_arm"] is None
    assert out["flat"]["p_value"] is None and out["tiny"]["t_stat"] is None and out["tiny"]["reject_null"] is False


def test_nightly_upserts_equal_resolving_the_whole_log(spark):
    from quarry.plans.daily_sales import upsert_loads

    log = [
        (1, dt.date(2024, 1, 1), 5.0, dt.datetime(2024, 1, 2)),
        (1, dt.date(2024, 1, 2), 6.0, dt.datetime(2024, 1, 3)),
        (1, dt.date(2024, 1, 1), 7.0, dt.datetime(2024, 1, 4)),
        (1, dt.date(2024, 1, 1), None, dt.datetime(2024, 1, 5)),
        (2, dt.date(2024, 1, 1), 1.0, dt.datetime(2024, 1, 2)),
        (2, dt.date(2024, 1, 1), 1.0, dt.datetime(2024, 1, 2)),
    ]
    schema = "store_id long, day date, sales double, loaded_at timestamp_ntz"
    empty = spark.createDataFrame([], schema)
    whole = upsert_loads(empty, spark.createDataFrame(log, schema))
    nightly = empty
    for i in range(len(log)):
        nightly = upsert_loads(nightly, spark.createDataFrame([log[i]], schema))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, nightly.collect()))
    got = {(r["store_id"], r["day"]): r["sales"] for r in whole.collect()}
    assert got[(1, dt.date(2024, 1, 1))] is None and got[(1, dt.date(2024, 1, 2))] == 6.0 and len(got) == 3


def test_rating_upsert_law(spark):
    from quarry.operators.recommend import latest_ratings, upsert_ratings

    schema = "user_id long, movie_id long, rating double, rated_at timestamp_ntz"
    t = dt.datetime
    old = [(1, 10, 3.0, t(2024, 1, 1)), (1, 11, 4.0, t(2024, 1, 1)), (2, 10, None, t(2024, 1, 2))]
    new = [(1, 10, 5.0, t(2024, 2, 1)), (1, 11, 2.0, t(2023, 12, 1)), (2, 10, 1.0, t(2024, 1, 3)), (1, 10, 4.0, t(2024, 2, 1))]
    current = latest_ratings(spark.createDataFrame(old, schema))
    merged = upsert_ratings(current, spark.createDataFrame(new, schema))
    whole = latest_ratings(spark.createDataFrame(old + new, schema))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))
    got = {(r["user_id"], r["movie_id"]): r["rating"] for r in whole.collect()}
    assert got == {(1, 10): 5.0, (1, 11): 4.0, (2, 10): 1.0}
