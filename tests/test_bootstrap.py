"""Bootstrap intervals against resampling users one by one."""

import numpy as np
import pytest

from quarry.operators import bootstrap
from quarry.plans import experiments


def test_draws_are_poisson_and_independent():
    got = bootstrap.draws(np.random.default_rng(0).integers(-(2**62), 2**62, 3000)).astype(float)
    assert got.shape == (3000, bootstrap.RESAMPLES)
    assert got.mean() == pytest.approx(1, abs=0.003) and got.var() == pytest.approx(1, abs=0.01)
    for a, b in ((0, 1), (3, 4), (10, 500)):
        assert abs(np.corrcoef(got[:, a], got[:, b])[0, 1]) < 0.07


def resampled(rows, times, rng):
    users = {u: g for u, g in rows.groupby("user_id")}
    arms = [{u: g.loc[g["arm"] == a, "value"].to_numpy() for u, g in users.items()} for a in experiments.ARMS]
    names, found = list(users), []
    for _ in range(times):
        drawn = [names[i] for i in rng.integers(0, len(names), len(names))]
        control, treatment = (np.concatenate([own[u] for u in drawn]) for own in arms)
        if len(control) and len(treatment):
            found.append(np.median(treatment) - np.median(control))
    return np.quantile(found, [0.025, 0.975])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_intervals(spark, folder, request):
    base = request.getfixturevalue(folder)
    obs = experiments.observations(spark, base).toPandas()
    got = {r["experiment"]: r for r in experiments.bootstrap_intervals(spark, base).collect()}
    assert set(got) == set(obs["experiment"])
    rng = np.random.default_rng(1)
    for name, rows in obs.groupby("experiment"):
        r, users = got[name], rows.groupby("arm")["user_id"].nunique().reindex(experiments.ARMS, fill_value=0)
        assert (r["users_control"], r["users_treatment"]) == tuple(users)
        if users.min() < 2:
            assert r["low"] is None and r["high"] is None
            continue
        medians = rows.groupby("arm")["value"].median()
        assert r["median_difference"] == pytest.approx(medians["Treatment"] - medians["Control"])
        assert r["low"] <= r["high"]
        if users.min() >= 100:
            low, high = resampled(rows, 1500, rng)
            assert (r["low"], r["high"]) == pytest.approx((low, high), abs=max(0.15 * (high - low), 0.002))


def test_cells_near_the_median_are_narrow(spark):
    """Of many values, those near the median keep cells of their own."""
    rng = np.random.default_rng(2)
    rows = [("t", a, i, float(v)) for a, s in (("a", 0), ("b", 1)) for i, v in enumerate(rng.normal(s, 1, 20_000))]
    df = spark.createDataFrame(rows, "test string, arm string, user long, value double")
    placed = bootstrap.cells(df, ["test", "arm"], "user", "value").where("arm = 'a'").toPandas()
    inner = placed[(placed["cell"] >= 0) & (placed["cell"] <= bootstrap.CELLS)].groupby("cell")["value"]
    assert (inner.max() - inner.min()).max() < 0.001
    r = bootstrap.median_difference_intervals(df, "test", "arm", ("a", "b"), "user", "value").first()
    middle, half = np.median([x[3] for x in rows if x[1] == "b"]) - np.median([x[3] for x in rows if x[1] == "a"]), 1.96 * 1.2533 * np.sqrt(2 / 20_000)
    assert (r["low"], r["high"]) == pytest.approx((middle - half, middle + half), abs=0.006)
