"""Drift of arriving transactions against exact distributions."""

import numpy as np
import pandas as pd
import pytest

from quarry.operators import drift
from quarry.plans import fraud
from quarry.streaming import drift as watching


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_drift_report(spark, folder, request):
    base = request.getfixturevalue(folder)
    rows = fraud.clean(spark, base).toPandas().sort_values(["event_time", "txn_id"])
    n_test = -(-len(rows) // 4)
    train, test = rows.iloc[:-n_test], rows.iloc[-n_test:]
    got = {(r["month"], r["feature"]): r for r in watching.fraud_features(spark, base, max_files_per_trigger=1).collect()}
    months = test.groupby(test["event_time"].dt.date.map(lambda d: d.replace(day=1)))
    assert len(got) == 5 * len(months)
    for month, part in months:
        for c in watching.NUMBERS:
            r, x = got[month, c], np.concatenate([train[c], part[c]])
            share = lambda v: np.searchsorted(np.sort(v), x, side="right") / len(v)
            assert r["drift"] == pytest.approx(np.abs(share(train[c]) - share(part[c])).max(), abs=0.004)
            assert (r["n_training"], r["n_arrived"]) == (len(train), len(part))
            for value, v in ((r["median_training"], train[c]), (r["median_arrived"], part[c])):
                assert value in set(v) and (v < value).mean() <= 0.51 and (v <= value).mean() >= 0.49
        p, q = (x["location_type"].value_counts(normalize=True) for x in (train, part))
        r = got[month, "location_type"]
        assert r["drift"] == pytest.approx(p.subtract(q, fill_value=0).abs().sum() / 2) and r["median_arrived"] is None


def test_batches_and_restarts_add_up(spark, sf001):
    again = watching.fraud_features(spark, sf001).toPandas()
    assert not again.duplicated(["month", "feature"]).any()
    assert again[again["feature"] == "v1"]["n_arrived"].sum() == fraud.by_age(spark, sf001).where("in_test").count()


def test_no_training_rows(spark):
    none = spark.createDataFrame([], "x double")
    assert drift.number_sketches(none, [], ["x"]).first()["n"] == 0
    a = drift.number_sketches(spark.createDataFrame(pd.DataFrame({"x": [1.0, 1.0, 2.0]})), [], ["x"])
    b = drift.number_sketches(spark.createDataFrame(pd.DataFrame({"x": [1.0, 3.0]})), [], ["x"])
    pair = a.join(b.select("feature", b["sketch"].alias("other")), "feature")
    assert drift.largest_gap(pair, ["feature"], "sketch", "other").first()["gap"] == pytest.approx(0.5, abs=0.001)
