"""Retention curves and calibrated churn probabilities."""

import numpy as np
import pytest

from quarry.plans import churn

from .compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_retention_curve(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_same(churn.retention_curve(spark, base), base, churn.RETENTION_CURVE_SQL)


def test_correction_of_a_small_case(spark):
    rows = spark.createDataFrame([(0.2, 0), (0.4, 1), (0.6, 0), (0.8, 1)], "probability_1 double, churn int")
    model = churn.fit_calibration(rows)
    new = spark.createDataFrame([(p,) for p in (0.1, 0.2, 0.3, 0.5, 0.8, 0.9)], "probability_1 double")
    assert [r["calibrated"] for r in model.transform(new).orderBy("probability_1").collect()] == pytest.approx([0, 0, 0.25, 0.5, 1, 1])


def rising_fit(p, y):
    """Least-squares rising values, by averaging neighbours that fall until none does."""
    blocks = []
    for value in np.unique(p):
        blocks.append([y[p == value].mean(), (p == value).sum(), [value]])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            m, n, v = blocks.pop()
            last = blocks[-1]
            blocks[-1] = [(last[0] * last[1] + m * n) / (last[1] + n), last[1] + n, last[2] + v]
    return {v: m for m, _, values in blocks for v in values}


def test_calibrated_probabilities(spark, sf001):
    labels = churn.subscribers(spark, sf001).select("customer_id", "churn")
    got = churn.calibrated(spark, sf001).join(labels, "customer_id").toPandas().sort_values("churn_probability")
    fit = got[got["used_for_fit"]]
    assert len(got) == labels.count() and len(fit) == -(-len(got) // 4)
    want = rising_fit(fit["churn_probability"].to_numpy(), fit["churn"].to_numpy())
    assert fit["calibrated_probability"].to_numpy() == pytest.approx(fit["churn_probability"].map(want).to_numpy())
    x = np.array(sorted(want))
    assert got["calibrated_probability"].to_numpy() == pytest.approx(np.interp(got["churn_probability"], x, [want[v] for v in x]))
