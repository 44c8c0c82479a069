"""Customer segments against many restarts of plain k-means."""

import numpy as np
import pytest

from quarry.plans import customers


def scaled(frame):
    x = np.log1p(frame[customers.HABITS].to_numpy(dtype=float))
    return (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1)


def cost(x, centres):
    return ((x[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()


def least_cost(x, k, restarts=40):
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(restarts):
        centres = x[rng.choice(len(x), k, replace=False)]
        for _ in range(60):
            near = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([x[near == i].mean(axis=0) if (near == i).any() else centres[i] for i in range(k)])
        best = min(best, cost(x, centres))
    return best


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_segments_are_tight_and_ordered(spark, folder, request):
    base = request.getfixturevalue(folder)
    first = customers.customer_segments(spark, base).toPandas()
    got = customers.customer_segments(spark, base).toPandas()  # by the saved segments
    assert first.sort_values("customer_id").to_numpy().tolist() == got.sort_values("customer_id").to_numpy().tolist()
    dated = customers.purchases_clean(spark, base).where("purchase_date IS NOT NULL").toPandas()
    by_customer = dated.groupby("customer_id")
    got = got.set_index("customer_id").loc[by_customer.size().index]
    assert got["n_purchases"].tolist() == by_customer.size().tolist()
    assert got["total_amount"].to_numpy() == pytest.approx(by_customer["purchase_amount"].sum().to_numpy())
    last = by_customer["purchase_date"].max()
    assert got["recency_days"].tolist() == [(last.max() - d).days for d in last]

    x = scaled(got)
    means = np.array([x[got["segment"] == s].mean(axis=0) for s in (1, 2, 3, 4)])
    assert cost(x, means) <= 1.02 * least_cost(x, 4)
    nearest = ((x[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert (nearest != got["segment"]).mean() <= 0.02
    totals = got.groupby("segment")["total_amount"].mean()
    assert totals.is_monotonic_decreasing


def test_row_order_has_no_influence(spark, sf001):
    habits = customers.buying_habits(customers.purchases_clean(spark, sf001))
    a = customers.fit_segments(habits)
    b = customers.fit_segments(habits.orderBy("total_amount").repartition(3))
    assert np.array(a["centres"]) == pytest.approx(np.array(b["centres"]))


def test_few_and_no_customers(spark):
    schema = "customer_id long, recency_days int, n_purchases long, total_amount double"
    rows = [(i, 5, 1 + i % 2, 100.0 * (1 + i % 2)) for i in range(6)]  # two kinds, one habit constant
    few = spark.createDataFrame(rows, schema)
    got = customers.with_segment(few, customers.fit_segments(few)).collect()
    assert {(r["n_purchases"], r["segment"]) for r in got} == {(2, 1), (1, 2)}
    none = few.limit(0)
    assert customers.with_segment(none, customers.fit_segments(none)).count() == 0
