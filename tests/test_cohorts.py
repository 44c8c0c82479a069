"""Cohort retention against counting customers in plain Python."""

from collections import defaultdict

import pytest

from quarry.plans import purchases


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cohort_retention(spark, folder, request):
    base = request.getfixturevalue(folder)
    spent = defaultdict(lambda: defaultdict(float))
    for c, d, a in purchases.purchases_clean(spark, base).select("customer_id", "purchase_date", "purchase_amount").collect():
        if d:
            spent[c][d.year * 12 + d.month] += a
    last = max(m for months in spent.values() for m in months)
    want = {}
    for months in spent.values():
        start = min(months)
        for age in range(last - start + 1):
            row = want.setdefault((start, age), [0, 0, 0.0])
            row[0] += 1
            row[1] += start + age in months
            row[2] += months.get(start + age, 0.0)
    got = purchases.cohort_retention(spark, base).collect()
    assert len(got) == len(want)
    for r in got:
        size, active, amount = want[r["cohort_month"].year * 12 + r["cohort_month"].month, r["months_since"]]
        assert tuple(r)[2:] == pytest.approx((size, active, active / size, amount))
