"""Scores, reports and sketches recomputed from the tables with pandas."""

import pytest

from quarry.plans import employees, fraud
from quarry.streaming import scoring


def test_streamed_employee_scores_equal_the_batch(spark, sf001):
    batch = {r["employee_id"]: r for r in employees.churn_scoring(spark, sf001).collect()}
    stream = {r["employee_id"]: r for r in scoring.employee_stream(spark, sf001).collect()}
    assert stream == batch and len(batch) == employees.employees(spark, sf001).count()
    for r in batch.values():
        assert 0 <= r["churn_probability"] <= 1 and r["predicted_churn"] == int(r["churn_probability"] > 0.5)
    actual = {r["employee_id"]: r["churn"] for r in employees.employees(spark, sf001).collect()}
    mean = lambda k: (lambda v: sum(v) / len(v))([r["churn_probability"] for i, r in batch.items() if actual[i] == k])
    assert mean(1) > mean(0) + 0.1


def test_approximate_amount_quantiles_are_close_in_rank(spark, sf001):
    clean = fraud.clean(spark, sf001).toPandas()
    rows = fraud.amount_quantiles_approx(spark, sf001).collect()
    assert len(rows) == 7 * clean["location_type"].nunique()
    for r in rows:
        amounts = clean.loc[clean["location_type"] == r["location_type"], "amount"]
        assert r["n"] == len(amounts)
        slack = 0.005 + 1 / len(amounts)
        assert (amounts < r["amount_q"]).mean() - slack <= r["p"] <= (amounts <= r["amount_q"]).mean() + slack


def test_fraud_report_counts_the_forest_flags(spark, sf001):
    flags = fraud.isolation_forest(spark, sf001).toPandas().merge(fraud.clean(spark, sf001).toPandas()[["txn_id", "is_fraud"]])
    hit, alarm, real = ((flags["is_anomaly"] == 1) & (flags["is_fraud"] == 1)).sum(), (flags["is_anomaly"] == 1).sum(), (flags["is_fraud"] == 1).sum()
    report = {r["row_label"]: r for r in fraud.detection_report(spark, sf001).collect()}["Fraud (1)"]
    assert (report["tp"], report["support"]) == (hit, real)
    assert report["precision"] == pytest.approx(hit / alarm) and report["recall"] == pytest.approx(hit / real)
