"""Model jobs: penalised logistic optimum, stratified quotas, metric definitions and laws."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from quarry.operators import metrics, models
from quarry.operators.split import stratified_quotas, stratified_split
from quarry.plans import churn, employees

KNOWN = {
    "contract": ["Month-to-month", "One year", "Two year"],
    "online_security": ["Yes", "No", "No internet service"],
    "tech_support": ["Yes", "No", "No internet service"],
}


def _design(df):
    cols = {}
    for c in ["monthly_charges", "total_charges", "tenure"]:
        x = df[c].astype(float)
        x = x.fillna(x.median())
        std = x.std(ddof=0)
        cols[c] = (x - x.mean()) / (std if std else 1.0)
    cols["senior_citizen"] = df["senior_citizen"].astype(float)
    cols["gender"] = (df["gender"] == "Male").astype(float)
    for c, known in KNOWN.items():
        canon = df[c].map(lambda v: next((k for k in known if v is not None and v.strip(" \t").lower() == k.lower()), None))
        present = sorted(set(canon.dropna()), key=lambda s: s.encode())
        for v in present[1:]:
            cols[f"{c}_{v}"] = (canon == v).astype(float)
    return pd.DataFrame(cols)


def _newton(x, y, iters=60):
    n, p = x.shape
    a = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(p + 1)
    pen = np.ones(p + 1)
    pen[-1] = 0.0
    for _ in range(iters):
        prob = 1 / (1 + np.exp(-a @ w))
        g = a.T @ (prob - y) + pen * w
        h = (a * (prob * (1 - prob))[:, None]).T @ a + np.diag(pen)
        w -= np.linalg.solve(h, g)
    return w


def test_logistic_coefficients_reach_the_penalised_optimum(spark, sf001):
    df = pd.read_parquet(os.path.join(sf001, "subscribers.parquet"))
    df = df.astype(object).where(df.notna(), None)
    x = _design(df)
    w = _newton(x.to_numpy(dtype=float), df["churn"].astype(float).to_numpy())
    want = dict(zip(list(x.columns) + ["intercept"], w))
    got = {r["feature"]: r["coefficient"] for r in churn.logistic_coefficients(spark, sf001).collect()}
    assert set(got) == set(want) and len(got) == 12
    for k, v in want.items():
        assert abs(got[k] - v) <= max(1e-3 * abs(v), 1e-4), (k, got[k], v)


def test_quota_rule():
    assert stratified_quotas({0: 3, 1: 1}, 0.25) == {0: 1, 1: 0}
    q = stratified_quotas({0: 699, 1: 301}, 0.25)
    assert sum(q.values()) == 250 and q == {0: 175, 1: 75}
    q = stratified_quotas({"a": 5, "b": 5, "c": 1}, 0.5)
    assert sum(q.values()) == 6 and q["a"] >= 2 and q["b"] >= 2


def test_stratified_split_is_exact_and_partition_independent(spark, sf001):
    emp = spark.read.parquet(os.path.join(sf001, "employees.parquet")).select("employee_id", "churn")
    a = stratified_split(emp, "employee_id", "churn", 0.25, 42)
    b = stratified_split(emp.repartition(7), "employee_id", "churn", 0.25, 42)
    ra = {r["employee_id"]: r["in_test"] for r in a.collect()}
    rb = {r["employee_id"]: r["in_test"] for r in b.collect()}
    assert ra == rb
    counts = {r[0]: r[1] for r in emp.groupBy("churn").count().collect()}
    quotas = stratified_quotas(counts, 0.25)
    per = {}
    for r in a.collect():
        per[r["churn"]] = per.get(r["churn"], 0) + int(r["in_test"])
    assert per == quotas and sum(per.values()) == math.ceil(0.25 * sum(counts.values()))


def test_metric_definitions(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 0), (0, 1), (0, 0)], "a int, p int")
    m = metrics.binary_metrics(metrics.confusion_counts(df, "a", "p")).first()
    assert m["accuracy"] == pytest.approx(0.6) and m["precision"] == pytest.approx(2 / 3)
    assert m["recall"] == pytest.approx(2 / 3) and m["f1"] == pytest.approx(2 / 3)
    scores = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "y int, s double")
    assert metrics.roc_auc(scores, "y", "s").first()["roc_auc"] == pytest.approx(0.875)
    curve = sorted(map(tuple, metrics.roc_curve(scores, "y", "s").select("threshold", "fpr", "tpr").collect()))
    assert curve == [(0.1, 1.0, 1.0), (0.4, 0.5, 1.0), (0.8, 0.0, 0.5)]
    one_class = spark.createDataFrame([(1, 0.3), (1, 0.5)], "y int, s double")
    assert metrics.roc_auc(one_class, "y", "s").first()["roc_auc"] is None
    empty_pred = spark.createDataFrame([(0, 0), (0, 0)], "a int, p int")
    rep = {r["row_label"]: r for r in metrics.classification_report(metrics.confusion_counts(empty_pred, "a", "p"), ("0", "1")).collect()}
    assert rep["1"]["precision"] == 0.0 and rep["1"]["support"] == 0 and rep["accuracy"]["f1"] == 1.0


def test_churn_laws(spark, sf001):
    t = churn.model_training(spark, sf001).first()
    assert t["n_train"] + t["n_test"] == 1500 and t["n_test"] == 375
    cm = {(r["actual"], r["predicted"]): r["n"] for r in churn.confusion_matrix(spark, sf001).collect()}
    assert sum(cm.values()) == t["n_test"]
    tp, fp, fn = cm[(1, 1)], cm[(0, 1)], cm[(1, 0)]
    assert t["precision"] == pytest.approx(tp / (tp + fp)) and t["recall"] == pytest.approx(tp / (tp + fn))
    scored = churn.scoring(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "subscribers.parquet")).select("customer_id", "churn")
    auc = metrics.roc_auc(scored.join(labels, "customer_id"), "churn", "churn_probability").first()["roc_auc"]
    assert auc >= 0.7
    assert scored.where("(churn_probability > 0.5) != (predicted_churn = 1)").count() == 0


def test_employee_laws(spark, sf001):
    t = employees.churn_training(spark, sf001).first()
    assert 0 <= t["roc_auc"] <= 1 and t["n_test"] == 250
    curve = employees.roc_curve(spark, sf001).orderBy("threshold").collect()
    assert curve[0]["fpr"] == 1.0 and curve[0]["tpr"] == 1.0
    pts = [(0.0, 0.0)] + [(r["fpr"], r["tpr"]) for r in reversed(curve)]
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert area == pytest.approx(t["roc_auc"])
    imp = employees.feature_importances(spark, sf001).collect()
    assert [r["rank"] for r in imp] == list(range(1, 11))
    vals = [r["importance"] for r in imp]
    assert vals == sorted(vals, reverse=True) and sum(vals) <= 1 + 1e-9
    rep = {r["row_label"]: r for r in employees.churn_report(spark, sf001).collect()}
    r1 = rep["Churn (1)"]
    assert r1["tp"] + r1["fp"] + r1["fn"] + r1["tn"] == t["n_test"]


def test_fits_use_all_cores(spark):
    rows = spark.range(20_000, numPartitions=1)
    dealt = models.spread(rows, 20_000)
    sizes = [r["n"] for r in dealt.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert len(sizes) == min(4, spark.sparkContext.defaultParallelism) and max(sizes) < 1.1 * min(sizes)
    assert sorted(r[0] for r in dealt.collect()) == list(range(20_000))
    assert models.spread(rows, 9_999) is rows


def test_a_single_file_is_scored_by_several_tasks(spark):
    # Made-up employees in one partition, as one small file would give.
    numbers = [f"CAST(id % {20 + i} AS double) AS {c}" for i, c in enumerate(employees.NUMERIC)]
    texts = [f"CAST(id % {2 + i} AS string) AS {c}" for i, c in enumerate(employees.CATEGORICAL)]
    people = spark.range(0, 20_000, 1, 1).selectExpr("id AS employee_id", "CAST(id % 3 = 0 AS int) AS churn", *numbers, *texts)
    few = people.limit(300)
    state = employees.fit_state(few)
    model = models.fit_forest(models.assemble(few, ["churn"], employees.feature_columns(state)), "churn", None, n_trees=2, max_depth=3)
    scored = employees.score(people, state, model, ["employee_id"])
    assert scored.rdd.getNumPartitions() == 4
    assert scored.select("employee_id").distinct().count() == 20_000
