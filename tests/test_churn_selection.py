"""The comparison of churn models: folds, areas and the saved choice."""

import numpy as np
import pytest

from quarry.operators.selection import area_under_roc, cross_validated_areas
from quarry.plans import churn, churn_selection


def pair_share(label, score):
    """Share of (churned, stayed) pairs in which the churned one scores higher; ties count half."""
    higher = score[label == 1][:, None] - score[label == 0]
    return ((higher > 0) + 0.5 * (higher == 0)).mean()


def test_selection(spark, sf001):
    got = {r["candidate"]: r for r in churn_selection.model_selection(spark, sf001).collect()}
    assert list(got) == ["logistic C=0.01", "logistic C=0.1", "logistic C=1", "forest depth=5", "forest depth=10"]
    (best,) = [r for r in got.values() if r["chosen"]]
    assert best["mean_auc"] == max(r["mean_auc"] for r in got.values()) >= 0.8
    assert all(r["min_auc"] <= r["mean_auc"] and (r["test_auc"] is None) != r["chosen"] for r in got.values())

    folds = churn_selection.training_folds(spark, sf001).toPandas()
    train = churn.split(spark, sf001).where("NOT in_test").toPandas()
    assert set(folds["customer_id"]) == set(train["customer_id"]) and len(folds) == len(train)
    sizes = folds["fold"].value_counts()
    assert len(sizes) == 3 and sizes.max() - sizes.min() <= 1

    state, model = churn_selection.chosen_model(spark, sf001)
    test = churn.subscribers(spark, sf001).join(churn.split(spark, sf001).where("in_test").select("customer_id"), "customer_id")
    scored = churn.score(test, state, model, ["churn"]).toPandas()
    assert best["test_auc"] == pytest.approx(pair_share(scored["churn"].to_numpy(), scored["probability_1"].to_numpy()))


def test_area_counts_ties_half(spark):
    rng = np.random.default_rng(2)
    label, score = rng.integers(0, 2, 300), rng.integers(0, 20, 300) / 20
    rows = spark.createDataFrame([(int(a), [1 - float(s), float(s)]) for a, s in zip(label, score)], "churn int, p array<double>")
    scored = rows.selectExpr("churn", "p AS probability")
    from pyspark.ml.functions import array_to_vector

    assert area_under_roc(scored.withColumn("probability", array_to_vector("probability")), "churn") == pytest.approx(pair_share(label, score))


def test_folds_without_both_classes_are_left_out(spark):
    rows = spark.createDataFrame([(0, 0), (0, 0), (1, 0), (1, 0)], "fold int, churn int")
    assert cross_validated_areas(rows, "fold", "churn", None, {"any": None}) == {"any": []}
