"""Choosing the customer churn model among logistic regressions and random forests."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.ml.classification import LogisticRegressionModel, RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.models import assemble, fit_forest, fit_penalized_logistic
from quarry.operators.ranking import shuffle_rows
from quarry.operators.selection import area_under_roc, cross_validated_areas
from quarry.plans import churn
from quarry.session import input_signature, load_json, materialize, save_json, state_path
from quarry.sources.tables import table_path

FOLDS = 3
CANDIDATES = {
    **{f"logistic C={c:g}": partial(fit_penalized_logistic, label="churn", c=c) for c in (0.01, 0.1, 1.0)},
    **{f"forest depth={d}": partial(fit_forest, label="churn", weight=None, max_depth=d) for d in (5, 10)},
}


def _signature(base: str) -> str:
    return input_signature(table_path(base, "subscribers"))


def training_folds(spark: SparkSession, base: str) -> DataFrame:
    """``customer_id`` and ``fold`` of every training row, dealt in seeded random order and written once."""

    def deal() -> DataFrame:
        train = churn.split(spark, base).where(~F.col("in_test")).select("customer_id")
        return shuffle_rows(train, "customer_id", churn.SEED + 1, "n").select("customer_id", (F.col("n") % FOLDS).cast("int").alias("fold"))

    return materialize(spark, "churn_folds", _signature(base), deal)


def preparation(state: dict) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: assemble(rows, ["churn"], churn.feature_columns(state))


def selection(spark: SparkSession, base: str) -> tuple[dict, str]:
    """The comparison's result and the folder that holds it, with the chosen model under ``model``.

    The result names the ``chosen`` candidate and holds the ``areas`` of all,
    the area on the test rows and the fitted preparation.
    """
    path = state_path(spark, "models", "churn_selection", _signature(base))
    saved = load_json(spark, f"{path}/result")
    if saved is not None:
        return saved, path
    subscribers = churn.subscribers(spark, base)
    train = subscribers.join(training_folds(spark, base), "customer_id").persist()
    areas = cross_validated_areas(train, "fold", "churn", lambda rows: preparation(churn.fit_state(rows)), CANDIDATES)
    means = {name: sum(a) / len(a) if a else None for name, a in areas.items()}
    chosen = max(CANDIDATES, key=lambda name: means[name] or 0.0)  # the first of equal ones
    state = churn.fit_state(train)
    model = CANDIDATES[chosen](preparation(state)(train))
    train.unpersist()
    test = subscribers.join(churn.split(spark, base).where("in_test").select("customer_id"), "customer_id")
    both = test.select("churn").distinct().count() == 2
    result = {
        "chosen": chosen,
        "areas": areas,
        "means": means,
        "test_area": area_under_roc(model.transform(preparation(state)(test)), "churn") if both else None,
        "state": state,
    }
    model.write().overwrite().save(f"{path}/model")
    save_json(spark, f"{path}/result", result)
    return result, path


def chosen_model(spark: SparkSession, base: str) -> tuple[dict, LogisticRegressionModel | RandomForestClassificationModel]:
    """Preparation and model of the chosen candidate, for ``churn.score``."""
    result, path = selection(spark, base)
    kind = LogisticRegressionModel if result["chosen"].startswith("logistic") else RandomForestClassificationModel
    return result["state"], kind.load(f"{path}/model")


def model_selection(spark: SparkSession, base: str) -> DataFrame:
    """Every candidate's mean and least area under the ROC curve over the folds, and the chosen one's on the test rows."""
    result, _ = selection(spark, base)
    rows = [
        (name, result["means"][name], min(areas, default=None), name == result["chosen"], result["test_area"] if name == result["chosen"] else None)
        for name, areas in ((name, result["areas"][name]) for name in CANDIDATES)
    ]
    return spark.createDataFrame(rows, "candidate string, mean_auc double, min_auc double, chosen boolean, test_auc double")
