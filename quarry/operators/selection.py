"""Comparing candidate models by cross-validation."""

from __future__ import annotations

from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Prepare = Callable[[DataFrame], Callable[[DataFrame], DataFrame]]


def area_under_roc(scored: DataFrame, label: str) -> float:
    """Exact area under the ROC curve of class 1's ``probability``; ties count half."""
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol=label, numBins=0).evaluate(
        scored.withColumn(label, F.col(label).cast("double"))
    )


def cross_validated_areas(
    rows: DataFrame, fold: str, label: str, prepare: Prepare, candidates: dict[str, Callable], at_once: int = 4
) -> dict[str, list[float]]:
    """Area under the ROC curve of every candidate on each fold, fitted on all others.

    ``prepare`` fits the preparation on training rows and returns the function
    that applies it, so nothing is learnt from the fold that is scored.  Folds
    are left out when they, or the others together, lack a class.  Fits run
    ``at_once`` side by side, to keep the cluster busy between their passes.
    """
    counts = {r[0]: (r[1], r[2]) for r in rows.groupBy(fold).agg(F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)).collect()}
    both = [sum(c[i] for c in counts.values()) for i in (0, 1)]
    usable = sorted(f for f, c in counts.items() if all(0 < n < total for n, total in zip(c, both)))
    areas: dict[str, list[float]] = {name: [] for name in candidates}
    for f in usable:
        train = rows.where(F.col(fold) != f)
        apply = prepare(train)
        fitted_on, scored_on = apply(train).persist(), apply(rows.where(F.col(fold) == f)).persist()

        def area(fit: Callable) -> float:
            return area_under_roc(fit(fitted_on).transform(scored_on), label)

        with ThreadPool(at_once) as pool:
            for name, found in zip(candidates, pool.map(area, candidates.values())):
                areas[name].append(found)
        fitted_on.unpersist()
        scored_on.unpersist()
    return areas
