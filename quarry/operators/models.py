"""Model fitting and scoring helpers around Spark MLlib."""

from __future__ import annotations

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_WORTH_A_TASK = 5_000


def assemble(df: DataFrame, keep: list[str], features: list[tuple[str, Column]]) -> DataFrame:
    """Feature columns as doubles plus a ``features`` vector, keeping ``keep``."""
    cols = df.select(*keep, *[c.cast("double").alias(n) for n, c in features])
    return VectorAssembler(inputCols=[n for n, _ in features], outputCol="features", handleInvalid="error").transform(cols)


def spread(table: DataFrame, rows: int) -> DataFrame:
    """``table`` dealt evenly over the cluster's cores, if its ``rows`` are worth it.

    Fitting a model, or scoring with a forest, costs far more time per byte than
    what partitions are sized for: a table of a few megabytes would keep one
    core busy and the others idle.
    """
    parts = min(table.sparkSession.sparkContext.defaultParallelism, rows // ROWS_WORTH_A_TASK)
    return table.repartition(parts) if parts > 1 else table


def fit_penalized_logistic(train: DataFrame, label: str, c: float = 1.0, weight: str | None = None) -> LogisticRegressionModel:
    """L2-penalised logistic regression minimising sum(log loss) + ||w||^2 / (2C).

    MLlib minimises mean(log loss) + regParam ||w||^2 / 2 on the raw
    features when standardization is off, so regParam = 1 / (C n).  The
    intercept is not penalised.
    """
    n = train.count()
    lr = LogisticRegression(
        featuresCol="features",
        labelCol=label,
        regParam=1.0 / (c * max(n, 1)),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=1000,
        tol=1e-12,
    )
    if weight:
        lr.setWeightCol(weight)
    return lr.fit(spread(train, n).withColumn(label, F.col(label).cast("double")))


def fit_forest(
    train: DataFrame,
    label: str,
    weight: str | None,
    n_trees: int = 100,
    max_depth: int = 12,
    max_bins: int = 64,
    seed: int = 42,
) -> RandomForestClassificationModel:
    """Gini random forest with bootstrap rows and sqrt(features) tried per split."""
    rf = RandomForestClassifier(
        featuresCol="features",
        labelCol=label,
        numTrees=n_trees,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        bootstrap=True,
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        # More nodes split per pass over the data and node ids cached between
        # passes: fewer, cheaper passes for the same trees.
        maxMemoryInMB=1024,
        cacheNodeIds=True,
    )
    if weight:
        rf.setWeightCol(weight)
    return rf.fit(spread(train, train.count()).withColumn(label, F.col(label).cast("double")))


def positive_probability(model, features: DataFrame, keep: list[str], threshold: float = 0.5) -> DataFrame:
    """``keep`` columns plus the class-1 probability and the class it implies (> threshold)."""
    scored = model.transform(features)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(*keep, p.alias("probability_1")).withColumn(
        "predicted", (F.col("probability_1") > F.lit(threshold)).cast("int")
    )
