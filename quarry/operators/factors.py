"""Matrix factorisation of ratings with MLlib's alternating least squares."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import global_row_number
from quarry.session import checkpointed

LOWEST, HIGHEST = 1.0, 5.0


def fit(train: DataFrame, mean: float | None, length: int = 10, penalty: float = 0.2, seed: int = 42) -> DataFrame:
    """``kind`` (user or movie), ``id`` and ``vector`` for every user and movie of (user_id, movie_id, rating).

    MLlib takes 32-bit ids only, so users and movies are numbered first.
    """
    spark = train.sparkSession
    if mean is None:
        return spark.createDataFrame([], "kind string, id bigint, vector array<float>")
    numbers = {
        c: checkpointed(global_row_number(train.select(c).distinct(), [(c, False)], f"{c}_number")) for c in ("user_id", "movie_id")
    }
    numbered = train.join(numbers["user_id"], "user_id").join(numbers["movie_id"], "movie_id")
    ratings = checkpointed(
        numbered.select(F.col("user_id_number").cast("int").alias("user"), F.col("movie_id_number").cast("int").alias("item"), (F.col("rating") - mean).cast("float").alias("rating"))
    )
    model = ALS(rank=length, regParam=penalty, maxIter=10, seed=seed).fit(ratings)
    parts = [("user", "user_id", model.userFactors), ("movie", "movie_id", model.itemFactors)]
    users, movies = [
        v.join(numbers[c], F.col("id") == F.col(f"{c}_number")).select(F.lit(kind).alias("kind"), F.col(c).alias("id"), F.col("features").alias("vector"))
        for kind, c, v in parts
    ]
    return users.unionByName(movies)


def predict(ratings: DataFrame, vectors: DataFrame, mean: float | None) -> DataFrame:
    """Append ``predicted``; users and movies without a vector get the mean."""
    of = lambda kind: vectors.where(F.col("kind") == kind).select(F.col("id").alias(f"{kind}_id"), F.col("vector").alias(f"__{kind}"))
    joined = ratings.join(of("user"), "user_id", "left").join(of("movie"), "movie_id", "left")
    products = F.zip_with("__user", "__movie", lambda a, b: a.cast("double") * b)
    product = F.coalesce(F.aggregate(products, F.lit(0.0), lambda total, x: total + x), F.lit(0.0))
    clipped = F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), F.lit(mean).cast("double") + product))
    return joined.withColumn("predicted", clipped).drop("__user", "__movie")
