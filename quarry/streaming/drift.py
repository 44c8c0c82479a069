"""Watching arriving card transactions for features that drift from the training rows.

The training rows' distributions are saved once.  Each batch of arrivals adds
its own summaries, per month, to the saved state; the report merges them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import drift
from quarry.plans import fraud
from quarry.session import input_signature, materialize, state_path
from quarry.sources.tables import table_path
from quarry.streaming.scoring import read_output, run_to_completion

NUMBERS = ["amount", "v1", "v2", "v3"]
CATEGORY = "location_type"
NUMBER_STATE = "month date, feature string, n bigint, sketch binary"
CATEGORY_STATE = "month date, value string, n bigint"


def watch(arrivals: DataFrame, root: str) -> None:
    """Take in what is new in the stream ``arrivals``, keeping each month's distributions under ``root``."""

    def per_batch(batch: DataFrame, _: int) -> dict[str, DataFrame]:
        rows = batch.withColumn("month", F.trunc("event_time", "month"))
        return {
            "numbers": drift.number_sketches(rows, ["month"], NUMBERS),
            "categories": rows.groupBy("month", F.col(CATEGORY).alias("value")).agg(F.count(F.lit(1)).alias("n")),
        }

    run_to_completion(arrivals, root, per_batch)


def report(training: DataFrame, root: str) -> DataFrame:
    """One row a month and feature: rows compared, their largest difference in distribution, and medians."""
    spark = training.sparkSession
    signature = root.rsplit("/", 1)[-1]
    known = materialize(spark, "drift_training_numbers", signature, lambda: drift.number_sketches(training, [], NUMBERS))
    arrived = drift.merged_sketches(read_output(spark, root, "numbers", NUMBER_STATE), ["month"])
    pairs = arrived.join(F.broadcast(known.select("feature", F.col("n").alias("n_training"), F.col("sketch").alias("trained"))), "feature")
    gaps = drift.largest_gap(pairs.where("n_training > 0"), ["month", "feature"], "sketch", "trained")
    middle = F.when(F.col("n_training") > 0, drift.median("trained"))
    numbers = pairs.join(gaps, ["month", "feature"], "left").select(
        "month", "feature", "n_training", F.col("n").alias("n_arrived"), F.col("gap").alias("drift"),
        middle.alias("median_training"), drift.median("sketch").alias("median_arrived"),
    )

    def shares() -> DataFrame:
        return training.groupBy(F.col(CATEGORY).alias("value")).agg(F.count(F.lit(1)).alias("n_training"))

    trained = materialize(spark, "drift_training_categories", signature, shares)
    counts = read_output(spark, root, "categories", CATEGORY_STATE).groupBy("month", "value").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("month").agg(F.sum("n").alias("n_arrived"))
    n_training = trained.agg(F.coalesce(F.sum("n_training"), F.lit(0)).cast("long")).first()[0]
    # Values that only the training rows have are missing in a month's counts: what they leave over is their share.
    both = counts.join(totals, "month").join(trained, "value", "left").fillna(0, ["n_training"])
    p, q = F.try_divide(F.col("n_training"), F.lit(n_training)), F.col("n") / F.col("n_arrived")
    distance = (F.sum(F.abs(p - q)) + F.lit(1.0) - F.sum(p)) / 2
    categories = both.groupBy("month", "n_arrived").agg(distance.alias("drift")).select(
        "month", F.lit(CATEGORY).alias("feature"), F.lit(n_training).alias("n_training"), "n_arrived", F.when(F.lit(n_training > 0), F.greatest("drift", F.lit(0.0))).alias("drift"),
        F.lit(None).cast("double").alias("median_training"), F.lit(None).cast("double").alias("median_arrived"),
    )
    return numbers.unionByName(categories)


def fraud_features(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drift of the features of card transactions that came after those which train the fraud classifier."""
    signature = input_signature(table_path(base, "transactions"))
    root = state_path(spark, "streams", "feature_drift", signature)
    columns = ["txn_id", "event_time", *NUMBERS, CATEGORY]
    later = lambda test: fraud.by_age(spark, base).where(F.col("in_test") == test).select(*columns)
    materialize(spark, "later_transactions", signature, lambda: later(True))
    reader = spark.readStream.schema(later(True).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    watch(reader.parquet(state_path(spark, "tables", "later_transactions", signature)), root)
    return report(later(False), root)
