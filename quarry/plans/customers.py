"""Segments of customers, by how recently, how often and for how much they buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.clusters import fit_clusters, nearest_centre
from quarry.plans.purchases import purchases_clean
from quarry.session import input_signature, load_json, materialize, save_json, state_path
from quarry.sources.tables import table_path

SEGMENTS = 4
HABITS = ["recency_days", "n_purchases", "total_amount"]


def buying_habits(purchases: DataFrame) -> DataFrame:
    """Per customer: days from the last purchase to the latest of all, number of purchases and their total."""
    dated = purchases.where("purchase_date IS NOT NULL")
    latest = F.lit(dated.agg(F.max("purchase_date")).first()[0]).cast("date")
    return dated.groupBy("customer_id").agg(
        F.date_diff(latest, F.max("purchase_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("n_purchases"),
        F.coalesce(F.sum("purchase_amount"), F.lit(0.0)).alias("total_amount"),
    )


def on_log_scale(habits: DataFrame) -> DataFrame:
    """``habits`` with ln(1 + value) of each, named ``log_...``: the scale on which customers are compared."""
    return habits.withColumns({f"log_{c}": F.log1p(F.col(c).cast("double")) for c in HABITS})


def fit_segments(habits: DataFrame, segments: int = SEGMENTS) -> dict:
    """Scaling and segment centres, that of the segment with the largest mean total first."""
    rows = on_log_scale(habits)
    state = fit_clusters(rows, "customer_id", [f"log_{c}" for c in HABITS], segments)
    if state["centres"]:
        totals = rows.groupBy(nearest_centre(state).alias("centre")).agg(F.avg("total_amount").alias("mean")).collect()
        order = sorted(totals, key=lambda r: (-r["mean"], r["centre"]))
        state["centres"] = [state["centres"][r["centre"]] for r in order]
    return state


def with_segment(habits: DataFrame, state: dict) -> DataFrame:
    """Append ``segment``, from 1; works for new customers too."""
    segment = nearest_centre(state) + 1 if state["centres"] else F.lit(None)
    return on_log_scale(habits).withColumn("segment", segment.cast("int")).select("customer_id", *HABITS, "segment")


def customer_segments(spark: SparkSession, base: str) -> DataFrame:
    """Every customer's buying habits and segment; the fitted segments are saved for assigning new customers."""
    signature = input_signature(table_path(base, "purchases"))
    habits = materialize(spark, "buying_habits", signature, lambda: buying_habits(purchases_clean(spark, base)))
    path = state_path(spark, "models", "customer_segment_centres", signature)
    state = load_json(spark, path)
    if state is None:
        state = fit_segments(habits)
        save_json(spark, path, state)
    return with_segment(habits, state)
