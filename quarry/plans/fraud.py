"""Card transactions: clean ingestion, anomaly detection and its evaluation.

Ingestion keeps each txn_id once (its earliest delivery), checks values
and canonicalises the location type, and sets invalid rows aside with the
rule they failed.  The isolation forest is fitted on the clean table and
saved with its scaling, vocabulary and offset, so stream scoring applies
exactly the batch model.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import canonical_choice
from quarry.operators import features as fx
from quarry.operators import isolation_forest as iforest
from quarry.operators import metrics, profile
from quarry.operators.activity import recent_activity
from quarry.operators.models import assemble, fit_forest, positive_probability
from quarry.operators.quantiles import exact_quantile
from quarry.operators.ranking import global_row_number, shuffle_rows
from quarry.session import checkpointed, input_signature, load_json, materialize, read_if_written, save_json, state_path
from quarry.sources.tables import read_table, table_path

# Canonical location types.
LOCATION_TYPES = ["Online", "In-Store", "ATM", "International_Online"]
COLUMNS = ["txn_id", "account_id", "event_time", "ingest_time", "amount", "v1", "v2", "v3", "location_type", "is_fraud"]
NUMERIC_FEATURES = ["event_seconds", "amount", "v1", "v2", "v3"]
CLASS_NAMES = {0: "Legitimate", 1: "Fraud"}
REPORT_NAMES = ("Legitimate (0)", "Fraud (1)")
QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
SEED = 42


def _sig(base: str) -> str:
    return input_signature(table_path(base, "transactions"))


def first_delivery(df: DataFrame) -> DataFrame:
    """Each txn_id once: the row with the earliest ingest_time (partial aggregation per key)."""
    best = F.min_by(F.struct(*[F.col(c) for c in COLUMNS]), F.col("ingest_time"))
    return df.groupBy("txn_id").agg(best.alias("__r")).select("__r.*")


def failed_rule(df: DataFrame) -> Column:
    """Name of the first validation rule a row fails, or NULL for a valid row."""
    amount = F.col("amount")
    loc = canonical_choice("location_type", LOCATION_TYPES)
    return (
        F.when(amount.isNull() | F.isnan(amount), F.lit("amount_missing"))
        .when(amount <= 0, F.lit("amount_not_positive"))
        .when(F.col("v1").isNull() | F.col("v2").isNull() | F.col("v3").isNull(), F.lit("feature_missing"))
        .when(F.isnan("v1") | F.isnan("v2") | F.isnan("v3"), F.lit("feature_missing"))
        .when(loc.isNull(), F.lit("location_type_unknown"))
    )


def check(df: DataFrame) -> DataFrame:
    """Rows with the canonical location type and the failed rule (NULL when valid)."""
    return df.select(
        *[canonical_choice("location_type", LOCATION_TYPES).alias(c) if c == "location_type" else F.col(c) for c in COLUMNS],
        failed_rule(df).alias("failed_rule"),
        F.col("location_type").alias("raw_location_type"),
    )


def checked(spark: SparkSession, base: str) -> DataFrame:
    return materialize(spark, "transactions_checked", _sig(base), lambda: check(distinct_transactions(spark, base)))


def clean(spark: SparkSession, base: str) -> DataFrame:
    """The clean transactions table: one valid row per txn_id."""
    return materialize(
        spark, "transactions_clean", _sig(base), lambda: checked(spark, base).where(F.col("failed_rule").isNull()).select(*COLUMNS)
    )


def quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Invalid transactions with the rule they failed and their raw location type."""
    return materialize(
        spark,
        "transactions_quarantine",
        _sig(base),
        lambda: checked(spark, base)
        .where(F.col("failed_rule").isNotNull())
        .select(*[c for c in COLUMNS if c != "location_type"], F.col("raw_location_type").alias("location_type"), "failed_rule"),
    )


def ingest(spark: SparkSession, base: str) -> DataFrame:
    """Load raw transactions into the clean table (and the quarantine), returning the clean table."""
    quarantine(spark, base)
    return clean(spark, base)


def distinct_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Each txn_id once, by its earliest delivery; invalid transactions included.  Written once for all jobs."""
    return materialize(spark, "transactions_distinct", _sig(base), lambda: first_delivery(read_table(spark, base, "transactions")))


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    return profile.class_balance(distinct_transactions(spark, base), "is_fraud", CLASS_NAMES)


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    return profile.describe_numeric(distinct_transactions(spark, base), ["amount", "v1", "v2", "v3", "is_fraud"])


def amount_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate amount quantiles per location type (sketch memory bounded per group)."""
    q = profile.approx_quantiles(clean(spark, base), "amount", ["location_type"], QUANTILE_PROBS)
    return q.select("location_type", "p", "n", F.col("value_q").alias("amount_q"))


def shuffled(spark: SparkSession, base: str) -> DataFrame:
    """Seeded random permutation of the clean transactions, numbered 1..n."""
    return shuffle_rows(clean(spark, base).select("txn_id"), "txn_id", SEED).select("row_number", "txn_id")


def event_seconds() -> Column:
    return F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', event_time)").cast("double")


def forest_inputs(df: DataFrame, state: dict) -> DataFrame:
    """Standardised numbers and location indicators, named f0, f1, ..."""
    base_cols = df.withColumn("event_seconds", event_seconds())
    cols = [fx.standardized(c, state["scaler"][c]) for c in NUMERIC_FEATURES]
    cols += [c for _, c in fx.one_hot("location_type", state["vocabulary"])]
    return base_cols.select("*", *[c.cast("double").alias(f"f{i}") for i, c in enumerate(cols)])


def _state_root(spark: SparkSession, base: str) -> str:
    return state_path(spark, "models", "isolation_forest", _sig(base))


def fitted_forest(spark: SparkSession, base: str) -> tuple[dict, iforest.IsolationForestModel]:
    """Scaling, vocabulary, trees and offset: loaded from the shared folder or fitted and saved."""
    root = _state_root(spark, base)
    saved = load_json(spark, f"{root}/state")
    if saved is not None:
        return saved, iforest.IsolationForestModel.from_dict(saved["forest"])
    c = clean(spark, base)
    with_secs = c.withColumn("event_seconds", event_seconds())
    state = {
        "scaler": fx.fit_standardizer(with_secs, NUMERIC_FEATURES),
        "vocabulary": fx.fit_vocabulary(c, ["location_type"])["location_type"],
    }
    state["contamination"] = c.agg(F.avg((F.col("is_fraud") == 1).cast("double"))).first()[0] or 0.0
    inputs = forest_inputs(c, state)
    names = [f"f{i}" for i in range(len(NUMERIC_FEATURES) + len(state["vocabulary"]))]
    model = iforest.fit(inputs, "txn_id", names, seed=SEED)
    # Every clean row is scored once into a written table; the offset search
    # and the scoring jobs read it instead of walking the trees again.
    raw = materialize(spark, "isolation_forest_raw", _sig(base), lambda: iforest.raw_scores(inputs, model, ["txn_id", "is_fraud"]))
    model.offset = exact_quantile(raw, "raw_score", state["contamination"])
    state["forest"] = model.to_dict()
    save_json(spark, f"{root}/state", state)
    return state, model


def scored_clean(spark: SparkSession, base: str) -> DataFrame:
    """anomaly_score and is_anomaly of every clean row, from the written raw scores."""
    state, model = fitted_forest(spark, base)
    raw = read_if_written(spark, state_path(spark, "tables", "isolation_forest_raw", _sig(base)))
    if raw is None:
        return score_rows(clean(spark, base), state, model, ["txn_id", "is_fraud"])
    score = F.col("raw_score") - F.lit(model.offset).cast("double")
    return raw.select("txn_id", "is_fraud", score.alias("anomaly_score"), (score < 0).cast("int").alias("is_anomaly"))


def score_rows(df: DataFrame, state: dict, model: iforest.IsolationForestModel, keep: list[str]) -> DataFrame:
    """anomaly_score = raw - offset and is_anomaly = score < 0 for clean rows."""
    raw = iforest.raw_scores(forest_inputs(df, state), model, keep)
    score = F.col("raw_score") - F.lit(model.offset).cast("double")
    return raw.select(*keep, score.alias("anomaly_score"), (score < 0).cast("int").alias("is_anomaly"))


def isolation_forest(spark: SparkSession, base: str) -> DataFrame:
    """Anomaly score and outlier flag for every clean transaction."""
    return scored_clean(spark, base).select("txn_id", "anomaly_score", "is_anomaly")


def detection_report(spark: SparkSession, base: str) -> DataFrame:
    """Forest flags against fraud labels over all clean rows: per-class report with confusion counts."""
    scored = scored_clean(spark, base)
    return metrics.classification_report(metrics.confusion_counts(scored, "is_fraud", "is_anomaly"), REPORT_NAMES, with_counts=True)


def anomaly_flag_by_score(spark: SparkSession, base: str, contamination: float = 0.02) -> DataFrame:
    """Flag the lowest-scoring share under the stand-in score -(z^2 + v1^2 + v2^2 + v3^2)."""
    c = clean(spark, base)
    mom = c.agg(F.avg("amount").alias("m"), F.stddev_pop("amount").alias("s")).first()
    z = (F.col("amount") - F.lit(mom["m"])) / F.lit(mom["s"] or 1.0)
    scored = c.select("txn_id", (-(z * z + F.col("v1") ** 2 + F.col("v2") ** 2 + F.col("v3") ** 2)).alias("score"))
    offset = exact_quantile(scored, "score", contamination)
    return scored.select("txn_id", "score", (F.col("score") < F.lit(offset)).cast("int").alias("is_anomaly"))


def velocity(spark: SparkSession, base: str) -> DataFrame:
    """Recent activity of the account before every clean transaction."""
    return recent_activity(clean(spark, base).select("txn_id", "account_id", "event_time", "amount"), "account_id", "event_time", "amount").drop("amount")


CLASSIFIER_FEATURES = ["amount", "v1", "v2", "v3", "txns_1h", "txns_24h", "amount_24h", "seconds_since_previous", "amount_ratio"]
THRESHOLDS = range(10, 100, 10)
TEST_SHARE = 0.25


def by_age(spark: SparkSession, base: str) -> DataFrame:
    """Clean transactions with ``in_test``, true for the latest quarter, on which the classifier is tested."""

    def build() -> DataFrame:
        rows = clean(spark, base).withColumn("event_seconds", event_seconds())
        placed = global_row_number(rows, [("event_seconds", False), ("event_time", False), ("txn_id", False)], "place")
        n = rows.count()
        return placed.select(*COLUMNS, (F.col("place") > n - math.ceil(TEST_SHARE * n)).alias("in_test"))

    return materialize(spark, "transactions_by_age", _sig(base), build)


def classifier_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Fraud probability of the latest quarter of transactions, by a forest fitted on the earlier ones.

    The fitted preparation and the forest are saved for scoring.
    """

    def build() -> DataFrame:
        rows = checkpointed(recent_activity(clean(spark, base), "account_id", "event_time", "amount").withColumn("event_seconds", event_seconds()))
        n_train = rows.count() - math.ceil(TEST_SHARE * rows.count())
        placed = checkpointed(global_row_number(rows, [("event_seconds", False), ("event_time", False), ("txn_id", False)], "place"))
        train = placed.where(F.col("place") <= n_train)
        state = {
            "scaler": fx.fit_standardizer(train, CLASSIFIER_FEATURES),
            "vocabulary": fx.fit_vocabulary(train, ["location_type"])["location_type"],
        }
        features = [(c, fx.standardized(c, state["scaler"][c])) for c in CLASSIFIER_FEATURES] + fx.one_hot("location_type", state["vocabulary"])
        weights = fx.balanced_weights(train, "is_fraud")
        weight = F.lit(1.0)
        for label, w in weights.items():
            weight = F.when(F.col("is_fraud") == label, float(w)).otherwise(weight)
        model = fit_forest(assemble(train.withColumn("weight", weight), ["is_fraud", "weight"], features), "is_fraud", "weight", n_trees=50, max_depth=8, seed=SEED)
        root = state_path(spark, "models", "fraud_classifier", _sig(base))
        model.write().overwrite().save(f"{root}/model")
        save_json(spark, f"{root}/state", state)
        test = assemble(placed.where(F.col("place") > n_train), ["txn_id", "is_fraud"], features)
        return positive_probability(model, test, ["txn_id", "is_fraud"])

    return materialize(spark, "fraud_classifier_predictions", _sig(base), build)


def classifier_training(spark: SparkSession, base: str) -> DataFrame:
    """Alerts, precision and recall of the fraud classifier on later transactions, per alert threshold."""
    fraud = F.col("is_fraud") == 1
    alert = lambda pct: F.col("probability_1") >= pct / 100
    counts = classifier_predictions(spark, base).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(fraud).alias("n_fraud"),
        *[F.count_if(alert(pct) & fraud).alias(f"tp{pct}") for pct in THRESHOLDS],
        *[F.count_if(alert(pct) & ~fraud).alias(f"fp{pct}") for pct in THRESHOLDS],
    )
    rows = [F.struct(F.lit(pct).alias("threshold_pct"), "n_test", "n_fraud", F.col(f"tp{pct}").alias("tp"), F.col(f"fp{pct}").alias("fp")) for pct in THRESHOLDS]
    return counts.select(F.inline(F.array(*rows))).select(
        "*",
        F.coalesce(F.try_divide("tp", F.col("tp") + F.col("fp")), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide("tp", "n_fraud"), F.lit(0.0)).alias("recall"),
    )


# Reference SQL (DuckDB).
_CLEAN_CTE = """
d AS (SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_time) = 1),
c AS (
  SELECT txn_id, account_id, event_time, ingest_time, amount, v1, v2, v3,
         CASE lower(regexp_replace(location_type, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))
              WHEN 'online' THEN 'Online' WHEN 'in-store' THEN 'In-Store' WHEN 'atm' THEN 'ATM'
              WHEN 'international_online' THEN 'International_Online' END AS location_type, is_fraud
  FROM d),
clean AS (
  SELECT * FROM c WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount > 0 AND v1 IS NOT NULL AND v2 IS NOT NULL
    AND v3 IS NOT NULL AND NOT isnan(v1) AND NOT isnan(v2) AND NOT isnan(v3) AND location_type IS NOT NULL)
"""

VELOCITY_SQL = f"""
WITH {_CLEAN_CTE}
SELECT txn_id, account_id, event_time, count(*) OVER h AS txns_1h, count(*) OVER d AS txns_24h, coalesce(sum(amount) OVER d, 0) AS amount_24h,
       epoch_us(event_time) / 1e6 - epoch_us(max(event_time) OVER e) / 1e6 AS seconds_since_previous, amount / avg(amount) OVER e AS amount_ratio
FROM clean
WINDOW h AS (PARTITION BY account_id ORDER BY event_time RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       d AS (PARTITION BY account_id ORDER BY event_time RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       e AS (PARTITION BY account_id ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

INGEST_SQL = f"WITH {_CLEAN_CTE} SELECT * FROM clean"

CLASS_BALANCE_SQL = """
WITH d AS (SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY txn_id) = 1)
SELECT is_fraud, CASE is_fraud WHEN 0 THEN 'Legitimate' WHEN 1 THEN 'Fraud' END AS label, count(*) AS n,
       count(*) / sum(count(*)) OVER () AS share
FROM d GROUP BY 1
"""

DESCRIBE_NUMERIC_SQL = """
WITH d AS (SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY txn_id) = 1),
l AS (SELECT unnest(['amount', 'v1', 'v2', 'v3', 'is_fraud']) AS column_name,
             unnest([amount, v1, v2, v3, is_fraud::DOUBLE]) AS v FROM d),
m AS (SELECT column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM l)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM m GROUP BY 1
"""

ANOMALY_FLAG_BY_SCORE_SQL = f"""
WITH {_CLEAN_CTE},
mom AS (SELECT avg(amount) AS m, stddev_pop(amount) AS s FROM clean),
sc AS (SELECT txn_id, -(((amount - m) / s) ^ 2 + v1 ^ 2 + v2 ^ 2 + v3 ^ 2) AS score FROM clean, mom),
off AS (SELECT quantile_cont(score, 0.02) AS o FROM sc)
SELECT txn_id, score, (score < o)::INT AS is_anomaly FROM sc, off
"""
