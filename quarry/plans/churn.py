"""Customer churn: encoding, scaling, a penalised logistic model, its evaluation and scoring.

The split is a seeded stratified 75/25 assignment; medians, scaling and
vocabularies are fitted on the training rows only and saved with the
model, so batch and stream scoring apply exactly the fitted state.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import nan_to_null
from quarry.operators import features as fx
from quarry.operators import metrics, profile
from quarry.operators.models import assemble, fit_penalized_logistic, positive_probability
from quarry.operators.split import stratified_split
from quarry.session import input_signature, load_json, materialize, save_json, state_path
from quarry.sources.tables import read_table, table_path

# Known categories of the service columns; other spellings match none.
KNOWN = {
    "contract": ["Month-to-month", "One year", "Two year"],
    "online_security": ["Yes", "No", "No internet service"],
    "tech_support": ["Yes", "No", "No internet service"],
}
NUMERIC = ["monthly_charges", "total_charges", "tenure"]
DESCRIBE = ["senior_citizen", "tenure", "monthly_charges", "total_charges", "churn"]
CLASS_NAMES = {0: "No Churn", 1: "Churn"}
TEST_SHARE = 0.25
SEED = 42


def subscribers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "subscribers")


def gender_code(c: str = "gender") -> Column:
    """Female 0, Male 1 (their sorted positions)."""
    return F.when(F.col(c) == "Male", F.lit(1)).when(F.col(c) == "Female", F.lit(0))


def fit_state(train: DataFrame) -> dict:
    return {"scaler": fx.fit_standardizer(train, NUMERIC), "dummies": fx.fit_dummy_vocabulary(train, KNOWN)}


def feature_columns(state: dict, gender_name: str = "gender") -> list[tuple[str, Column]]:
    """The eleven model features, in a fixed order."""
    cols = [(c, fx.standardized(c, state["scaler"][c])) for c in NUMERIC]
    cols += [("senior_citizen", F.col("senior_citizen")), (gender_name, gender_code())]
    cols += fx.dummies(KNOWN, state["dummies"])
    return cols


def _root(spark: SparkSession, base: str) -> str:
    return state_path(spark, "models", "customer_churn", input_signature(table_path(base, "subscribers")))


def split(spark: SparkSession, base: str) -> DataFrame:
    """Seeded stratified test assignment (customer_id, churn, in_test), written once."""
    sig = input_signature(table_path(base, "subscribers"))
    return materialize(
        spark,
        "subscriber_split",
        sig,
        lambda: stratified_split(subscribers(spark, base).select("customer_id", "churn"), "customer_id", "churn", TEST_SHARE, SEED),
    )


_LOADED: dict[str, tuple[dict, LogisticRegressionModel]] = {}


def trained(spark: SparkSession, base: str) -> tuple[dict, LogisticRegressionModel]:
    """Fitted state and model, loaded from the shared folder or fitted and saved there."""
    root = _root(spark, base)
    if root in _LOADED:
        return _LOADED[root]
    state = load_json(spark, f"{root}/state")
    if state is not None:
        _LOADED[root] = (state, LogisticRegressionModel.load(f"{root}/model"))
        return _LOADED[root]
    subs = subscribers(spark, base)
    # Persisted for the fitting passes (statistics, vocabularies, optimiser), then released.
    train = subs.join(split(spark, base).where(~F.col("in_test")).select("customer_id"), "customer_id").persist()
    state = fit_state(train)
    model = fit_penalized_logistic(assemble(train, ["churn"], feature_columns(state)), "churn")
    train.unpersist()
    model.write().overwrite().save(f"{root}/model")
    save_json(spark, f"{root}/state", state)
    _LOADED[root] = (state, model)
    return state, model


def score(df: DataFrame, state: dict, model: LogisticRegressionModel, keep: list[str]) -> DataFrame:
    """Apply saved state and model: keep columns, probability_1 and predicted."""
    return positive_probability(model, assemble(df, keep, feature_columns(state)), keep)


def test_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Predictions for the test rows, written once per fitted model."""

    def build() -> DataFrame:
        state, model = trained(spark, base)
        test = subscribers(spark, base).join(split(spark, base).where(F.col("in_test")).select("customer_id"), "customer_id")
        return score(test, state, model, ["customer_id", "churn"])

    return materialize(spark, "churn_test_predictions", input_signature(table_path(base, "subscribers")), build)


def model_training(spark: SparkSession, base: str) -> DataFrame:
    """Train (or load) the model and report test-set size, accuracy, precision, recall and F1."""
    s = split(spark, base)
    sizes = s.agg(F.count_if(~F.col("in_test")).alias("n_train"), F.count_if(F.col("in_test")).alias("n_test")).first()
    m = metrics.binary_metrics(metrics.confusion_counts(test_predictions(spark, base), "churn", "predicted"))
    return m.select(F.lit(sizes["n_train"]).cast("bigint").alias("n_train"), F.lit(sizes["n_test"]).cast("bigint").alias("n_test"), "*")


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return metrics.confusion_matrix(test_predictions(spark, base), "churn", "predicted")


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    counts = metrics.confusion_counts(test_predictions(spark, base), "churn", "predicted")
    return metrics.classification_report(counts, ("0", "1"))


def logistic_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients of the model fitted on every subscriber (state fitted on all rows too)."""
    subs = subscribers(spark, base)
    state = fit_state(subs)
    cols = feature_columns(state)
    model = fit_penalized_logistic(assemble(subs, ["churn"], cols), "churn")
    rows = [(n, float(w)) for (n, _), w in zip(cols, model.coefficients.toArray())] + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def scoring(spark: SparkSession, base: str) -> DataFrame:
    """Churn probability and predicted class for every subscriber."""
    state, model = trained(spark, base)
    s = score(subscribers(spark, base), state, model, ["customer_id"])
    return s.select("customer_id", F.col("probability_1").alias("churn_probability"), F.col("predicted").alias("predicted_churn"))


def retention_curve(spark: SparkSession, base: str) -> DataFrame:
    """Kaplan-Meier estimate of the share of subscribers still there after each month, per contract.

    Subscribers who haven't left count as at risk up to their last known
    month.  Only counts per contract and month are joined and summed.
    """
    months = F.greatest(F.ceil(nan_to_null("tenure")), F.lit(1)).cast("int")
    counts = (
        subscribers(spark, base)
        .where(nan_to_null("tenure").isNotNull())
        .select(fx.known_category("contract", KNOWN["contract"]).alias("contract"), months.alias("month"), "churn")
        .where("contract IS NOT NULL")
        .groupBy("contract", "month")
        .agg(F.count(F.lit(1)).alias("ended"), F.count_if(F.col("churn") == 1).alias("churned"))
    )
    every = counts.groupBy("contract").agg(F.max("month").alias("last")).select("contract", F.explode(F.sequence(F.lit(1), "last")).alias("month"))
    onwards = Window.partitionBy("contract").orderBy("month")
    at_risk = F.sum("ended").over(onwards.rowsBetween(0, Window.unboundedFollowing))
    table = every.join(counts, ["contract", "month"], "left").fillna(0, ["ended", "churned"]).withColumn("at_risk", at_risk)
    so_far = onwards.rowsBetween(Window.unboundedPreceding, 0)
    stayed = F.product(1 - F.col("churned") / F.col("at_risk")).over(so_far)
    spread = F.sum(F.try_divide("churned", F.col("at_risk") * (F.col("at_risk") - F.col("churned")))).over(so_far)
    return table.withColumn("retained", stayed).select(
        "contract", "month", "at_risk", "churned", "retained",
        F.when(F.col("retained") > 0, F.col("retained") * F.sqrt(spread)).otherwise(0.0).alias("std_error"),
    )


def calibration(spark: SparkSession, base: str) -> IsotonicRegressionModel:
    """Correction of churn probabilities, fitted on the test rows, which the model hasn't seen; saved for scoring.

    Equal probabilities are put together first, so what is sorted and fitted
    is one row for each distinct probability.
    """
    path = f"{_root(spark, base)}/calibration"
    if load_json(spark, f"{path}/done") is None:
        fit_calibration(test_predictions(spark, base)).write().overwrite().save(f"{path}/model")
        save_json(spark, f"{path}/done", {"fitted_on": "test rows"})
    return IsotonicRegressionModel.load(f"{path}/model")


def fit_calibration(rows: DataFrame) -> IsotonicRegressionModel:
    """The rising function of ``probability_1`` that is nearest to ``churn`` by squared differences."""
    shares = rows.groupBy("probability_1").agg(F.avg(F.col("churn").cast("double")).alias("share"), F.count(F.lit(1)).cast("double").alias("n"))
    fitted = IsotonicRegression(featuresCol="probability_1", labelCol="share", weightCol="n", predictionCol="calibrated")
    return fitted.fit(shares)


def calibrated(spark: SparkSession, base: str) -> DataFrame:
    """Churn probability of every subscriber, as scored and corrected to observed rates."""
    scored = scoring(spark, base).withColumnRenamed("churn_probability", "probability_1").join(split(spark, base), "customer_id")
    return calibration(spark, base).transform(scored).select(
        "customer_id", F.col("in_test").alias("used_for_fit"), F.col("probability_1").alias("churn_probability"),
        F.col("calibrated").alias("calibrated_probability"),
    )


def dummies(spark: SparkSession, base: str) -> DataFrame:
    """0/1 indicators (first known category dropped) and the gender code, long form."""
    subs = subscribers(spark, base)
    kept = fx.fit_dummy_vocabulary(subs, KNOWN)
    cols = fx.dummies(KNOWN, kept) + [("gender_code", gender_code())]
    entries = F.array(*[F.struct(F.lit(n).alias("feature"), c.cast("int").alias("value")) for n, c in cols])
    return subs.select("customer_id", F.inline(entries))


def scaling_params(spark: SparkSession, base: str) -> DataFrame:
    """Median, mean, population std and scale of each numeric column over all rows."""
    st = fx.fit_standardizer(subscribers(spark, base), NUMERIC)
    rows = [(c, st[c]["median"], st[c]["mean"], st[c]["std"], st[c]["scale"]) for c in NUMERIC]
    return spark.createDataFrame(rows, "column_name string, median double, mean double, std double, scale double")


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    return profile.class_balance(subscribers(spark, base), "churn", CLASS_NAMES)


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    return profile.describe_numeric(subscribers(spark, base), DESCRIBE)


def risk_scores(spark: SparkSession, base: str) -> DataFrame:
    """Fixed rule score round(0.01 charges - 0.02 tenure + 0.5 [month-to-month], 1), in exact decimals."""
    subs = subscribers(spark, base).where(F.col("tenure").isNotNull())
    m2m = (fx.known_category("contract", KNOWN["contract"]) == "Month-to-month").cast("int")
    raw = (
        F.lit(0.01).cast("decimal(4,2)") * F.col("monthly_charges").cast("decimal(14,2)")
        - F.lit(0.02).cast("decimal(4,2)") * F.col("tenure").cast("decimal(14,2)")
        + F.lit(0.5).cast("decimal(4,2)") * F.coalesce(m2m, F.lit(0)).cast("decimal(4,2)")
    )
    score = F.round(raw, 1).cast("double")
    return subs.select("customer_id", "churn", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def risk_confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return metrics.confusion_matrix(risk_scores(spark, base), "churn", "predicted")


def risk_binary_metrics(spark: SparkSession, base: str) -> DataFrame:
    return metrics.binary_metrics(metrics.confusion_counts(risk_scores(spark, base), "churn", "predicted"))


def risk_roc_curve(spark: SparkSession, base: str) -> DataFrame:
    return metrics.roc_curve(risk_scores(spark, base), "churn", "score").select("threshold", "fpr", "tpr")


def risk_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return metrics.roc_auc(risk_scores(spark, base), "churn", "score")


# Reference SQL (DuckDB).
RISK_CTE = """
s AS (
  SELECT churn,
         round(0.01 * monthly_charges::DECIMAL(14,2) - 0.02 * tenure::DECIMAL(14,2)
               + 0.5 * CASE WHEN lower(regexp_replace(contract, '^[\\s\\x{0B}\\p{Z}\\x{1c}-\\x{1f}\\x{85}]+|[\\s\\x{0B}\\p{Z}\\x{1c}-\\x{1f}\\x{85}]+$', '', 'g'))
                         = 'month-to-month' THEN 1 ELSE 0 END, 1)::DOUBLE AS score
  FROM subscribers WHERE tenure IS NOT NULL),
p AS (SELECT churn, score, (score >= 0.5)::INT AS predicted FROM s)
"""

RISK_CONFUSION_MATRIX_SQL = f"""
WITH {RISK_CTE},
g AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(actual, predicted))
SELECT g.actual, g.predicted, count(p.churn) AS n
FROM g LEFT JOIN p ON p.churn = g.actual AND p.predicted = g.predicted GROUP BY 1, 2
"""

RISK_BINARY_METRICS_SQL = f"""
WITH {RISK_CTE},
c AS (SELECT count(*) FILTER (WHERE churn = 1 AND predicted = 1) AS tp, count(*) FILTER (WHERE churn = 0 AND predicted = 1) AS fp,
             count(*) FILTER (WHERE churn = 1 AND predicted = 0) AS fn, count(*) FILTER (WHERE churn = 0 AND predicted = 0) AS tn FROM p)
SELECT CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) ELSE 0 END AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1
FROM c
"""

RISK_ROC_CURVE_SQL = f"""
WITH {RISK_CTE},
t AS (SELECT count(*) FILTER (WHERE churn = 1) AS P, count(*) FILTER (WHERE churn = 0) AS N FROM p),
d AS (SELECT DISTINCT score FROM p)
SELECT d.score AS threshold,
       CASE WHEN N > 0 THEN (SELECT count(*) FROM p WHERE churn = 0 AND p.score >= d.score) / N END AS fpr,
       CASE WHEN P > 0 THEN (SELECT count(*) FROM p WHERE churn = 1 AND p.score >= d.score) / P END AS tpr
FROM d, t
"""

RISK_ROC_AUC_SQL = f"""
WITH {RISK_CTE},
pos AS (SELECT score FROM p WHERE churn = 1), neg AS (SELECT score FROM p WHERE churn = 0)
SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0 THEN
  (SELECT sum(CASE WHEN pos.score > neg.score THEN 1.0 WHEN pos.score = neg.score THEN 0.5 ELSE 0 END) FROM pos, neg)
  / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS roc_auc
"""

CLASS_BALANCE_SQL = """
SELECT churn, CASE churn WHEN 0 THEN 'No Churn' WHEN 1 THEN 'Churn' END AS label, count(*) AS n,
       count(*) / sum(count(*)) OVER () AS share
FROM subscribers GROUP BY 1
"""

DESCRIBE_NUMERIC_SQL = """
WITH l AS (
  SELECT unnest(['senior_citizen', 'tenure', 'monthly_charges', 'total_charges', 'churn']) AS column_name,
         unnest([senior_citizen::DOUBLE, tenure, monthly_charges, total_charges, churn::DOUBLE]) AS v FROM subscribers)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY 1
"""

_WS = r"[\s\x{0B}\p{Z}\x{1c}-\x{1f}\x{85}]"


def _canon_sql(col: str) -> str:
    cases = " ".join(f"WHEN '{k.lower()}' THEN '{k}'" for k in KNOWN[col])
    return f"CASE lower(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')) {cases} END AS {col}"


SUBSCRIBER_DUMMIES_SQL = f"""
WITH s AS (SELECT customer_id, gender, {_canon_sql('contract')}, {_canon_sql('online_security')}, {_canon_sql('tech_support')} FROM subscribers),
v AS (
  SELECT DISTINCT col, val FROM (
    SELECT 'contract' AS col, contract AS val FROM s UNION ALL SELECT 'online_security', online_security FROM s
    UNION ALL SELECT 'tech_support', tech_support FROM s) WHERE val IS NOT NULL),
kept AS (SELECT col, val FROM v QUALIFY row_number() OVER (PARTITION BY col ORDER BY encode(val)) > 1)
SELECT s.customer_id, k.col || '_' || k.val AS feature,
       coalesce((CASE k.col WHEN 'contract' THEN s.contract WHEN 'online_security' THEN s.online_security
                 ELSE s.tech_support END = k.val)::INT, 0) AS value
FROM s CROSS JOIN kept k
UNION ALL
SELECT customer_id, 'gender_code', CASE gender WHEN 'Male' THEN 1 WHEN 'Female' THEN 0 END FROM s
"""

SCALING_PARAMS_SQL = """
WITH l AS (
  SELECT unnest(['monthly_charges', 'total_charges', 'tenure']) AS c,
         unnest([monthly_charges, total_charges, tenure]) AS v0 FROM subscribers),
l2 AS (SELECT c, CASE WHEN isnan(v0) THEN NULL ELSE v0 END AS v FROM l),
m AS (SELECT c, quantile_cont(v, 0.5) AS median FROM l2 GROUP BY 1),
f AS (SELECT l2.c, coalesce(v, median) AS v, median FROM l2 JOIN m USING (c))
SELECT c AS column_name, median, avg(v) AS mean, stddev_pop(v) AS std,
       CASE WHEN stddev_pop(v) IS NULL OR stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale
FROM f GROUP BY c, median
"""

RETENTION_CURVE_SQL = """
WITH s AS (
  SELECT CASE lower(regexp_replace(contract, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))
              WHEN 'month-to-month' THEN 'Month-to-month' WHEN 'one year' THEN 'One year' WHEN 'two year' THEN 'Two year' END AS contract,
         greatest(ceil(tenure), 1)::INT AS month, churn
  FROM subscribers WHERE tenure IS NOT NULL AND NOT isnan(tenure)),
months AS (SELECT contract, unnest(range(1, max(month) + 1))::INT AS month FROM s WHERE contract IS NOT NULL GROUP BY 1),
c AS (
  SELECT m.contract, m.month, count(*) AS at_risk, count(*) FILTER (s.churn = 1 AND s.month = m.month) AS churned
  FROM months m JOIN s ON s.contract = m.contract AND s.month >= m.month GROUP BY 1, 2),
r AS (
  SELECT *, product(1 - churned / at_risk) OVER w AS retained,
         sum(CASE WHEN at_risk > churned THEN churned / (at_risk * (at_risk - churned)) END) OVER w AS spread
  FROM c WINDOW w AS (PARTITION BY contract ORDER BY month))
SELECT contract, month, at_risk, churned, retained, CASE WHEN retained > 0 THEN retained * sqrt(spread) ELSE 0 END AS std_error FROM r
"""
