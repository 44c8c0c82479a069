"""Employee attrition: one-hot encoding, a class-weighted random forest, evaluation and scoring.

Medians, scaling and vocabularies are fitted on the training rows of a
seeded stratified split and saved with the forest; class weights balance
the training classes.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import features as fx
from quarry.operators import metrics, profile
from quarry.operators.models import assemble, fit_forest, positive_probability, spread
from quarry.operators.split import stratified_split
from quarry.session import input_signature, load_json, materialize, save_json, state_path
from quarry.sources.tables import read_table, table_path

NUMERIC = ["age", "years_at_company", "last_promotion", "monthly_hours", "salary", "satisfaction_score"]
CATEGORICAL = ["department", "job_role", "education", "business_travel", "marital_status", "gender"]
DESCRIBE = ["age", "years_at_company", "last_promotion", "monthly_hours", "salary", "satisfaction_score", "churn"]
CLASS_NAMES = {0: "No Churn", 1: "Churn"}
REPORT_NAMES = ("No Churn (0)", "Churn (1)")
TEST_SHARE = 0.25
SEED = 42


def employees(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "employees")


def _sig(base: str) -> str:
    return input_signature(table_path(base, "employees"))


def fit_state(train: DataFrame) -> dict:
    return {
        "scaler": fx.fit_standardizer(train, NUMERIC),
        "vocabulary": fx.fit_vocabulary(train, CATEGORICAL),
        "weights": {str(k): v for k, v in fx.balanced_weights(train, "churn").items()},
    }


def feature_columns(state: dict) -> list[tuple[str, Column]]:
    """Six standardised numbers, then one indicator per fitted category."""
    cols = [(c, fx.standardized(c, state["scaler"][c])) for c in NUMERIC]
    for c in CATEGORICAL:
        cols += fx.one_hot(c, state["vocabulary"][c])
    return cols


def weight_column(state: dict) -> Column:
    w = F.lit(None).cast("double")
    for k, v in state["weights"].items():
        w = F.when(F.col("churn") == F.lit(int(k)), F.lit(float(v))).otherwise(w)
    return w


def split(spark: SparkSession, base: str) -> DataFrame:
    """Seeded stratified test assignment (employee_id, churn, in_test), written once."""
    return materialize(
        spark,
        "employee_split",
        _sig(base),
        lambda: stratified_split(employees(spark, base).select("employee_id", "churn"), "employee_id", "churn", TEST_SHARE, SEED),
    )


_LOADED: dict[str, tuple[dict, RandomForestClassificationModel]] = {}


def trained(spark: SparkSession, base: str) -> tuple[dict, RandomForestClassificationModel]:
    """Fitted state and forest, loaded from the shared folder or fitted and saved there."""
    root = state_path(spark, "models", "employee_churn", _sig(base))
    if root in _LOADED:
        return _LOADED[root]
    state = load_json(spark, f"{root}/state")
    if state is not None:
        _LOADED[root] = (state, RandomForestClassificationModel.load(f"{root}/model"))
        return _LOADED[root]
    # Persisted for the fitting passes (statistics, vocabularies, weights, trees), then released.
    train = employees(spark, base).join(split(spark, base).where(~F.col("in_test")).select("employee_id"), "employee_id").persist()
    state = fit_state(train)
    feats = assemble(train.withColumn("__w", weight_column(state)), ["churn", "__w"], feature_columns(state))
    model = fit_forest(feats, "churn", "__w", seed=SEED)
    train.unpersist()
    model.write().overwrite().save(f"{root}/model")
    save_json(spark, f"{root}/state", state)
    _LOADED[root] = (state, model)
    return state, model


def score(df: DataFrame, state: dict, model: RandomForestClassificationModel, keep: list[str]) -> DataFrame:
    # A forest takes far longer to score a row than to read it, so few files would keep few cores busy.
    return positive_probability(model, assemble(spread(df, df.count()), keep, feature_columns(state)), keep)


def test_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Predictions for the test rows, written once per fitted forest."""

    def build() -> DataFrame:
        state, model = trained(spark, base)
        test = employees(spark, base).join(split(spark, base).where(F.col("in_test")).select("employee_id"), "employee_id")
        return score(test, state, model, ["employee_id", "churn"])

    return materialize(spark, "employee_test_predictions", _sig(base), build)


def churn_training(spark: SparkSession, base: str) -> DataFrame:
    """Train (or load) the forest; test-set size, accuracy, precision, recall, F1 and ROC AUC."""
    s = split(spark, base)
    sizes = s.agg(F.count_if(~F.col("in_test")).alias("n_train"), F.count_if(F.col("in_test")).alias("n_test")).first()
    preds = test_predictions(spark, base)
    m = metrics.binary_metrics(metrics.confusion_counts(preds, "churn", "predicted")).first()
    auc = metrics.roc_auc(preds, "churn", "probability_1").first()["roc_auc"]
    row = (sizes["n_train"], sizes["n_test"], m["accuracy"], m["precision"], m["recall"], m["f1"], auc)
    return spark.createDataFrame(
        [row], "n_train bigint, n_test bigint, accuracy double, precision double, recall double, f1 double, roc_auc double"
    )


def churn_report(spark: SparkSession, base: str) -> DataFrame:
    counts = metrics.confusion_counts(test_predictions(spark, base), "churn", "predicted")
    return metrics.classification_report(counts, REPORT_NAMES, with_counts=True)


def churn_fairness(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts and error rates of the forest on its test rows, per gender and marital status."""
    groups = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("category")) for c in ("gender", "marital_status")])
    people = employees(spark, base).select("employee_id", F.inline(groups))
    churn, flag = F.col("churn") == 1, F.col("predicted") == 1
    counts = test_predictions(spark, base).join(people, "employee_id").groupBy("attribute", "category").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(churn & flag).alias("tp"),
        F.count_if(~churn & flag).alias("fp"),
        F.count_if(churn & ~flag).alias("fn"),
        F.count_if(~churn & ~flag).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        "*",
        F.try_divide(tp + fn, F.col("n")).alias("churn_rate"),
        F.try_divide(tp + fp, F.col("n")).alias("flagged_rate"),
        F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(fp, fp + tn).alias("false_positive_rate"),
    )


def roc_curve(spark: SparkSession, base: str) -> DataFrame:
    return metrics.roc_curve(test_predictions(spark, base), "churn", "probability_1").select("threshold", "fpr", "tpr")


def feature_importances(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The most important features of the fitted forest (normalised mean Gini decrease)."""
    state, model = trained(spark, base)
    names = [n for n, _ in feature_columns(state)]
    imp = model.featureImportances.toArray()
    rows = [(n, float(v)) for n, v in zip(names, imp)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance").where(F.col("rank") <= top)


def churn_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Attrition probability and predicted class for every employee."""
    state, model = trained(spark, base)
    s = score(employees(spark, base), state, model, ["employee_id"])
    return s.select("employee_id", F.col("probability_1").alias("churn_probability"), F.col("predicted").alias("predicted_churn"))


def stratified_assignment(spark: SparkSession, base: str) -> DataFrame:
    return split(spark, base)


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    """Balanced class weights over all employees: n / (classes x class count)."""
    counts = employees(spark, base).groupBy("churn").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy()
    return counts.select(
        "churn", "n", (F.sum("n").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("n"))).alias("weight")
    )


def one_hot_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Every category of the categorical columns with its position and indicator name."""
    emp = employees(spark, base)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in CATEGORICAL])
    cats = emp.select(F.inline(entries)).where(F.col("category").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy(F.encode("category", "UTF-8"))
    return cats.select(
        "column_name",
        "category",
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        F.concat_ws("_", "column_name", "category").alias("feature"),
    )


def missing_report(spark: SparkSession, base: str) -> DataFrame:
    return profile.missing_report(employees(spark, base))


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    return profile.describe_numeric(employees(spark, base), DESCRIBE)


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    return profile.class_balance(employees(spark, base), "churn", CLASS_NAMES)


def category_domains(spark: SparkSession, base: str) -> DataFrame:
    return profile.value_counts(employees(spark, base), CATEGORICAL)


# Reference SQL (DuckDB).
CLASS_WEIGHTS_SQL = """
SELECT churn, count(*) AS n, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight FROM employees GROUP BY 1
"""

ONE_HOT_VOCABULARY_SQL = """
WITH l AS (
  SELECT unnest(['department', 'job_role', 'education', 'business_travel', 'marital_status', 'gender']) AS column_name,
         unnest([department, job_role, education, business_travel, marital_status, gender]) AS category FROM employees),
d AS (SELECT DISTINCT column_name, category FROM l WHERE category IS NOT NULL)
SELECT column_name, category, (row_number() OVER (PARTITION BY column_name ORDER BY encode(category)) - 1)::INT AS position,
       column_name || '_' || category AS feature
FROM d
"""

MISSING_REPORT_SQL = """
WITH l AS (
  SELECT unnest(['employee_id', 'age', 'gender', 'marital_status', 'department', 'job_role', 'education', 'business_travel',
                 'years_at_company', 'last_promotion', 'monthly_hours', 'salary', 'satisfaction_score', 'churn']) AS column_name,
         unnest([employee_id IS NULL, age IS NULL, gender IS NULL, marital_status IS NULL, department IS NULL, job_role IS NULL,
                 education IS NULL, business_travel IS NULL, years_at_company IS NULL, last_promotion IS NULL,
                 monthly_hours IS NULL OR isnan(monthly_hours), salary IS NULL OR isnan(salary),
                 satisfaction_score IS NULL OR isnan(satisfaction_score), churn IS NULL]) AS missing
  FROM employees)
SELECT column_name, count(*) FILTER (WHERE missing) AS null_count, 100.0 * count(*) FILTER (WHERE missing) / count(*) AS null_pct
FROM l GROUP BY 1
"""

DESCRIBE_NUMERIC_SQL = """
WITH l AS (
  SELECT unnest(['age', 'years_at_company', 'last_promotion', 'monthly_hours', 'salary', 'satisfaction_score', 'churn']) AS column_name,
         unnest([age::DOUBLE, years_at_company::DOUBLE, last_promotion::DOUBLE, monthly_hours, salary, satisfaction_score,
                 churn::DOUBLE]) AS v FROM employees)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY 1
"""

CLASS_BALANCE_SQL = """
SELECT churn, CASE churn WHEN 0 THEN 'No Churn' WHEN 1 THEN 'Churn' END AS label, count(*) AS n,
       count(*) / sum(count(*)) OVER () AS share
FROM employees GROUP BY 1
"""

CATEGORY_DOMAINS_SQL = """
WITH l AS (
  SELECT unnest(['department', 'job_role', 'education', 'business_travel', 'marital_status', 'gender']) AS column_name,
         unnest([department, job_role, education, business_travel, marital_status, gender]) AS value FROM employees)
SELECT column_name, value, count(*) AS n FROM l GROUP BY 1, 2
"""


GROUP_COLUMNS = ["department", "job_role", "business_travel"]


def attrition_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Employees, leavers and attrition rate per department, job role and business-travel value."""
    emp = employees(spark, base)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in GROUP_COLUMNS])
    long = emp.select(F.inline(entries), "churn")
    return long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_employees"),
        F.count_if(F.col("churn") == 1).alias("n_left"),
        F.avg((F.col("churn") == 1).cast("double")).alias("attrition_rate"),
    )


ATTRITION_BY_GROUP_SQL = """
WITH l AS (
  SELECT unnest(['department', 'job_role', 'business_travel']) AS column_name,
         unnest([department, job_role, business_travel]) AS value, churn FROM employees)
SELECT column_name, value, count(*) AS n_employees, count(*) FILTER (WHERE churn = 1) AS n_left,
       avg((churn = 1)::DOUBLE) AS attrition_rate
FROM l GROUP BY 1, 2
"""
