"""Physical-plan checks: jobs stay on the JVM and read only the columns they need."""

import contextlib
import io

import pytest

from quarry.plans import churn, daily_sales, employees, experiments, fraud, purchases, ratings, reviews, sales

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "MapInArrow", "PythonMapInArrow")

JOBS = [
    sales.monthly_totals, sales.category_share, sales.box_stats, sales.correlation, sales.describe_categorical,
    purchases.value_counts, purchases.describe_categorical, purchases.duplicate_report, purchases.label_standardization,
    purchases.cleaned_histogram, purchases.customer_summary,
    churn.dummies, churn.risk_roc_curve, churn.scoring, churn.confusion_matrix,
    employees.attrition_by_group, employees.churn_scoring, employees.one_hot_vocabulary,
    experiments.test_results, experiments.value_density,
    fraud.ingest, fraud.isolation_forest, fraud.detection_report, fraud.shuffled, fraud.anomaly_flag_by_score,
    ratings.similarity, ratings.recommendations,
    reviews.review_sentiment, reviews.product_sentiment,
    daily_sales.decomposition, daily_sales.forecast, daily_sales.store_trend,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j in JOBS])
def test_no_python_evaluation_in_plan(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan], plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(sales.monthly_totals(spark, sf001))
    assert "ReadSchema: struct<order_ts:timestamp_ntz,sales:double>" in plan and "order_id" not in plan
    plan = plan_text(experiments.group_summary(spark, sf001))
    assert "ReadSchema: struct<experiment:string,arm:string,value:double>" in plan and "obs_id" not in plan


def test_forest_scoring_runs_in_arrow_batches(spark, sf001):
    state, model = fraud.fitted_forest(spark, sf001)
    plan = plan_text(fraud.score_rows(fraud.clean(spark, sf001), state, model, ["txn_id"]))
    assert "MapInPandas" in plan and "BatchEvalPython" not in plan
