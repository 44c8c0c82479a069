"""Jobs whose result plain SQL can state, compared with DuckDB on sf0.01 and the odd tables."""

import pytest

from quarry.plans import churn, daily_sales, purchases
from tests.compare import assert_same

CASES = [
    (purchases.missing_report, purchases.MISSING_REPORT_SQL),
    (purchases.value_counts, purchases.VALUE_COUNTS_SQL),
    (purchases.describe_categorical, purchases.DESCRIBE_CATEGORICAL_SQL),
    (purchases.preview, purchases.PREVIEW_SQL),
    (purchases.duplicate_report, purchases.DUPLICATE_REPORT_SQL),
    (purchases.email_validation, purchases.EMAIL_VALIDATION_SQL),
    (purchases.value_parsing, purchases.VALUE_PARSING_SQL),
    (churn.dummies, churn.SUBSCRIBER_DUMMIES_SQL),
    (churn.scaling_params, churn.SCALING_PARAMS_SQL),
    (churn.class_balance, churn.CLASS_BALANCE_SQL),
    (churn.describe_numeric, churn.DESCRIBE_NUMERIC_SQL),
    (churn.risk_confusion_matrix, churn.RISK_CONFUSION_MATRIX_SQL),
    (churn.risk_binary_metrics, churn.RISK_BINARY_METRICS_SQL),
    (churn.risk_roc_curve, churn.RISK_ROC_CURVE_SQL),
    (churn.risk_roc_auc, churn.RISK_ROC_AUC_SQL),
    (daily_sales.decomposition, daily_sales.DECOMPOSITION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_welch_results_match_reference_sql(spark, data_root, folder):
    from quarry.plans import experiments

    base = f"{data_root}/{folder}"
    assert_same(experiments.test_results(spark, base), base, experiments.TEST_RESULTS_SQL)


CLEAN_CASES = [
    (purchases.purchases_clean, purchases.CLEAN_SQL),
    (purchases.cleaned_value_counts, purchases.CLEANED_VALUE_COUNTS_SQL),
    (purchases.cleaned_missing_check, purchases.CLEANED_MISSING_CHECK_SQL),
    (purchases.cleaned_summary, purchases.CLEANED_SUMMARY_SQL),
    (purchases.cleaned_correlation, purchases.CLEANED_CORRELATION_SQL),
    (purchases.cleaned_histogram, purchases.CLEANED_HISTOGRAM_SQL),
    (purchases.stage_histograms, purchases.STAGE_HISTOGRAMS_SQL),
    (purchases.amount_iqr_bounds, purchases.AMOUNT_IQR_BOUNDS_SQL),
    (purchases.outlier_box_stats, purchases.OUTLIER_BOX_STATS_SQL),
    (purchases.label_standardization, purchases.LABEL_STANDARDIZATION_SQL),
]


@pytest.mark.parametrize("job,sql", CLEAN_CASES, ids=[c[0].__name__ for c in CLEAN_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaning_matches_reference_sql(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("name", ["review_sentiment", "sentiment_distribution", "product_sentiment"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sentiment_matches_reference_sql(spark, data_root, name, folder):
    from quarry.plans import reviews

    sql = {"review_sentiment": reviews.REVIEW_SENTIMENT_SQL, "sentiment_distribution": reviews.SENTIMENT_DISTRIBUTION_SQL,
           "product_sentiment": reviews.PRODUCT_SENTIMENT_SQL}[name]
    base = f"{data_root}/{folder}"
    assert_same(getattr(reviews, name)(spark, base), base, sql)


@pytest.mark.parametrize("name", ["customer_summary", "store_trend"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_added_summaries_match_reference_sql(spark, data_root, name, folder):
    job, sql = {
        "customer_summary": (purchases.customer_summary, purchases.CUSTOMER_SUMMARY_SQL),
        "store_trend": (daily_sales.store_trend, daily_sales.STORE_TREND_SQL),
    }[name]
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_attrition_by_group_matches_reference_sql(spark, data_root, folder):
    from quarry.plans import employees

    base = f"{data_root}/{folder}"
    assert_same(employees.attrition_by_group(spark, base), base, employees.ATTRITION_BY_GROUP_SQL)
