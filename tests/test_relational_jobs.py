import pytest

from quarry.plans import daily_sales, experiments, fraud, ratings, reviews
from tests.compare import assert_same

CASES = [
    (daily_sales.regularized, daily_sales.REGULARIZED_SQL),
    (daily_sales.moving_average, daily_sales.MOVING_AVERAGE_SQL),
    (daily_sales.forecast, daily_sales.FORECAST_SQL),
    (daily_sales.weekday_profile, daily_sales.WEEKDAY_PROFILE_SQL),
    (experiments.group_summary, experiments.GROUP_SUMMARY_SQL),
    (experiments.value_density, experiments.VALUE_DENSITY_SQL),
    (ratings.latest, ratings.LATEST_RATINGS_SQL),
    (ratings.sparsity, ratings.RATING_SPARSITY_SQL),
    (ratings.similarity, ratings.MOVIE_SIMILARITY_SQL),
    (daily_sales.forecast_backtest, daily_sales.FORECAST_BACKTEST_SQL),
    (fraud.velocity, fraud.VELOCITY_SQL),
    (reviews.star_report, reviews.STAR_REPORT_SQL),
    (ratings.recommendations, ratings.MOVIE_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)
