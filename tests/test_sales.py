import pytest

from quarry.plans import sales
from tests.compare import assert_same

CASES = [
    (sales.monthly_totals, sales.MONTHLY_TOTALS_SQL),
    (sales.category_share, sales.CATEGORY_SHARE_SQL),
    (sales.region_totals, sales.REGION_TOTALS_SQL),
    (sales.sales_histogram, sales.SALES_HISTOGRAM_SQL),
    (sales.box_stats, sales.BOX_STATS_SQL),
    (sales.correlation, sales.CORRELATION_SQL),
    (sales.scatter_points, sales.SCATTER_POINTS_SQL),
    (sales.describe_categorical, sales.DESCRIBE_CATEGORICAL_SQL),
    (sales.describe_datetime, sales.DESCRIBE_DATETIME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)


def test_quartiles_approx_within_rank_error(spark, sf001):
    import duckdb

    got = {r["product_category"]: r for r in sales.quartiles_approx(spark, sf001).collect()}
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT product_category, list(sales ORDER BY sales) FROM "
        f"(SELECT * FROM '{sf001}/store_orders.parquet' QUALIFY row_number() OVER (PARTITION BY order_id) = 1) GROUP BY 1"
    ).fetchall()
    for cat, vals in rows:
        n = len(vals)
        g = got[cat]
        assert g["n"] == n
        assert g["q1"] <= g["median"] <= g["q3"]
        for p, v in [(0.25, g["q1"]), (0.5, g["median"]), (0.75, g["q3"])]:
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert v in vals
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
