"""What was known of daily sales on past nights, and how its history grows."""

import datetime as dt
import os
import tempfile

import pytest

from quarry.plans import daily_sales
from quarry.session import load_json, path_signature, state_path

from .compare import assert_same
from .test_upserts import night


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_equals_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_same(daily_sales.as_known(spark, base), base, daily_sales.AS_KNOWN_SQL)


def test_value_in_force_is_the_regularized_one(spark, sf001):
    now = daily_sales.as_known(spark, sf001).where("known_to IS NULL").select("store_id", "day", "sales")
    reg = daily_sales.regularized(spark, sf001)
    assert now.exceptAll(reg).count() == 0 and reg.where("sales IS NOT NULL").exceptAll(now).count() == 0


def test_nights_and_lookups(spark):
    base = tempfile.mkdtemp(prefix="quarry-history-")
    folder = f"{base}/daily_sales.parquet"
    os.makedirs(folder)
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    at = lambda month, day, hour=1: dt.datetime(2024, month, day, hour)
    night(folder, "a", [(1, may, 10.0, at(5, 2)), (1, may, 11.0, at(5, 5, 1)), (1, may, 12.0, at(5, 5, 9))])
    assert daily_sales.as_known(spark, base).count() == 2
    night(folder, "b", [(1, may, 12.0, at(5, 7)), (1, june, None, at(6, 2)), (1, june, None, at(6, 3))])
    rows = {tuple(r) for r in daily_sales.as_known(spark, base).collect()}
    assert rows == {(1, may, dt.date(2024, 5, 2), dt.date(2024, 5, 4), 10.0), (1, may, dt.date(2024, 5, 5), None, 12.0), (1, june, dt.date(2024, 6, 2), None, None)}
    wanted = [(1, may, dt.date(2024, 5, 1)), (1, may, dt.date(2024, 5, 4)), (1, may, dt.date(2024, 5, 5)), (1, june, dt.date(2024, 7, 1)), (2, may, may)]
    got = daily_sales.sales_known_on(daily_sales.as_known(spark, base), spark.createDataFrame(wanted, "store_id long, day date, night date"))
    assert {tuple(r)[2:] for r in got.collect()} == {(w[2], *k) for w, k in zip(wanted, [(False, None), (True, 10.0), (True, 12.0), (True, None), (False, None)])}


def test_only_touched_parts_are_written(spark):
    base = tempfile.mkdtemp(prefix="quarry-parts-")
    folder = f"{base}/daily_sales.parquet"
    os.makedirs(folder)
    at = dt.datetime(2024, 7, 1)
    night(folder, "a", [(1, dt.date(2024, m, 1), 1.0, at) for m in range(1, 7)])
    daily_sales.daily_table(spark, base)
    record = state_path(spark, "kept", "daily_sales-parts", path_signature(folder)) + "/current"
    before = load_json(spark, record)["parts"]
    night(folder, "b", [(2, dt.date(2024, 6, 2), 5.0, at)])
    assert daily_sales.daily_table(spark, base).count() == 7
    after = load_json(spark, record)["parts"]
    assert len(after) == 6 and [p for p in after if after[p] != before[p]] == [str(2024 * 12 + 6)]
