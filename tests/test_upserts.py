"""Kept tables take in new files only, and rebuild when an old file changes."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from quarry.plans import daily_sales


def night(folder, name, rows):
    schema = pa.schema([("store_id", pa.int64()), ("day", pa.date32()), ("sales", pa.float64()), ("loaded_at", pa.timestamp("us"))])
    pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), f"{folder}/{name}.parquet")


def test_two_nights_and_a_repeat(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="quarry-nights-")
    folder = f"{base}/daily_sales.parquet"
    os.makedirs(folder)
    read = []
    plain = daily_sales.read_files
    monkeypatch.setattr(daily_sales, "read_files", lambda s, n, files: read.append(len(files)) or plain(s, n, files))

    def table():
        return {(r["store_id"], r["day"].day): r["sales"] for r in daily_sales.daily_table(spark, base).collect()}

    day = lambda d: dt.date(2024, 1, d)
    night(folder, "a", [(1, day(1), 5.0, dt.datetime(2024, 1, 2)), (1, day(2), 6.0, dt.datetime(2024, 1, 3))])
    assert table() == {(1, 1): 5.0, (1, 2): 6.0}
    night(folder, "b", [(1, day(1), 7.0, dt.datetime(2024, 1, 4)), (1, day(4), 1.0, dt.datetime(2024, 1, 5))])
    want = {(1, 1): 7.0, (1, 2): 6.0, (1, 4): 1.0}
    assert table() == want and table() == want
    assert read == [1, 1]
    assert daily_sales.regularized(spark, base).count() == 4
    night(folder, "a", [(1, day(2), 8.0, dt.datetime(2024, 1, 3)), (2, day(2), 3.0, dt.datetime(2024, 1, 3))])
    assert table() == {(1, 1): 7.0, (1, 2): 8.0, (1, 4): 1.0, (2, 2): 3.0}
    assert read == [1, 1, 2]
