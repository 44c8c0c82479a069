"""Sessions of payments that arrive in any order equal those of the whole table."""

import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quarry.streaming import sessions

from .compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_table(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_same(sessions.payment_sessions(spark, base), base, sessions.PAYMENT_SESSIONS_SQL)


def test_batches_in_odd_order(spark, sf001):
    """Files arrive newest first, some twice; a few transactions change their values between deliveries."""
    rows = pq.read_table(f"{sf001}/transactions.parquet").sort_by([("event_time", "descending")]).slice(0, 3000)
    # Made up: an earlier delivery of every 50th payment, with another time, account or amount.
    table = rows.to_pandas()
    earlier = table[table["txn_id"] % 50 == 0].drop_duplicates("txn_id").copy()
    earlier["ingest_time"] -= pd.Timedelta(days=400)
    earlier["event_time"] -= pd.Timedelta(minutes=25)
    earlier.loc[earlier["txn_id"] % 150 == 0, "account_id"] += 1
    earlier.loc[earlier["txn_id"] % 200 == 0, "amount"] = -1.0
    work = tempfile.mkdtemp(prefix="quarry-sessions-")
    folder = os.path.join(work, "transactions.parquet")
    os.makedirs(folder)
    parts = [rows.slice(0, 1200), rows.slice(1000, 900), rows.slice(1900), pa.Table.from_pandas(earlier, rows.schema, preserve_index=False)]
    for i, part in enumerate(parts):
        pq.write_table(part, f"{folder}/{i}.parquet")
        got = sessions.payment_sessions(spark, work)
    pq.write_table(pa.concat_tables(parts), f"{work}/all.parquet")
    os.makedirs(f"{work}/whole")
    os.symlink(f"{work}/all.parquet", f"{work}/whole/transactions.parquet")
    assert_same(got, f"{work}/whole", sessions.PAYMENT_SESSIONS_SQL, digits=5)


def test_busy_account(spark):
    """An account that pays every second of a day leaves a row for each half hour to be put in order."""
    payments = spark.range(86_400).selectExpr(
        "7L AS account_id", "timestampadd(SECOND, id, TIMESTAMP_NTZ '1969-12-31 12:00:00') AS event_time", "CAST(1 AS decimal(28,8)) AS amount"
    )
    slots = sessions.half_hours(payments).collect()
    assert len(slots) == 48
    assert all((s["session_end"] - s["session_start"]).seconds == 1799 and s["n"] == s["amount"] == 1800 for s in slots)
