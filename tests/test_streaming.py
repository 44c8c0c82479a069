"""Stream scoring equals batch scoring, and a restart neither loses nor repeats rows."""

import os
import tempfile

import pyarrow.parquet as pq

from quarry.plans import churn, fraud, reviews
from quarry.sources.tables import read_table
from quarry.streaming import scoring


def _growing_copy(src_base, table, parts, order=None):
    """A scratch folder where ``table`` is a folder of Parquet files, first part only."""
    work = tempfile.mkdtemp(prefix="quarry-stream-test-")
    folder = os.path.join(work, f"{table}.parquet")
    os.makedirs(folder)
    data = pq.read_table(os.path.join(src_base, f"{table}.parquet"))
    data = data.sort_by(order) if order else data
    cut = [round(i * data.num_rows / parts) for i in range(parts + 1)]
    slices = [data.slice(cut[i], cut[i + 1] - cut[i]) for i in range(parts)]
    return work, folder, slices


def test_churn_stream_restart_with_new_files(spark, sf001):
    work, folder, slices = _growing_copy(sf001, "subscribers", 2)
    pq.write_table(slices[0], os.path.join(folder, "part-0.parquet"))
    first = scoring.churn_stream(spark, work).collect()
    assert len(first) == slices[0].num_rows
    pq.write_table(slices[1], os.path.join(folder, "part-1.parquet"))
    second = scoring.churn_stream(spark, work).collect()
    ids = [r["customer_id"] for r in second]
    assert len(ids) == len(set(ids)) == slices[0].num_rows + slices[1].num_rows
    state, model = scoring.pinned_churn_model(spark, work)
    batch = churn.score(read_table(spark, work, "subscribers"), state, model, ["customer_id"])
    want = {r["customer_id"]: (r["probability_1"], r["predicted"]) for r in batch.collect()}
    assert {r["customer_id"]: (r["churn_probability"], r["predicted_churn"]) for r in second} == want


def test_fraud_stream_drops_redeliveries_across_batches(spark, sf001):
    work, folder, slices = _growing_copy(sf001, "transactions", 2)
    pq.write_table(slices[0], os.path.join(folder, "part-0.parquet"))
    scoring.fraud_stream(spark, work)
    # The second file re-delivers the whole first file as well as new rows.
    pq.write_table(slices[0], os.path.join(folder, "part-1-redelivered.parquet"))
    pq.write_table(slices[1], os.path.join(folder, "part-2.parquet"))
    out = scoring.fraud_stream(spark, work)
    ids = [r["txn_id"] for r in out.select("txn_id").collect()]
    assert len(ids) == len(set(ids))
    state, model = scoring.pinned_forest(spark, work)
    valid = fraud.check(fraud.first_delivery(read_table(spark, work, "transactions"))).where("failed_rule IS NULL")
    batch = fraud.score_rows(valid.select(*fraud.COLUMNS), state, model, ["txn_id"])
    want = {r["txn_id"]: (r["anomaly_score"], r["is_anomaly"]) for r in batch.collect()}
    got = {r["txn_id"]: (r["anomaly_score"], r["is_anomaly"]) for r in out.collect()}
    assert got == want
    bad = scoring.fraud_stream_quarantine(spark, work).collect()
    assert bad and all(r["failed_rule"] for r in bad)
    assert len({r["txn_id"] for r in bad}) == len(bad)


def test_review_stream_equals_batch(spark, sf001):
    got = sorted(map(tuple, scoring.review_stream(spark, sf001).collect()))
    want = sorted(map(tuple, reviews.review_sentiment(spark, sf001).collect()))
    assert got == want
    assert scoring.review_stream(spark, sf001).count() == len(want)


def test_fraud_stream_keeps_the_earliest_delivery(spark, odd):
    """In one batch in any order, and in several as they arrive, the stream accepts what the batch ingestion accepts."""
    want = {r["txn_id"]: r["amount"] for r in fraud.ingest(spark, odd).select("txn_id", "amount").collect()}
    for parts, order in ((1, None), (3, "ingest_time")):
        work, folder, slices = _growing_copy(odd, "transactions", parts, order)
        for i, part in enumerate(slices):
            pq.write_table(part, os.path.join(folder, f"part-{i}.parquet"))
            out = scoring.fraud_stream(spark, work)
        assert {r["txn_id"]: r["amount"] for r in out.select("txn_id", "amount").collect()} == want
