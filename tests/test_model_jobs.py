"""Jobs without reference SQL: brute-force versions on small made-up rows, and laws on the tables."""

import datetime as dt
import os
import random
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quarry.plans import employees, fraud, ratings
from quarry.streaming import scoring

T0 = dt.datetime(2024, 1, 1)


def write(rows, schema, name, parts=1):
    """A new folder holding table ``name`` in ``parts`` files."""
    base = tempfile.mkdtemp(prefix="quarry-rows-")
    os.makedirs(f"{base}/{name}.parquet")
    for i in range(parts):
        pq.write_table(pa.Table.from_pylist(rows[i::parts], schema), f"{base}/{name}.parquet/{i}.parquet")
    return base


def top_seven(scores):
    return [m for m, _ in sorted(scores.items(), key=lambda e: (-round(e[1], 9), e[0]))[:7]]


def test_recommendation_evaluation_by_brute_force(spark):
    rng = random.Random(3)
    log = {(u, m): (float(rng.randint(1, 5)), T0 + dt.timedelta(days=rng.randint(0, 5))) for u in range(25) for m in rng.sample(range(30), 9)}
    schema = pa.schema([("user_id", pa.int64()), ("movie_id", pa.int64()), ("rating", pa.float64()), ("rated_at", pa.timestamp("us"))])
    base = write([{"user_id": u, "movie_id": m, "rating": r, "rated_at": t} for (u, m), (r, t) in log.items()], schema, "ratings")

    likes = {u: [m for (v, m), (r, _) in log.items() if v == u and r >= 4] for u in range(25)}
    hidden = {u: max(ms, key=lambda m: (log[u, m][1], m)) for u, ms in likes.items() if len(ms) > 1}
    rest = {k: r for k, (r, _) in log.items() if hidden.get(k[0]) != k[1]}
    vectors = {m: {u: r for (u, n), r in rest.items() if n == m} for m in {m for _, m in rest}}
    norm = {m: sum(r * r for r in v.values()) ** 0.5 for m, v in vectors.items()}
    want = {"item_similarity": {}, "popularity": {}}
    for u, movie in hidden.items():
        liked = {m for m in likes[u] if m != movie}
        candidates = vectors.keys() - liked
        cosine = lambda a, b: sum(r * vectors[b].get(v, 0) for v, r in vectors[a].items()) / norm[a] / norm[b]
        for method, found in (
            ("item_similarity", top_seven({c: sum(cosine(i, c) for i in liked) for c in candidates})),
            ("popularity", top_seven({c: sum(r >= 4 for r in vectors[c].values()) for c in candidates})),
        ):
            if movie in found:
                want[method][u] = found.index(movie) + 1
    got = ratings.hidden_movie_ranks(spark, base).collect()
    assert {r["user_id"]: r["movie_id"] for r in got} == hidden
    for method, ranks in want.items():
        assert {r["user_id"]: r[method] for r in got if r[method]} == ranks
    for r in ratings.recommendation_evaluation(spark, base).collect():
        ranks = want[r["method"]]
        assert (r["n_users"], r["hits"]) == (len(hidden), len(ranks))
        assert r["mean_reciprocal_rank"] == pytest.approx(sum(1 / k for k in ranks.values()) / len(hidden))


def test_rating_factors_learn_the_training_ratings(spark, sf001):
    r = ratings.factor_training(spark, sf001).first()
    current = ratings.latest(spark, sf001)
    assert r["n_train"] + r["n_test"] == current.count()
    assert r["train_rmse"] < 0.97 * current.toPandas()["rating"].std()
    assert r["test_rmse"] < 1.08 * r["baseline_rmse"] or r["n_test"] < 1000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_totals_do_not_depend_on_arrival(spark, data_root, folder):
    raw = pq.read_table(f"{data_root}/{folder}/transactions.parquet")
    # Later deliveries first, in three batches.
    late_first = raw.sort_by([("ingest_time", "descending")])
    base = tempfile.mkdtemp(prefix="quarry-hours-")
    os.makedirs(f"{base}/transactions.parquet")
    step = -(-len(late_first) // 3)
    for i in range(3):
        path = f"{base}/transactions.parquet/{i}.parquet"
        pq.write_table(late_first.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    got = {(r["hour"], r["location_type"]): (r["n"], r["amount"]) for r in scoring.hourly_totals_stream(spark, base, 1).collect()}
    clean = fraud.clean(spark, f"{data_root}/{folder}").toPandas()
    clean["hour"] = clean["event_time"].dt.floor("h")
    want = clean.groupby(["hour", "location_type"])["amount"].agg(["size", "sum"])
    assert len(got) == len(want)
    for key, row in want.iterrows():
        assert got[key] == (row["size"], pytest.approx(row["sum"]))
    assert scoring.hourly_totals_stream(spark, base, 1).count() == len(want)


def test_fraud_classifier_thresholds(spark, sf001):
    rows = sorted(fraud.classifier_training(spark, sf001).collect(), key=lambda r: r["threshold_pct"])
    clean = fraud.clean(spark, sf001).toPandas().sort_values(["event_time", "txn_id"])
    test = clean.tail(-(-len(clean) // 4))
    assert {(r["n_test"], r["n_fraud"]) for r in rows} == {(len(test), (test["is_fraud"] == 1).sum())}
    for a, b in zip(rows, rows[1:]):
        assert a["tp"] >= b["tp"] and a["fp"] >= b["fp"]
    assert rows[4]["recall"] >= 0.8 and rows[4]["precision"] >= 0.5


def test_fairness_counts_add_up(spark, sf001):
    got = pd.DataFrame([r.asDict() for r in employees.churn_fairness(spark, sf001).collect()])
    report = employees.churn_report(spark, sf001).first()
    for _, group in got.groupby("attribute"):
        assert [group[c].sum() for c in ("tp", "fp", "fn", "tn")] == [report[c] for c in ("tp", "fp", "fn", "tn")]
    assert (got[["tp", "fp", "fn", "tn"]].sum(axis=1) == got["n"]).all()
