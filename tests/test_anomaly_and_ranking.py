"""Exact quantiles, isolation-forest laws, seeded shuffles and samples."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import features, quantiles
from quarry.operators.isolation_forest import _pack, average_path_length, grow_tree, mean_path_length
from quarry.operators.ranking import global_row_number, seeded_sample, shuffle_rows
from quarry.plans import fraud


def test_exact_quantile_refines_to_numpy(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(size=20000), np.full(500, 1.25), [np.nan] * 3])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    clean = vals[~np.isnan(vals)]
    for p in [0.0, 0.02, 0.5, 0.97, 1.0]:
        got = quantiles.order_statistics(df, "x", [int(p * (len(clean) - 1))], max_collect=500)[0]
        assert got == np.sort(clean)[int(p * (len(clean) - 1))]
        assert quantiles.exact_quantile(df, "x", p) == pytest.approx(np.percentile(clean, p * 100), abs=1e-12)


def test_path_length_constants():
    assert list(average_path_length([0, 1, 2])) == [0.0, 0.0, 1.0]
    assert average_path_length([256])[0] == pytest.approx(2 * (np.log(255) + 0.5772156649) - 2 * 255 / 256)


def test_tree_isolates_every_point():
    x = np.array([[0.0, 1.0], [1.0, 1.0], [2.0, 1.0], [2.0, 1.0]])
    t = grow_tree(x, np.random.default_rng(0), max_depth=8)
    leaves = [i for i, f in enumerate(t["feature"]) if f == -1]
    assert sum(t["size"][i] for i in leaves) == 4
    assert all(t["size"][i] == 1 or t["depth"][i] == 8 or t["size"][i] == 2 for i in leaves)


def test_forest_laws(spark, sf001):
    scored = fraud.isolation_forest(spark, sf001)
    rows = scored.collect()
    labels = {r["txn_id"]: r["is_fraud"] for r in fraud.clean(spark, sf001).select("txn_id", "is_fraud").collect()}
    assert len(rows) == len(labels)
    contamination = sum(labels.values()) / len(labels)
    flagged = sum(r["is_anomaly"] for r in rows) / len(rows)
    assert abs(flagged - contamination) <= 0.002
    assert all((r["anomaly_score"] < 0) == (r["is_anomaly"] == 1) for r in rows)
    fraud_rows = [r for r in rows if labels[r["txn_id"]] == 1]
    if len(fraud_rows) >= 100:
        assert sum(r["is_anomaly"] for r in fraud_rows) / len(fraud_rows) >= 0.6


def test_ingest_keeps_each_valid_transaction_once(spark, data_root):
    base = os.path.join(data_root, "odd")
    clean = fraud.ingest(spark, base)
    assert clean.count() == clean.select("txn_id").distinct().count()
    bad = fraud.quarantine(spark, base)
    assert clean.join(bad, "txn_id").count() == 0
    assert set(r[0] for r in clean.select("location_type").distinct().collect()) <= set(fraud.LOCATION_TYPES)
    raw_ids = spark.read.parquet(os.path.join(base, "transactions.parquet")).select("txn_id").distinct().count()
    assert clean.count() + bad.count() == raw_ids


def test_shuffle_is_a_seeded_permutation(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = {r["k"]: r["row_number"] for r in shuffle_rows(df, "k", 42).collect()}
    b = {r["k"]: r["row_number"] for r in shuffle_rows(df.repartition(13), "k", 42).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 5001))
    c = {r["k"]: r["row_number"] for r in shuffle_rows(df, "k", 43).collect()}
    assert a != c


def test_global_row_number_small_buckets(spark):
    from quarry.operators import ranking

    df = spark.createDataFrame([(float(v), i) for i, v in enumerate([5, 1, 3, 3, 9, -2, 0, 7])], "v double, i long")
    got = ranking.running_totals(df, [("v", False), ("i", False)], {"rn": ranking.F.lit(1)}, rows_per_bucket=2)
    order = sorted(range(8), key=lambda i: ([5, 1, 3, 3, 9, -2, 0, 7][i], i))
    want = {i: r + 1 for r, i in enumerate(order)}
    assert {r["i"]: r["rn"] for r in got.collect()} == want
    assert global_row_number(df, [("v", True), ("i", False)]).count() == 8


def test_seeded_sample(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    a = sorted(r["k"] for r in seeded_sample(df, "k", 5, 1).collect())
    b = sorted(r["k"] for r in seeded_sample(df.repartition(9), "k", 5, 1).collect())
    assert a == b and len(a) == 5
    assert seeded_sample(df.limit(3), "k", 5, 1).count() == 3


def test_many_quantiles_with_ties_in_one_search(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.integers(0, 50, size=30000).astype(float), rng.normal(size=5000)])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    monkeypatch.setattr(quantiles, "MAX_COLLECT", 300)
    monkeypatch.setattr(quantiles.order_statistics, "__defaults__", (300,))
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = quantiles.exact_quantiles(df, "x", probs)
    assert got == pytest.approx([np.percentile(vals, p * 100) for p in probs], abs=1e-12)


def test_sample_rows_by_fraction_and_with_replacement(spark):
    from quarry.operators.ranking import sample_rows

    df = spark.range(200).withColumnRenamed("id", "k")
    frac = sample_rows(df, "k", 7, fraction=0.1)
    assert frac.count() == 20 and frac.select("k").distinct().count() == 20
    rep = sample_rows(df, "k", 7, n=500, replace=True).collect()
    assert len(rep) == 500 and len({r["draw"] for r in rep}) == 500
    assert len({r["k"] for r in rep}) < 200  # draws repeat rows
    again = sample_rows(df.repartition(5), "k", 7, n=500, replace=True).collect()
    assert sorted((r["draw"], r["k"]) for r in rep) == sorted((r["draw"], r["k"]) for r in again)
    with pytest.raises(ValueError):
        sample_rows(df, "k", 7)


@pytest.mark.parametrize("exact_limit", [0, 1_000_000], ids=["ranges", "exact_buffer"])
def test_grouped_quantiles_exact_with_ties_and_tiny_groups(spark, monkeypatch, exact_limit):
    monkeypatch.setattr(quantiles, "MAX_EXACT_DISTINCT", exact_limit)
    rng = np.random.default_rng(1)
    rows = [("a", float(v)) for v in rng.integers(0, 30, 20000)] + [("b", float(v)) for v in rng.normal(size=5000)]
    rows += [("c", 1.0), ("d", 1.0), ("d", 3.0), ("e", None), ("e", float("nan")), ("e", 2.0)]
    # Half of the rows on each of two values, with many others between them; and a group without a name.
    rows += [("f", v) for v in (0.0, 1.0) for _ in range(3000)] + [("f", v) for v in rng.random(999).tolist()] + [(None, 4.0), (None, 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in quantiles.grouped_quantiles(df, "v", ["g"], [0.25, 0.5, 0.75]).collect()}
    groups = {}
    for g, v in rows:
        if v is not None and v == v:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g]["n"] == len(vals)
        assert [got[g][f"q{i}"] for i in range(3)] == pytest.approx(list(np.percentile(vals, [25, 50, 75])), abs=1e-12)


def test_standardizer_fills_before_it_scales(spark, monkeypatch):
    rng = np.random.default_rng(3)
    x = [None if i % 7 == 0 else float(v) for i, v in enumerate(rng.exponential(50, 4000))]
    df = spark.createDataFrame([(v, 5.0 if i % 2 else None, None) for i, v in enumerate(x)], "x double, same double, none double")
    known = np.array([v for v in x if v is not None])
    filled = np.array([np.median(known) if v is None else v for v in x])
    for limit in (0, 1_000_000):  # by search, and in one pass
        monkeypatch.setattr(features, "MAX_EXACT_DISTINCT", limit)
        got = features.fit_standardizer(df, ["x", "same", "none"])
        want = {"median": np.median(known), "mean": filled.mean(), "std": filled.std(), "scale": filled.std()}
        assert got["x"] == pytest.approx(want, rel=1e-12)
        assert got["same"] == {"median": 5.0, "mean": 5.0, "std": 0.0, "scale": 1.0}
        assert got["none"] == {"median": None, "mean": None, "std": None, "scale": 1.0}


@pytest.mark.parametrize("rows", [1, 2, 5, 256])
def test_path_lengths_equal_a_walk_down_each_tree(rows):
    rng = np.random.default_rng(4)
    trees = [grow_tree(rng.normal(size=(rows, 3)), rng, math.ceil(math.log2(rows))) for _ in range(20)]
    x = rng.normal(size=(200, 3))

    def walk(tree, row):
        node = 0
        while tree["feature"][node] >= 0:
            node = tree["left" if row[tree["feature"][node]] <= tree["threshold"][node] else "right"][node]
        return tree["depth"][node] + average_path_length([tree["size"][node]])[0]

    want = [np.mean([walk(t, row) for t in trees]) for row in x]
    assert np.allclose(mean_path_length(x, _pack(trees)), want, rtol=1e-12)


def test_ranking_is_shared_by_many_tasks(spark):
    """No task gets most of a million rows; the numbers stay right across the pieces."""
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        rows = spark.range(1_000_000).select((F.col("id") * 7919 % 1_000_003).alias("x"))
        ranked = global_row_number(rows, [("x", False)], "place").groupBy(F.spark_partition_id().alias("task"))
        got = ranked.agg(F.count("*").alias("n"), F.min("place").alias("lo"), F.max("place").alias("hi")).collect()
    finally:
        spark.conf.unset(merging)
    assert min(r["lo"] for r in got) == 1 and max(r["hi"] for r in got) == sum(r["n"] for r in got) == 1_000_000
    assert max(r["n"] for r in got) < 900_000
