"""Item similarity and recommendations of users with very many ratings."""

import itertools
import math

import numpy as np
import pytest

from quarry.operators import recommend


def test_heavy_user_keeps_all_pairs(spark):
    # Made-up ratings: user 1 rated everything, the others a few items each.
    ratings = {(1, i): 1.0 + i % 5 for i in range(60)} | {(u, (u * k) % 60): 4.0 for u in range(2, 9) for k in range(1, 5)}
    current = spark.createDataFrame([(u, i, r) for (u, i), r in ratings.items()], "user_id long, movie_id long, rating double")
    by_item = {}
    for (u, i), r in ratings.items():
        by_item.setdefault(i, {})[u] = r
    norm = {i: math.sqrt(sum(r * r for r in raters.values())) for i, raters in by_item.items()}
    want = {}
    for a, b in itertools.combinations(sorted(by_item), 2):
        common = by_item[a].keys() & by_item[b].keys()
        want[a, b] = (sum(by_item[a][u] * by_item[b][u] for u in common) / norm[a] / norm[b], len(common))
    found = recommend.item_similarity(current, block_ratings=7).collect()
    assert len(found) == len(want)
    for r in found:
        similarity, n = want[r["item_a"], r["item_b"]]
        assert (r["similarity"], r["n_common"]) == (pytest.approx(similarity), n)
    blocks = recommend.with_blocks(current.selectExpr("user_id u", "movie_id i"), 7).where("u = 1")
    assert blocks.select("block").distinct().count() > 5


def test_one_user_with_many_likes_beside_one_with_few(spark):
    # Made-up ratings: user 1 likes 1,100 movies, which takes several blocks; movie i is like movie 1100 + i % 10.
    liked = [(1, i, 5.0) for i in range(1100)] + [(2, 0, 5.0), (2, 10, 5.0)]
    current = spark.createDataFrame(liked + [(3, 1100 + k, 1.0) for k in range(10)], "user_id long, movie_id long, rating double")
    similar = spark.createDataFrame([(i, 1100 + i % 10, 0.5) for i in range(1100)], "item_a long, item_b long, similarity double")
    want = {(1, k + 1, 1100 + k, 55.0) for k in range(7)} | {(2, 1, 1100, 1.0)} | {(2, k + 1, k, 0.0) for k in range(1, 7)}
    for pairs in (5_000_000, 0):  # by broadcast and by shuffle
        got = recommend.recommend(current, similar, max_broadcast_pairs=pairs).collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want


def test_sums_in_arrays_keep_the_best_and_their_ties(spark):
    # Made-up ratings; similarities of few distinct values make many ties, some only after rounding.
    rng = np.random.default_rng(7)
    rows = {(int(u), int(i)): float(r) for u, i, r in zip(rng.integers(0, 40, 600), rng.integers(0, 60, 600), rng.integers(1, 6, 600))}
    current = spark.createDataFrame([(*k, r) for k, r in rows.items()], "user_id long, movie_id long, rating double")
    pairs = [(a, b, float(rng.choice([0.25, 0.5, 0.5 + 2e-10]))) for a, b in itertools.combinations(range(50), 2) if rng.random() < 0.4]
    similar = spark.createDataFrame(pairs, "item_a long, item_b long, similarity double")
    for digits in (None, 9):
        arrays, joined = (
            set(map(tuple, recommend.recommend(current, similar, tie_digits=digits, max_broadcast_pairs=n).collect())) for n in (5_000_000, 0)
        )
        assert arrays == joined and len(arrays) == 7 * len({u for (u, _), r in rows.items() if r >= 4})

    likes = current.where("rating >= 4").selectExpr("user_id u", "movie_id i")
    units = similar.selectExpr("item_a", "item_b", "CAST(round(similarity * 1e12) AS bigint) units")
    counts = recommend.best_sums(likes, units, 3, 2, 0).groupBy("u").count().collect()
    assert counts and all(r["count"] >= 3 for r in counts)
