"""Spelling matches and association rules against brute force."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from quarry.operators import baskets, spelling
from quarry.plans import ratings


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(typed, known, most=2):
    """The known name and distance for ``typed``; ``known`` maps names to rows."""
    best = min(((edits(typed.lower(), k.lower()), -n, k) for k, n in known.items()), default=(most + 1, 0, None))
    return (best[2], best[0]) if best[0] <= most else (None, None)


def test_matches_equal_all_pairs(spark):
    rng = np.random.default_rng(13)
    word = lambda: "".join(rng.choice(list("abÉ "), rng.integers(0, 7)))
    known = {word(): int(rng.integers(1, 4)) for _ in range(12)} | {"x" * 60: 2}
    typed = {word() for _ in range(300)} | {"", "x" * 61, "x" * 500, "X" * 58}
    got = spelling.match_spellings(
        spark.createDataFrame([(t,) for t in typed], "typed string"), spark.createDataFrame(list(known.items()), "city string, n long"), "city"
    )
    assert {r["typed"]: (r["city"], r["distance"]) for r in got.collect()} == {t: nearest(t, known) for t in typed}
    assert {r["city"] for r in spelling.frequent_names(spark.createDataFrame([("a",)] * 99 + [("b",)] + [("c",)] * 2, "city string"), "city", 0.01).collect()} == {"a", "c"}


def counted(likes, least, share):
    """Baskets of every frequent set, by growing sets item by item."""
    users = {}
    for user, movie in likes:
        users.setdefault(user, set()).add(movie)
    enough = lambda n: n >= least and n >= share * len(users)
    found, level = {}, {(m,): {u for u in users if m in users[u]} for m in {m for _, m in likes}}
    level = {s: u for s, u in level.items() if enough(len(u))}
    singles = {s[0]: u for s, u in level.items()}
    while level:
        found |= {s: len(u) for s, u in level.items()}
        grown = {(*s, m): u & singles[m] for s, u in level.items() for m in singles if m > s[-1]}
        level = {s: u for s, u in grown.items() if enough(len(u))}
    return found, len(users)


def test_rules_of_random_baskets(spark):
    rng = np.random.default_rng(14)
    likes = {(u, int(m)) for u in range(120) for m in rng.choice(12, rng.integers(1, 8), replace=False, p=np.arange(1, 13) / 78)}
    found, total = counted(likes, 10, 0.05)
    got = baskets.association_rules(spark.createDataFrame(sorted(likes), "u long, m long"), "u", "m", 10, 0.05).collect()
    want = {(s[:i] + s[i + 1 :], s[i]) for s in found if len(s) > 1 for i in range(len(s))}
    assert len(got) == len(want) and {(tuple(r["antecedent"]), r["consequent"]) for r in got} == want
    for r in got:
        n, a, c = found[tuple(sorted([*r["antecedent"], r["consequent"]]))], found[tuple(r["antecedent"])], found[r["consequent"],]
        assert (r["n"], r["support"], r["confidence"], r["lift"]) == pytest.approx((n, n / total, n / a, n / a / (c / total)))


def test_pairs_of_liked_movies(spark, sf001):
    users = {}
    for u, m in ratings.latest(spark, sf001).where("rating >= 4").select("user_id", "movie_id").collect():
        users.setdefault(u, []).append(m)
    pairs = Counter(p for movies in users.values() for p in combinations(sorted(movies), 2))
    frequent = {p for p, n in pairs.items() if n >= 10 and n >= 0.02 * len(users)}
    got = [r for r in ratings.association_rules(spark, sf001).collect() if len(r["antecedent"]) == 1]
    assert len(got) == 2 * len(frequent) and {tuple(sorted([*r["antecedent"], r["consequent"]])) for r in got} == frequent
    assert ratings.association_rules(spark, sf001).columns == ["antecedent", "consequent", "n_users", "support", "confidence", "lift"]
