"""Feature preparation with separate fit and transform steps.

Fitting reduces a table to a small, JSON-serialisable state (medians,
means, scales, vocabularies); transforming applies that state as literal
column expressions, so scoring new rows or a stream needs no join and no
access to the training data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.parsing import canonical_choice, nan_to_null
from quarry.operators.quantiles import MAX_EXACT_DISTINCT, exact_quantile


def fit_standardizer(df: DataFrame, cols: list[str]) -> dict:
    """Median fill, then mean and population std of the filled columns; a zero std scales by 1."""
    values = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    each = [F.struct(F.count(c), F.avg(c), F.stddev_pop(c), F.approx_count_distinct(c)) for c in cols]
    rows, *moments = values.agg(F.count(F.lit(1)), *each).first()
    found = dict(zip(cols, moments))
    # Columns with few distinct values share one pass; continuous ones (epoch seconds, say) get the search with bounded memory.
    short = [c for c in cols if found[c][3] <= MAX_EXACT_DISTINCT]
    medians = values.agg(*[F.percentile(c, 0.5).alias(c) for c in short]).first().asDict() if short else {}
    state = {}
    for c in cols:
        n, mean, std, _ = found[c]
        median = medians[c] if c in medians else exact_quantile(values, c, 0.5)
        if n:  # the missing values join as copies of the median
            share = n / rows
            std = math.sqrt(share * std**2 + share * (1 - share) * (mean - median) ** 2) if n < rows else std
            mean = share * mean + (1 - share) * median
        state[c] = {"median": median, "mean": mean, "std": std, "scale": std if std else 1.0}
    return state


def standardized(c: str, params: dict) -> Column:
    """(x filled with the median - mean) / scale."""
    x = F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(params["median"]).cast("double"))
    return (x - F.lit(params["mean"]).cast("double")) / F.lit(params["scale"]).cast("double")


def fit_vocabulary(df: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null values per column (code point order).

    Only the vocabularies, which are bounded by the category domains,
    reach the driver.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in cols])
    rows = df.select(F.inline(entries)).where(F.col("v").isNotNull()).distinct().collect()
    vocab: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows:
        vocab[r["k"]].append(r["v"])
    return {c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in vocab.items()}


def one_hot(c: str, categories: list[str]) -> list[tuple[str, Column]]:
    """(name, 0/1 column) per category; unknown or NULL values give all zeros."""
    return [(f"{c}_{v}", F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0))) for v in categories]


def known_category(c: str, known: list[str]) -> Column:
    """Trim and match case-insensitively to the known categories; others NULL."""
    return canonical_choice(c, known)


def fit_dummy_vocabulary(df: DataFrame, known: dict[str, list[str]]) -> dict[str, list[str]]:
    """Known categories present per column, sorted, with the first one dropped."""
    present = fit_vocabulary(df.select(*[known_category(c, k).alias(c) for c, k in known.items()]), list(known))
    return {c: present[c][1:] for c in known}


def dummies(known: dict[str, list[str]], kept: dict[str, list[str]]) -> list[tuple[str, Column]]:
    """(name, 0/1 column) for each kept category of each column."""
    out = []
    for c, cats in kept.items():
        canon = known_category(c, known[c])
        out += [(f"{c}_{v}", F.coalesce((canon == F.lit(v)).cast("int"), F.lit(0))) for v in cats]
    return out


def balanced_weights(df: DataFrame, label: str) -> dict:
    """n / (classes x class count) per class present."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n, k = sum(counts.values()), len(counts)
    return {c: n / (k * m) for c, m in counts.items()}
