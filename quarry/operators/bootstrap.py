"""Bootstrap intervals for the difference of two medians, resampling whole users.

Drawing as many users as there are, with replacement, takes each user about
Poisson(1) times.  A hash of the user and the number of the resample gives
that count, so all resamples are drawn in one pass, rows of a user that lie
in different tasks agree, and reruns give the same interval.

A median only needs to know how much weight lies at each value near it.
Values are therefore counted in cells: many narrow ones where medians of
resamples can fall, and one for all values on either side.  The number of
cells is bounded whatever the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import join_stats
from quarry.session import ship_package

RESAMPLES = 1000
CELLS = 1024
ROWS_AT_ONCE = 4096
#: Half-widths, as shares of the rows, of the ranges around the median that cells can cover.
REACHES = [0.5 / 2**i for i in range(13)]

_SHARES = np.array([math.exp(-1) / math.factorial(k) for k in range(12)])
#: Poisson(1) draws for all values of 16 random bits.
DRAWS = np.repeat(np.arange(12, dtype=np.uint8), np.diff(np.round(np.cumsum(_SHARES) * 65536).astype(int), prepend=0))
DRAWS = np.concatenate([DRAWS, np.full(65536 - len(DRAWS), 1, dtype=np.uint8)])


def draws(users: np.ndarray) -> np.ndarray:
    """How often each resample takes each user, from 64-bit hashes of the users."""
    steps = np.arange(1, RESAMPLES // 4 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = users.astype(np.int64).view(np.uint64)[:, None] + steps
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return DRAWS[(x ^ (x >> np.uint64(31))).view(np.uint16)]


def cells(obs: DataFrame, keys: list[str], user: str, value: str) -> DataFrame:
    """``obs`` with ``cell``, in order of values, for the rows of each group of ``keys``."""
    per_user = obs.groupBy(*keys, user).agg(F.count(F.lit(1)).alias("n"))
    # Six standard deviations of the share of rows below the median, when users are drawn.
    reach = per_user.groupBy(*keys).agg((3 * F.sqrt(F.sum(F.col("n") * F.col("n"))) / F.sum("n") + 0.0001).alias("reach"))
    at = [p for r in REACHES for p in (0.5 - r, 0.5 + r)]
    marks = obs.groupBy(*keys).agg(F.percentile_approx(value, at, 100_000).alias("marks"))
    fits = F.greatest(F.size(F.filter(F.array(*map(F.lit, REACHES)), lambda r: r >= F.col("reach"))), F.lit(1))
    ranges = reach.join(marks, keys).select(*keys, *[F.element_at("marks", 2 * fits - i).alias(c) for i, c in ((1, "from"), (0, "to"))])
    place = F.coalesce(F.floor(F.try_divide(F.col(value) - F.col("from"), F.col("to") - F.col("from")) * CELLS), F.lit(0))
    cell = F.when(F.col(value) < F.col("from"), -1).when(F.col(value) > F.col("to"), CELLS + 1).otherwise(place).cast("int")
    return join_stats(obs, ranges, keys).withColumn("cell", cell).drop("from", "to")


def median_difference_intervals(obs: DataFrame, test: str, arm: str, arms: tuple[str, str], user: str, value: str) -> DataFrame:
    """``low`` and ``high`` per ``test``: the middle 95% of median(second arm) - median(first arm)."""
    ship_package(obs.sparkSession)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[first : first + ROWS_AT_ONCE]
                new = (rows[["test", "arm", "cell"]] != rows[["test", "arm", "cell"]].shift()).any(axis=1).to_numpy()
                starts = np.flatnonzero(new)
                sums = np.add.reduceat(draws(rows["user"].to_numpy()), starts, axis=0, dtype=np.int64)
                out = rows.iloc[starts][["test", "arm", "cell"]].copy()
                out["value"] = np.maximum.reduceat(rows["value"].to_numpy(), starts)
                out["weights"] = [w.tobytes() for w in sums]
                yield out

    def add(part: pd.DataFrame) -> pd.DataFrame:
        out = part.iloc[:1].copy()
        out["value"] = part["value"].max()
        out["weights"] = [np.sum([np.frombuffer(w, dtype=np.int64) for w in part["weights"]], axis=0).tobytes()]
        return out

    def interval(part: pd.DataFrame) -> pd.DataFrame:
        medians = []
        for name in arms:
            own = part[part["arm"] == name].sort_values("cell")
            if own.empty:
                return pd.DataFrame(columns=["test", "low", "high"])
            below = np.cumsum([np.frombuffer(w, dtype=np.int64) for w in own["weights"]], axis=0)
            total, values = below[-1], np.append(own["value"].to_numpy(), np.nan)
            middle = [values[(below <= i).sum(axis=0)] for i in (np.maximum(total - 1, 0) // 2, total // 2)]
            medians.append(np.where(total > 0, (middle[0] + middle[1]) / 2, np.nan))
        low, high = np.nanquantile(medians[1] - medians[0], [0.025, 0.975])
        return pd.DataFrame({"test": part["test"].iloc[:1], "low": low, "high": high})

    keys = ["test", "arm", "cell"]
    schema = "test string, arm string, cell int, value double, weights binary"
    rows = obs.select(F.col(test).alias("test"), F.col(arm).alias("arm"), F.xxhash64(test, user).alias("user"), F.col(value).alias("value"))
    placed = cells(rows, ["test", "arm"], "user", "value").select(*keys, "user", "value").sortWithinPartitions(*keys)
    partial = placed.mapInPandas(weigh, schema).groupBy(*keys).applyInPandas(add, schema)
    return partial.groupBy("test").applyInPandas(interval, "test string, low double, high double").withColumnRenamed("test", test)
