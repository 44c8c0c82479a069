"""Finding the known name that a misspelled one stands for, through an index of deletions.

Two texts are at most k single-character edits apart only if deleting up to k
characters from each can make them equal.  So both sides are joined on their
shortened forms, and only the pairs that meet are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import join_stats
from quarry.session import checkpointed


def shortened(text: Column, most: int) -> Column:
    """All forms of ``text`` with up to ``most`` characters deleted, itself included."""

    def one_less(s: Column) -> Column:
        places = F.when(F.length(s) > 0, F.sequence(F.lit(1), F.length(s))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substr(s, F.lit(1), i - 1), F.substr(s, i + 1)))

    levels = [F.array(text)]
    for _ in range(most):
        levels.append(F.array_distinct(F.flatten(F.transform(levels[-1], one_less))))
    return F.array_distinct(reduce(F.concat, levels))


def frequent_names(names: DataFrame, name: str, share: float) -> DataFrame:
    """``name`` and ``n`` of those that make up at least ``share`` of all rows; there are 1 / share at most."""
    counts = checkpointed(names.groupBy(name).agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= share * total)


def match_spellings(typed: DataFrame, known: DataFrame, name: str, most: int = 2) -> DataFrame:
    """``typed`` with the nearest known ``name`` and its ``distance``, both null if it is over ``most`` edits away.

    Case doesn't count.  Ties go to the name with more rows (``n`` of
    ``known``), then to the smaller text.
    """
    known = checkpointed(known.select(name, F.col("n").alias("__rows"), F.lower(name).alias("__known")))
    longest = known.agg(F.max(F.length("__known"))).first()[0] or 0
    index = known.withColumn("__form", F.explode(shortened(F.col("__known"), most)))
    own = F.lower("typed")
    forms = typed.select("typed", own.alias("__typed")).where(F.length("__typed") <= longest + most)
    met = join_stats(forms.withColumn("__form", F.explode(shortened(F.col("__typed"), most))), index, ["__form"])
    near = met.withColumn("distance", F.levenshtein("__typed", "__known")).where(F.col("distance") <= most)
    best = near.groupBy("typed").agg(F.min(F.struct("distance", -F.col("__rows"), name)).alias("__best"))
    return typed.join(best, "typed", "left").select(*typed.columns, F.col(f"__best.{name}").alias(name), F.col("__best.distance").alias("distance"))
