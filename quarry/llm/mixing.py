"""Mixing sources to target weights, by whole documents.

Every source gets a target number of words.  Its documents are put in a
hash-random order, and the mix takes them in that order until the target is
reached: whole passes over the source first, then part of one more pass.
Where the last pass ends is found with distributed prefix sums, over ranges
of hash keys that are small enough for one task each, so the order never has
to exist in one place and documents are not moved.

A null source is a source of its own and comes last.  Documents without
words take no part of a budget.  Rows that share an id share a key, so they
are taken together.  An empty table gives an empty mix.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import join_stats
from quarry.session import checkpointed

ROWS_PER_RANGE = 1_000_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_epochs: int) -> DataFrame:
    """Words to take of each source: columns ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``source_size``, one row a source.  Sources
    in order of code points take the weights in turn and share ``share``
    times all words by weight.  No target exceeds ``max_epochs`` times its
    source; what a source can't take goes to the others by weight.  That is
    the level at which sources, sorted by how soon they fill up, use the
    whole budget, so sorted sums give it without repeated rounds.
    """
    in_order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    position = F.row_number().over(in_order) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), position % len(weights))
    filled = F.col("limit") / F.col("weight")
    by_fill = Window.partitionBy(F.lit(0)).orderBy(filled, F.col("source").asc_nulls_last())
    up_to = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    levels = sizes.withColumns({"weight": weight, "limit": max_epochs * F.col("source_size").cast("double")}).withColumns(
        {
            "budget": share * F.sum("source_size").over(whole),
            "full": F.coalesce(F.sum("limit").over(up_to), F.lit(0.0)),
            "open": F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(up_to), F.lit(0.0)),
        }
    )
    # The first source that does not fill up at the level it would get sets the level for all after it.
    level = (F.col("budget") - F.col("full")) / F.col("open")
    common = F.max(F.when(level < filled, level)).over(whole)
    return levels.select(
        "source",
        "source_size",
        F.when(common.isNull(), F.col("limit")).otherwise(F.least("limit", common * F.col("weight"))).alias("target"),
    )


def mix(
    docs: DataFrame,
    id: str = "doc_id",
    source: str = "source",
    size: str = "size",
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 7,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, how often the mix takes each row.

    ``size`` names a column with the words of each document.  The last
    document of a source is taken if at least half of it fits, so each source
    misses its target by half a document at most.  Reruns give the same mix.
    Columns of ``docs`` with the names of the new ones are replaced.
    """
    key = F.xxhash64(F.lit(seed), F.col(id))
    docs = docs.drop("source_size", "target", "copies")
    # A joinable form of the source, null included.
    label = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    narrow = checkpointed(docs.select(F.col(source).alias("source"), label.alias("__of"), key.alias("__key"), F.col(size).alias("size")))
    ranges = 2 ** math.ceil(math.log2(max(16, narrow.count() / rows_per_range)))
    narrow = narrow.withColumn("__range", F.shiftright("__key", 64 - int(math.log2(ranges))))

    of_range = checkpointed(narrow.groupBy("source", "__of", "__range").agg(F.sum("size").alias("__sum")))
    targets = source_targets(of_range.groupBy("source").agg(F.sum("__sum").alias("source_size")), weights, share, max_epochs)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("__passes", passes.cast("int")).select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("__of"),
        "source_size",
        "target",
        "__passes",
        (F.col("target") - F.col("__passes") * F.col("source_size")).alias("__rest"),
    )
    budgets = checkpointed(budgets)

    before = Window.partitionBy("__of").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        of_range.withColumn("__start", F.coalesce(F.sum("__sum").over(before), F.lit(0)))
        .join(budgets, "__of")
        # The range in which the last pass ends; all before it are taken whole, none after it.
        .where((F.col("__start") < F.col("__rest")) & (F.col("__rest") <= F.col("__start") + F.col("__sum")))
        .select("__of", "__range", "__start", "__rest")
    )
    run = Window.partitionBy("__of", "__range").orderBy("__key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        join_stats(narrow, starts, ["__of", "__range"])
        .withColumn("__end", F.col("__start") + F.sum("size").over(run))
        .where(F.col("__end") - F.col("size") / 2 <= F.col("__rest"))
        .groupBy("__of")
        .agg(F.max("__key").alias("__last"))
    )
    first_key = starts.select("__of", F.shiftleft(F.col("__range").cast("long"), 64 - int(math.log2(ranges))).alias("__from"))
    cuts = (
        budgets.join(last, "__of", "left")
        .join(first_key, "__of", "left")
        # No document of that range fits: the pass ends before it.
        .withColumn("__last", F.coalesce("__last", F.when(F.col("__from") > F.lit(-(2**63)), F.col("__from") - 1)))
        .select("__of", "source_size", "target", "__passes", "__last")
    )
    extra = F.when(key <= F.col("__last"), 1).otherwise(0)
    return (
        join_stats(docs.withColumn("__of", label), cuts, ["__of"])
        .withColumn("copies", F.col("__passes") + extra)
        .drop("__of", "__passes", "__last")
    )


def repeated(mixed: DataFrame, copies: str = "copies") -> DataFrame:
    """One row for every time that the mix takes a document."""
    return mixed.where(F.col(copies) > 0).withColumn("__i", F.explode(F.sequence(F.lit(1), F.col(copies)))).drop("__i")
