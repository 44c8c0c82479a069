"""Association rules: what else is in the baskets that hold these items."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed


def association_rules(rows: DataFrame, basket: str, item: str, least: int, share: float) -> DataFrame:
    """Rules from every set of items that at least ``least`` baskets, and ``share`` of all, hold together.

    Each set gives a rule for each of its items: ``antecedent`` (the others,
    ascending), ``consequent``, ``n`` baskets with the whole set, ``support``,
    ``confidence`` and ``lift``.  Sets are found with frequent-pattern trees,
    which Spark grows in parallel for groups of items.
    """
    baskets = checkpointed(rows.groupBy(basket).agg(F.collect_set(item).alias("items")))
    total = baskets.count()
    # Half a basket below the bound keeps rounding from moving it.
    needed = max(least, math.ceil(round(share * total, 6)))
    support = (needed - 0.5) / max(total, 1)
    if support <= 1:
        found = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets
    else:
        found = baskets.select("items", F.lit(0).cast("long").alias("freq")).limit(0)
    sets = checkpointed(found.select(F.sort_array("items").alias("items"), F.col("freq").alias("n")))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n").alias("__likes"))
    rules = sets.where(F.size("items") > 1).select("items", "n", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    of_others = sets.select(F.col("items").alias("antecedent"), F.col("n").alias("__others"))
    confidence = F.col("n") / F.col("__others")
    return rules.join(of_others, "antecedent").join(single, "consequent").select(
        "antecedent", "consequent", "n", (F.col("n") / total).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("__likes") / total)).alias("lift"),
    )
