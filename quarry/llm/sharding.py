"""Shards of near-equal size, by sampled splitters.

Records are ordered by a hash of their content.  A sample in which large
records weigh more gives the quantiles at which that order is cut into many
more ranges than there are shards.  A range that turns out too large, one
with a text that is copied very often, is subdivided by a second hash: of the
content, or of the record if one content alone is too large.  The ranges are then dealt to the shards, largest first, each to the shard that is
smallest so far.  Only key samples and one row a range reach the driver; the
records themselves are never sorted as a whole.

Equal keys stay in one shard unless they fill more than two ranges.  Null keys
are equal.  Columns named ``shard`` or ``slot`` are replaced.  Repeated rows get slots of their own.  An empty table gives an
empty result.
"""

from __future__ import annotations

import heapq
import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 20
ROWS_PER_PIECE = 5_000_000


def shard_by_size(
    records: DataFrame,
    key: str,
    size: str,
    shards: int,
    tie: str,
    ranges_per_shard: int = RANGES_PER_SHARD,
    rows_per_piece: int = ROWS_PER_PIECE,
) -> DataFrame:
    """``records`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its gapless place there.

    ``tie`` names a column, an id for example, that tells records with equal
    keys apart.  ``records`` is read several times: pass a written table.
    """
    records = records.drop("shard", "slot")
    # 52 bits of the hash: exact as a double, which the range search takes.
    spread = F.shiftrightunsigned(F.xxhash64(F.col(key)), 12)
    keyed = records.withColumns({"__at": spread.cast("double"), "__u": F.xxhash64(F.lit(1), F.col(key), F.col(tie))})
    total, rows = keyed.agg(F.sum(size), F.count(F.lit(1))).first()
    total = total or 0
    ranges = shards * ranges_per_shard
    weight = F.col(size) * (ranges * SAMPLES_PER_RANGE / max(total, 1))
    drawn = keyed.where(F.shiftrightunsigned("__u", 11) / float(2**53) < weight)
    cuts = sorted(r[0] for r in drawn.select("__at").collect())  # about ranges * SAMPLES_PER_RANGE keys, whatever the input
    splits = sorted({cuts[len(cuts) * i // ranges] for i in range(1, ranges)}) if cuts else []
    if splits:
        placed = Bucketizer(splits=[-math.inf, *splits, math.inf], inputCol="__at", outputCol="__range").transform(keyed)
    else:
        placed = keyed.withColumn("__range", F.lit(0.0))
    # A heavily copied key appears among the splits, and so starts a range.

    limit = max(1.0, total / ranges)
    found = placed.groupBy("__range").agg(F.sum(size).alias("b"), F.count(F.lit(1)).alias("n")).collect()
    parts = {r["__range"]: math.ceil(max(r["b"] / (2 * limit), r["n"] / rows_per_piece)) for r in found}
    split = {k: n for k, n in parts.items() if n > 1}
    piece = F.lit(0)
    if split:
        # Records with equal keys stay together, except under a key that is too large by itself.
        own = placed.where(F.col("__range").isin(list(split))).groupBy(F.xxhash64(key).alias("k")).agg(F.sum(size).alias("b"), F.count(F.lit(1)).alias("n"))
        large = own.where((F.col("b") > 2 * limit) | (F.col("n") > rows_per_piece)).orderBy("k").collect()  # fewer than there are ranges
        lookup = lambda pairs, at: F.element_at(F.create_map(*[F.lit(x) for pair in pairs for x in pair]), at)
        piece = F.coalesce(F.pmod(F.xxhash64(F.lit(2), F.xxhash64(key)), lookup(sorted((float(k), n) for k, n in split.items()), F.col("__range"))), F.lit(0))
        if large:
            parts = [math.ceil(max(r["b"] / (2 * limit), r["n"] / rows_per_piece)) for r in large]
            first = lookup([(r["k"], (i + 1) << 32) for i, r in enumerate(large)], F.xxhash64(key))
            share = F.pmod(F.xxhash64(F.lit(2), F.col("__u")), lookup([(r["k"], n) for r, n in zip(large, parts)], F.xxhash64(key)))
            piece = F.coalesce(first + share, piece)
    placed = placed.withColumn("__piece", piece.cast("long"))

    pieces = placed.groupBy("__range", "__piece").agg(F.sum(size).alias("b"), F.count(F.lit(1)).alias("n")).collect()
    open_shards = [(0, 0, s) for s in range(shards)]
    dealt = []
    for r in sorted(pieces, key=lambda r: (-r["b"], r["__range"], r["__piece"])):
        filled, slots, shard = heapq.heappop(open_shards)
        dealt.append((float(r["__range"]), int(r["__piece"]), shard, slots))
        heapq.heappush(open_shards, (filled + r["b"], slots + r["n"], shard))
    plan = records.sparkSession.createDataFrame(dealt, "__range double, __piece long, shard int, __from long")

    order = Window.partitionBy("__range", "__piece").orderBy("__at", "__u", tie)
    return (
        placed.withColumn("__slot", F.row_number().over(order) - 1)
        .join(F.broadcast(plan), ["__range", "__piece"])
        .withColumn("slot", F.col("__from") + F.col("__slot"))
        .drop("__at", "__u", "__range", "__piece", "__slot", "__from")
    )
