"""Item-based recommendation: current ratings, cosine similarity, top-N.

Similarity is the cosine of item rating vectors (unrated counts as zero):
the dot products come from a self-join of ratings on the user, with the
item pair summed by partial aggregation inside the join's tasks, so what
is shuffled is one row per (task, item pair), not one per user pair.  The
items of a user with very many ratings are dealt into blocks, and every pair
of blocks is joined on its own, so that many tasks share the user's pairs.
Norms run over all raters of an item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import join_stats
from quarry.operators.ranking import global_row_number
from quarry.session import checkpointed, ship_package

# Resolution of summed similarity scores.
SCORE_UNITS = 1e12
# Largest similarity table (item pairs) that is broadcast for scoring.
MAX_BROADCAST_PAIRS = 5_000_000
# Scored (user, candidate) rows aimed at per task.
ROWS_PER_TASK = 2_000_000
# Likes aimed at per task where their similar items are added up in arrays.
LIKES_PER_TASK = 200_000
# Ratings of one user that are joined or scored together.
BLOCK_RATINGS = 1_000


def latest_ratings(log: DataFrame, user: str = "user_id", item: str = "movie_id", rating: str = "rating", ts: str = "rated_at") -> DataFrame:
    """Current rating per (user, item): the latest row wins, ties go to the larger rating.

    Rows without a rating are ignored.  The rule is associative, so
    applying newer log rows to a result gives the result of the whole log.
    """
    rows = log.where(F.col(rating).isNotNull() & ~F.isnan(rating))
    best = F.max_by(F.struct(F.col(rating).alias("r"), F.col(ts).alias("t")), F.struct(F.col(ts), F.col(rating)))
    return rows.groupBy(user, item).agg(best.alias("__b")).select(user, item, F.col("__b.r").alias(rating), F.col("__b.t").alias(ts))


def upsert_ratings(current: DataFrame, newer: DataFrame, **names) -> DataFrame:
    """Merge newer log rows into a current-ratings table with the same rule."""
    return latest_ratings(current.unionByName(newer.select(*current.columns)), **names)


def sparsity(current: DataFrame, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """Rated cells, possible cells and the empty percentage of the user x item matrix."""
    s = current.agg(
        F.count_distinct(user).alias("n_users"),
        F.count_distinct(item).alias("n_movies"),
        F.count(F.lit(1)).alias("rated_cells"),
    )
    total = F.col("n_users") * F.col("n_movies")
    return s.select(
        "n_users",
        "n_movies",
        "rated_cells",
        total.alias("total_cells"),
        F.when(total > 0, (F.lit(1.0) - F.col("rated_cells") / total) * F.lit(100.0)).alias("sparsity_pct"),
    )


def with_blocks(ratings: DataFrame, block_ratings: int = BLOCK_RATINGS) -> DataFrame:
    """Append ``blocks``, the number of blocks of the user ``u``, and ``block``, that of the item ``i``."""
    counts = ratings.groupBy("u").agg(F.ceil(F.count(F.lit(1)) / block_ratings).cast("int").alias("blocks"))
    heavy = join_stats(ratings, counts.where("blocks > 1"), ["u"], "left")
    blocks = F.coalesce("blocks", F.lit(1))
    return heavy.select(*ratings.columns, blocks.alias("blocks"), F.pmod(F.xxhash64("i"), blocks).cast("int").alias("block"))


def item_similarity(
    current: DataFrame, user: str = "user_id", item: str = "movie_id", rating: str = "rating", block_ratings: int = BLOCK_RATINGS
) -> DataFrame:
    """(item_a < item_b, similarity, n_common) for every pair with a common rater."""
    r = current.select(F.col(user).alias("u"), F.col(item).alias("i"), F.col(rating).cast("double").alias("r"))
    norms = r.groupBy("i").agg(F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("norm"))
    # Each rating meets every block of its user once, in the cell (low, high) of the two blocks.
    cells = (
        with_blocks(r, block_ratings)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("u", "i", "r", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    a, b = cells.alias("a"), cells.alias("b")
    same_cell = (F.col("a.u") == F.col("b.u")) & (F.col("a.low") == F.col("b.low")) & (F.col("a.high") == F.col("b.high"))
    once = (F.col("a.low") == F.col("a.high")) | (F.col("a.block") != F.col("b.block"))
    dots = (
        a.join(b, same_cell & (F.col("a.i") < F.col("b.i")) & once)
        .groupBy(F.col("a.i").alias("item_a"), F.col("b.i").alias("item_b"))
        .agg(F.sum(F.col("a.r") * F.col("b.r")).alias("dot"), F.count(F.lit(1)).alias("n_common"))
    )
    # One norm per item; a popular item appears in very many pairs, so the
    # norms are broadcast (behind a size check) rather than shuffled on the item.
    na = norms.select(F.col("i").alias("item_a"), F.col("norm").alias("norm_a"))
    nb = norms.select(F.col("i").alias("item_b"), F.col("norm").alias("norm_b"))
    with_norms = join_stats(join_stats(dots, na, ["item_a"]), nb, ["item_b"])
    return with_norms.select(
        "item_a", "item_b", (F.col("dot") / (F.col("norm_a") * F.col("norm_b"))).alias("similarity"), "n_common"
    )


def best_sums(likes: DataFrame, similarity: DataFrame, top_n: int, parts: int, tie_units: int) -> DataFrame:
    """(u, j, units): summed similarity of the items ``j`` that are similar to a user's likes, without the likes.

    Holds each user's best ``top_n`` items and those within ``tie_units`` of the
    last of them.  The similarity table is broadcast as arrays, and a user's
    sums are one array, which costs far less than a joined row for each addition.
    """
    ship_package(likes.sparkSession)
    pairs = similarity.select("item_a", "item_b", "units").toArrow()
    a, b, units = (pairs[c].to_numpy() for c in pairs.column_names)
    items, codes = np.unique(np.concatenate([a, b]), return_inverse=True)
    order = np.argsort(codes, kind="stable")
    begins = np.searchsorted(codes[order], np.arange(len(items) + 1))
    others = np.concatenate([codes[len(a) :], codes[: len(a)]])[order].astype(np.int32)
    shared = likes.sparkSession.sparkContext.broadcast((items, begins, others, np.concatenate([units, units])[order]))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, begins, others, units = shared.value
        for batch in batches:
            users, found, sums = [], [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
            for row, liked in enumerate(batch["liked"]):
                wanted = liked.values.to_numpy(zero_copy_only=False)
                # A like without similar items adds nothing.
                own = np.searchsorted(items, wanted[np.isin(wanted, items)])
                total, near = np.zeros(len(items), dtype=np.int64), np.zeros(len(items), dtype=bool)
                for i in own:
                    to = others[begins[i] : begins[i + 1]]
                    total[to] += units[begins[i] : begins[i + 1]]
                    near[to] = True
                near[own] = False
                best = np.flatnonzero(near)
                if len(best) > top_n:
                    last = np.partition(total[best], -top_n)[-top_n]
                    best = best[total[best] >= last - tie_units]
                users.append(np.full(len(best), row))
                found.append(best)
                sums.append(total[best])
            rows = pa.array(np.concatenate(users or found).astype(np.int64))
            columns = [batch["u"].take(rows), pa.array(items[np.concatenate(found)]), pa.array(np.concatenate(sums))]
            yield pa.RecordBatch.from_arrays(columns, ["u", "j", "units"])

    by_user = likes.repartition(parts, "u").groupBy("u").agg(F.collect_list("i").alias("liked"))
    u, i = (likes.schema[c].dataType.simpleString() for c in ("u", "i"))
    return by_user.mapInArrow(add_up, f"u {u}, j {i}, units bigint")


def recommend(
    current: DataFrame,
    similarity: DataFrame,
    top_n: int = 7,
    like_threshold: float = 4.0,
    user: str = "user_id",
    item: str = "movie_id",
    rating: str = "rating",
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
    tie_digits: int | None = None,
) -> DataFrame:
    """Top-N items per user by summed similarity to the items they liked.

    Candidates are all rated items the user has not liked; items with no
    common rater score 0 and fill the remaining places in item order.  Of equal
    scores (after rounding to ``tie_digits`` decimals, if given) the smaller item id wins.
    Returns (user, rank, item, score).

    A similarity table within ``max_broadcast_pairs`` rows is broadcast, and most users' scores are
    added up in arrays; a larger one is joined by item with a shuffle.  Very many likes of one user are
    dealt over tasks in blocks, each of which adds up its scores before the shuffle.
    """
    # Scores are summed as whole units of 1e-12 in 64-bit integers: exact and
    # independent of summation order, so equal similarity sets tie exactly.
    similarity = similarity.select("item_a", "item_b", F.round(F.col("similarity") * F.lit(SCORE_UNITS)).cast("bigint").alias("units"))
    liked = current.where(F.col(rating) >= like_threshold).select(F.col(user).alias("u"), F.col(item).alias("i"))
    items = current.select(F.col(item).alias("j")).distinct()
    # Every item is also its own neighbour: that row marks the items a user already likes.
    neighbours = (
        similarity.select(F.col("item_a").alias("i"), F.col("item_b").alias("j"), "units")
        .unionByName(similarity.select(F.col("item_b").alias("i"), F.col("item_a").alias("j"), "units"))
        .unionByName(items.select(F.col("j").alias("i"), "j", F.lit(None).cast("bigint").alias("units")))
    )
    # Partitions sized from the expected number of (user, liked, neighbour)
    # rows, with an explicit count so that adaptive execution does not merge
    # the small likes table into a few tasks before it expands.
    n_pairs = similarity.count()
    n_likes = liked.count()
    expansion = n_likes * (2.0 * n_pairs / max(1, items.count()))
    parts = max(current.sparkSession.sparkContext.defaultParallelism, math.ceil(expansion / ROWS_PER_TASK))
    if n_pairs <= max_broadcast_pairs:
        neighbours = F.broadcast(neighbours)
    by_score = F.col("score") if tie_digits is None else F.round("score", tie_digits)
    w = Window.partitionBy("u").orderBy(by_score.desc(), F.col("j").asc())

    def ranked(scores: DataFrame) -> DataFrame:
        return scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)

    def best_of(likes: DataFrame, *together: str) -> DataFrame:
        scores = (
            likes.repartition(parts, *together)
            .join(neighbours, "i")
            .groupBy("u", "j")
            .agg((F.sum("units") / F.lit(SCORE_UNITS)).alias("score"), F.max(F.col("i") == F.col("j")).alias("is_liked"))
            .where(~F.col("is_liked"))
            .drop("is_liked")
        )
        return ranked(scores)

    # The likes of most users make one block: their scores are summed and ranked where they are, without a shuffle.
    placed = with_blocks(liked)
    few, divided = placed.where("blocks = 1"), best_of(placed.where("blocks > 1"), "u", "block")
    if n_pairs <= max_broadcast_pairs:
        tasks = max(current.sparkSession.sparkContext.defaultParallelism, math.ceil(n_likes / LIKES_PER_TASK))
        # Sums this close can be equal once they are rounded.
        close = 100 + (0 if tie_digits is None else math.ceil(SCORE_UNITS / 10**tie_digits))
        sums = best_sums(few, similarity, top_n, tasks, close)
        whole = ranked(sums.select("u", "j", (F.col("units") / F.lit(SCORE_UNITS)).alias("score")))
    else:
        whole = best_of(few, "u")
    # Written once to the checkpoint folder: the fillers and the result reuse it.
    best = checkpointed(whole.union(divided))

    # Zero-score padding for users with fewer than top_n positive candidates:
    # the fillers are among the first (top_n + liked + positive) items in id order.
    ranked_items = global_row_number(items, [("j", False)], "item_rank")
    n_liked = liked.groupBy("u").agg(F.count(F.lit(1)).cast("int").alias("n_liked"))
    n_best = best.groupBy("u").agg(F.count(F.lit(1)).cast("int").alias("n_pos"))
    counts = n_liked.join(n_best, "u", "left").select("u", "n_liked", F.coalesce("n_pos", F.lit(0)).alias("n_pos"))
    needy = counts.where(F.col("n_pos") < top_n).select(
        "u", F.explode(F.sequence(F.lit(1), F.lit(top_n) + F.col("n_liked") + F.col("n_pos"))).alias("item_rank")
    )
    liked_j = liked.select("u", F.col("i").alias("j"))
    fillers = (
        join_stats(needy, ranked_items, ["item_rank"])
        .join(liked_j, ["u", "j"], "left_anti")
        .join(best.select("u", "j"), ["u", "j"], "left_anti")
        .select("u", "j", F.lit(0.0).alias("score"))
    )
    cands = best.select("u", "j", "score").unionByName(fillers)
    top = cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    return top.select(F.col("u").alias(user), F.col("rank").cast("int").alias("rank"), F.col("j").alias(item), "score")
