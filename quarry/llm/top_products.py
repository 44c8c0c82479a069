"""Exact search for the largest inner products.

Vectors are processed by descending length.  An inner product can't exceed
the product of both lengths, so for each query the search ends at the first
vector that is too short to reach the best scores found so far.  Longer
vectors are checked in steps: after a rotation that puts most of their weight
into the leading dimensions (from a singular value decomposition), a partial
sum over those plus the Cauchy-Schwarz bound of the rest rules most of them
out.  Only what is left gets an exact score.

Queries are taken in blocks of fixed size, and each block is sent to all
tasks.  The rotation comes from a bounded number of the longest vectors; it
affects speed, never results.

Null vectors, and vectors with a null or non-finite component, take no part.
Shorter vectors count as if filled up with zeros.  Equal scores go to the
smaller id.  Rows that share an id take one place: two ids score the largest
product of any of their rows.  Empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpointed, ship_package

QUERIES_AT_ONCE = 8192
LONGEST = 4096
CANDIDATES_AT_ONCE = 1024
PAIRS_AT_ONCE = 1_000_000


def scaled(vector: Column, scale: int) -> Column:
    """Integer components floor(scale * x), or null if the vector can't be used."""
    whole = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(whole, lambda x: F.floor(x * scale).cast("long")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; integers stay exact as doubles up to 2 ** 53."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


class Block:
    """A block of queries with the best candidates seen for each."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, turn: np.ndarray, lead: int, k: int, repeats: bool):
        self.repeats = repeats  # whether ids may occur on several rows
        self.ids, self.exact, self.k, self.lead, self.turn = ids, queries, k, lead, turn
        turned = queries @ turn
        self.head = turned[:, :lead]
        self.rest = np.linalg.norm(turned[:, lead:], axis=1)
        self.length = np.linalg.norm(queries, axis=1)
        self.least = np.full(len(ids), -np.inf)  # the k-th best score so far
        self.query = np.empty(0, dtype=np.int64)
        self.vector = np.empty(0, dtype=np.int64)
        self.score = np.empty(0)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare with candidates, the longest first."""
        length = np.linalg.norm(vectors, axis=1)
        slack = 1e-6 * (1 + length.max(initial=0.0) * self.length)  # rounding of the bounds
        open_ = np.flatnonzero(self.length * length.max(initial=0.0) + slack >= self.least)
        if not len(open_):
            return
        turned = vectors @ self.turn
        bound = self.head[open_] @ turned[:, : self.lead].T
        bound += np.outer(self.rest[open_], np.linalg.norm(turned[:, self.lead :], axis=1))
        near_q, near_v = np.nonzero(bound >= (self.least[open_] - slack[open_])[:, None])
        for part in range(0, len(near_q), PAIRS_AT_ONCE):
            q, v = open_[near_q[part : part + PAIRS_AT_ONCE]], near_v[part : part + PAIRS_AT_ONCE]
            score = np.concatenate([np.einsum("ij,ij->i", self.exact[q[i : i + 65536]], vectors[v[i : i + 65536]]) for i in range(0, len(q), 65536)])
            good = (score >= self.least[q]) & (ids[v] != self.ids[q])
            self._keep(q[good], ids[v[good]], score[good])

    def _keep(self, query: np.ndarray, vector: np.ndarray, score: np.ndarray) -> None:
        query = np.concatenate([self.query, query])
        vector = np.concatenate([self.vector, vector])
        score = np.concatenate([self.score, score])
        if self.repeats:  # only the best of the rows with the same id
            order = np.lexsort((-score, vector, query))
            query, vector, score = query[order], vector[order], score[order]
            best = np.ones(len(query), dtype=bool)
            best[1:] = (query[1:] != query[:-1]) | (vector[1:] != vector[:-1])
            query, vector, score = query[best], vector[best], score[best]
        order = np.lexsort((vector, -score, query))
        query, vector, score = query[order], vector[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.least[query[rank == self.k - 1]] = score[rank == self.k - 1]
        top = rank < self.k
        self.query, self.vector, self.score = query[top], vector[top], score[top]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's best ``k`` other vectors.

    ``vector`` holds integers, null for rows to leave out; rows for which
    ``is_query`` holds are the queries.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    usable = vectors.where(F.col(vector).isNotNull()).select(
        F.col(id).alias("id"), F.col(vector).alias("v"), length.alias("length"), is_query.alias("is_query")
    )
    by_length = checkpointed(usable.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id"))
    n_queries, width = by_length.agg(F.count_if("is_query"), F.max(F.size("v"))).first()
    repeats = not by_length.groupBy("id").count().where("count > 1").isEmpty()
    longest = by_length.orderBy(F.desc("length"), "id").limit(LONGEST).select("id", "v").toPandas()
    width = width or 0
    first = _matrix(longest["v"], width)
    turn = np.linalg.svd(first.T @ first)[0] if width else np.zeros((0, 0))
    lead = max(1, width // 4)
    blocks = max(1, -(-n_queries // QUERIES_AT_ONCE))

    found = None
    for i in range(blocks):
        of_block = F.pmod(F.xxhash64("id"), F.lit(blocks)) == i
        asked = by_length.where(F.col("is_query") & of_block).select("id", "v").toPandas()
        # Scores among the longest vectors, so that no task starts without a bound.
        start = Block(asked["id"].to_numpy(dtype=np.int64), _matrix(asked["v"], width), turn, lead, k, repeats)
        for s in range(0, len(first), CANDIDATES_AT_ONCE):
            start.add(longest["id"].to_numpy(dtype=np.int64)[s : s + CANDIDATES_AT_ONCE], first[s : s + CANDIDATES_AT_ONCE])
        sent = spark.sparkContext.broadcast((start.ids, start.exact, start.least))
        part = by_length.select("id", "v").mapInPandas(_search(sent, turn, lead, k, width, repeats), "query_id long, vec_id long, score long")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # Dealt by query first, so that both steps need one shuffle.
    pairs = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return (
        pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def _search(sent, turn: np.ndarray, lead: int, k: int, width: int, repeats: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, queries, least = sent.value
        block = Block(ids, queries, turn, lead, k, repeats)
        block.least = least.copy()
        for batch in batches:
            for s in range(0, len(batch), CANDIDATES_AT_ONCE):
                some = batch.iloc[s : s + CANDIDATES_AT_ONCE]
                block.add(some["id"].to_numpy(dtype=np.int64), _matrix(some["v"], width))
        yield pd.DataFrame({"query_id": ids[block.query], "vec_id": block.vector, "score": block.score.astype(np.int64)})

    return run
