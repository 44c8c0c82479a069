"""The tree of turns that conversations share at their start.

Each node stands for one distinct sequence of first turns; the conversations
that start with it are its members.  Serving or training on such a tree works
out a shared start once, which saves its tokens for every further member.

A running digest names each prefix of a conversation.  A count-min sketch of
all prefixes, of bounded size, then tells most of those that occur once: an
estimate of one is proof, as such a sketch never counts too little.  Their
nodes follow from the conversation alone and are emitted on the spot.  Only
the prefixes that may be shared are shuffled and grouped exactly.  So a small
sketch costs time, never results.

What a subtree adds up to takes no walk over its levels: every node hands its
figures to the smallest of its members, and each conversation passes what it
was handed to all prefixes of its own.

Turns are ordered by number, null first, then by role and content; repeated
rows are turns of their own.  A null role or text counts as empty, and rows
without a conversation id are left out.  Texts may have any length: only
their digests and sizes are shuffled.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import join_stats
from quarry.session import checkpointed, ship_package

ROOT = bytes(16)
SKETCH_ROWS = 3
MAX_SKETCH_WIDTH = 1 << 24  # counters of a byte each in every row, so 48 MB at most
SLICE = 1 << 16
IDS_PER_CHUNK = 20_000
ROWS_OUT = 20_000

PREFIXES = "conv_id long, depth long, node binary, parent binary, tokens long, last boolean"


def _arrow(columns: list[str], types: list[pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [[] for _ in columns]
    return pa.RecordBatch.from_arrays([pa.array(list(v), t) for v, t in zip(values, types)], names=columns)


def prefixes(turns: DataFrame) -> DataFrame:
    """A row for each conversation and depth, the root included, with the digest of the turns so far.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``content`` (a digest) and ``tokens``.
    """
    columns = [c.split()[0] for c in PREFIXES.split(", ")]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        now, depth, node, held = None, 0, ROOT, None
        for batch in batches:
            for conv, content, tokens in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "content", "tokens"))):
                if conv != now:
                    if held:
                        rows.append((*held, True))
                    now, depth, node, held = conv, 0, ROOT, (conv, 0, ROOT, None, 0)
                rows.append((*held, False))
                depth, parent = depth + 1, node
                node = hashlib.blake2b(parent + content, digest_size=16).digest()
                held = (conv, depth, node, parent, tokens)
                if len(rows) >= ROWS_OUT:
                    yield _arrow(columns, types, rows)
                    rows = []
        if held:
            rows.append((*held, True))
        yield _arrow(columns, types, rows)

    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "content")
    return in_order.select("conv_id", "content", "tokens").mapInArrow(run, PREFIXES)


def _cells(digests: list[bytes], width: int) -> Iterator[np.ndarray]:
    """The counters of each digest, a row of the sketch at a time."""
    halves = np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 2)
    for row in range(SKETCH_ROWS):
        yield ((halves[:, 0] + np.uint64(row) * (halves[:, 1] | np.uint64(1))) & np.uint64(width - 1)).astype(np.int64) + row * width


def sketch(found: DataFrame, width: int) -> np.ndarray:
    """Count-min counters of all ``node`` digests; they stop at 2, as only 1 matters.

    Every task counts its own rows.  The counters are then added up in slices,
    by many tasks, and only the sums reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(SKETCH_ROWS * width, dtype=np.uint8)
        for batch in batches:
            for cells in _cells(batch.column("node").to_pylist(), width):
                hit, times = np.unique(cells, return_counts=True)
                counters[hit] = np.minimum(counters[hit] + np.minimum(times, 2), 2)
        yield from slices({i: counters[at : at + SLICE] for i, at in enumerate(range(0, len(counters), SLICE))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(batch.column("part").to_pylist(), batch.column("counters").to_pylist()):
                counters = np.frombuffer(zlib.decompress(packed), dtype=np.uint8)
                sums[part] = np.minimum(sums[part] + counters, 2).astype(np.uint8) if part in sums else counters
        yield from slices(sums)

    def slices(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        rows = [(i, zlib.compress(c.tobytes(), 1)) for i, c in parts.items() if c.any()]
        yield _arrow(["part", "counters"], [pa.int32(), pa.binary()], rows)

    schema = "part int, counters binary"
    total = np.zeros(SKETCH_ROWS * width, dtype=np.uint8)
    for part, packed in found.select("node").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        counters = np.frombuffer(zlib.decompress(packed), dtype=np.uint8)
        total[part * SLICE : part * SLICE + len(counters)] = counters
    return total


def screened(found: DataFrame, max_width: int) -> DataFrame:
    """``found`` with ``alone`` and ``parent_alone``: whether the node, or its parent, provably has one member."""
    width = min(max_width, 1 << max(10, (4 * found.count()).bit_length()))
    counters = found.sparkSession.sparkContext.broadcast(sketch(found, width))

    def alone(digests: list[bytes]) -> np.ndarray:
        return np.min([counters.value[cells] for cells in _cells(digests, width)], axis=0) == 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, above = (batch.column(c).to_pylist() for c in ("node", "parent"))
            marks = [pa.array(alone(own)), pa.array(alone([p or ROOT for p in above]) & np.array([p is not None for p in above], dtype=bool))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *marks], names=[*batch.schema.names, "alone", "parent_alone"])

    return found.mapInArrow(run, f"{PREFIXES}, alone boolean, parent_alone boolean")


def ends_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ``conv_id`` of each ``node``, comma-joined.

    Ranges of ids are joined to chunks of text by many tasks.  The digest of a
    node reads its chunks in order, one at a time.
    """
    chunk = [("node", pa.binary()), ("first", pa.int64()), ("ids", pa.binary())]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, rows = None, [], []
        for batch in batches:
            for node, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if ids and (node != now or len(ids) == IDS_PER_CHUNK):
                    rows.append((now, ids[0], ",".join(map(str, ids)).encode()))
                    ids = []
                now = node
                ids.append(conv)
            yield _arrow(*map(list, zip(*chunk)), rows)
            rows = []
        if ids:
            yield _arrow(*map(list, zip(*chunk)), [(now, ids[0], ",".join(map(str, ids)).encode())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        done: list[tuple] = []
        for batch in batches:
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == now:
                    state.update(b",")
                else:
                    if state:
                        done.append((now, state.hexdigest()))
                    now, state = node, hashlib.sha256()
                state.update(ids)
        if state:
            done.append((now, state.hexdigest()))
        yield _arrow(["node", "digest"], [pa.binary(), pa.string()], done)

    order = ["node", "conv_id"]
    chunks = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, "node binary, first long, ids binary")
    return chunks.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, digest string")


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    tokens: Column | None = None,
    max_sketch_width: int = MAX_SKETCH_WIDTH,
) -> DataFrame:
    """One row a node: its smallest member and depth, its parent's, and what its members share.

    ``n_convs`` counts members, ``n_children`` the nodes one turn longer,
    ``n_leaves`` the nodes without children in its subtree.  ``saved_tokens``
    adds up, over its subtree, the tokens of a node's last turn for every
    member but one.  ``ends_sha256`` is the digest of the ids of conversations
    that end there.  ``conversations`` lists the ids of all conversations, if
    some have no turns.  ``tokens`` gives the tokens of a turn; by default,
    bytes of text stand in for them.
    """
    ship_package(turns.sparkSession)
    who, what = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    content = F.sha2(F.concat(F.length(who).cast("string"), F.lit(":"), who, what), 256)
    size = F.octet_length(what) if tokens is None else tokens
    known = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conv_id"),
        F.col(turn).alias("turn"),
        who.alias("role"),
        F.unhex(F.substring(content, 1, 32)).alias("content"),
        size.cast("long").alias("tokens"),
    )
    found = prefixes(known)
    if conversations is not None:
        ids = conversations.select(F.col(conversation).cast("long").alias("conv_id")).dropna().distinct()
        silent = ids.join(known.select("conv_id").distinct(), "conv_id", "left_anti")
        no_turns = [F.lit(0).cast("long"), F.lit(ROOT), F.lit(None).cast("binary"), F.lit(0).cast("long"), F.lit(True)]
        found = found.union(silent.select("conv_id", *no_turns))
    marked = checkpointed(screened(checkpointed(found), max_sketch_width))

    shared = marked.where(~F.col("alone"))
    # Parent, depth and tokens follow from the node; as keys they keep the aggregation in fixed-size buffers.
    nodes = checkpointed(
        shared.groupBy("node", "parent", "depth", "tokens").agg(
            F.count(F.lit(1)).alias("n_convs"),
            F.min("conv_id").alias("conv_id"),
            F.count_if("last").alias("n_ends"),
            F.min(F.when(F.col("last"), F.col("conv_id"))).alias("end"),
        )
    )
    tails = marked.where("alone")
    children = (
        nodes.select("parent")
        .union(tails.where(~F.col("parent_alone")).select("parent"))
        .where("parent IS NOT NULL")
        .groupBy(F.col("parent").alias("node"))
        .agg(F.count(F.lit(1)).alias("n_children"))
    )
    nodes = checkpointed(nodes.join(children, "node", "left").fillna(0, ["n_children"]))

    # Each node's figures, at its smallest member; a tail is one leaf.
    nothing = F.lit(None).cast("binary").alias("node")
    saved, leaf = (F.col("n_convs") - 1) * F.col("tokens"), (F.col("n_children") == 0).cast("long")
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    handed = (
        nodes.select("conv_id", "depth", nothing, saved.alias("saved"), leaf.alias("leaves"))
        .where("saved > 0 OR leaves > 0")
        .union(tails.where("last").select("conv_id", "depth", nothing, zero, one))
        .union(shared.select("conv_id", "depth", "node", zero, zero))
    )
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    subtrees = (
        handed.select("node", F.sum("saved").over(below).alias("saved"), F.sum("leaves").over(below).alias("leaves"))
        .where("node IS NOT NULL AND (saved > 0 OR leaves > 0)")
        .groupBy("node")
        .agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))
    )

    many = nodes.where("n_ends > 1").select("node")
    digests = ends_digests(join_stats(shared.where("last").select("node", "conv_id"), many, ["node"]))
    of_ids = lambda ids: F.sha2(ids.cast("string"), 256)
    ends = F.when(F.col("n_ends") == 0, of_ids(F.lit(""))).when(F.col("n_ends") == 1, of_ids(F.col("end"))).otherwise(F.col("digest"))
    grouped = (
        nodes.join(subtrees, "node", "left")
        .join(digests, "node", "left")
        .select("conv_id", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens", ends.alias("ends_sha256"))
    )
    last = F.col("last")
    single = tails.select(
        "conv_id",
        "depth",
        "parent",
        "parent_alone",
        one.alias("n_convs"),
        F.when(last, zero).otherwise(one).alias("n_children"),
        one.alias("n_leaves"),
        zero.alias("saved_tokens"),
        F.when(last, of_ids(F.col("conv_id"))).otherwise(of_ids(F.lit(""))).alias("ends_sha256"),
    )
    inner = single.where("parent_alone").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), *single.columns[4:]
    )
    hung = grouped.unionByName(single.where("NOT parent_alone").drop("parent_alone"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # A parent that isn't grouped provably has one member, which is then the node's own.
    found_above = F.when(F.col("parent").isNotNull(), F.coalesce("parent_conv_id", "conv_id"))
    outer = join_stats(hung, above, ["parent"], "left").withColumn("parent_conv_id", found_above)
    return outer.select(inner.columns).unionByName(inner)
