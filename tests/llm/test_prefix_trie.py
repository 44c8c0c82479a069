"""The tree of shared first turns against one built in plain Python."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from quarry.llm.prefix_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(conversations):
    """Rows of the tree over a dictionary of turn lists."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(convs), len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], digest))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("width", [1, 64, 512, 1024, 1 << 20])
def test_tree_of_random_conversations(spark, width):
    """A sketch of any width gives the same tree; one of a single counter proves nothing."""
    rng = np.random.default_rng(9)
    conversations = {int(c) * 3 - 50: [("ab"[int(rng.integers(0, 2))], "x" * int(rng.integers(0, 3))) for _ in range(rng.integers(0, 7))] for c in range(300)}
    conversations |= {1000 + i: [("user", "same"), ("", "answer"), ("user", "bye")] for i in range(60)}
    conversations |= {5000: [("user", f"é{i}") for i in range(200)], 5001: [("user", f"é{i}") for i in range(150)]}
    rows = [(c, i, *t) for c, turns in conversations.items() for i, t in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(turns, ids, max_sketch_width=width)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=repr) == expected(conversations)


def test_odd_turns(spark):
    # Null and repeated turns; "a" + "bc" must differ from "ab" + "c"; extra columns with clashing names.
    rows = [(1, None, None, None), (1, 0, "a", "bc"), (2, 0, "", ""), (2, 1, "ab", "c"), (3, 5, None, ""), (3, 6, "a", "bc"), (3, 6, "a", "bc"), (None, 1, "x", "y")]
    turns = spark.createDataFrame([(*r, b"", 1) for r in rows], "conv_id long, turn int, role string, text string, node binary, depth int")
    want = {1: [("", ""), ("a", "bc")], 2: [("", ""), ("ab", "c")], 3: [("", ""), ("a", "bc"), ("a", "bc")]}
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=repr) == expected(want)
    assert prefix_trie(turns.limit(0)).count() == 0
