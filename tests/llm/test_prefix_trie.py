"""The conversation trie and tree contraction against brute force.

All conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from tripstar.llm.prefix_trie import prefix_trie
from tripstar.llm.tree_contraction import subtree_totals


def plain_trie(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        has_child = {n[:-1] for n in members if n}
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in below),
                     sum(n not in has_child for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=repr)


def random_conversations(rng, n):
    made = {c: [("ua"[t % 2], f"té{rng.integers(0, 2)}") for t in range(rng.integers(0, 7))]
            for c in range(n)}
    made[-5] = [("u", "again")] * 300        # deep, and long enough to span tasks
    made[n] = [("u", "again")] * 299 + [("", "")]
    return made


def test_trie_matches_brute_force(spark):
    made = random_conversations(np.random.default_rng(2), 60)
    rows = [(c, i if i or c % 3 else None, r or None, t or None, "clash", 1)
            for c, turns in made.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 0, "u", "no conversation", "clash", 1))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, "
                                        "node string, depth int").repartition(7)
    named = spark.createDataFrame([(c,) for c in made], "conv_id long")
    found = sorted(map(tuple, prefix_trie(turns, named).collect()), key=repr)
    assert found == plain_trie(made)


def test_no_conversations_and_repeated_rows(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert prefix_trie(spark.createDataFrame([], schema)).collect() == []
    turns = spark.createDataFrame([(1, 0, "u", "a"), (1, 0, "u", "a")], schema)
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=repr) == plain_trie(
        {1: [("u", "a"), ("u", "a")]})


@pytest.mark.parametrize("shape", ["chain", "random"])
def test_totals_of_every_subtree(spark, shape):
    rng = np.random.default_rng(4)
    parents = [None] + [i - 1 if shape == "chain" else int(rng.integers(0, i)) for i in range(1, 400)]
    parents[200] = None                      # a second tree
    values = rng.integers(0, 99, 400).tolist()
    expected = list(values)
    for i in reversed(range(400)):
        if parents[i] is not None:
            expected[parents[i]] += expected[i]
    tree = spark.createDataFrame([(i, p, v) for i, (p, v) in enumerate(zip(parents, values))],
                                 "node long, parent long, v long")
    assert dict(map(tuple, subtree_totals(tree, ["v"]).collect())) == dict(enumerate(expected))
