"""The tree of conversation beginnings held against brute force. All turns
are made up."""

import collections
import random

import numpy as np
import pytest

from panelkit.llm.prefix_tree import prefix_tree, subtree_sums

TURNS = "conv_id long, turn long, role string, text string, depth string"


def brute_force(turns, conversations):
    convs = {c: [] for c in conversations if c is not None}
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            convs.setdefault(conv, []).append(((turn is not None, turn or 0), role or "", text or ""))
    convs = {c: [t[1:] for t in sorted(own)] for c, own in convs.items()}
    members = collections.defaultdict(list)
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            members[tuple(convs[c][:d])].append(c)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].split()) if node else 0
    nodes = {(m[0], len(k), members[k[:-1]][0] if k else None, len(m), children[k], leaves[k], saved[k]) for k, m in members.items()}
    return nodes, {(c, members[tuple(own)][0], len(own)) for c, own in convs.items()}


def made_up_turns():
    pick = random.Random(2)
    turns = []
    for conv in range(60):
        said = ["hello there"] * (conv % 3 > 0) + [f"answer {pick.randrange(3)}" for _ in range(pick.randrange(6))]
        turns += [(conv, i, "user" if i % 2 else None, text, "own") for i, text in enumerate(said)]
    turns += [(100, i, "user", f"line {i}", None) for i in range(300)]  # one long conversation
    turns += [(101, None, "user", "first", None), (101, 1, None, None, None), (101, 1, "", "", None), (102, 5, "user", "x " * 50_000, None)]
    return turns + turns[:2] + [(None, 1, "user", "nobody's", None)]


@pytest.mark.parametrize("small", [4, 1 << 14])
def test_tree_equals_brute_force(spark, small):
    turns, ids = made_up_turns(), [0, 3, 3, -7, None]
    tree, ends = prefix_tree(spark.createDataFrame(turns, TURNS), spark.createDataFrame([(i,) for i in ids], "conv_id long"), small)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes, last = brute_force(turns, ids)
    found = tree.select(*columns).collect()
    assert set(map(tuple, found)) == nodes and len(found) == len(nodes)
    assert sorted(map(tuple, ends.select("conv_id", "node_id", "depth").collect())) == sorted(last)


def test_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert [df.count() for df in prefix_tree(none)] == [0, 0]
    tree, ends = prefix_tree(none, spark.createDataFrame([(4,), (2,)], "conv_id long"))
    assert [r.asDict() for r in tree.collect()] == [
        {"conv_id": 2, "depth": 0, "parent_conv_id": None, "n_convs": 2, "n_children": 0, "n_leaves": 1, "saved_tokens": 0}
    ]
    assert ends.count() == 2


def test_subtree_sums_of_random_forests():
    random_numbers = np.random.default_rng(0)
    for _ in range(200):
        n = random_numbers.integers(1, 40)
        up = np.array([i if i == 0 or random_numbers.random() < 0.1 else random_numbers.integers(max(0, i - 4), i) for i in range(n)])
        mass, own = random_numbers.integers(1, 4, n), random_numbers.integers(0, 5, (n, 2))
        expected, whole = own.copy(), mass.copy()
        for i in range(n - 1, -1, -1):
            if up[i] != i:
                expected[up[i]] += expected[i]
                whole[up[i]] += whole[i]
        assert np.array_equal(subtree_sums(up, whole, own), expected)
