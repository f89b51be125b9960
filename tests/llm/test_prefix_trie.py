"""The trie of conversation beginnings against one built turn by turn. Turns are made up for these tests."""

import hashlib
import random

import pytest

from chatpulse.llm.prefix_trie import id_digests, prefix_trie
from chatpulse.llm.tree_totals import subtree_totals

TURN = "conv_id long, turn long, role string, text string, depth int, node string"


def expected(conversations):
    """conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_chars and digest of each node."""
    members = {}
    for i, turns in conversations.items():
        for n in range(len(turns) + 1):
            members.setdefault(tuple(turns[:n]), []).append((i, n == len(turns)))
    children, leaves, saved = {}, {}, {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    rows = set()
    for path in sorted(members, key=len, reverse=True):
        below = children.get(path, [])
        leaves[path] = sum(leaves[p] for p in below) or 1
        saved[path] = sum(saved[p] for p in below) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        ends = ",".join(str(i) for i, last in sorted(members[path]) if last)
        rows.add((min(members[path])[0], len(path), min(members[path[:-1]])[0] if path else None, len(members[path]), len(below), leaves[path], saved[path],
                  hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return rows


def test_prefix_trie(spark):
    rng = random.Random(6)
    conversations = {i: [(rng.choice("ab"), rng.choice(["é", "yes", "no no"])) for _ in range(rng.randrange(0, 5))] for i in range(200)}
    conversations |= {i: [("a", "hi"), ("b", "hot")] for i in range(5000, 5100)}  # copies
    conversations |= {i: [("a", "hi"), ("b", f"answer {i}")] for i in range(6000, 6150)}  # one node with many children
    conversations |= {7000: [("a", str(n)) for n in range(120)], 7001: [("a", str(n)) for n in range(90)]}  # long chains
    conversations[8000] = [("", ""), ("", "z"), ("user", "z")]
    rows = [(i, n, *turn, 1, "x") for i, turns in conversations.items() for n, turn in enumerate(turns) if i < 8000]
    rows += [(8000, None, None, None, 1, "x"), (8000, 4, "user", "z", 1, "x"), (8000, 4, None, "z", 1, "x"), (None, 1, "a", "hi", 1, "x")]
    rng.shuffle(rows)
    nodes, ends = prefix_trie(spark.createDataFrame(rows, TURN).repartition(5), spark.createDataFrame([(i,) for i in conversations], "conv_id long"))
    got = nodes.join(id_digests(ends), ["a", "b"], "left").drop("a", "b").collect()
    assert {tuple(r) for r in got} == expected(conversations) and len(got) == len(expected(conversations))


def test_prefix_trie_without_turns(spark):
    none = spark.createDataFrame([], TURN)
    assert [df.count() for df in prefix_trie(none)] == [0, 0]
    nodes, ends = prefix_trie(none, spark.createDataFrame([(3,), (5,)], "conv_id long"))
    assert [tuple(r)[2:] for r in nodes.collect()] == [(3, 0, None, 2, 0, 1, 0)] and ends.count() == 2


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_subtree_totals(spark, shape):
    rng = random.Random(1)
    above = {"chain": lambda i: i - 1, "star": lambda i: 0, "random": lambda i: rng.randrange(max(0, i - 9), i)}[shape]
    parents = {0: None} | {i: above(i) for i in range(1, 150)}
    depth, total = {0: 1}, {i: i for i in parents}
    for i in range(1, 150):
        depth[i] = depth[parents[i]] + 1
    for i in range(149, 0, -1):
        total[parents[i]] += total[i]
    tree = spark.createDataFrame([(i, p, depth[i], i) for i, p in parents.items()], "node long, parent long, depth long, v long")
    assert {r.node: r.v for r in subtree_totals(tree, ["v"]).collect()} == total
