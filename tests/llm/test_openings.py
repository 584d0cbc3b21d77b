"""The prefix trie of conversations against plain dictionaries."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spreadkit.llm.prefixes import DoubleArray, prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string"


def plain_tree(conversations):
    """All openings of ``{conv_id: [(role, text), ...]}`` by trying every prefix."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for opening in sorted(members, key=len, reverse=True):
        size = len(opening[-1][1].encode()) if opening else 0
        leaves[opening] = sum(leaves[c] for c in children[opening]) or 1
        saved[opening] = sum(saved[c] for c in children[opening]) + (len(members[opening]) - 1) * size

    def ends(opening):
        ids = sorted(c for c in members[opening] if len(conversations[c]) == len(opening))
        return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()

    return sorted(
        (min(m), len(o), min(members[o[:-1]]) if o else -1, len(m), len(children[o]), leaves[o], saved[o], ends(o))
        for o, m in members.items()
    )


def found(tree):
    return sorted(tuple(-1 if v is None else v for v in r) for r in tree.collect())


@pytest.mark.parametrize("shard_turns", [1, 7, 250_000])
def test_openings_equal_plain_ones(spark, shard_turns):
    # Made-up turns from a small set, so that openings repeat; some conversations are equal or very long.
    rng = np.random.default_rng(3)
    talks = {i: [("user", "ab é"[:int(t)]) for t in rng.integers(0, 5, int(rng.integers(1, 6)))] for i in range(-5, 120)}
    talks |= {i: talks[4] for i in range(200, 260)} | {70_000_000: talks[4], 300: talks[4] * 60, 301: [("", ""), ("", "x" * 10_000)]}
    rows = [(c, i, role, text or None) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "no conversation")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({"role": F.nullif("role", F.lit("")), "path": F.lit("clash")})
    silent = spark.createDataFrame([(1000,), (1001,), (5,), (None,)], "conv_id long")
    got = found(prefix_tree(turns.repartition(5), silent, shard_turns))
    assert got == plain_tree({**talks, 1000: [], 1001: []})


def test_repeated_turns_and_empty_tables(spark):
    rows = [(1, None, "user", "a"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 5, "user", "a")]
    got = found(prefix_tree(spark.createDataFrame(rows, SCHEMA)))
    assert got == plain_tree({1: [("user", "a")] * 3, 2: [("user", "a")]})
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_double_array_finds_only_its_children():
    rng = np.random.default_rng(1)
    trie, nodes, held = DoubleArray(500), np.zeros(1, np.int64), {}
    for _ in range(4):
        pairs = sorted({(int(n), int(t)) for n in nodes for t in rng.integers(0, 500, int(rng.integers(1, 9)))})
        parents, turns = np.array(pairs).T
        trie.add(parents, turns)
        nodes = trie.step(parents, turns)
        held |= dict(zip(pairs, nodes.tolist()))
    assert len(set(held.values()) | {0}) == len(held) + 1
    tried = [(n, t) for n in {0, *held.values()} for t in range(0, 500, 7)]
    steps = trie.step(*np.array(tried).T).tolist()
    assert steps == [held.get(pair, -1) for pair in tried]
