"""The trie of conversations equals one built with plain dictionaries.  All turns are made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from panelflow.llm.prefix_trie import paths, prefix_trie


def plain_trie(conversations):
    """``conversations``: id -> list of (role, text).  Rows as the operator returns them."""
    members, ends = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    below = {p: [0, 0, 0] for p in members}
    for p in sorted(members, key=len, reverse=True):
        own = (len(members[p]) - 1) * len(p[-1][1].split()) if p else 0
        leaves = below[p][1] or 1
        below[p] = [below[p][0], leaves, below[p][2] + own]
        if p:
            above = below[p[:-1]]
            above[0] += 1
            above[1] += leaves
            above[2] += below[p][2]
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), *below[p],
                   sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest()) for p, m in members.items())


def collected(nodes):
    return sorted(tuple(-1 if x is None else x for x in r) for r in nodes.collect())


def frame(spark, conversations):
    rows = [(c, t, role, text) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    return paths(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5))


@pytest.mark.parametrize("shard_turns", [7, 60, 10**6])
def test_agrees_with_dictionaries(spark, shard_turns):
    rng = random.Random(shard_turns)
    say = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "yes", "no no", "a b c", " x\ty "]))
    conversations = {c: [say() for _ in range(rng.choice([1, 1, 2, 3, 5, 17, 33]))] for c in range(60)}
    hot = [("user", "hello there"), ("assistant", "hello")]
    conversations |= {c: hot + [say()] * (c % 3) for c in range(100, 160)}  # many copies, over many shards
    conversations |= {c: hot for c in range(160, 200)}
    assert collected(prefix_trie(frame(spark, conversations), shard_turns)) == plain_trie(conversations)


def test_conversations_of_many_turns_and_of_none(spark):
    long = [("user", str(i)) for i in range(700)]
    conversations = {5: long, 6: long[:650], 7: long[:16], 8: long[:32], 9: [("user", "0")], -3: long[1:]}
    given = frame(spark, conversations).unionByName(spark.createDataFrame([(10, None), (11, b"")], "conv_id long, path binary"))
    assert collected(prefix_trie(given, 100)) == plain_trie(conversations | {10: [], 11: []})


def test_order_nulls_and_other_columns(spark):
    rows = [(1, None, None, None), (1, 2, "b", "y"), (1, 2, "b", "x"), (1, 2, "a", "z"), (1, 0, "a", ""),
            (2, 0, "", ""), (2, 1, "a", None), (None, 0, "a", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS at", "2 AS path")
    want = {1: [("", ""), ("a", ""), ("a", "z"), ("b", "x"), ("b", "y")], 2: [("", ""), ("a", "")]}
    assert collected(prefix_trie(paths(turns))) == plain_trie(want)
    assert prefix_trie(paths(turns.limit(0))).count() == 0


def test_whole_table(spark, small):
    turns = spark.read.parquet(f"{small}/conversations.parquet")
    want = {}
    for r in sorted(turns.collect(), key=lambda r: (r["conv_id"], r["turn"])):
        want.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert collected(prefix_trie(paths(turns), 50)) == plain_trie(want)
