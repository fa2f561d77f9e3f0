"""Fingerprints and groups against plain loops over all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from panelflow.llm import simhash


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c < "\x80" else c for c in text or "")
             .translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, radius):
    values, group = sorted(set(values)), {}
    for v in values:
        if v not in group:
            todo, group[v] = [v], v
            while todo:
                x = todo.pop()
                for y in values:
                    if y not in group and (x ^ y).bit_count() <= radius:
                        group[y] = v
                        todo.append(y)
    return group


@pytest.mark.parametrize("tree_size", [8192, 7])
def test_groups_agree_with_all_pairs(spark, tree_size):
    rng, values = random.Random(2), [0, (1 << 64) - 1]
    for _ in range(40):
        v = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 9)):  # a chain: each a few bits from the one before
            values.append(v)
            for _ in range(rng.randrange(1, 7)):
                v ^= 1 << rng.randrange(64)
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    frame = spark.createDataFrame([(v,) for v in signed], "fp long")
    found = {r["node"]: r["root"] for r in simhash.linked_groups(frame, tree_size=tree_size).collect()}
    groups = lambda of: {frozenset(x for x in of if of[x] == r) for r in of.values()}
    got = {v % (1 << 64): found.get(v, v) for v in signed}
    assert groups(got) == groups(plain_groups(values, 4))


def test_documents(spark, small):
    rows = [(r[0], r[1]) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    rows += [(9001, None), (9002, ""), (9003, " \n "), (None, "One two"), (9004, "ONE\ttwo"), (9005, "É x  y z q")]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string").selectExpr("*", "1 AS fp", "2 AS least")
    want = {i: plain_fingerprint(t) for i, t in rows}
    group = plain_groups(want.values(), 4)
    least = {}
    for i, v in want.items():
        least[group[v]] = min(least.get(group[v], 10**9), 10**9 if i is None else i)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        assert int(r["fingerprint"], 16) == want[r["doc_id"]] and len(r["fingerprint"]) == 16
        assert r["component_id"] == least[group[want[r["doc_id"]]]]
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(least.values())


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(none).count() == 0 and simhash.keep_one(none).count() == 0
