"""The shuffle is a permutation, its shards are even, and places lead back to rows."""

from __future__ import annotations

import numpy as np
import pytest

from panelflow.llm.sharding import permute, row_at, sharded_documents, shuffle_into_shards, write_shards


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 16, 17, 63, 64, 65, 1000, 70_001])
def test_every_number_is_hit_once_and_comes_back(n):
    numbers = np.arange(n)
    for seed in (0, 7, -1, 2**70):
        there = permute(numbers, n, seed)
        assert sorted(there) == numbers.tolist()
        assert permute(there, n, seed, backwards=True).tolist() == numbers.tolist()


def test_seeds_differ_and_neighbours_part():
    a, b = permute(np.arange(10_000), 10_000, 1), permute(np.arange(10_000), 10_000, 2)
    assert (a == b).mean() < 0.01
    assert abs(np.corrcoef(np.arange(10_000), a)[0, 1]) < 0.05
    assert abs(np.corrcoef(a[1:], a[:-1])[0, 1]) < 0.05


def test_places(spark, tmp_path):
    rows = [(i, f"text {i}") for i in range(100)] + [(None, None), (None, "x"), (5, "text 5"), (5, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'old' AS slot", "1 AS row_id", "2 AS row_number")
    placed = shuffle_into_shards(frame, ("doc_id", "text"), shards=7, seed=3)
    got = placed.collect()
    assert placed.columns == ["doc_id", "text", "slot", "row_id", "row_number", "shard"]
    assert sorted((r["doc_id"] is not None, r["doc_id"], r["text"] or "") for r in got if r["doc_id"] is not None) == \
        sorted((True, a, b) for a, b in rows if a is not None)
    slots = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(7)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert {len(x) for x in slots.values()} <= {len(rows) // 7, len(rows) // 7 + 1}
    again = shuffle_into_shards(frame.repartition(5), ("doc_id", "text"), shards=7, seed=3).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    # A place leads back to the row's number in key order, nulls first.
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    for r in got:
        assert order[row_at(r["shard"], r["slot"], len(rows), 7, seed=3)] == (r["doc_id"], r["text"])
    with pytest.raises(IndexError):
        row_at(6, 15, len(rows), 7)
    write_shards(placed, f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards").where("shard = 2").count() == len(slots[2])


def test_no_rows(spark):
    assert shuffle_into_shards(spark.createDataFrame([], "doc_id long"), ("doc_id",), shards=3).count() == 0


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_whole_table(spark, folder, request):
    path = request.getfixturevalue(folder)
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    found = sharded_documents(spark, path).collect()
    assert len(found) == len(docs)
    assert all(r["size"] == len(docs[r["doc_id"]].encode()) + 8 for r in found)
    counts = [sum(r["shard"] == s for r in found) for s in range(24)]
    assert sum(counts) == len(docs) and max(counts) - min(counts) <= 1
