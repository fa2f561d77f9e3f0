"""Recall, order and ties against all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelflow.llm.neighbours import balanced_parts, nearest, nearest_vectors, search


def plain(rows, k):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    out = {}
    for i, q in zip(ids, x):
        if i % 20 == 0:
            scores = (x * q).sum(axis=1)
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            out[int(i)] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


def found_lists(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert len(out[r["query_id"]]) == r["rank"]
    return out


@pytest.mark.parametrize("block", [16384, 16])
def test_ties_copies_and_odd_rows(spark, block):
    rng = np.random.default_rng(6)
    rows = [(i, rng.integers(-1, 2, 6).tolist()) for i in range(300)] + [(i, [1, 0, 0, 0, 0, 1]) for i in range(300, 420)]
    rows = [(i, [float(v) for v in x]) for i, x in rows if any(x)]
    odd = [(1000, None), (1020, [0.0] * 6), (1040, [1.0, None, 0, 0, 0, 0]), (1060, [float("nan")] * 6), (1080, [float("inf")] * 6), (1100, [1.0]), (None, [1.0] * 6)]
    odd = [(i, x and [None if v is None else float(v) for v in x]) for i, x in odd]
    frame = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<float>").selectExpr("*", "1 AS vector", "2 AS part")
    # One part is searched whole, so the result is exact.
    assert found_lists(search(frame, F.col("vec_id") % 20 == 0, k=20, parts=1, block=block)) == plain(rows, 20)
    assert search(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_recall(spark, small):
    rows = [(r[0], r[1]) for r in spark.read.parquet(f"{small}/embeddings.parquet").select("vec_id", "embedding").collect()]
    got, want = found_lists(nearest_vectors(spark, small)), plain(rows, 20)
    assert got.keys() == want.keys() and all(len(x) == 20 for x in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]) >= 0.9


def test_parts_are_balanced_and_keep_neighbours_together():
    rng = np.random.default_rng(0)
    x = np.concatenate([rng.normal(c, 0.1, (100, 8)) for c in rng.normal(0, 3, (4, 8))])
    near = nearest(2 * x, x - 0, 5)
    part = balanced_parts(x, near, 4)
    assert np.bincount(part).tolist() == [100] * 4
    assert (part[near] == part[:, None]).mean() > 0.5
