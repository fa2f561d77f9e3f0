"""Approximate nearest neighbours by learned partitions.

The neighbour graph of a bounded sample is cut into balanced parts with few edges between them.
A small network learns which parts hold a vector's neighbours; it then puts every vector of the
table into its likeliest part and sends each query to as many parts as held-out queries of the
sample need.  The candidates there are ranked by their exact inner product.

Equal vectors are indexed once, with the few smallest ids that could be among anyone's nearest.
Parts are searched in blocks of bounded size, so a part of any size fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelflow.llm.store import saved
from panelflow.sources.tables import read_input

#: Vectors to learn from at most (those with the smallest hash), and parts to cut them into.
SAMPLE_VECTORS = 8_192
PARTS = 64
#: The share of true neighbours that the parts searched must hold for held-out sample queries.
RECALL = 0.94
#: Vectors in a block of candidates or queries at most (roughly; blocks are dealt by hash).
BLOCK = 16_384


def nearest(queries: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """For each query the positions of the ``k`` rows with the largest inner product, in no order."""
    k = min(k, len(rows))
    return np.concatenate([np.zeros((0, k), np.int64)] + [
        np.argpartition(-(queries[i:i + 1024] @ rows.T), k - 1, axis=1)[:, :k] for i in range(0, len(queries), 1024)])


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 30) -> np.ndarray:
    """Cut the nodes ``x`` of a neighbour ``graph`` into equal parts, halving and swapping.

    Each half starts from the median along the widest direction; then nodes that have more
    neighbours on the other side change places, in pairs, so that the halves stay equal.
    """
    part, ends = np.zeros(len(x), np.int64), np.stack([np.repeat(np.arange(len(x)), graph.shape[1]), graph.ravel()])
    ends = np.hstack([ends, ends[::-1]])
    for _ in range(int(np.log2(parts))):
        inside = ends[:, part[ends[0]] == part[ends[1]]]
        side = np.zeros(len(x), bool)
        for p in range(part.max() + 1):
            rows = np.flatnonzero(part == p)
            if len(rows) > 1:
                centred = x[rows] - x[rows].mean(0)
                along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
                side[rows[np.argsort(along, kind="stable")[len(rows) // 2:]]] = True
        for _ in range(rounds):
            gain = np.bincount(inside[0], np.where(side[inside[0]] != side[inside[1]], 1.0, -1.0), len(x))
            moved = 0
            for p in range(part.max() + 1):
                one, two = (np.flatnonzero((part == p) & (side == s)) for s in (False, True))
                one, two = one[np.argsort(-gain[one], kind="stable")], two[np.argsort(-gain[two], kind="stable")]
                n = min(len(one), len(two))
                swap = np.flatnonzero(gain[one[:n]] + gain[two[:n]] > 0)
                swap = swap[:(len(swap) + 1) // 2]  # all at once would undo each other's gain
                side[one[swap]], side[two[swap]] = True, False
                moved += len(swap)
            if not moved:
                break
        part = 2 * part + side
    return part


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that ranks the parts for a vector."""

    mean: np.ndarray
    scale: float
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    probes: int

    def scores(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.maximum((x - self.mean) / self.scale @ a + b, 0) @ c + d


def train_router(x: np.ndarray, share: np.ndarray, hidden: int = 128, epochs: int = 60, seed: int = 3) -> Router:
    """Learn from vectors ``x`` the ``share`` of their neighbours in each part (Adam, cross entropy)."""
    rng = np.random.default_rng(seed)
    mean, scale = x.mean(0), float(x.std()) or 1.0
    z = (x - mean) / scale
    sizes = (x.shape[1], hidden, share.shape[1])
    w = [rng.normal(0, (2 / sizes[0]) ** 0.5, sizes[:2]), np.zeros(hidden), rng.normal(0, (1 / hidden) ** 0.5, sizes[1:]), np.zeros(sizes[2])]
    m, v, t = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w], 0
    for epoch in range(epochs):
        order = rng.permutation(len(z))
        for i in range(0, len(z), 256):
            rows, t = order[i:i + 256], t + 1
            h = np.maximum(z[rows] @ w[0] + w[1], 0)
            out = h @ w[2] + w[3]
            out = np.exp(out - out.max(1, keepdims=True))
            error = (out / out.sum(1, keepdims=True) - share[rows]) / len(rows)
            back = error @ w[2].T * (h > 0)
            for k, g in enumerate((z[rows].T @ back, back.sum(0), h.T @ error, error.sum(0))):
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
                w[k] -= 0.003 * (1 - epoch / epochs) * m[k] / (1 - 0.9**t) / ((v[k] / (1 - 0.999**t)) ** 0.5 + 1e-8)
    return Router(mean, scale, tuple(w), 1)


def learn_partition(x: np.ndarray, parts: int = PARTS, k: int = 20, recall: float = RECALL) -> Router:
    """Learn the parts and the router from sample vectors ``x``; a fifth of them test how many parts to search."""
    parts = max(1, min(parts, 1 << max(0, int(np.log2(max(1, len(x) // 64))))))
    test, rest = x[::5], x[np.arange(len(x)) % 5 > 0] if len(x) > 1 else x
    near = nearest(rest, rest, k + 1)
    part = balanced_parts(rest, near, parts)
    share = np.zeros((len(rest), parts))
    np.add.at(share, (np.repeat(np.arange(len(rest)), near.shape[1]), part[near].ravel()), 1 / near.shape[1])
    router = train_router(rest, share)
    # Rows are indexed by the router too, so its own choice of part counts.
    held = router.scores(rest).argmax(1)[nearest(test, rest, k)]
    order = np.argsort(-router.scores(test), axis=1, kind="stable")
    rank = np.argsort(order, axis=1)
    needed = np.sort(np.take_along_axis(rank, held, 1).ravel())
    return Router(router.mean, router.scale, router.weights, int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1)


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows with an id and a finite, non-zero vector of the commonest length, as doubles."""
    x = F.col(vector)
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & fine).select("vec_id", x.cast("array<double>").alias("vector"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length["n"] if length else 0))


def _routed(rows: DataFrame, router: Router, probes: int) -> DataFrame:
    """Add to each row its ``probes`` likeliest parts, as ``part``, one row for each."""
    schema = T.StructType([*rows.schema.fields, T.StructField("parts", T.ArrayType(T.IntegerType()))])

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                scores = router.scores(np.stack(batch["vector"]))
                parts = np.argsort(-scores, axis=1, kind="stable")[:, :probes].astype(np.int32)
                yield batch.assign(parts=list(parts))

    return rows.mapInPandas(route, schema).withColumn("part", F.explode("parts")).drop("parts")


def _rank_block(k: int):
    """A function that finds in one block of candidates the ``k`` best ids of each query."""

    def ranked(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, float, int]] = []
        if len(rows) and len(queries):
            x, first = np.stack(rows["vector"]), np.array([ids[0] for ids in rows["ids"]])
            members, q, name = rows["ids"].tolist(), np.stack(queries["vector"]), queries["query"].tolist()
            for i in range(0, len(q), 512):
                scores = q[i:i + 512] @ x.T
                least = np.partition(scores, -min(k, len(x)), axis=1)[:, -min(k, len(x))]
                for j, (row, bound) in enumerate(zip(scores, least), i):
                    # Products of matrices round unevenly: what may tie is measured again by itself.
                    near = np.flatnonzero(row >= bound - 1e-9 * max(1.0, abs(bound)))
                    exact = (x[near] * q[j]).sum(axis=1)
                    best = np.lexsort((first[near], -exact))[:k]
                    found = [(-exact[b], m) for b in best for m in members[near[b]]]
                    out += [(name[j], -s, m) for s, m in sorted(found)[:k]]
        return pd.DataFrame(out, columns=["query", "score", "vec_id"]).astype({"query": "int64", "score": "float64", "vec_id": "int64"})

    return ranked


def search(vectors: DataFrame, is_query: Column, k: int = 20, vector: str = "embedding", block: int = BLOCK,
           sample: int = SAMPLE_VECTORS, parts: int = PARTS) -> DataFrame:
    """The ``k`` nearest found for each row of ``vectors`` that ``is_query`` (a condition on ``vec_id``) selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double
    precision; ties go to smaller ids.  Rows whose vector is null, zero, of another length than
    most, or holds null or non-finite components take no part; repeated rows count once; other
    columns are left out.
    """
    rows = usable(vectors, vector)
    # k + 1 ids of equal vectors are enough: a query may be one of them.
    few = Window.partitionBy("vector").orderBy("vec_id")
    same = rows.withColumn("n", F.dense_rank().over(few)).where(F.col("n") <= k + 1)
    classes = saved(same.groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")), "vectors")
    chosen = classes.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(sample).toPandas()["vector"]
    if not len(chosen):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    router = learn_partition(np.stack(chosen), parts, k)

    asked = rows.where(is_query).select("vec_id", "vector").distinct()
    queries = asked.groupBy("vector").agg(F.min("vec_id").alias("query"))
    index = saved(_routed(classes, router, 1), "index")
    sent = saved(_routed(queries, router, router.probes), "queries")

    def blocks(table: DataFrame) -> Column:
        counts = {r["part"]: r["count"] for r in table.groupBy("part").count().collect()}
        return F.get(F.array(*[F.lit(-(-counts.get(p, 1) // block)) for p in range(parts)]), F.col("part"))

    own = {"row_block": blocks(index), "query_block": blocks(sent)}

    def dealt(table: DataFrame, mine: str, other: str) -> DataFrame:
        return (table.withColumn(mine, F.pmod(F.xxhash64("vector"), own[mine]))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), own[other].cast("long") - 1))))

    cell = ["part", "row_block", "query_block"]
    found = (dealt(index, "row_block", "query_block").groupBy(cell)
             .cogroup(dealt(sent, "query_block", "row_block").groupBy(cell))
             .applyInPandas(_rank_block(k + 1), "query long, score double, vec_id long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    lists = best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("n", "vec_id", "score"))).alias("best"))
    each = asked.join(queries, "vector").select(F.col("vec_id").alias("query_id"), "query").join(lists, "query")
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (each.select("query_id", F.posexplode(others).alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings to every twentieth one."""
    return search(read_input(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
