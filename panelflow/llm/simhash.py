"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the text's word
shingles.  Fingerprints that differ in at most ``radius`` bits are linked, and linked ones form
groups.  If 64 bits are cut into ``radius`` + s bands, linked fingerprints agree in s bands at
least; every choice of s bands and their bits is a shard, and only fingerprints of one shard are
compared.  Each shard is a BK-tree: a node's children hang by their number of bits differing from
it, and a search follows only the edges within the radius.  A shard too large for one tree is cut
into several, and every one of them is sent to the searches of all the shard's parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.components import components
from panelflow.llm.store import free_name, saved
from panelflow.sources.tables import read_input

SHINGLE_WORDS = 4
RADIUS = 4
#: Fingerprints in one tree at most, and those that a task handles at once.
TREE_SIZE = 8_192
BATCH = 200_000
#: Pairs of search and node that are looked at together, before the search is cut in two.
FRONTIER = 4_000_000


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as a signed 64-bit integer; 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text; a null text counts as empty."""

    @F.pandas_udf("long")
    def computed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")

    return computed(F.coalesce(text, F.lit("")))


class BKForest:
    """One BK-tree for each of several shards, built and searched together."""

    def __init__(self, values: np.ndarray, shard: np.ndarray, members: np.ndarray):
        """``members`` are the rows, in shard order, whose ``values`` the trees hold."""
        self.values = values
        _, first, at = np.unique(shard[members], return_index=True, return_inverse=True)
        self.root = np.full(shard.max(initial=0) + 1, -1)
        self.root[shard[members[first]]] = members[first]
        edges, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        node = members[first][at]
        rest, node = members[members != node], node[members != node]
        while len(rest):  # each row moves one level down, along the edge of its distance
            edge = node * 65 + np.bitwise_count(values[rest] ^ values[node])
            kinds, first, at = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(kinds)
            children.append(rest[first])
            node = rest[first][at]
            rest, node = rest[rest != node], node[rest != node]
        edges, children = np.concatenate(edges), np.concatenate(children)
        order = np.argsort(edges)
        self.edges, self.children = edges[order], children[order]

    def search(self, rows: np.ndarray, shard: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a row and a member of its shard's tree within ``radius``, in blocks."""
        stack = [(rows[self.root[shard[rows]] >= 0], None)]
        while stack:
            row, node = stack.pop()
            node = self.root[shard[row]] if node is None else node
            if len(row) > FRONTIER:
                half = len(row) // 2
                stack += [(row[:half], node[:half]), (row[half:], node[half:])]
                continue
            if not len(row):
                continue
            far = np.bitwise_count(self.values[row] ^ self.values[node]).astype(np.int64)
            near = (far <= radius) & (row != node)
            yield row[near], node[near]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(far - radius, 0))
            count = np.searchsorted(self.edges, node * 65 + np.minimum(far + radius, 64), "right") - low
            inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            stack.append((np.repeat(row, count), self.children[np.repeat(low, count) + inside]))


def _smallest_linked(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows the smallest row that links ``a``-``b`` lead to."""
    label = np.arange(size)
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            return label


def _search_shards(radius: int):
    """A function for partitions sorted by shard: links each fingerprint to one of its group there."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fp"].to_numpy().view(np.uint64)
        shard = rows.groupby(["shard", "low", "high"], sort=False).ngroup().to_numpy()
        part, low, high = (rows[c].to_numpy() for c in ("part", "low", "high"))
        forest = BKForest(values, shard, np.flatnonzero(part == low))
        label = np.arange(len(rows))
        for a, b in forest.search(np.flatnonzero(part == high), shard, radius):
            if len(a):  # joined as they come, so that dense groups aren't kept pair by pair
                label = _smallest_linked(len(rows), np.concatenate([a, np.arange(len(rows))]), np.concatenate([b, label]))
        moved = np.flatnonzero(label != np.arange(len(rows)))
        fp = rows["fp"].to_numpy()
        return pd.DataFrame({"a": fp[moved], "b": fp[label[moved]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= BATCH:
                rows = pd.concat(held, ignore_index=True)
                last = rows[["shard", "low", "high"]].ne(rows[["shard", "low", "high"]].iloc[-1]).any(axis=1)
                cut = int(last.to_numpy().nonzero()[0].max(initial=-1)) + 1  # the last shard may go on
                yield links(rows[:cut])
                held, size = [rows[cut:]], len(rows) - cut
        if size:
            yield links(pd.concat(held, ignore_index=True))

    return run


def shards(values: DataFrame, radius: int, agreeing: int) -> DataFrame:
    """Each fingerprint ``fp`` once in every shard it belongs to: one per choice of bands."""
    n = radius + agreeing
    edges = [round(64 * i / n) for i in range(n + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in bands) for bands in combinations(range(n), agreeing)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    return values.select("fp", F.explode(keys).alias("shard"))


def linked_groups(values: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Groups among distinct fingerprints ``fp``: ``node`` and ``root`` of all but each group's smallest."""
    size = values.count()
    # More bands that agree make more, much smaller shards; what is found is the same.
    agreeing = 1 if size < 4_000_000 else 2 if size < 4_000_000_000 else 3
    dealt = shards(values, radius, agreeing)
    large = dealt.groupBy("shard").count().where(F.col("count") > tree_size)
    parts = large.select("shard", F.ceil(F.col("count") / tree_size).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    dealt = (dealt.join(parts, "shard", "left").fillna(1, ["parts"]).withColumn("part", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("fp", "shard", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    links = (dealt.repartition("shard", "low", "high").sortWithinPartitions("shard", "low", "high", "fp")
             .mapInPandas(_search_shards(radius), "a long, b long"))
    return components(links)


def near_duplicates(docs: DataFrame, radius: int = RADIUS, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``) its ``fingerprint`` and its group's ``component_id``.

    The component id is the smallest doc_id that links reach.  Texts without words share the
    fingerprint zero.  A null id never names a group that has another; other columns are left
    out, repeated rows stay.
    """
    marked = saved(docs.select(F.col("doc_id").cast("long"), fingerprints(F.col("text"), shingle).alias("fp")), "fingerprints")
    smallest = _group_minimum(marked, F.min("doc_id"), radius)
    hexed = F.lpad(F.lower(F.hex("fp")), 16, "0")
    return marked.join(smallest, "fp").select("doc_id", hexed.alias("fingerprint"), F.col("least").alias("component_id"))


def _group_minimum(marked: DataFrame, least: Column, radius: int) -> DataFrame:
    """For each fingerprint, ``least``: an aggregated minimum over the rows of its whole group."""
    own = saved(marked.groupBy("fp").agg(least.alias("least")), "own")
    roots = linked_groups(own.select("fp"), radius)
    rooted = own.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("least"))
    return rooted.select("fp", "root").join(groups, "root").select("fp", "least")


def keep_one(docs: DataFrame, radius: int = RADIUS, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest doc_id.

    Rows without an id come last.  All columns are kept; of repeated rows one stays.
    """
    fp = free_name(docs, "fp")
    marked = saved(docs.withColumn(fp, fingerprints(F.col("text"), shingle)), "marked")
    rows = marked.select(F.col(fp).alias("fp"), "doc_id")
    first = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "fp")
    chosen = _group_minimum(rows, F.min(first), radius)
    chosen = chosen.where("least.fp = fp").select(F.col("fp").alias("chosen_fp"), F.col("least.doc_id").alias("chosen_id"))
    match = (F.col(fp) == chosen["chosen_fp"]) & F.col("doc_id").eqNullSafe(chosen["chosen_id"])
    return marked.join(chosen, match, "left_semi").dropDuplicates(["doc_id", fp]).select(docs.columns)


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates."""
    return near_duplicates(read_input(spark, folder, "documents"))
