"""The trie of shared beginnings among conversations, and what sharing them would save.

Each distinct turn has an id, a digest of its role and text, so a conversation is a path of ids.
Paths are dealt by ranges into shards.  A shard holds its paths as a matrix of turn numbers padded
with zeros, sorts it by all columns at once, and marks in each column where a row departs from the
one above it; marks carried over to the columns on the right show where the nodes of every depth
start, and their rows are added up depth by depth.  The matrix is built in bands of columns, each
for the conversations that reach it, so a long conversation costs no padding beside short ones.

Only the nodes on the first and last path of a shard can go on in another one.  There are a few
for each shard; they are put together in order of the shards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.llm.store import saved

#: Bytes of a turn in a path: a digest of 16, and the number of words in 4.
TURN_BYTES = 20
#: Columns of a matrix, and the turns that a shard holds, about.
BAND = 16
SHARD_TURNS = 500_000

NODES = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")
#: A whole node, or (with ``place``) a shard's part of one, whose ``ends`` are still the ids themselves.
PARTS = ("place long, parent_place long, turn binary, words long, ends binary, " + NODES)
JOINED = NODES + ", parent_place long, places array<long>"


def paths(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): ``conv_id`` and ``path``.

    Turns are ordered by ``turn``, nulls first, and then by role and text.  A null role or text is
    an empty one.  Rows without a ``conv_id`` belong to no conversation; other columns are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = (turns.where(F.col("conv_id").isNotNull())
              .select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
              .select("conv_id", F.row_number().over(order).alias("at"),
                      F.unhex(F.concat(digest, F.lpad(F.hex(words), 8, "0"))).alias("turn")))
    listed = F.array_sort(F.collect_list(F.struct("at", "turn")))
    joined = F.aggregate(listed, F.lit(b""), lambda path, x: F.concat(path, x["turn"]))
    return placed.groupBy("conv_id").agg(joined.alias("path"))


def _runs(changed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs start, and their lengths."""
    starts = np.flatnonzero(changed)
    return starts, np.diff(np.append(starts, len(changed)))


class Trie:
    """The trie of some paths.  Nodes are numbered by depth, and within it in order of their paths."""

    def __init__(self, conv_ids: np.ndarray, path_list: list[bytes]):
        lengths = np.array([len(p) for p in path_list], np.int64) // TURN_BYTES
        offsets = np.cumsum(lengths) - lengths
        #: The distinct turns in byte order; number 0 is padding.
        self.turns, numbers = np.unique(np.frombuffer(b"".join(path_list), f"S{TURN_BYTES}"), return_inverse=True)
        numbers = np.append(numbers + 1, 0)
        self.levels: list[tuple[int, int]] = [(0, 1)]
        parent, turn, size, first = [np.array([-1])], [np.array([0])], [np.array([len(lengths)])], [conv_ids.min(keepdims=True)]
        #: The conversations that end at a node, in ascending order, by node.
        self.ends: dict[int, np.ndarray] = {}
        node, made = np.zeros(len(lengths), np.int64), 1
        for start in range(0, int(lengths.max()) + 1, BAND):
            rows = np.flatnonzero(lengths >= start)
            at = np.arange(start, start + BAND)
            inside = at < lengths[rows, None]
            matrix = numbers[np.where(inside, offsets[rows, None] + at, -1)]
            order = np.lexsort((conv_ids[rows], *matrix.T[::-1], node[rows]))
            rows, matrix = rows[order], matrix[order]
            here, convs, left = node[rows], conv_ids[rows], lengths[rows]
            changed = np.ones((len(rows), BAND + 1), bool)
            changed[1:, 0] = here[1:] != here[:-1]
            changed[1:, 1:] = matrix[1:] != matrix[:-1]
            changed = np.logical_or.accumulate(changed, axis=1)
            for j in range(BAND):
                starts, sizes = _runs(changed[:, j + 1])
                ending = left[starts] == start + j
                for a, n in zip(starts[ending].tolist(), sizes[ending].tolist()):
                    self.ends[int(here[a])] = convs[a:a + n]
                going = matrix[starts, j] > 0
                if not going.any():
                    break
                parent.append(here[starts[going]])
                turn.append(matrix[starts[going], j])
                size.append(sizes[going])
                first.append(np.minimum.reduceat(convs, starts)[going])
                numbered = np.full(len(starts), -1)
                numbered[going] = np.arange(made, made + going.sum())
                here = np.where(matrix[:, j] > 0, np.repeat(numbered, sizes), here)
                self.levels.append((made, made + int(going.sum())))
                made = self.levels[-1][1]
            node[rows] = here
        self.parent, self.turn, self.size, self.first = map(np.concatenate, (parent, turn, size, first))
        self.depth = np.repeat(np.arange(len(self.levels)), [b - a for a, b in self.levels])
        words = np.frombuffer(self.turns.tobytes(), np.uint8).reshape(-1, TURN_BYTES)[:, 16:].copy().view(">u4")[:, 0]
        self.words = np.append(0, words.astype(np.int64))[self.turn]

    def edges(self) -> list[int]:
        """The nodes on the first path, then those on the last path alone, each from the top."""
        first_child, last_child = {}, {}
        for child, parent in enumerate(self.parent.tolist()[1:], 1):
            first_child.setdefault(parent, child)
            last_child[parent] = child
        edge, node = [0], 0
        while node not in self.ends:  # a path that ends sorts before those that go on
            edge.append(node := first_child[node])
        node, known = 0, set(edge)
        while node in last_child:
            node = last_child[node]
            if node not in known:
                edge.append(node)
        return edge

    def add_up(self, edges: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Children, leaves below and tokens saved of each node; what lies below the ``edges`` is left out."""
        whole = np.ones(len(self.parent), bool)
        whole[edges] = False
        children, leaves = np.zeros((2, len(whole)), np.int64)
        saved_tokens = np.where(whole, (self.size - 1) * self.words, 0)
        for a, b in reversed(self.levels[1:]):
            leaves[a:b][whole[a:b] & (children[a:b] == 0)] = 1
            some = a + np.flatnonzero(whole[a:b])
            np.add.at(children, self.parent[some], 1)
            np.add.at(leaves, self.parent[some], leaves[some])
            np.add.at(saved_tokens, self.parent[some], saved_tokens[some])
        return children, leaves, saved_tokens


def _listed(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


def _parts(shard: int, conv_ids: np.ndarray, path_list: list[bytes]) -> pd.DataFrame:
    """The nodes of a shard, as ``PARTS``."""
    trie = Trie(conv_ids, path_list)
    edges = trie.edges()
    children, leaves, saved_tokens = trie.add_up(edges)
    place = np.full(len(children), -1)
    place[edges] = (shard << 32) + np.arange(len(edges))
    on_edge, above = place >= 0, np.maximum(trie.parent, 0)
    nothing = hashlib.sha256(b"").hexdigest()
    digests, ends = np.full(len(place), nothing, object), np.full(len(place), None, object)
    for node, ids in trie.ends.items():
        if on_edge[node]:
            ends[node] = _listed(ids)
        else:
            digests[node] = hashlib.sha256(_listed(ids)).hexdigest()
    turns = np.full(len(place), None, object)
    turns[edges] = [trie.turns[t - 1].ljust(TURN_BYTES, b"\0") if t else b"" for t in trie.turn[edges].tolist()]
    known = (trie.parent >= 0) & ~on_edge[above]

    def where(mask: np.ndarray, values: np.ndarray) -> pd.Series:
        return pd.Series(values, dtype="Int64").where(pd.Series(mask))

    return pd.DataFrame({
        "place": where(on_edge, place), "parent_place": where((trie.parent >= 0) & on_edge[above], place[above]),
        "turn": turns, "words": trie.words, "ends": ends, "conv_id": trie.first, "depth": trie.depth,
        "parent_conv_id": where(known, trie.first[above]), "n_convs": trie.size, "n_children": children,
        "n_leaves": leaves, "saved_tokens": saved_tokens, "ends_sha256": digests})


class _Open:
    """A node that the next shard may go on with."""

    def __init__(self, part, places: list[int]):
        self.part, self.places, self.digest, self.any_end = part, places, hashlib.sha256(), False
        self.conv_id, self.n_convs = part.conv_id, 0
        self.n_children = self.n_leaves = self.saved_tokens = 0

    def add(self, part) -> None:
        self.conv_id = min(self.conv_id, part.conv_id)
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
            setattr(self, name, getattr(self, name) + getattr(part, name))
        if part.ends is not None:
            self.digest.update(b"," + part.ends if self.any_end else part.ends)
            self.any_end = True


def _join_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Put together the parts of each node, given in order of their places."""
    open_nodes: list[_Open] = []
    done: list[tuple] = []

    def close() -> None:
        node = open_nodes.pop()
        node.n_leaves = node.n_leaves if node.n_children else 1
        node.saved_tokens += (node.n_convs - 1) * node.part.words
        if open_nodes:
            above = open_nodes[-1]
            above.n_children += 1
            above.n_leaves += node.n_leaves
            above.saved_tokens += node.saved_tokens
        done.append((node.conv_id, node.part.depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved_tokens,
                     node.digest.hexdigest(), open_nodes[-1].places[0] if open_nodes else None, node.places))

    def finished() -> pd.DataFrame:
        rows = pd.DataFrame(done, columns=[c.split()[0] for c in JOINED.split(", ")])
        done.clear()
        return rows.astype({"parent_place": "Int64", "parent_conv_id": "Int64"})

    for batch in batches:
        for part in batch.itertuples(index=False):
            if len(open_nodes) > part.depth and open_nodes[part.depth].part.turn != part.turn:
                while len(open_nodes) > part.depth:
                    close()
            if len(open_nodes) == part.depth:
                open_nodes.append(_Open(part, []))
            open_nodes[part.depth].places.append(part.place)
            open_nodes[part.depth].add(part)
        yield finished()
    while open_nodes:
        close()
    yield finished()


def prefix_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The trie of ``conversations`` (``conv_id``, ``path``, as from ``paths``), one row per node.

    A node is a sequence of turns that some conversation starts with; its members are all those
    that do.  ``conv_id`` is its smallest member and ``depth`` its number of turns; the root has
    depth 0 and no parent.  ``n_leaves`` counts the childless nodes in its subtree, itself
    included.  ``saved_tokens`` is what processing each node of the subtree once, rather than once
    for each member, would save, in words.  ``ends_sha256`` is the SHA-256 of the ids of the
    members that end there, ascending and joined by commas.

    A null or empty path ends at the root.  No conversations give no nodes, not even a root.  The
    ids must be distinct; one conversation's path must fit into memory.
    """
    rows = conversations.select(F.col("conv_id").cast("long"), F.coalesce("path", F.lit(b"")).alias("path"))
    turns = rows.agg(F.sum(F.length("path") / TURN_BYTES + 1)).first()[0] or 0
    shards = max(1, math.ceil(turns / shard_turns))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [b for b in batches if len(b)]
        if held:
            shard = pd.concat(held)
            nodes = _parts(TaskContext.get().partitionId(), shard["conv_id"].to_numpy(np.int64), shard["path"].tolist())
            for i in range(0, len(nodes), 50_000):
                yield nodes[i:i + 50_000]

    parts = saved(rows.repartitionByRange(shards, "path", "conv_id").mapInPandas(build, PARTS), "trie-parts")
    edges = parts.where("place IS NOT NULL").repartition(1).sortWithinPartitions("place")
    joined = saved(edges.mapInPandas(_join_edges, JOINED), "trie-edges")
    names = joined.select(F.explode("places").alias("parent_place"), F.col("conv_id").alias("above"))
    columns = [c.split()[0] for c in NODES.split(", ")]
    nodes = parts.where("place IS NULL").select(*columns, "parent_place").unionByName(joined.drop("places"))
    return (nodes.join(names, "parent_place", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*columns))
