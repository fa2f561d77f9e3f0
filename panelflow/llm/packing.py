"""Packing documents into token windows of one length, with little padding.

Best-fit decreasing: a document longer than a window is first cut into full windows; what is
left of each document is placed, longest first, into the open window with the least room that
still takes it.  A segment tree over the room left finds that window.

The rows are dealt into groups of a bounded number of documents, and each group is packed by
itself, so no task holds more than the remainders (each under one window) of its group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.tokens import encoder, vocabulary_path
from panelflow.sources.tables import read_input

#: Documents packed together.  More of them would save well under a thousandth of padding.
GROUP_DOCUMENTS = 32_768
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class OpenWindows:
    """Open windows by the room they have left; a segment tree finds the tightest that fits."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.open = [0] * (2 * self.size)  # windows below each node; leaf r: those with room r
        self.by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, window_id: int, room: int) -> None:
        self.by_room[room].append(window_id)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, room) with the least room of at least ``length``."""
        node = length + self.size
        while not self.open[node]:
            while node & 1:  # a right child: what lies further right hangs from an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.size
        self._count(room, -1)
        return self.by_room[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces of 1 to ``window`` tokens; return each one's window (from 0) and offset."""
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    windows, used = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = windows.take(length)
        if found is None:
            found, used = (used, window), used + 1
        where[i], offset[i] = found[0], window - found[1]
        if found[1] > length:
            windows.add(found[0], found[1] - length)
    return where, offset


def tokenize(docs: DataFrame, vocabulary: str, end_id: int, groups: int) -> DataFrame:
    """Each document's ids (with ``end_id`` last) as bytes, dealt evenly into ``groups``."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = encoder(vocabulary)
        end, seen = np.array([end_id], codec.dtype).tobytes(), TaskContext.get().partitionId()
        for batch in batches:
            ids = [x + end for x in codec.encode(batch["text"].tolist())]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "ids": ids,
                                "part": (np.arange(len(batch)) + seen) % groups})
            seen += len(batch)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(encode, "doc_id long, ids binary, part int")


def pack(docs: DataFrame, vocabulary: str, end_id: int, window: int = 1024,
         group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Pack whole documents (``doc_id``, ``text``) into windows of at most ``window`` tokens.

    Returns one row per piece: its document, the document's tokens before it, its length, its
    ids (4 bytes each, little-endian), the document's tokens in all, its window
    (``sequence_id``) and its offset there.  A null text is an empty one; it, like any empty
    text, is one piece of the end id alone.  Repeated rows and null ids are packed like others;
    other columns are left out.  No rows give no rows.
    """
    groups = max(1, math.ceil(docs.count() / group_documents))
    ids_of = encoder(vocabulary).dtype

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 40
        used, rest = 0, []
        for batch in batches:
            full = []
            for doc_id, raw in zip(batch["doc_id"].astype("Int64"), batch["ids"]):
                ids = np.frombuffer(raw, ids_of).astype("<u4")
                cut = len(ids) // window * window
                for start in range(0, cut, window):
                    full.append((doc_id, start, window, ids[start:start + window].tobytes(), len(ids), first + used, 0))
                    used += 1
                if cut < len(ids):
                    rest.append((doc_id, cut, len(ids) - cut, ids[cut:].astype(ids_of).tobytes(), len(ids)))
            yield frame(full)
        # By document, so that a task that runs again packs alike.
        rest.sort(key=lambda x: (x[0] is pd.NA, 0 if x[0] is pd.NA else x[0], x[3]))
        where, offset = best_fit_decreasing(np.array([x[2] for x in rest], np.int64), window)
        for i in range(0, len(rest), 4096):
            yield frame([(*x[:3], np.frombuffer(x[3], ids_of).astype("<u4").tobytes(), x[4], first + used + w, o)
                         for x, w, o in zip(rest[i:i + 4096], where[i:i + 4096].tolist(), offset[i:i + 4096].tolist())])

    def frame(rows: list[tuple]) -> pd.DataFrame:
        made = pd.DataFrame(rows, columns=[x.split()[0] for x in PIECES.split(", ")])
        return made.astype({"doc_id": "Int64"})

    # A task for each group; sorted, so that one that runs again numbers its windows alike.
    dealt = tokenize(docs, vocabulary, end_id, groups).repartitionById(groups, "part").sortWithinPartitions("doc_id", "ids")
    return dealt.select("doc_id", "ids").mapInPandas(place, PIECES)


def windows(pieces: DataFrame, window: int = 1024, pad_id: int = 0) -> DataFrame:
    """The packed windows themselves: ``sequence_id``, ``n_tokens`` and ``ids``, padded to ``window``."""
    pad = F.lit(np.full(window, pad_id, "<u4").tobytes())
    inside = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(inside, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    packed = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))
    return packed.withColumn("ids", F.substring(F.concat("ids", pad), 1, 4 * window))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in windows of 1024 tokens, with a checksum of its ids."""
    docs = read_input(spark, folder, "documents")
    pieces = pack(docs, vocabulary_path("byte_bpe_50k.tiktoken"), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
