"""Token files: the ids of all documents in order of their id, packed into 64-bit words.

Simple-8b coding: the low 4 bits of a word select how many ids share the other 60 and how wide
each is, from 60 ids of one bit to 2 of 30; a larger id is escaped into a word of its own.
Ids are packed in blocks of whole documents.  Each block carries the ids before it in its file
and the lengths of its documents, so blocks decode by themselves, all words at a time.

A file is written by Spark, one row per block, so that it survives lost executors and lands in
any store; the rows' order is the documents'.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelflow.llm.tokens import encoder, vocabulary_path
from panelflow.session import run_dir
from panelflow.sources.tables import read_input

#: How many ids of how many bits a word holds, by its selector.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
#: A block is closed once it holds so many ids.
BLOCK_IDS = 65_536
BLOCKS = "file int, ids_before long, doc_ids array<long>, lengths array<int>, words binary"


def pack_words(ids: np.ndarray) -> np.ndarray:
    """Pack non-negative ids under 2**60 into words, as many as fit into each in turn."""
    n = len(ids)
    ids = np.concatenate([ids.astype(np.uint64), np.zeros(COUNTS[0], np.uint64)])
    selector = np.full(n, len(COUNTS) - 1, np.int8)
    for k in reversed(range(len(COUNTS) - 1)):
        wide = ids >> np.uint64(WIDTHS[k]) != 0
        if wide[:n].all():
            break  # narrower ones fit nowhere either
        # No id may be too wide up to the count; the end of the block counts as room.
        before = np.concatenate([[0], np.cumsum(wide, dtype=np.int32)])
        selector[before[COUNTS[k]:][:n] == before[:n]] = k
    steps, starts, at = np.array(COUNTS)[selector].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    first = np.array(starts, np.int64)
    kind = selector[first]
    words = kind.astype(np.uint64)
    for k in np.unique(kind).tolist():
        rows = np.flatnonzero(kind == k)
        for j in range(COUNTS[k]):
            words[rows] |= ids[first[rows] + j] << np.uint64(4 + j * WIDTHS[k])
    return words.astype("<u8")


def unpack_words(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``words`` hold."""
    kind = (words & np.uint64(15)).astype(np.int64)
    count = np.array(COUNTS)[kind]
    first = np.cumsum(count) - count
    ids = np.zeros(int(count.sum()), np.uint64)
    for k in np.unique(kind).tolist():
        rows = np.flatnonzero(kind == k)
        for j in range(COUNTS[k]):
            ids[first[rows] + j] = words[rows] >> np.uint64(4 + j * WIDTHS[k]) & np.uint64((1 << WIDTHS[k]) - 1)
    return ids[:n]


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode whole documents (``doc_id``, ``text``), each followed by ``end_id``, into new files at ``path``.

    Documents without an id come first; rows with the same id follow each other by a hash of
    their text.  A null text is an empty one.  Other columns are left out.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec, file, before = encoder(vocabulary), TaskContext.get().partitionId(), 0
        names: list = []
        parts: list[np.ndarray] = []
        size = 0

        def block() -> pd.DataFrame:
            return pd.DataFrame({"file": [file], "ids_before": [before], "doc_ids": [pd.array(names, "Int64").astype(object)],
                                 "lengths": [np.array([len(x) for x in parts], np.int32)],
                                 "words": [pack_words(np.concatenate(parts)).tobytes()]})

        for batch in batches:
            for i in range(0, len(batch), 256):
                some = batch[i:i + 256]
                for name, raw in zip(some["doc_id"].astype("Int64"), codec.encode(some["text"].tolist())):
                    names.append(None if name is pd.NA else name)
                    parts.append(np.append(np.frombuffer(raw, codec.dtype).astype(np.uint32), np.uint32(end_id)))
                    size += len(parts[-1])
                    if size >= BLOCK_IDS:
                        yield block()
                        names, parts, before, size = [], [], before + size, 0
        if parts:
            yield block()

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    order = ("doc_id", F.xxhash64("text"))
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInPandas(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: per document ``doc_id``, ``start`` (the ids of all before it) and ``ids``.

    The ids are bytes, 4 for each, little-endian.
    """

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, names, lengths, words in zip(batch["start"], batch["doc_ids"], batch["lengths"], batch["words"]):
                ends = np.cumsum(lengths, dtype=np.int64)
                data = unpack_words(np.frombuffer(words, "<u8"), int(ends[-1])).astype("<u4").tobytes()
                first = ends - lengths
                yield pd.DataFrame({"doc_id": pd.array([None if x is None or x != x else int(x) for x in names], "Int64"), "start": start + first,
                                    "ids": [data[4 * a:4 * b] for a, b in zip(first.tolist(), ends.tolist())]})

    stored = spark.read.schema(BLOCKS).parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x)
    files = stored.groupBy("file").agg(F.sum(size).alias("size"))
    # One row per file.
    before = F.sum("size").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(before, F.lit(0)).alias("files_before"))
    placed = stored.join(files, "file").withColumn("start", F.col("files_before") + F.col("ids_before"))
    return placed.select("start", "doc_ids", "lengths", "words").mapInPandas(documents, "doc_id long, start long, ids binary")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents into token files, read them back, and say where each one's ids lie."""
    path = run_dir(spark, "token-files")
    write_token_files(read_input(spark, folder, "documents"), path, vocabulary_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
