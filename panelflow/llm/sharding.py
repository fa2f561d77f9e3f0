"""A reproducible shuffle of a table into shards of equal row counts.

Rows are numbered in order of their keys, and a Feistel network permutes the numbers.  Its domain
is a power of four; a number that lands beyond the table's rows is permuted again until it lands
inside (cycle walking), so the result is a permutation of exactly the row numbers.  The place of
a row follows from its number, the row count and the seed alone, and ``row_at`` finds the row of
a place without reading anything, so a training run can resume at any of its steps.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelflow.llm.store import free_name, saved
from panelflow.sources.tables import read_input

ROUNDS = 6
#: Bits of a row's id that count within its partition.
WITHIN = 33


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    """A hash of 64-bit numbers: two rounds of multiplying by odd constants and folding."""
    x = x + np.uint64(key)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ x >> np.uint64(30)) * np.uint64(factor)
    return x ^ x >> np.uint64(31)


def _round_keys(seed: int) -> list[int]:
    keys = _mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64), seed % (1 << 64))
    return keys.tolist()


def _network(x: np.ndarray, half: int, keys: Sequence[int], backwards: bool) -> np.ndarray:
    low = np.uint64((1 << half) - 1)
    left, right = x >> np.uint64(half), x & low
    if backwards:
        for key in reversed(keys):
            left, right = right ^ _mixed(left, key) & low, left
    else:
        for key in keys:
            left, right = right, left ^ _mixed(right, key) & low
    return left << np.uint64(half) | right


def permute(numbers: np.ndarray, n: int, seed: int, backwards: bool = False) -> np.ndarray:
    """Where a shuffle of ``n`` rows puts each of the row numbers; ``backwards`` undoes it."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    keys = _round_keys(seed)
    at = _network(numbers.astype(np.uint64), half, keys, backwards)
    while len(outside := np.flatnonzero(at >= n)):
        at[outside] = _network(at[outside], half, keys, backwards)
    return at.astype(np.int64)


def row_at(shard: int, slot: int, n: int, shards: int, seed: int = 0) -> int:
    """The number of the row in a slot of a shard, for a table of ``n`` rows."""
    place = slot * shards + shard
    if not (0 <= shard < shards and 0 <= place < n):
        raise IndexError(f"shard {shard} of {shards} has no slot {slot} in {n} rows")
    return int(permute(np.array([place]), n, seed, backwards=True)[0])


def number_rows(rows: DataFrame, keys: Sequence[str], number: str) -> tuple[DataFrame, int]:
    """Number ``rows`` from 0 in order of ``keys``, and count them.

    The sorted rows are written first, so that counting them and numbering them see one order.
    Only one count per partition is added up in one place.
    """
    at = free_name(rows, "row_id")
    placed = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn(at, F.monotonically_increasing_id()), "numbered-rows")
    part = F.shiftright(at, WITHIN)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ends = sizes.select("part", before.alias("end"), "size").collect()
    firsts = {r["part"]: r["end"] - r["size"] for r in ends}

    @F.pandas_udf("long")
    def numbered(ids: pd.Series) -> pd.Series:
        return (ids // (1 << WITHIN)).map(firsts) + ids % (1 << WITHIN)

    return placed.select(*rows.columns, numbered(at).alias(number)), max((r["end"] for r in ends), default=0)


def shuffle_into_shards(rows: DataFrame, keys: Sequence[str], shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with their ``shard`` and ``slot``: shard sizes differ by one row at most.

    ``keys`` fix the order that rows are numbered in, nulls first.  Rows that agree in all keys
    are interchangeable: give enough keys to tell apart what should not be.  Slots of a shard run
    from 0 without gaps.  Every row is placed, repeated ones too; no rows give no rows.  Columns
    of ``rows`` that are called ``shard`` or ``slot`` are replaced.
    """
    number = free_name(rows, "row_number")
    numbered, n = number_rows(rows, keys, number)

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, seed))

    placed = numbered.withColumn(number, place(number))
    return placed.withColumns({"shard": (F.col(number) % shards).cast("int"),
                               "slot": F.expr(f"`{number}` div {shards}")}).drop(number)


def write_shards(placed: DataFrame, path: str) -> None:
    """Write shuffled rows into a folder for each shard, in order of their slots."""
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a shuffle over 24 shards, with its size and a checksum of its text."""
    docs = read_input(spark, folder, "documents")
    sizes = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
                        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = shuffle_into_shards(sizes, ("doc_id", "text_crc32", "size"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
