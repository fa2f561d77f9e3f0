"""Removing text that occurs twice, byte by byte, by suffix arrays.

A byte goes if it lies in a string of ``span`` bytes that also starts somewhere else.  Sorting the
suffixes of a corpus in one place would carry each byte ``span`` times, so they are sorted where
repeats can be:

1. Every string of ``span`` bytes has an anchor, the smallest hash of the pieces in it; equal
   strings have equal anchors.  Consecutive strings with one anchor, about fifty, make a stretch.
2. A stretch whose anchor occurs once in the corpus holds no repeat.  One that equals another
   stretch repeats as a whole.
3. What is left, mostly the edges of repeated passages, goes to suffix arrays, one for all
   stretches of an anchor.  They are built in two stages: only suffixes smaller than their
   successors are sorted directly, the others follow from a scan of the buckets by first byte.
   Neighbours whose common prefix has ``span`` bytes are repeats.
4. An anchor with too many different stretches for one task has its strings counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelflow.llm.store import free_name, saved
from panelflow.sources.tables import read_input

SPAN = 200
ANCHOR = 100
#: Different stretches of one anchor that one suffix array takes at most, and bytes sorted at once.
GROUP = 2_048
SORT_BYTES = 1_000_000
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _sliding(reduce, x: np.ndarray, width: int) -> np.ndarray:
    """``reduce`` (minimum or maximum) over every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        x, size = reduce(x[:-size], x[size:]), 2 * size
    return reduce(x[:size - width], x[width - size:]) if width > size else x


def stretches(data: bytes, span: int = SPAN, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Where the stretches of a text start and end, their anchors, and whether they may repeat in themselves.

    A text under ``span`` bytes has none.
    """
    n = len(data)
    if n < span:
        return (np.zeros(0, np.int64),) * 4
    up, down = (p[:n] for p in _powers(1 << max(20, n.bit_length())))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * up)])
    hashed = (sums[anchor:] - sums[:-anchor]) * down[:n - anchor + 1]
    hashed = (hashed ^ (hashed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashed ^= hashed >> np.uint64(32)
    width = span - anchor + 1
    least = _sliding(np.minimum, hashed, width)
    low = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
    high = np.append(low[1:], len(least)) + span - 1
    # Two pieces with the hash of the anchor in one stretch: it may repeat in itself.
    ends = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.maximum, np.concatenate([ends, least, ends]), width) == hashed)
    pair = np.flatnonzero(hashed[at[1:]] == hashed[at[:-1]])
    inner = np.searchsorted(at[pair + 1], high - anchor, "right") > np.searchsorted(at[pair], low)
    return low, high, least[low].view(np.int64), inner


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``text`` (bytes), in order by their first ``depth`` bytes at least.

    The text counts as followed by zeros.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(depth + 16, np.uint8)])
    words = np.zeros(n + depth + 8, np.uint64)
    for j in range(8):
        words = words << np.uint64(8) | padded[j:j + len(words)]
    change = np.flatnonzero(padded[:n] != padded[1:n + 1])
    following = np.searchsorted(change, np.arange(n))
    known = following < len(change)
    smaller = np.zeros(n + 1, bool)  # than its successor
    at = change[following[known]]
    smaller[:n][known] = padded[at] < padded[at + 1]

    # Stage one: sort the smaller ones by eight bytes at a time; only ties go on.
    order = np.flatnonzero(smaller)
    order = order[np.argsort(words[order], kind="stable")]
    value, group, open_ = words[order], np.zeros(len(order), np.int64), np.arange(len(order))
    for deep in range(8, depth + 8, 8):
        new = np.ones(len(open_) + 1, bool)
        new[1:-1] = (value[1:] != value[:-1]) | (group[open_[1:]] != group[open_[:-1]])
        group[open_] = open_[np.maximum.accumulate(np.where(new[:-1], np.arange(len(open_)), 0))]
        open_ = open_[~(new[:-1] & new[1:])]
        if not len(open_) or deep >= depth:
            break
        value = words[order[open_] + deep]
        moved = np.lexsort((value, group[open_]))
        order[open_], value = order[open_[moved]], value[moved]

    # Stage two: go through the buckets; what precedes a suffix in the text falls into place.
    split = np.searchsorted(text[order], np.arange(257))
    placed: list[list[np.ndarray]] = [[] for _ in range(256)]
    if n:
        placed[text[-1]].append(np.array([n - 1]))
    out = [np.zeros(0, np.int64)]
    for byte in np.unique(text).tolist():
        bucket = []
        front = np.concatenate([np.zeros(0, np.int64), *placed[byte]])
        while len(front):
            bucket.append(front)
            front = front[front > 0] - 1
            front = front[(text[front] == byte) & ~smaller[front]]
        full = np.concatenate([*bucket, order[split[byte]:split[byte + 1]]])
        out.append(full)
        before = full[full > 0] - 1
        before = before[~smaller[before] & (text[before] > byte)]
        before = before[np.argsort(text[before], kind="stable")]
        for part in np.split(before, np.flatnonzero(np.diff(text[before])) + 1):
            if len(part):
                placed[text[part[0]]].append(part)
    return np.concatenate(out)


def repeated_starts(pieces: list[bytes], place: np.ndarray, often: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Where strings of ``span`` bytes start in ``pieces`` that start elsewhere too, as (piece, offset).

    ``place`` numbers the first byte of each piece in the corpus: equal places are one string.
    ``often`` marks pieces that stand for several places.
    """
    text, sizes = np.frombuffer(b"".join(pieces), np.uint8), np.array([len(x) for x in pieces])
    piece = np.repeat(np.arange(len(pieces)), sizes)
    offset = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[piece]
    order = sorted_suffixes(text, span)
    order = order[offset[order] + span <= sizes[piece[order]]]
    if not len(order):
        return order, order
    same, deep = np.arange(1, len(order)), 0
    words = np.lib.stride_tricks.sliding_window_view(text, 8)
    while deep < span and len(same):  # common prefixes of neighbours, eight bytes at a time
        step = min(deep, span - 8)
        same = same[(words[order[same] + step] == words[order[same - 1] + step]).all(axis=1)]
        deep += 8
    new = np.ones(len(order), bool)
    new[same] = False
    first = np.flatnonzero(new)
    where = place[piece[order]] + offset[order]
    twice = np.minimum.reduceat(where, first) != np.maximum.reduceat(where, first)
    twice |= np.maximum.reduceat(often[piece[order]].astype(np.int8), first) > 0
    hit = np.sort(order[np.repeat(twice, np.diff(np.append(first, len(order))))])
    return piece[hit], offset[hit]


def _joined(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges, given by start and end, with those that touch or overlap joined."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order]) if len(order) else ends
    new = np.append(True, starts[1:] > reach[:-1])[:len(starts)]
    return starts[new], reach[np.append(np.flatnonzero(new)[1:], len(starts)).astype(np.int64) - 1] if len(starts) else reach


KEY = ["doc_id", "digest"]


def _texts(docs: DataFrame) -> DataFrame:
    """Id, a digest that tells texts with one id apart, and text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), F.xxhash64(text).alias("digest"), text.alias("text"))


def _find_stretches(texts: DataFrame, span: int, anchor: int) -> DataFrame:
    """Per text its stretches: their ``low`` and ``high`` ends, anchors, and a hash of their bytes."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            rows = []
            for text in batch["text"]:
                data = text.encode("utf-8", "surrogatepass")
                low, high, hashed, inner = stretches(data, span, anchor)
                own = [digest(data[a:b]) for a, b in zip(low.tolist(), high.tolist())]
                rows.append((low.astype(np.int32), high.astype(np.int32), hashed, np.array(own, np.uint64).view(np.int64), inner.astype(bool)))
            yield batch[KEY].assign(**{c: [r[i] for r in rows] for i, c in enumerate(("low", "high", "anchor", "bytes", "inner"))})

    return texts.mapInPandas(found, "doc_id string, digest long, low array<int>, high array<int>, anchor array<long>, "
                             "bytes array<long>, inner array<boolean>")


def _cut_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut the chosen stretches out of each text."""
    for batch in batches:
        for i in range(0, len(batch), 200):
            rows = []
            for doc_id, digest, text, chosen in batch[[*KEY, "text", "chosen"]][i:i + 200].itertuples(index=False):
                data = text.encode("utf-8", "surrogatepass")
                rows += [(x["anchor"], x["often"], x["large"], doc_id, digest, x["low"], data[x["low"]:x["high"]]) for x in chosen]
            yield pd.DataFrame(rows, columns=["anchor", "often", "large", *KEY, "low", "piece"])


def _sort_pieces(span: int):
    """A function for partitions sorted by anchor: finds repeats by suffix arrays of whole groups."""

    def ranges(rows: pd.DataFrame) -> pd.DataFrame:
        text = rows.groupby(KEY, sort=False).ngroup().to_numpy(np.int64)
        low, often = rows["low"].to_numpy(np.int64), rows["often"].to_numpy(bool)
        piece, offset = repeated_starts(rows["piece"].tolist(), (text << 40) + low, often, span)
        piece, offset = piece[~often[piece]], offset[~often[piece]]  # those are known to repeat
        begin, end = _joined((piece << 32) + offset, (piece << 32) + offset + span)
        row = begin >> 32
        return rows[KEY].iloc[row].assign(low=low[row] + (begin & 0xFFFFFFFF), high=low[row] + end - (row << 32))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += int(batch["piece"].map(len).sum())
            if size >= SORT_BYTES:
                rows = pd.concat(held, ignore_index=True)
                cut = int(rows["anchor"].searchsorted(rows["anchor"].iloc[-1]))  # the last group may go on
                if cut:
                    yield ranges(rows[:cut].reset_index(drop=True))
                held, size = [rows[cut:]], int(rows["piece"][cut:].map(len).sum())
        if size:
            yield ranges(pd.concat(held, ignore_index=True))

    return run


def _count_strings(pieces: DataFrame, span: int) -> DataFrame:
    """The same ranges for anchors with very many stretches, by counting every string."""

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = xxhash.xxh3_128_digest
        for batch in batches:
            for i in range(0, len(batch), 64):
                part = batch[i:i + 64]
                count = part["piece"].map(len).to_numpy() - span + 1
                out = part[[*KEY, "often"]].iloc[np.repeat(np.arange(len(part)), count)]
                offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                yield out.assign(low=np.repeat(part["low"].to_numpy(np.int64), count) + offset,
                                 string=[digest(x[j:j + span]) for x, n in zip(part["piece"], count.tolist()) for j in range(n)])

    each = pieces.mapInPandas(strings, "doc_id string, digest long, often boolean, low long, string binary")
    place = F.struct(*KEY, "low")
    twice = each.groupBy("string").agg(F.min(place).alias("a"), F.max(place).alias("b"), F.max("often").alias("o")).where("o OR a <> b")
    return each.where("NOT often").join(twice.select("string"), "string").select(*KEY, "low", (F.col("low") + span).alias("high"))


def repeated_ranges(docs: DataFrame, span: int = SPAN, anchor: int = ANCHOR, group: int = GROUP) -> DataFrame:
    """Byte ranges ``low`` to ``high`` of each text (``doc_id`` as text, ``digest``) that occur elsewhere; they may overlap."""
    texts = _texts(docs)
    lists = saved(_find_stretches(texts, span, anchor), "stretches")
    each = lists.select(*KEY, F.inline(F.arrays_zip("low", "high", "anchor", "bytes", "inner")))
    many = each.groupBy("anchor").agg(F.count("*").alias("n"), F.min("bytes").alias("a"), F.max("bytes").alias("b"), F.max("inner").alias("inner"))
    many = many.where("n > 1 OR inner").select("anchor", F.expr("n > 1 AND a = b").alias("alike"))
    found = saved(each.drop("inner").join(many, "anchor"), "repeated-anchors")

    mixed = found.where("NOT alike")
    kinds = saved(mixed.groupBy("anchor", "bytes").agg(F.count("*").alias("n"), F.min(F.struct(*KEY, "low", "high")).alias("one")), "kinds")
    size = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("least = 1")
    piece = F.struct("one.low", "one.high", "anchor", (F.col("n") > 1).alias("often"), (F.col("kinds") > group).alias("large"))
    wanted = kinds.join(size, "anchor").groupBy("one.doc_id", "one.digest").agg(F.collect_list(piece).alias("chosen"))
    pieces = saved(texts.dropDuplicates(KEY).join(wanted, KEY).mapInPandas(
        _cut_pieces, "anchor long, often boolean, large boolean, doc_id string, digest long, low long, piece binary"), "pieces")
    edges = (pieces.where("NOT large").repartition("anchor").sortWithinPartitions("anchor", *KEY, "low")
             .mapInPandas(_sort_pieces(span), "doc_id string, digest long, low long, high long"))
    whole = found.where("alike").select(*KEY, "low", "high").union(
        mixed.join(kinds.where("n > 1").select("anchor", "bytes"), ["anchor", "bytes"]).select(*KEY, "low", "high"))
    return whole.union(edges).union(_count_strings(pieces.where("large"), span))


@F.pandas_udf(T.StructType().add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long"))
def _without(texts: pd.Series, lows: pd.Series, highs: pd.Series) -> pd.DataFrame:
    """Each text's bytes without the given ranges."""
    rows = []
    for text, low, high in zip(texts, lows, highs):
        data = text.encode("utf-8", "surrogatepass")
        if low is None:
            rows.append((data, len(data), 0, 0))
            continue
        begin, end = _joined(np.asarray(low, np.int64), np.minimum(np.asarray(high, np.int64), len(data)))
        kept = b"".join(data[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(data)]))
        rows.append((kept, len(data), len(data) - len(kept), len(begin)))
    return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, span: int = SPAN, anchor: int = ANCHOR, group: int = GROUP, into: str = "repeats") -> DataFrame:
    """Add a struct column ``into`` to ``docs``: the ``kept`` bytes, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Strings are judged on the texts as they come, so no occurrence of a repeated one stays; a
    repeated row is a repetition too.  A null text is an empty one.  ``kept`` may cut through a
    character.  All rows and columns stay.
    """
    ranges = repeated_ranges(docs, span, anchor, group).groupBy(*KEY).agg(F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs"))
    doc_id, digest, cut = (free_name(docs, x) for x in ("cut_id", "digest", "cut"))
    ranges = ranges.select(F.col("doc_id").alias(doc_id), F.col("digest").alias(digest), F.struct("lows", "highs").alias(cut))
    text = F.coalesce("text", F.lit(""))
    keyed = docs.withColumns({doc_id: F.coalesce(F.col("doc_id").cast("string"), F.lit("")), digest: F.xxhash64(text)})
    joined = keyed.join(ranges, [doc_id, digest], "left")
    return joined.withColumn(into, _without(text, F.col(f"{cut}.lows"), F.col(f"{cut}.highs"))).select(*docs.columns, into)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes each document loses to strings of 200 bytes that occur elsewhere, and a checksum of the rest."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))
