"""Finding benchmark passages in documents, by a Wu-Manber search for many word windows at once.

Every run of ``n`` consecutive words of a benchmark item is a search string.  A table tells for
the hash of a block of two words how far the search may move on without missing any string, so
most of a document is never looked at.  Where it may not move, the hash of the whole run selects
the few strings to compare word by word.  All tables are flat arrays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.sources.tables import read_input

WINDOW = 10
#: Bytes of benchmark text that one search holds; more is searched for in several passes.  The
#: tables, which every Python worker loads, take about six times as much.
PASS_BYTES = 32_000_000

#: ASCII letters in lower case, digits and all that is not ASCII make words; the rest parts them.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: An odd factor for hashes of several words.
_BASE = np.uint64(0x9E3779B97F4A7C15)
HITS = "n_words long, spans array<struct<from: long, to: long>>, items array<string>"


def words_of(text: str) -> list[bytes]:
    """The words of a text, ASCII letters in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _run_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each of ``starts``."""
    out = np.zeros(len(starts), np.uint64)
    for k in range(length):
        out = (out ^ hashes[starts + k]) * _BASE
        out ^= out >> np.uint64(32)
    return out


class WindowSearch:
    """Search tables for the windows of one length in ``items``, pairs of a name and its words joined by spaces."""

    def __init__(self, length: int, items: list[tuple[str | None, bytes]]):
        self.length, self.block = length, min(2, length)
        self.names = [name for name, _ in items]
        self.text = b" ".join(text for _, text in items) + b" "
        #: Where each word starts in the text, and the number of each item's first word.
        self.words = np.append(0, np.flatnonzero(np.frombuffer(self.text, np.uint8) == 32) + 1)
        self.first = np.cumsum([0] + [text.count(b" ") + 1 for _, text in items])
        hashes = np.concatenate([word_hashes(text.split()) for _, text in items])
        inside = np.ones(len(hashes), bool)  # windows don't reach into the next item
        for k in range(1, length):
            inside[self.first[1:] - k] = False
        starts = np.flatnonzero(inside).astype(np.uint32)
        bits = max(10, int(len(starts)).bit_length() + 3)
        self.drop = np.uint64(64 - bits)
        self.shift = np.full(1 << bits, length - self.block + 1, np.uint8 if length < 256 else np.int64)
        for end in range(self.block, length + 1):  # the smallest step comes last and stays
            self.shift[_run_hashes(hashes, starts + np.uint32(end - self.block), self.block) >> self.drop] = length - end
        keys = _run_hashes(hashes, starts, length)
        order = np.argsort(keys, kind="stable")
        self.keys, self.starts = keys[order], starts[order]
        self._drop_repeats()

    def _window(self, start: int) -> bytes:
        return self.text[self.words[start]:self.words[start + self.length] - 1]

    def _drop_repeats(self) -> None:
        """Keep one of the equal windows of an item."""
        item = np.searchsorted(self.first, self.starts, "right")
        again = np.flatnonzero((self.keys[1:] == self.keys[:-1]) & (item[1:] == item[:-1])) + 1
        again = [i for i in again.tolist() if self._window(self.starts[i]) == self._window(self.starts[i - 1])]
        self.keys, self.starts = np.delete(self.keys, again), np.delete(self.starts, again)

    def find(self, words: list[bytes], hashes: np.ndarray) -> Iterator[tuple[int, int, set]]:
        """Each occurrence in ``words`` with their ``hashes``, as (first word, word after the last, items)."""
        n, last = self.length, len(words)
        if last < n:
            return
        blocks = _run_hashes(hashes, np.arange(last - self.block + 1), self.block)
        steps = self.shift[blocks >> self.drop].tolist()
        at, stop, found = n - self.block, len(steps), []
        while at < stop:
            step = steps[at]
            if step:
                at += step
            else:
                found.append(at + self.block - n)
                at += 1
        starts = np.array(found, np.int64)
        keys = _run_hashes(hashes, starts, n)
        low = np.searchsorted(self.keys, keys)
        known = np.flatnonzero(self.keys[np.minimum(low, len(self.keys) - 1)] == keys)
        high = np.searchsorted(self.keys, keys[known], "right")
        for start, a, b in zip(starts[known].tolist(), low[known].tolist(), high.tolist()):
            window = b" ".join(words[start:start + n])
            same = [x for x in self.starts[a:b].tolist() if self._window(x) == window]
            if same:
                yield start, start + n, {self.names[i - 1] for i in np.searchsorted(self.first, same, "right").tolist()}


def search_tables(items: list[tuple[str | None, str | None]], window: int) -> list[WindowSearch]:
    """Tables for all windows of the items, one for each window length."""
    by_length: dict[int, list[tuple[str | None, bytes]]] = {}
    for item, text in items:
        words = words_of(text or "")
        if words:
            by_length.setdefault(min(window, len(words)), []).append((item, b" ".join(words)))
    return [WindowSearch(n, some) for n, some in by_length.items()]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _searched(docs: DataFrame, text: Column, tables, into: str, before: str | None) -> DataFrame:
    """Add the hits of one pass to ``docs``, together with those of the pass before."""

    @F.pandas_udf(HITS)
    def hits(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, spans, items in zip(texts, earlier["spans"], earlier["items"]):
            words, found, named = words_of(text), [(x["from"], x["to"]) for x in spans], set(items)
            hashes = word_hashes(words)
            for table in tables.value:
                for start, end, who in table.find(words, hashes):
                    found.append((start, end))
                    named |= who
            rows.append((len(words), [{"from": a, "to": b} for a, b in merged(found)], sorted(named - {None})))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    none = F.expr("named_struct('n_words', 0L, 'spans', cast(array() as array<struct<from: long, to: long>>), "
                  "'items', cast(array() as array<string>))")
    return docs.withColumn(into, hits(F.coalesce(text, F.lit("")), F.col(before) if before else none))


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "hits",
                  window: int = WINDOW, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Add a struct column ``into``: ``n_words``, hit word ``spans`` and the ``items`` they come from.

    ``benchmark`` has ``item_id`` and ``text``.  An item shorter than a window is a search
    string by itself; one without words, or a null text on either side, matches nothing.  Rows
    of ``docs`` are kept as they are, repeated ones included; ``into`` must be a new name.
    The search tables are sent to all tasks: they hold at most ``pass_bytes`` of benchmark
    text, and a larger benchmark is searched for in several passes.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / pass_bytes))
    before = None
    for k in range(passes):
        part = items if passes == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        tables = docs.sparkSession.sparkContext.broadcast(search_tables([tuple(r) for r in part.collect()], window))
        name = into if k == passes - 1 else f"{into}_{k}"
        docs = _searched(docs, F.col(text), tables, name, before)
        if before:
            docs = docs.drop(before)
        if k < passes - 1:
            docs = docs.checkpoint()
        before = name
    return docs


def n_hit(hits: str) -> Column:
    """How many words the spans of a hits column cover."""
    return F.aggregate(F.col(f"{hits}.spans"), F.lit(0).cast("long"), lambda n, x: n + x["to"] - x["from"])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that lie in a 10-word window of any benchmark item, and those items."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, read_input(spark, folder, "benchmark"))
    return found.select(
        "doc_id", F.col("hits.n_words").alias("n_words"), n_hit("hits").alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.size("hits.spans") > 0).alias("contaminated"))
