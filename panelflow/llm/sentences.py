"""Removing passages that documents repeat, by sliding runs of consecutive sentences.

Sentences of ``PART`` words or more are cut into parts, at words that the text around them
selects, so that copies are cut alike wherever a passage starts.  From every part a run reaches
forward, and another backward, until it has ``min_words`` words.  A run found anywhere before (in
an earlier document, or earlier in the same one) is a repetition: its parts are removed, and the
first occurrence stays.  A repeated passage of ``3 * PART + min_words - 2`` words (48) goes wherever
it starts and ends, but for fewer than ``PART`` words at either edge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelflow.llm.store import free_name, saved
from panelflow.sources.tables import read_input

MIN_WORDS = 20
#: Of so many consecutive words in a sentence, at least one starts a part.
PART = 10

_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


def _sentences(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the sentences of a text start and end in its UTF-8 bytes; white space between is in none."""
    marked = data.replace(b". ", b".\n").replace(b"! ", b"!\n").replace(b"? ", b"?\n")
    ends = np.cumsum([len(x) + 1 for x in marked.split(b"\n")]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    full = ends > starts
    return starts[full], ends[full]


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and end."""
    space = np.concatenate([[True], _SPACE[np.frombuffer(data, np.uint8)], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def sentence_bounds(data: bytes) -> tuple[list[int], list[int]]:
    """Where the sentences of a text start and end in its UTF-8 bytes, long ones in parts.

    A part starts at the word with the smallest hash (the last of equal ones) of any ``PART``
    consecutive words in a sentence.
    """
    starts, ends = _sentences(data)
    begin, end = _words(data)
    if len(begin) < PART:
        return starts.tolist(), ends.tolist()
    digest = xxhash.xxh3_64_intdigest
    order = np.array([digest(x) for x in data.split()], np.uint64)
    windows = np.lib.stride_tricks.sliding_window_view(order[::-1], PART)[::-1]
    chosen = np.arange(len(windows)) + PART - 1 - windows.argmin(axis=1)
    sentence = np.searchsorted(starts, begin, "right")
    chosen = np.unique(chosen[sentence[:len(windows)] == sentence[PART - 1:]])
    chosen = chosen[chosen > 0]
    chosen = chosen[sentence[chosen] == sentence[chosen - 1]]  # others start a sentence anyway
    return np.sort(np.concatenate([starts, begin[chosen]])).tolist(), np.sort(np.concatenate([ends, end[chosen - 1]])).tolist()


def runs(data: bytes, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """Runs of sentences or their parts as (hash, first, the one after the last), each once."""
    starts, ends = sentence_bounds(data)
    words = np.append(np.searchsorted(_words(data)[0], starts), len(_words(data)[0]))
    n = len(starts)
    first = np.arange(n)
    after = np.maximum(np.searchsorted(words, words[:-1] + min_words), first + 2)
    before = np.minimum(np.searchsorted(words, words[1:] - min_words, "right") - 1, first - 1)
    pairs = {(i, j) for i, j in zip(first.tolist(), after.tolist()) if j <= n}
    pairs |= {(i, j + 1) for i, j in zip(before.tolist(), first.tolist()) if i >= 0}
    digest = xxhash.xxh3_64_intdigest
    return [(digest(data[starts[i]:ends[j - 1]]), i, j) for i, j in sorted(pairs)]


def _key(docs: DataFrame) -> DataFrame:
    """The id and a digest of the text, which tell rows apart unless they are repeated."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("digest"), text.alias("text"))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs that occurred before: ``doc_id``, ``digest``, ``low``, ``high`` and the ``first_doc`` to hold them."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [runs(x.encode("utf-8", "surrogatepass"), min_words) for x in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "digest": batch["digest"],
                "hash": [np.array([r[0] for r in x], np.uint64).view(np.int64) for x in found],
                "low": [np.array([r[1] for r in x], np.int32) for x in found],
                "high": [np.array([r[2] for r in x], np.int32) for x in found]})

    lists = saved(_key(docs).mapInPandas(hashed, "doc_id long, digest long, hash array<long>, low array<int>, high array<int>"), "runs")
    each = lists.select("doc_id", "digest", F.inline(F.arrays_zip("hash", "low", "high")))
    # Documents without an id come last.
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "digest", "low")
    # Most runs occur once: a count of bare hashes leaves them out before places are compared.
    twice = each.groupBy("hash").count().where("count > 1").select("hash")
    again = saved(each.join(twice, "hash"), "repeated-runs")
    first = again.groupBy("hash").agg(F.min(place).alias("first"))
    return again.join(first, "hash").where(place != F.col("first")).select(
        "doc_id", "digest", "low", "high", F.col("first.doc_id").alias("first_doc"))


@F.pandas_udf(T.StructType().add("text", "string").add("n_sentences", "long").add("n_removed", "long"))
def _without(texts: pd.Series, lows: pd.Series, highs: pd.Series) -> pd.DataFrame:
    """Each text without the sentences or parts from one of ``lows`` up to its of ``highs``."""
    rows = []
    for text, low, high in zip(texts, lows, highs):
        data = text.encode("utf-8", "surrogatepass")
        starts, _ = sentence_bounds(data)
        change = np.zeros(len(starts) + 1, np.int64)
        if low is not None:
            np.add.at(change, low, 1)
            np.add.at(change, high, -1)
        gone = change.cumsum()[:-1] > 0
        sentence = np.searchsorted(_sentences(data)[0], starts, "right")
        if gone.any():  # a sentence goes with the white space after it
            edges = [*starts, len(data)]
            data = data[:edges[0]] + b"".join(data[edges[i]:edges[i + 1]] for i in np.flatnonzero(~gone).tolist())
        rows.append((data.decode("utf-8", "surrogatepass") if gone.any() else text, len(np.unique(sentence)), len(np.unique(sentence[gone]))))
    return pd.DataFrame(rows, columns=["text", "n_sentences", "n_removed"])


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, into: str = "repeats") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and a struct column ``into`` on what was cut.

    The struct has ``n_sentences``, ``n_removed`` (those cut in whole or in part) and
    ``copied_from``, the ids of the documents that keep the passages.  Rows equal in id and text are one document and are cut alike; a
    null text counts as empty and comes back empty; texts shorter than a run stay whole.
    """
    digest, cut = free_name(docs, "digest"), free_name(docs, "cut")
    found = repeated_runs(docs, min_words).groupBy("doc_id", "digest").agg(
        F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs"), F.collect_set("first_doc").alias("copied_from"))
    found = found.select(F.col("doc_id").alias("cut_id"), F.col("digest").alias("cut_digest"), F.struct("lows", "highs", "copied_from").alias(cut))
    text = F.coalesce("text", F.lit(""))
    match = F.col("doc_id").eqNullSafe(F.col("cut_id")) & (F.col(digest) == F.col("cut_digest"))
    joined = docs.withColumn(digest, F.xxhash64(text)).join(found, match, "left")
    kept: Column = F.col(into)
    out = joined.withColumn(into, _without(text, F.col(f"{cut}.lows"), F.col(f"{cut}.highs")))
    sources = F.coalesce(F.col(f"{cut}.copied_from"), F.array().cast("array<long>"))
    return out.select(*[kept["text"].alias("text") if c == "text" else F.col(c) for c in docs.columns],
                      F.struct(kept["n_sentences"].alias("n_sentences"), kept["n_removed"].alias("n_removed"), sources.alias("copied_from")).alias(into))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many sentences each document loses as repetitions, to whom, and a checksum of what stays."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "repeats.*", F.length("text").alias("kept_chars"), F.sha2("text", 256).alias("kept_sha256"))
