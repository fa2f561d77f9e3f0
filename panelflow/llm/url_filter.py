"""Allowing and blocking URLs by long lists, through cascades of Bloom filters.

A list entry is a host and the beginning of a path, like ``example.org/es/``; it covers the host
with its subdomains.  A URL could be listed under a known set of keys: each of its parent domains
with each possible beginning of its path.  All such keys of the corpus are the universe over which
a cascade is exact: its first filter holds the listed keys, the next one the other keys of the
universe that pass the first by mistake, the third the listed keys that pass the second, and so on
until no mistake is left.  URLs are then judged by the small filters alone, without a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.store import free_name, saved
from panelflow.sources.tables import read_input

#: Entries and verdicts of the standing lists.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
#: Bits per key and positions per key of each filter, and the largest filter that is sent to tasks.
BITS, POSITIONS = 10, 5
FILTER_BYTES = 256_000_000


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def possible_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every key that could list a URL, the longest first; ``lengths`` are those of the entries' paths."""
    labels = F.split(host, r"\.", -1)
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.substring(path, 1, n) for n in lengths]), lambda x: F.length(x) > 0)
    keys = F.array_distinct(F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s)))))
    return F.transform(F.reverse(F.array_sort(F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))), lambda x: x["key"])


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(key, F.lit(1))


def _bits(one: np.ndarray, two: np.ndarray, level: int, size: int) -> np.ndarray:
    """The positions of keys, given by two hashes, in a filter of ``size`` bits."""
    steps = np.arange(1, POSITIONS + 1, dtype=np.uint64)[:, None] + np.uint64(level * POSITIONS)
    mixed = one.view(np.uint64) + steps * (two.view(np.uint64) | np.uint64(1))
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


def _passes(words: np.ndarray, one: np.ndarray, two: np.ndarray, level: int) -> np.ndarray:
    at = _bits(one, two, level, 64 * len(words))
    return (words[at >> 6] >> (at & 63) & 1).all(axis=0)


def _filter(keys: DataFrame, n: int, level: int) -> np.ndarray:
    """A Bloom filter of ``n`` keys (``one``, ``two``), put together from the bits each task sets."""
    size = 64 * max(1, -(-n * BITS // 64))
    if size > 8 * FILTER_BYTES:
        raise ValueError(f"a filter of {n} keys exceeds {FILTER_BYTES} bytes; split the list")

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.unique(_bits(batch["one"].to_numpy(), batch["two"].to_numpy(), level, size))
            word, first = np.unique(at >> 6, return_index=True)
            yield pd.DataFrame({"word": word, "bits": np.bitwise_or.reduceat(np.int64(1) << (at & 63), first) if len(at) else word})

    found = keys.mapInPandas(words, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    out = np.zeros(size // 64, np.int64)
    out[found["word"].to_numpy(int)] = found["bits"]
    return out


def build_cascade(keys: DataFrame) -> list[np.ndarray]:
    """Filters that tell listed keys from all others of ``keys`` (``key``, ``listed``) without mistakes."""
    one, two = _hashes(F.col("key"))
    rows = saved(keys.groupBy(one.alias("one"), two.alias("two")).agg(F.max("listed").alias("listed")), "universe")
    held, others = rows.where("listed"), rows.where("NOT listed")
    levels: list[np.ndarray] = []
    while n := held.count():
        level = len(levels)
        levels.append(_filter(held, n, level))
        sent = rows.sparkSession.sparkContext.broadcast(levels[-1])

        def mistaken(batches: Iterator[pd.DataFrame], sent=sent, level=level) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch[_passes(sent.value, batch["one"].to_numpy(), batch["two"].to_numpy(), level)]

        held, others = saved(others.mapInPandas(mistaken, rows.schema), "mistaken"), held
    return levels


def holds(levels: list[np.ndarray], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Which keys of the universe, given by their hashes, a cascade lists."""
    listed, rest = np.zeros(len(one), bool), np.arange(len(one))
    for level, words in enumerate(levels):
        passed = _passes(words, one[rest], two[rest], level)
        listed[rest[~passed]] = level % 2 == 1
        rest = rest[passed]
    listed[rest] = len(levels) % 2 == 1
    return listed


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, the longest listed ``rule`` and its ``verdict`` to each row of ``pages``.

    ``rules`` has ``rule`` (host, then the beginning of a path from its first slash) and
    ``verdict``, one for each rule.  URLs that no rule covers get ``default``; so do null URLs
    and those without ``://``, whose host and path are empty.  Columns of ``pages`` with these
    names are replaced; repeated rows stay.
    """
    listed = rules.where(F.col("rule").contains("/"))
    lengths = [r[0] for r in listed.select(F.length("rule") - F.instr("rule", "/") + 1).distinct().orderBy(1).collect()]
    keys = free_name(pages, "keys")
    found = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    found = found.withColumn(keys, possible_keys(F.col("host"), F.col("path"), lengths) if lengths else F.array().cast("array<string>"))
    universe = found.select(F.explode(keys).alias("key")).distinct().select("key", F.lit(None).cast("string").alias("verdict"))
    universe = universe.union(listed.select("rule", "verdict"))
    verdicts = [r[0] for r in listed.select("verdict").distinct().orderBy("verdict").collect()]
    cascades = [build_cascade(universe.select("key", F.coalesce(F.col("verdict") == v, F.lit(False)).alias("listed"))) for v in verdicts]
    sent = pages.sparkSession.sparkContext.broadcast(cascades)

    @F.pandas_udf("struct<at: int, verdict: int>")
    def longest(ones: pd.Series, twos: pd.Series) -> pd.DataFrame:
        row = np.repeat(np.arange(len(ones)), ones.map(len))
        at = np.arange(len(row)) - np.searchsorted(row, row)
        one, two = (np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (ones, twos))
        out = np.full((len(ones), 2), -1, np.int32)
        for k, levels in enumerate(sent.value):
            hit = np.flatnonzero(holds(levels, one, two))[::-1]  # the first of a row is written last
            best = np.full(len(ones), np.iinfo(np.int32).max)
            best[row[hit]] = at[hit]
            better = (best < np.iinfo(np.int32).max) & ((out[:, 0] < 0) | (best < out[:, 0]))
            out[better] = np.column_stack([best, np.full(len(best), k)])[better]
        return pd.DataFrame(out, columns=["at", "verdict"])

    hit = free_name(found, "hit")
    ones, twos = F.transform(keys, lambda k: _hashes(k)[0]), F.transform(keys, lambda k: _hashes(k)[1])
    found = found.withColumn(hit, longest(ones, twos))
    named = F.get(F.array(*[F.lit(v) for v in verdicts]).cast("array<string>"), F.col(f"{hit}.verdict"))
    return found.withColumns({"rule": F.get(keys, F.col(f"{hit}.at")), "verdict": F.coalesce(named, F.lit(default))}).drop(keys, hit)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(list(RULES), "rule string, verdict string")
    pages = read_input(spark, folder, "pages").select("page_id", "url")
    return judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")
