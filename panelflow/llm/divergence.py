"""How far the sources of a language differ in their words, and by which words each stands out.

The texts are indexed in one pass.  Each task counts the terms of its texts in memory, and once it
holds so many postings it puts them out as a run, sorted by term and cut by a hash of the term.
The runs of a hash shard are then merged through a heap into the frequencies of each term.  As the
runs arrive in order of their first terms, the merge holds only those that overlap.

Two sources differ by a sum over all terms of their language, most of which neither uses.  Such a
term adds the same for all of them, and a term that one of the two uses adds what follows from its
count there alone.  So the sum is taken over the distinct counts of each source, and only terms
that both use are corrected for, in a stream over the postings.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelflow.llm.store import saved
from panelflow.sources.tables import read_input

#: Bytes of a term: letters, made small, and all that is not ASCII.  Others become spaces.
TERM_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Postings that a task holds before it puts out a run, and the terms in a row of a run.
RUN_POSTINGS = 400_000
ROW_TERMS = 2048
#: Postings that a merge adds up at once, and pairs that a correction holds.
MERGED_POSTINGS = 200_000
HELD_PAIRS = 1_000_000

RUNS = "shard int, first binary, terms binary, sizes binary, postings binary, langs array<string>, sources array<string>"
FREQUENCIES = "lang string, source string, term string, n long, lang_n long, leads boolean"
PAIRS = "lang string, source string, item string, value long"


def index_runs(docs: DataFrame, shards: int, run_postings: int = RUN_POSTINGS) -> DataFrame:
    """Term-sorted runs of postings (group, occurrences, documents) of ``docs``.

    Every group of ``lang`` and ``source`` also has a posting under the empty term, so that one
    without terms is known too.
    """

    def run(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pd.DataFrame]:
        names = list(held)
        terms = sorted(set().union(*(n for n, _ in held.values())), key=lambda t: (crc32(t) % shards, t))
        number = {t: i for i, t in enumerate(terms)}
        owner = np.concatenate([np.fromiter(map(number.__getitem__, n), np.int64, len(n)) for n, _ in held.values()])
        postings = np.concatenate([
            np.column_stack([np.full(len(n), g), np.fromiter(n.values(), np.int64, len(n)),
                             np.fromiter(map(d.__getitem__, n), np.int64, len(n))])
            for g, (n, d) in enumerate(held.values())])
        postings = postings[np.argsort(owner, kind="stable")]
        sizes = np.bincount(owner, minlength=len(terms))
        ends = np.cumsum(sizes)
        of_term = np.array([crc32(t) % shards for t in terms])
        cuts = np.flatnonzero(np.diff(of_term, prepend=-1)).tolist() + [len(terms)]
        rows = []
        for a, b in zip(cuts, cuts[1:]):
            for i in range(a, b, ROW_TERMS):
                j = min(i + ROW_TERMS, b)
                some = postings[ends[i] - sizes[i]:ends[j - 1]].copy()
                used, some[:, 0] = np.unique(some[:, 0], return_inverse=True)
                rows.append((int(of_term[i]), terms[i], b" ".join(terms[i:j]), sizes[i:j].astype("<i8").tobytes(), some.tobytes(),
                             [names[g][0] for g in used], [names[g][1] for g in used]))
        for i in range(0, len(rows), 1000):
            yield pd.DataFrame(rows[i:i + 1000], columns=[c.split()[0] for c in RUNS.split(", ")])

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = {}, 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                if (lang, source) not in held:
                    held[lang, source] = Counter({b"": 0}), Counter({b"": 0})
                occurrences, documents = held[lang, source]
                words = text.encode().translate(TERM_BYTES).split()
                size -= len(occurrences)
                occurrences.update(words)
                documents.update(set(words))
                size += len(occurrences)
                if size >= run_postings:
                    yield from run(held)
                    held, size = {}, 0
        if held:
            yield from run(held)

    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return texts.mapInPandas(index, RUNS)


class _Merge:
    """Merges the rows of runs that share terms; rows come in order of their first terms."""

    def __init__(self, min_docs: int):
        self.min_docs = min_docs
        self.heap: list[tuple[bytes, int, int]] = []
        self.rows: dict[int, tuple[list[bytes], list[int], np.ndarray]] = {}
        self.groups: dict[tuple[str, str], int] = {}
        self.langs: dict[str, int] = {}
        self.added, self.size = 0, 0
        self.terms: list[bytes] = []
        self.taken: list[tuple[int, np.ndarray]] = []

    def add(self, row) -> None:
        known = np.array([self.groups.setdefault(g, len(self.groups)) for g in zip(row.langs, row.sources)])
        postings = np.frombuffer(row.postings, np.int64).reshape(-1, 3).copy()
        postings[:, 0] = known[postings[:, 0]]
        bounds = [0, *np.cumsum(np.frombuffer(row.sizes, "<i8")).tolist()]
        self.rows[self.added] = row.terms.split(b" "), bounds, postings
        heapq.heappush(self.heap, (row.first, self.added, 0))
        self.added += 1

    def take(self, before: bytes | None) -> Iterator[pd.DataFrame]:
        """Merge all terms that sort before ``before``."""
        heap = self.heap
        while heap and (before is None or heap[0][0] < before):
            term, at, i = heap[0]
            terms, bounds, postings = self.rows[at]
            if not self.terms or self.terms[-1] != term:
                if self.size >= MERGED_POSTINGS:
                    yield self.summed()
                self.terms.append(term)
            self.taken.append((len(self.terms) - 1, postings[bounds[i]:bounds[i + 1]]))
            self.size += bounds[i + 1] - bounds[i]
            if i + 1 < len(terms):
                heapq.heapreplace(heap, (terms[i + 1], at, i + 1))
            else:
                heapq.heappop(heap)
                del self.rows[at]

    def summed(self) -> pd.DataFrame:
        """The frequencies of the terms taken so far, of those kept."""
        names = list(self.groups)
        lang = np.array([self.langs.setdefault(g[0], len(self.langs)) for g in names], np.int64)
        term = np.repeat([t for t, _ in self.taken], [len(p) for _, p in self.taken])
        group, n, docs = np.concatenate([p for _, p in self.taken]).T
        order = np.lexsort((group, lang[group], term))
        term, group, n, docs = term[order], group[order], n[order], docs[order]
        starts = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(group, prepend=-1) != 0))
        term, group, n, docs = term[starts], group[starts], np.add.reduceat(n, starts), np.add.reduceat(docs, starts)
        leads = (np.diff(term, prepend=-1) != 0) | (np.diff(lang[group], prepend=-1) != 0)
        heads = np.flatnonzero(leads)
        sizes = np.diff(np.append(heads, len(term)))
        lang_n, lang_docs = (np.repeat(np.add.reduceat(x, heads), sizes) for x in (n, docs))
        empty = np.array([not t for t in self.terms])
        kept = np.flatnonzero((lang_docs >= self.min_docs) | empty[term])
        found = pd.DataFrame({"lang": [names[g][0] for g in group[kept]], "source": [names[g][1] for g in group[kept]],
                              "term": [self.terms[t].decode() for t in term[kept]], "n": n[kept], "lang_n": lang_n[kept],
                              "leads": leads[kept]})
        self.terms, self.taken, self.size = [], [], 0
        return found.astype({"lang": object, "source": object, "term": object})  # also if none is kept


def frequencies(runs: DataFrame, shards: int, min_docs: int) -> DataFrame:
    """How often each source uses each term that at least ``min_docs`` documents of its language hold.

    ``lang_n`` counts it in the whole language; one row of each language and term ``leads``.
    """

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged = _Merge(min_docs)
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield from merged.take(row.first)
                merged.add(row)
        yield from merged.take(None)
        if merged.taken:
            yield merged.summed()

    return runs.repartition(shards, "shard").sortWithinPartitions("first").mapInPandas(merge, FREQUENCIES)


def _price(n: str, total: str, terms: str) -> Column:
    """A term's share of all terms in billionths, each counted twice more; null if there are no terms."""
    return F.expr(f"1 + cast(1000000000 as decimal(10)) * cast({n} + 2 as decimal(20)) div nullif({total} + 2 * {terms}, 0)")


def _gap(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _corrections(priced: DataFrame) -> DataFrame:
    """What the terms that two sources share add to the sums over the terms of each."""

    def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    def correct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (rows["term"] == rows["term"].iat[-1]) & (rows["lang"] == rows["lang"].iat[-1])
            rest = rows[last]
            yield from pairs(rows[~last])
        if rest is not None:
            yield from pairs(rest)

    def pairs(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        (lang, langs), (source, sources), (term, _) = (pd.factorize(rows[c].to_numpy(object)) for c in ("lang", "source", "term"))
        term = term * len(langs) + lang
        p, p0 = rows["p"].to_numpy(), rows["p0"].to_numpy()
        held, size, first, step = [], 0, np.arange(len(rows) - 1), 1
        while len(first := first[(first + step < len(rows))]) and len(first := first[term[first] == term[first + step]]):
            other = first + step
            value = gap(p[first], p[other]) - gap(p[first], p0[other]) - gap(p0[first], p[other]) + gap(p0[first], p0[other])
            held.append(pd.DataFrame({"lang": lang[first], "a": source[first], "b": source[other], "value": value}))
            size, step = size + len(first), step + 1
            if size >= HELD_PAIRS:
                yield named(held, langs, sources)
                held, size = [], 0
        if held:
            yield named(held, langs, sources)

    def named(held: list[pd.DataFrame], langs, sources) -> pd.DataFrame:
        summed = pd.concat(held).groupby(["lang", "a", "b"], as_index=False)["value"].sum()
        return pd.DataFrame({"lang": langs[summed["lang"]], "source": sources[summed["a"]], "item": sources[summed["b"]],
                             "value": summed["value"]})

    ordered = priced.select("lang", "term", "source", "p", "p0").repartition("lang", "term").sortWithinPartitions("lang", "term")
    return ordered.mapInPandas(correct, PAIRS)


def compare_sources(docs: DataFrame, min_docs: int = 10, top_terms: int = 10, shards: int | None = None) -> DataFrame:
    """Compare the sources of each language in ``docs`` (``lang``, ``source``, ``text``).

    A language keeps the terms that at least ``min_docs`` of its documents hold.  Returns, for each
    source, in part ``pair`` its distance from every other source of the language, the furthest
    first, and in part ``term`` the ``top_terms`` kept terms that it uses most beyond its language's
    habit.  A null in any of the three columns is an empty text; repeated rows count as often as
    they occur; other columns are left out.  No rows give no rows.

    ``shards`` cut the index by term; by default there are as many as shuffle partitions.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = saved(frequencies(index_runs(docs, shards), shards, min_docs), "term-frequencies")
    used = F.col("term") != ""
    langs = found.groupBy("lang").agg(F.count_if(used & F.col("leads")).alias("terms"), F.sum("n").alias("lang_total"))
    groups = found.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if(used).alias("own_terms"))
    groups = saved(groups.join(langs, "lang").withColumn("p0", _price("0", "total", "terms")), "source-totals")
    priced = found.where(used).join(groups, ["lang", "source"]).withColumns(
        {"p": _price("n", "total", "terms"), "q": _price("lang_n", "lang_total", "terms")})

    # Terms by their price in one source, as if the other used none; a source's unused terms are those of price p0.
    # ``back`` is how often the same gap counts for the other source.
    by_price = priced.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("there")).withColumn("back", F.col("there"))
    unused = groups.select("lang", "source", F.col("p0").alias("p"), (F.col("terms") - F.col("own_terms")).alias("there"),
                           (-F.col("own_terms")).alias("back"))
    others = groups.select("lang", F.col("source").alias("item"), "p0")
    alone = by_price.unionByName(unused).join(others, "lang").where("source != item")
    alone = alone.withColumn("gap", F.coalesce(_gap("p", "p0"), F.lit(0))).groupBy("lang", "source", "item").agg(
        F.sum(F.col("there") * F.col("gap")).alias("there"), F.sum(F.col("back") * F.col("gap")).alias("back"))
    shared = _corrections(priced).withColumnsRenamed({"value": "there"}).withColumn("back", F.col("there"))
    both_ways = alone.unionByName(shared).select("lang", F.explode(F.array(
        F.struct("source", "item", F.col("there").alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"), F.col("back").alias("value")))).alias("x"))
    distances = both_ways.select("lang", "x.*").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    standing_out = priced.where("p > q").select("lang", "source", F.col("term").alias("item"), _gap("p", "q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    parts = [frame.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
             for part, frame in (("pair", distances), ("term", standing_out))]
    return parts[0].unionByName(parts[1].where(F.col("rank") <= top_terms))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the terms by which each stands out."""
    return compare_sources(read_input(spark, folder, "documents"))
