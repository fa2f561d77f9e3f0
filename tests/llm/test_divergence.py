"""Distances between sources equal sums over all terms by plain loops.  All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from panelflow.llm import divergence
from panelflow.llm.divergence import compare_sources, diverging_sources, frequencies, index_runs


def plain(rows, min_docs, top=10):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in found]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang, held in docs.items():
        kept = [t for t, n in held.items() if n >= min_docs]

        def prices(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        gap = lambda p, q: (p - q) ** 2 // (p + q)
        mine = {s: (c, prices(c)) for (l, s), c in counts.items() if l == lang}
        all_of = prices(sum((c for c, _ in mine.values()), Counter()))
        for s, (c, p) in mine.items():
            pairs = [(-sum(gap(p[t], q[t]) for t in kept), o.encode()) for o, (_, q) in mine.items() if o != s]
            terms = [(-gap(p[t], all_of[t]), t.encode()) for t in kept if c[t] and p[t] > all_of[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                out += [(lang, s, part, i.decode(), -v, r) for r, (v, i) in enumerate(sorted(found)[:limit], 1)]
    return sorted(out)


def made_up(rng, n):
    words = ["Ähre", "ähre", "the", "The", "a1b", "été", "x", "日本", "no", "yes"] + [f"w{chr(97 + i)}" for i in range(20)]
    return [(rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "c", "d", None, "é"]),
             rng.choice([None, "", "1 2 3"] + [" ".join(rng.choices(words, k=rng.choice([1, 5, 40])))] * 9)) for _ in range(n)]


@pytest.mark.parametrize("min_docs, run_postings", [(1, 10), (4, 30), (4, 10**6), (10**6, 50)])
def test_agrees_with_plain_loops(spark, monkeypatch, min_docs, run_postings):
    for name, value in {"ROW_TERMS": 3, "MERGED_POSTINGS": 40, "HELD_PAIRS": 20}.items():
        monkeypatch.setattr(divergence, name, value)
    monkeypatch.setattr(index_runs, "__defaults__", (run_postings,))
    rows = made_up(random.Random(min_docs), 300)
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 AS term", "2 AS n").repartition(6)
    assert sorted(map(tuple, compare_sources(docs, min_docs).collect())) == plain(rows, min_docs)


def test_large_counts_stay_exact(spark):
    price = spark.createDataFrame([(4 * 10**12 + 1, 9 * 10**12 + 7, 10**6)], "n long, total long, terms long")
    assert price.select(divergence._price("n", "total", "terms")).first()[0] == 1 + 10**9 * (4 * 10**12 + 3) // (9 * 10**12 + 7 + 2 * 10**6)


def test_long_text_and_no_rows(spark):
    rows = [("en", "a", "word " * 300_000), ("en", "b", "x" * 2_000_000), ("en", "c", "word")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    found = frequencies(index_runs(docs, 4), 4, 2).where("term != ''").collect()
    assert sorted((r["source"], r["term"], r["n"], r["lang_n"]) for r in found) == [("a", "word", 300_000, 300_001), ("c", "word", 1, 300_001)]
    assert compare_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_whole_table(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{path}/documents.parquet").select("lang", "source", "text").collect()
    assert sorted(map(tuple, diverging_sources(spark, path).collect())) == plain(rows, 10)
