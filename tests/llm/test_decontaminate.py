"""The window search against a plain word-by-word comparison."""

from __future__ import annotations

import random
import re
import tracemalloc

import pytest

from panelflow.llm.decontaminate import contaminated_documents, find_passages, n_hit, search_tables

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lower)


def plain_hits(text, benchmark, window=10):
    words, covered, items = plain_words(text), set(), set()
    for item, passage in benchmark:
        own = plain_words(passage)
        n = min(window, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at:at + n] == own[i:i + n]:
                    covered |= set(range(at, at + n))
                    items.add(item)
    return len(words), len(covered), sorted(str(x) for x in items if x is not None)


def made_up(seed):
    """Texts of few words, so that windows often agree in part; made up for the test."""
    rng = random.Random(seed)
    text = lambda n: " ".join(rng.choice(["ab", "Ba", "c1", "É", "x-y", "z."]) for _ in range(n))
    benchmark = [(i, text(n)) for i, n in enumerate([30, 12, 10, 4, 3, 40])]
    benchmark += [(6, None), (7, ""), (8, "..."), (None, text(11)), (2, text(15))]
    docs = [(i, text(rng.randrange(40))) for i in range(30)]
    docs += [(100 + i, f"{text(9)} {p} {text(20)}") for i, (_, p) in enumerate(benchmark) if p]
    return [*docs, (200, None), (201, ""), docs[0]], benchmark


@pytest.mark.parametrize("pass_bytes", [10**6, 150])
def test_agrees_with_plain_comparison(spark, pass_bytes):
    rows, benchmark = made_up(1)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'kept' AS items", "1 AS spans")
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    found = find_passages(docs, items, pass_bytes=pass_bytes)
    got = {(r["doc_id"], r["hits"]["n_words"], r["n"], tuple(r["hits"]["items"])) for r in
           found.withColumn("n", n_hit("hits")).collect()}
    want = {(i, n, hit, tuple(who)) for i, text in rows for n, hit, who in [plain_hits(text, benchmark)]}
    assert got == want
    assert found.count() == len(rows) and {"items", "spans"} <= set(found.columns)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(docs, none).first()["hits"]["spans"] == []
    assert find_passages(none.withColumnRenamed("item_id", "doc_id"), none).count() == 0


def test_query_has_one_row_per_document(spark, small):
    found = contaminated_documents(spark, small).toPandas()
    assert len(found) == spark.read.parquet(f"{small}/documents.parquet").count()
    assert found["contaminated"].any() and not found["contaminated"].all()


def test_search_tables_stay_small():
    rng = random.Random(3)
    items = [(str(i), " ".join(str(rng.randrange(10**5)) for _ in range(150))) for i in range(500)]
    tracemalloc.start()
    tables = search_tables(items, 10)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert tables and held < 12 * sum(len(text) for _, text in items)


def test_repeated_windows_of_one_item_are_held_once():
    (table,) = search_tables([("a", "x " * 1000), ("b", "x " * 20)], 10)
    assert len(table.starts) == 2
