"""Suffix arrays against sorted slices, and removal against counting every string.  Texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from panelflow.llm.suffixes import documents_without_repeats, remove_repeats, sorted_suffixes


def test_order_of_suffixes():
    rng = random.Random(1)
    for n in (0, 1, 2, 50, 400):
        for letters in (b"a", b"ab", b"\0ab", bytes(range(256))):
            text = bytes(rng.choice(letters) for _ in range(n)) + b"ab" * (n % 7)
            order = sorted_suffixes(np.frombuffer(text, np.uint8), 24).tolist()
            padded = text + bytes(24)
            assert sorted(order) == list(range(len(text)))
            assert [padded[i:i + 24] for i in order] == sorted(padded[i:i + 24] for i in range(len(text)))


def plain(texts, span):
    data = [(t or "").encode() for t in texts]
    count = Counter(x[i:i + span] for x in data for i in range(len(x) - span + 1))
    out = []
    for x in data:
        gone = set()
        for i in range(len(x) - span + 1):
            if count[x[i:i + span]] > 1:
                gone |= set(range(i, i + span))
        runs = sum(i - 1 not in gone for i in gone)
        out.append((bytes(b for i, b in enumerate(x) if i not in gone), len(x), len(gone), runs))
    return out


@pytest.mark.parametrize("group", [8192, 2])
def test_removal_agrees_with_counting(spark, group):
    rng = random.Random(3)
    prose = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [prose(n) for n in (19, 20, 21, 45, 90, 200)]
    texts = [prose(rng.randrange(60)) + rng.choice(shared)[rng.randrange(8):] + prose(rng.randrange(60)) for _ in range(80)]
    texts += [None, "", "short", "ab" * 40, "ab" * 9, texts[0], texts[1][3:], "x" * 19, "y" * 21, prose(50) * 2]
    rows = [*enumerate(texts), (3, texts[3]), (4, texts[5]), (None, prose(70)), (None, texts[6])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS digest", "2 AS cut", "3 AS low")
    got = remove_repeats(docs, span=20, anchor=10, group=group).select("doc_id", "text", "repeats.*").collect()
    want = [(i, t, *x) for (i, t), x in zip(rows, plain([t for _, t in rows], 20))]
    key = lambda r: (r[0] is None, r[0] or 0, r[1] or "")
    assert sorted([(r[0], r[1], bytes(r[2]), *r[3:]) for r in got], key=key) == sorted(want, key=key)


def test_query_and_no_rows(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    rows = docs.collect()
    want = {r["doc_id"]: x[1:] for r, x in zip(rows, plain([r["text"] for r in rows], 200))}
    assert {r[0]: tuple(r[1:4]) for r in documents_without_repeats(spark, small).collect()} == want
    assert remove_repeats(docs.limit(0)).count() == 0
