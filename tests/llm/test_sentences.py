"""Repeated passages go, first occurrences and clean texts stay.  All texts are made up for the test."""

from __future__ import annotations

import random

from panelflow.llm.sentences import documents_without_repeats, remove_repeats, runs, sentence_bounds


def prose(rng, words):
    out = []
    while sum(len(s.split()) for s in out) < words:
        out.append(" ".join(str(rng.randrange(10**6)) for _ in range(rng.randrange(1, 30))) + rng.choice(".!?"))
    return " ".join(out)


def test_passages(spark):
    rng = random.Random(5)
    own = [prose(rng, 80) for _ in range(12)]
    passages = [prose(rng, 50) for _ in range(4)]
    rows = [(i, f"{text}\n{passages[i % 4]} {own[-1 - i]}") for i, text in enumerate(own[:6])]
    rows += [(50, own[0]), (51, own[0]), (60, ""), (61, None), (62, "Short. Text."), (63, "Short. Text."), (None, own[1]), (70, prose(rng, 99))]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string").selectExpr("*", "1 AS digest", "2 AS cut", "3 AS low")
    found = remove_repeats(docs).collect()
    got = {r["doc_id"]: r for r in found}
    assert len(found) == len(rows) + 1
    text = dict(rows)
    for i in range(4):
        assert got[i]["text"] == text[i] and got[i]["repeats"]["n_removed"] == 0
    for i in (4, 5):  # their passage stands in an earlier document already
        assert got[i]["text"] == f"{own[i]}\n{own[-1 - i]}"
        assert got[i]["repeats"]["copied_from"] == [i - 4]
    for i in (50, 51, None):
        assert got[i]["text"] == "" and got[i]["repeats"]["n_removed"] == got[i]["repeats"]["n_sentences"]
    assert [got[i]["text"] for i in (60, 61, 62, 63, 70)] == ["", "", "Short. Text.", "Short. Text.", text[70]]


def test_runs_agree_with_plain_loops():
    rng = random.Random(8)
    for _ in range(50):
        data = prose(rng, rng.randrange(1, 120)).encode()
        starts, ends = sentence_bounds(data)
        sizes = [len(data[a:b].split()) for a, b in zip(starts, ends)]
        want = set()
        for i in range(len(sizes)):
            want |= {next(((i, j) for j in range(i + 2, len(sizes) + 1) if sum(sizes[i:j]) >= 20), None)}
            want |= {next(((j, i + 1) for j in range(i - 1, -1, -1) if sum(sizes[j:i + 1]) >= 20), None)}
        assert {(i, j) for _, i, j in runs(data)} == want - {None}


def test_whole_table_and_no_rows(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    found = documents_without_repeats(spark, small).toPandas()
    assert len(found) == docs.count() and 0 < (found["n_removed"] > 0).sum() < len(found) / 2
    assert remove_repeats(docs.limit(0)).count() == 0


def test_passages_that_start_and_end_inside_sentences(spark):
    rng = random.Random(9)
    words = lambda n: [str(rng.randrange(10**6)) for _ in range(n)]
    rows, passages = [], []
    for k in range(60):
        passage = words(50)
        for at in rng.sample(range(50), k % 5):  # none: all of it lies in one sentence
            passage[at] += "."
        passages.append(passage)
        rows += [(i, " ".join(words(rng.randrange(1, 40)) + passage + words(rng.randrange(1, 40)))) for i in (k, 100 + k)]
    text = dict(rows)
    got = {r["doc_id"]: r["text"] for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, passage in enumerate(passages):
        assert got[k] == text[k]
        left, own = got[100 + k].split(), set(text[100 + k].split()) - set(passage)
        assert own <= set(left) and len(set(left) & set(passage)) <= 18


def test_indentation_is_no_repetition(spark):
    rows = [(i, f"{' ' * 60}{i}\n{' ' * 60}x{i}") for i in range(3)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == dict(rows)
