"""The rule ensemble: accuracy on held-out documents, and the column equal to the rules by hand."""

from __future__ import annotations

import math
import zlib

import numpy as np
from pyspark.sql import functions as F

from panelflow.llm import quality


def test_held_out_accuracy(spark, medium):
    labels = dict(spark.read.parquet(f"{medium}/labels.parquet").select("doc_id", "quality").collect())
    rows = quality.scored_documents(spark, medium).collect()
    assert len(rows) == spark.read.parquet(f"{medium}/documents.parquet").count()
    kept = [r for r in rows if r["held_out"] and r["doc_id"] in labels]
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    assert np.mean([r["predicted"] == labels[r["doc_id"]] for r in kept]) > 0.93
    assert all(r["predicted"] for r in kept if labels[r["doc_id"]])


def test_compiled_rules_equal_the_rules(spark):
    rng = np.random.default_rng(1)
    x = rng.random((800, len(quality.STATISTICS)))
    y = ((x[:, 0] > 0.5) & (x[:, 3] <= 0.7)).astype(float)
    model = quality.fit_rules(x, y, list(quality.STATISTICS))
    assert 0 < len(model.rules) < 200
    texts = [None, "", " ", "A plain text, made up.\nIt has two lines.", "the the the the the", "### $$$ *** " * 50, "ß" * 100_000]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in frame.select(quality.text_statistics(F.col("text")).alias("s"), model.score(F.col("text")).alias("score")).collect():
        total = model.intercept + sum(
            rule.weight for rule in model.rules
            if all(r["s"][name] > bound if above else r["s"][name] <= bound for name, above, bound in rule.bounds))
        assert math.isclose(r["score"], 1 / (1 + math.exp(-total)), rel_tol=1e-9)


def test_nothing_to_learn_accepts_all(spark):
    docs = spark.createDataFrame([(1, "a"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int")
    model = quality.train(docs, none)
    assert all(r[0] > 0.9 for r in docs.select(model.score(F.col("text"))).collect())
