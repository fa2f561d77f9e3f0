"""Each stage's decisions take effect, and clean documents pass."""

from __future__ import annotations

import corpus_pipeline
from panelflow.llm.decontaminate import find_passages
from panelflow.llm.simhash import near_duplicates


def test_stages(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    benchmark = spark.read.parquet(f"{medium}/benchmark.parquet")
    labels = dict(spark.read.parquet(f"{medium}/labels.parquet").select("doc_id", "quality").collect())
    before, ids = docs, lambda d: {r[0] for r in d.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.saved(stage(spark, before, medium), "test")
        assert after.columns == docs.columns and after.count() == len(ids(after)) and ids(after) <= ids(before)
        gone = ids(before) - ids(after)
        if name == "quality":
            assert gone and not [i for i in gone if labels.get(i) == 1]
        if name == "near duplicates":
            groups = {r["doc_id"]: r["component_id"] for r in near_duplicates(before).collect()}
            assert gone == {i for i, g in groups.items() if i != g}
        if name == "benchmark":
            assert gone and all(not r["hits"]["spans"] for r in find_passages(after, benchmark).collect())
        if name == "secrets":
            assert not gone and after.where("text LIKE '%[secret]%'").count()
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, before, medium)
    assert ids(packed) == ids(before)


def test_odd_and_empty_tables(spark, odd):
    assert corpus_pipeline.run(spark, odd).count()
    none = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, odd).count() == 0


def test_later_runs_scan_only_new_texts(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("secrets", corpus_pipeline.without_secrets)])
    ledger = str(tmp_path / "ledger")
    first = corpus_pipeline.run(spark, odd, ledger)
    known = spark.read.parquet(f"{ledger}/scanned").count()
    second = corpus_pipeline.run(spark, odd, ledger)
    assert known and spark.read.parquet(f"{ledger}/scanned").count() == known
    assert first.exceptAll(second).count() == 0
