"""Packing: every id in exactly one place, little padding, the tightest window found."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelflow.llm.packing import best_fit_decreasing, pack, packed_documents, windows
from panelflow.llm.tokens import encoder, vocabulary_path

ODD = ["", " a", "a  b", "a \nb", "a\n b\n\nc ", "  ", "x 's don't", "é ́x", "The <|endoftext|> x", "\0a b", "ß" * 70]


@pytest.mark.parametrize("name, reference", [
    ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json"), ("byte_bpe_50k.json",) * 2, ("word_bpe_49k.json",) * 2])
def test_ids_equal_the_library_s(spark, small, name, reference):
    library = Tokenizer.from_file(vocabulary_path(reference))
    library.encode_special_tokens = True
    texts = ODD + [r[0] or "" for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    codec = encoder(vocabulary_path(name))
    for _ in range(2):  # the second time from what is remembered
        got = [np.frombuffer(x, codec.dtype).tolist() for x in codec.encode(texts)]
        assert got == [library.encode(x, add_special_tokens=False).ids for x in texts]


def test_best_fit_takes_the_tightest_window():
    lengths = np.random.default_rng(3).integers(1, 65, 500)
    where, offset = best_fit_decreasing(lengths, 64)
    room, want = [], {}
    for i in np.argsort(-lengths, kind="stable").tolist():  # the same rule by looking at every window
        fits = [r for r in room if r >= lengths[i]]
        if fits:
            room[room.index(min(fits))] -= lengths[i]
        else:
            room.append(64 - lengths[i])
        want[i] = min(fits, default=64)
    assert all(64 - offset[i] == want[i] for i in want)
    assert where.max() + 1 == len(room)


def test_pieces_cover_each_document_once(spark):
    rows = [(i, "the cat sat " * (i * 7 % 400)) for i in range(60)] + [(None, "a b"), (7, None), (3, "x"), (3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS start", "'x' AS ids")
    pieces = pack(docs, vocabulary_path("byte_bpe_50k.tiktoken"), end_id=0, window=128, group_documents=20)
    found = pieces.toPandas()
    assert (found["ids"].map(len) == 4 * found["length"]).all()
    assert found["length"].sum() == found.drop_duplicates(["doc_id", "start", "doc_tokens", "sequence_id", "offset"])["length"].sum()
    whole = found[found["doc_id"].eq(59)].sort_values("start")
    ids = np.frombuffer(b"".join(whole["ids"]), "<u4").tolist()
    codec = encoder(vocabulary_path("byte_bpe_50k.tiktoken"))
    assert ids == [*np.frombuffer(codec.encode([rows[59][1]])[0], codec.dtype).tolist(), 0]
    for _, inside in found.sort_values("offset").groupby("sequence_id"):
        assert inside["offset"].tolist() == [0, *inside["length"].cumsum().tolist()[:-1]]
        assert inside["length"].sum() <= 128
    packed = windows(pieces, 128).collect()
    assert {len(r["ids"]) for r in packed} == {512}
    assert sum(r["n_tokens"] for r in packed) == found["length"].sum()


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack(none, vocabulary_path("byte_bpe_50k.tiktoken"), end_id=0).count() == 0


def test_little_padding(spark, medium):
    found = packed_documents(spark, medium).toPandas()
    assert found["length"].sum() > 0.99 * 1024 * found["sequence_id"].nunique()


def test_each_task_packs_one_group_in_a_stable_order(spark):
    docs = spark.createDataFrame([(i, "word " * (i % 40 * 60)) for i in range(400)], "doc_id long, text string").repartition(1)
    pieces = pack(docs, vocabulary_path("byte_bpe_50k.tiktoken"), end_id=0, group_documents=50)
    tasks = pieces.selectExpr("spark_partition_id() AS task", "doc_id").distinct().groupBy("task").count().collect()
    assert [r["count"] for r in tasks] == [50] * 8
    full = pieces.where("length = 1024 AND sequence_id < 1099511627776").orderBy("sequence_id").collect()
    assert [r["doc_id"] for r in full] == sorted(r["doc_id"] for r in full) and len({r["doc_id"] for r in full}) > 10
