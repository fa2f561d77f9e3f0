"""Token files: exact round trips of ids and documents."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelflow.llm.token_files import COUNTS, WIDTHS, pack_words, read_token_files, stored_documents, unpack_words, write_token_files
from panelflow.llm.tokens import vocabulary_path


@pytest.mark.parametrize("bits", [1, 3, 11, 16, 31, 59])
def test_words_round_trip(bits):
    rng = np.random.default_rng(bits)
    for n in (0, 1, 59, 60, 61, 5000):
        ids = rng.integers(0, 1 << rng.integers(1, bits + 1, n), n)
        words = pack_words(ids)
        assert unpack_words(words, n).tolist() == ids.tolist()
        at = 0
        for word in words.tolist():  # each word holds as many of the next ids as any selector allows
            best = next(k for k, w in enumerate(WIDTHS) if (ids[at:at + COUNTS[k]] < 1 << w).all())
            assert word & 15 == best
            at += COUNTS[best]


def test_documents_round_trip(spark, tmp_path):
    rows = [(i * 7 % 101, f"Text {i} " * (i * i % 300)) for i in range(101)] + [(None, "x"), (5000, None), (5001, ""), (3, "again"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS ids", "2 AS file")
    path, file = str(tmp_path / "tokens"), vocabulary_path("byte_bpe_50k.json")
    write_token_files(docs, path, file, end_id=50256)
    got = sorted((r["start"], r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in read_token_files(spark, path).collect())
    assert [i for _, i, _ in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert [start for start, _, _ in got] == np.cumsum([0] + [len(x) for _, _, x in got])[:-1].tolist()
    library = Tokenizer.from_file(file)
    want = sorted([*library.encode(text or "").ids, 50256] for _, text in rows)
    assert sorted(x for _, _, x in got) == want
    empty = str(tmp_path / "none")
    write_token_files(docs.limit(0), empty, file, end_id=0)
    assert read_token_files(spark, empty).count() == 0


def test_query(spark, small):
    library, start = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json")), 0
    texts = dict(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect())
    got = {r["doc_id"]: r for r in stored_documents(spark, small).collect()}
    for i in sorted(texts):
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
