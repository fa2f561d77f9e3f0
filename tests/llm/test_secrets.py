"""Secret scans against plain regular expressions.  All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import re

from panelflow.llm import secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
HEX = "0123456789abcdef" * 2
TEXTS = [
    "", None, "nothing here", 'password = "hunter22" and PASSWD:abc', "secret=token: abcdefgh", "token=secret=abcdef",
    f"é {HEX} token='{HEX}' x", "AKIA" + "A1" * 8 + " AKIAAAAA" + "B" * 30, f"api_key={'AKIA' + 'Z' * 16}, API-KEY=abcdefg",
    f"{HEX}password=abcdef" * 3, "𝒳 apikey:  aaaaaa " * 500, "password\n=abcdefg password =\nabcdefg",
]


def plain(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def rows_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_findings_and_redaction(spark, tmp_path):
    docs = rows_of(spark, TEXTS + TEXTS[:5]).selectExpr("*", "7 AS blob", "'x' AS found", "1L AS n_chars")
    found = secrets.spans_by_blob(secrets.scan(docs, str(tmp_path / "a")))
    by_blob = {r["blob"]: [(x["start"], x["rank"] - 1, x["end"]) for x in r["found"]] for r in found.collect()}
    for text in TEXTS:
        assert by_blob.get(hashlib.sha256((text or "").encode()).hexdigest(), []) == plain(text)
    clean = secrets.redact(docs, str(tmp_path / "a"), mask="#")
    assert clean.columns == docs.columns
    for row in clean.collect():
        text, want, at = (TEXTS + TEXTS[:5])[row["doc_id"]], "", 0
        for start, _, end in plain(text):
            if start >= at:
                want += text[at:start] + "#"
            at = max(at, end)
        assert row["text"] == (want + text[at:] if plain(text) else text)
        assert row["n_chars"] == (len(row["text"]) if plain(text) else 1)


def test_only_unseen_pairs_are_scanned(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    known = lambda: spark.read.parquet(f"{ledger}/scanned").count()
    secrets.scan(rows_of(spark, TEXTS), ledger)
    contents = len({t or "" for t in TEXTS})
    assert known() == 3 * contents
    secrets.scan(rows_of(spark, TEXTS[::-1]), ledger)
    assert known() == 3 * contents
    found = secrets.scan(rows_of(spark, [*TEXTS, "token=new-one"]), ledger)
    assert known() == 3 * contents + 3
    assert found.count() == sum(len(plain(t)) for t in {t or "" for t in TEXTS}) + 1
    newer = (secrets.SecretRule("hex", 2, r"[0-9a-f]+", 0, 30), *secrets.RULES[:2])
    assert secrets.scan(rows_of(spark, TEXTS), ledger, newer).where("kind = 'hex' AND version = 1").count() == 0
    assert known() == 4 * contents + 3


def test_query(spark, odd):
    found = secrets.secrets_by_document(spark, odd).collect()
    texts = {r[0]: r[1] for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    assert len(found) == spark.read.parquet(f"{odd}/documents.parquet").count()
    for r in found:
        want = plain(texts[r["doc_id"]])
        spans = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in want)
        assert (r["spans"], r["base_sha256"]) == (spans, hashlib.sha256(spans.encode()).hexdigest())
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(k == i for _, k, _ in want) for i in range(3)]


def test_no_rows(spark, tmp_path):
    none = rows_of(spark, [])
    assert secrets.scan(none, str(tmp_path / "b")).count() == 0
    assert secrets.redact(none, str(tmp_path / "b")).count() == 0


def test_repeated_rows_and_null_ids(spark, tmp_path):
    text = f"password=hunter22, then token: abcdefgh and {HEX}; api_key=abcdefg."
    rows = [(1, text)] * 3 + [(None, text + " More.")] * 4 + [(2, "nothing here")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r["text"] for r in secrets.redact(docs, str(tmp_path / "c"), mask="#").collect()}
    masked = "#, then # and #; #"  # a full stop belongs to the value before it
    assert clean == {masked, masked + " More.", "nothing here"}
