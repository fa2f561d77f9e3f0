"""Secret scans over a ledger of text versions, so that nothing is scanned twice.

Every version of a text is known by the hash of its content.  The ledger records which pairs of
content and rule version have been scanned and what was found.  A scan takes up only the pairs
it doesn't know, reads each new content once however many paths hold it, and joins the findings
back to all paths.  Everything is DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelflow.llm.store import free_name, saved
from panelflow.session import run_dir
from panelflow.sources.tables import read_input, read_table

SCANNED = "blob string, kind string, version int"
FINDINGS = "blob string, kind string, version int, start long, end long"


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose group ``group`` has at least ``shortest`` characters.

    Raise ``version`` with any other change, so that known contents are scanned again.
    """

    kind: str
    version: int
    pattern: str
    group: int
    shortest: int


#: The last two match a run of characters as a whole, so their patterns can ask for its length;
#: an assignment that is too short still takes its place.
RULES = (
    SecretRule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", 1, r"AKIA[A-Z0-9]{16,}", 0, 20),
    SecretRule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)


def _blob(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def find_secrets(texts: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Scan ``texts`` (``blob``, ``text``, ``kinds`` to look for; one row per blob) and return the findings.

    ``start`` and ``end`` (exclusive) count characters from 0.  Per rule, matches are the
    leftmost ones that don't overlap; those too short are dropped afterwards.
    """
    found = []
    for rule in rules:
        matches = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group))
        wanted = F.array_contains("kinds", rule.kind) & F.exists(matches, lambda x: F.length(x) >= rule.shortest)
        parts = F.arrays_zip(
            F.transform(F.split("text", rule.pattern, -1), F.length).alias("gap"),
            F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)), F.length).alias("size"),
            F.transform(matches, F.length).alias("value"))
        found.append(F.when(wanted, F.struct(
            F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), F.lit(rule.shortest).alias("shortest"),
            parts.alias("parts"))))
    rows = texts.select("blob", F.explode(F.array_compact(F.array(*found))).alias("rule"))
    pieces = rows.select("blob", "rule.kind", "rule.version", "rule.shortest", F.posexplode("rule.parts").alias("at", "part"))
    before = Window.partitionBy("blob", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("part.gap") + F.coalesce("part.size", F.lit(0))).over(before)
    placed = pieces.withColumn("end", end.cast("long")).where(F.col("part.value") >= F.col("shortest"))
    return placed.select("blob", "kind", "version", (F.col("end") - F.col("part.size")).alias("start"), "end")


def scan(docs: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Bring the ledger folder up to date with ``docs`` (``doc_id``, ``text``); return its findings.

    Findings are written before the record that their contents were scanned: a scan that fails
    in between is simply done again, and repeated findings count once.
    """
    spark = docs.sparkSession
    versions = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("path"), "text", _blob(F.col("text")).alias("blob"))
    current = F.explode(F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules]))
    contents = versions.groupBy("blob").agg(F.min("path").alias("path"))
    pairs = contents.select("blob", "path", current.alias("rule")).select("blob", "path", "rule.*")
    known = read_table(spark, f"{ledger}/scanned", spark.createDataFrame([], SCANNED).schema)
    unseen = saved(pairs.join(known, ["blob", "kind", "version"], "left_anti"), "unseen")
    todo = unseen.groupBy("blob", "path").agg(F.collect_set("kind").alias("kinds"))
    # The path picks one holder of each content, so copies of a text never meet in one task; of
    # repeated rows, which share the path too, one is read.
    once = versions.join(todo, ["blob", "path"]).dropDuplicates(["blob", "path"])
    find_secrets(once, rules).write.mode("append").parquet(f"{ledger}/findings")
    unseen.select("blob", "kind", "version").write.mode("append").parquet(f"{ledger}/scanned")
    rule_versions = " OR ".join(f"(kind = '{r.kind}' AND version = {r.version})" for r in rules)
    return spark.read.schema(FINDINGS).parquet(f"{ledger}/findings").where(rule_versions or "false").distinct()


def spans_by_blob(findings: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Per content its ``found`` spans, by start and then in the order of the rules."""
    rank = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("kind"))
    return findings.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("found"))


def redact(docs: DataFrame, ledger: str, mask: str = "[secret]", rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; ``n_chars``, if there, follows.

    Rows, their order of columns and clean texts (null ones too) stay as they are.
    """
    blob, found = free_name(docs, "blob"), free_name(docs, "found")
    spans = spans_by_blob(scan(docs, ledger, rules), rules).select(F.col("blob").alias(blob), F.col("found").alias(found))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit("").alias("text"))

    def cut(done: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), done["end"].cast("int") + 1, (span["start"] - done["end"]).cast("int"))
        text = F.when(span["start"] >= done["end"], F.concat(done["text"], between, F.lit(mask))).otherwise(done["text"])
        return F.struct(F.greatest(done["end"], span["end"]).alias("end"), text.alias("text"))

    clean = F.aggregate(F.col(found), start, cut, lambda x: F.concat(x["text"], F.substring(F.col("text"), x["end"].cast("int") + 1, 2**31 - 1)))
    joined = docs.withColumn(blob, _blob(F.col("text"))).join(spans, blob, "left")
    hit = F.col(found).isNotNull()
    changed = joined.withColumn("text", F.when(hit, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(hit, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return changed.select(docs.columns)


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, access keys and long hexadecimal strings."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    spans = spans_by_blob(scan(docs, run_dir(spark, "secret-ledger")))
    found = F.coalesce("found", F.array().cast("array<struct<start: long, rank: long, end: long, kind: string>>"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    listed = F.array_join(F.transform("found", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    rows = docs.select("doc_id", _blob(F.col("text")).alias("blob")).join(spans, "blob", "left").withColumn("found", found)
    return rows.select("doc_id", *[count(r.kind) for r in RULES], F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
