"""From raw documents to packed training windows, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder of
tables; its result is written and read again before the next one starts, so a failed stage is
repeated from there.  All but the last return documents with all their columns.

    spark-submit corpus_pipeline.py <folder of tables> <folder to write the packed windows to> [<ledger folder>]

With a ledger folder that lasts, later runs scan only new texts for secrets.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm import decontaminate, packing, quality, secrets, simhash
from panelflow.llm.store import free_name, saved
from panelflow.llm.tokens import vocabulary_path
from panelflow.session import get_session, run_dir
from panelflow.sources.tables import read_input


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train(docs, read_input(spark, folder, "labels"))
    return docs.where(model.score(F.col("text")) >= quality.ACCEPT)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    hits = free_name(docs, "hits")
    found = decontaminate.find_passages(docs, read_input(spark, folder, "benchmark"), into=hits)
    return found.where(F.size(f"{hits}.spans") == 0).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str, ledger: str | None = None) -> DataFrame:
    """All documents, with secrets masked in their texts; without a ``ledger`` folder all are scanned."""
    return secrets.redact(docs, ledger or run_dir(spark, "secret-ledger"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in windows of 1024: one row per piece, with its ids and its place."""
    return packing.pack(docs, vocabulary_path("byte_bpe_50k.tiktoken"), end_id=0)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``folder``; ``ledger`` keeps what was scanned for secrets."""
    docs = read_input(spark, folder, "documents")
    for name, stage in STAGES:
        options = {"ledger": ledger} if stage is without_secrets else {}
        docs = saved(stage(spark, docs, folder, **options), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(get_session("corpus-pipeline"), sys.argv[1], *sys.argv[3:4]).write.parquet(sys.argv[2])
