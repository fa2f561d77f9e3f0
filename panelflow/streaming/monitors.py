"""Streams that watch bronze: running quality counts, first arrivals, a change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelflow.functions.order import version_order
from panelflow.functions.parse import iso_instant
from panelflow.operators.clean import clean_rows, flag_quality
from panelflow.operators.merge import upsert
from panelflow.operators.versions import first_per_group
from panelflow.plans.history import change_feed, load_versions
from panelflow.schemas import BRONZE_READ_SCHEMA, KEY, SILVER_COLUMNS, SILVER_SCHEMA
from panelflow.sinks.buckets import (
    BUCKET, bucket_count, bucketed, buckets_for, put_staged, read_buckets, replace_all, replace_touched, staged, touched_buckets)
from panelflow.sinks.tables import replace_partitions, replace_table
from panelflow.sources.tables import read_table, stream_table, table_exists
from panelflow.streaming import drain

BATCH_COLUMN = "_micro_batch"
FIRST_ARRIVAL_COLUMNS = (*KEY, "first_loaded", "first_batch_id", "first_value")
FIRST_ARRIVAL_SCHEMA = ("country_code string, indicator_code string, year int, first_loaded timestamp, "
                        "first_batch_id string, first_value double")
CHANGE_SCHEMA = ("country_code string, indicator_code string, year int, loaded_at timestamp, change string, "
                 "old_value double, new_value double, _batch_id string")
CHANGE_COLUMNS = (*KEY, "loaded_at", "change", "old_value", "new_value", "_batch_id")


def _run(source: DataFrame, write, checkpoint: str) -> None:
    query = (source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    drain(query)


def quality_counts(spark: SparkSession, bronze: str, out: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Running row counts and latest load time per quality flag, kept in the stream's state.

    The aggregation's state lives in the checkpoint, so counts carry over between
    micro-batches and restarts; each micro-batch replaces the output with the full,
    current counts, which makes a re-run harmless.
    """
    flagged = flag_quality(stream_table(spark, bronze, BRONZE_READ_SCHEMA, max_files_per_trigger=max_files_per_trigger))
    counts = flagged.groupBy("dq_flag").agg(F.count(F.lit(1)).alias("row_count"),
                                            F.max("ingestion_timestamp").alias("last_loaded"))

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, out)

    query = (counts.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    drain(query)
    return read_table(spark, out)


def first_arrivals(clean: DataFrame) -> DataFrame:
    """Per key: its earliest load time, and the batch id and value of the row first in
    the version order among the rows loaded then.

    One combinable aggregate: the earliest load wins through its negated time, then the
    newest version among that load's rows.
    """
    pick = F.max(F.struct((-F.unix_micros("ingestion_timestamp")).alias("early"), version_order().alias("o"),
                          F.col("ingestion_timestamp").alias("t"), F.col("_batch_id").alias("b"),
                          F.col("gdp_value").alias("v")))
    return clean.groupBy(*KEY).agg(pick.alias("_p")).select(
        *KEY, F.col("_p.t").alias("first_loaded"), F.col("_p.b").alias("first_batch_id"),
        F.col("_p.v").alias("first_value"))


def first_arrival_stream(spark: SparkSession, bronze: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each observation key to ``out`` once, at its first arrival in bronze.

    A micro-batch's new keys are those not yet in ``out``, found with an anti-join on
    the output's buckets, so a re-run or a restart never appends a key twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        found = first_arrivals(clean_rows(batch))
        count = buckets_for(batch.count())
        if table_exists(session, out):
            count = bucket_count(session, out)
            seen = read_buckets(session, out, FIRST_ARRIVAL_SCHEMA, touched_buckets(found, count)).select(*KEY)
            found = found.join(seen, list(KEY), "left_anti")
        bucketed(found, count).write.mode("append").partitionBy(BUCKET).parquet(out)

    _run(stream_table(spark, bronze, BRONZE_READ_SCHEMA, max_files_per_trigger=max_files_per_trigger), write, checkpoint)
    return read_table(spark, out, T.StructType.fromDDL(FIRST_ARRIVAL_SCHEMA)).select(*FIRST_ARRIVAL_COLUMNS)


def _row(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}") for c in SILVER_COLUMNS])


def _loads_and_held(fresh: DataFrame, state: DataFrame) -> DataFrame:
    """The loads of a micro-batch with what is known of their keys.

    A load whose first part came in an earlier micro-batch is completed from ``state``.  ``_held``
    marks the row a key held before its latest load then, ``_known`` that latest load itself, and
    ``_again`` a load that this micro-batch completes.
    """
    last = state.select(*SILVER_COLUMNS)
    parts = fresh.withColumn("_new", F.lit(1)).unionByName(last.withColumn("_new", F.lit(0)))
    whole = load_versions(parts, F.min("_new").alias("_least"), F.max("_new").alias("_most"))
    loads = whole.select(*SILVER_COLUMNS, F.lit(False).alias("_held"), (F.col("_most") == 0).alias("_known"),
                         (F.col("_least") != F.col("_most")).alias("_again"))
    before = state.where("_before IS NOT NULL").select("_before.*")
    return loads.unionByName(before.select(*SILVER_COLUMNS, F.lit(True).alias("_held"), F.lit(False).alias("_known"),
                                           F.lit(False).alias("_again")))


def _state_after(loads: DataFrame) -> DataFrame:
    """Per key its latest load's row, and as ``_before`` the row held before that load."""
    latest = F.max(F.when(~F.col("_held"), F.col("ingestion_timestamp"))).over(Window.partitionBy(*KEY))
    placed = loads.withColumn("_latest", latest)
    is_last = ~F.col("_held") & (F.col("ingestion_timestamp") == F.col("_latest"))
    fetched = F.struct(iso_instant(F.col("_ingestion_timestamp")), F.col("ingestion_timestamp"), _row().alias("r"))
    picked = placed.groupBy(*KEY).agg(F.max(F.when(is_last, _row())).alias("l"), F.max(F.when(~is_last, fetched)).alias("b"))
    return picked.select("l.*", F.col("b.r").alias("_before"))


def change_feed_stream(spark: SparkSession, bronze: str, feed: str, state: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, fail_after_batch: int | None = None) -> DataFrame:
    """Emit a row whenever merging a bronze load into silver inserts a key or changes it.

    Loads inside one micro-batch are applied in load order.  ``state`` keeps each key's latest
    load and the row held before it; a micro-batch seeds each touched key's loads with them,
    replays the guarded merges with a running maximum, writes the changes as its own partition of
    ``feed`` (replaced on a re-run) and rewrites the touched partitions of ``state``.  A load that
    arrives over several micro-batches corrects its own row, so that a key has one row per load;
    its last part must come before any later load of the same key.
    The seeds are first saved as the micro-batch's before-image, so a micro-batch re-run
    after a failure that followed its state update computes the same changes again.
    ``fail_after_batch`` raises after that micro-batch's writes, to exercise recovery.
    """
    before, work = f"{state.rstrip('/')}-before", f"{checkpoint.rstrip('/')}-merge"
    state_schema = T.StructType([*SILVER_SCHEMA.fields, T.StructField("_before", SILVER_SCHEMA)])

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = load_versions(clean_rows(batch)).persist()
        touched = touched_buckets(fresh, bucket_count(session, state))
        image = f"{before}/{BATCH_COLUMN}={batch_id}"
        has_state = table_exists(session, state)
        if not table_exists(session, image):
            seeds = session.createDataFrame([], state_schema)
            if has_state:
                current = read_buckets(session, state, state_schema, touched)
                seeds = current.join(fresh.select(*KEY).distinct(), list(KEY), "left_semi")
            replace_table(seeds, image)
        seeds = read_table(session, image, state_schema).select(*state_schema.names)
        loads = _loads_and_held(fresh, seeds).persist()
        try:
            emitted = change_feed(loads.withColumn("_silent", F.col("_held") | F.col("_known")), held="_silent", again="_again")
            replace_partitions(emitted.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")), feed, [BATCH_COLUMN])
            after = _state_after(loads)
            if not has_state:
                replace_all(after, state, fresh.count())
            elif staged(session, work, batch_id):
                put_staged(session, state, work, batch_id)
            else:
                current = read_buckets(session, state, state_schema, touched)
                replace_touched(upsert(current, after, KEY), state, work, batch_id)
        finally:
            loads.unpersist()
            fresh.unpersist()
        if fail_after_batch is not None and batch_id == fail_after_batch:
            raise RuntimeError(f"stopped after writing micro-batch {batch_id}")

    _run(stream_table(spark, bronze, BRONZE_READ_SCHEMA, max_files_per_trigger=max_files_per_trigger), write, checkpoint)
    if not table_exists(spark, feed):
        return spark.createDataFrame([], CHANGE_SCHEMA)
    written = read_table(spark, feed, T.StructType.fromDDL(f"{CHANGE_SCHEMA}, {BATCH_COLUMN} long"))
    newest = first_per_group(written, [*KEY, "loaded_at"], F.col(BATCH_COLUMN))
    return newest.where("change IS NOT NULL").select(*CHANGE_COLUMNS)
