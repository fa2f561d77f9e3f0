"""Gated, forced and incremental gold rebuilds, with their logs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from panelflow.operators.analytics import yearly_growth
from panelflow.plans.refresh import gold_path, refresh_gold, refresh_growth_incrementally
from panelflow.schemas import GOLD_TARGETS, GROWTH_TABLE, RANKING_TABLE, REFRESH_LOG_SCHEMA
from panelflow.sinks.tables import replace_table
from panelflow.sources.tables import read_input, read_table
from tests.conftest import scale_folder
from tests.frames import spark_rows


def _root():
    return tempfile.mkdtemp(prefix="panelflow-gold-")


def test_first_run_builds_and_logs_then_nothing_is_stale(spark):
    root = _root()
    silver = read_input(spark, scale_folder("sf0.001"), "silver_obs")
    mark = silver.agg(F.max("ingestion_timestamp")).first()[0]
    log, gold = os.path.join(root, "log"), os.path.join(root, "gold")
    first = refresh_gold(spark, silver, log, gold)
    assert sorted(r.table_name for r in first.collect()) == sorted(GOLD_TARGETS)
    assert {r.silver_max_last_updated for r in first.collect()} == {mark}
    again = refresh_gold(spark, silver, log, gold)
    assert again.count() == 0
    forced = refresh_gold(spark, silver, log, gold, force=True)
    assert forced.count() == 2
    assert read_table(spark, log).count() == 4


def test_empty_silver_writes_no_log_rows(spark):
    root = _root()
    silver = read_input(spark, scale_folder("sf0.001"), "silver_obs").limit(0)
    out = refresh_gold(spark, silver, os.path.join(root, "log"), os.path.join(root, "gold"))
    assert out.count() == 0


def test_missing_fresh_table_is_rebuilt_without_a_log_row(spark):
    root = _root()
    silver = read_input(spark, scale_folder("sf0.001"), "silver_obs")
    mark = silver.agg(F.max("ingestion_timestamp")).first()[0]
    log = os.path.join(root, "log")
    spark.createDataFrame([(t, dt.datetime(2030, 1, 1), mark) for t in GOLD_TARGETS], REFRESH_LOG_SCHEMA) \
        .write.parquet(log)
    out = refresh_gold(spark, silver, log, os.path.join(root, "gold"))
    assert out.count() == 0
    assert read_table(spark, gold_path(os.path.join(root, "gold"), RANKING_TABLE)).count() > 0


def test_incremental_growth_equals_full_rebuild(spark):
    root = _root()
    silver = read_input(spark, scale_folder("sf0.001"), "silver_obs")
    times = sorted(r[0] for r in silver.select("ingestion_timestamp").distinct().collect())
    mark = times[len(times) // 2]
    log, gold = os.path.join(root, "log"), os.path.join(root, "gold")
    spark.createDataFrame([(GROWTH_TABLE, dt.datetime(2030, 1, 1), mark)], REFRESH_LOG_SCHEMA).write.parquet(log)
    replace_table(yearly_growth(silver.filter(F.col("ingestion_timestamp") <= F.lit(mark))),
                  gold_path(gold, GROWTH_TABLE))
    redone = refresh_growth_incrementally(spark, silver, log, gold)
    assert redone.count() > 0
    _, incremental = spark_rows(read_table(spark, gold_path(gold, GROWTH_TABLE)))
    _, full = spark_rows(yearly_growth(silver))
    assert sorted(incremental, key=repr) == sorted(full, key=repr)
    latest = read_table(spark, log).agg(F.max("silver_max_last_updated")).first()[0]
    assert latest == silver.agg(F.max("ingestion_timestamp")).first()[0]


def test_replay_request_forces_a_rebuild_of_fresh_tables(spark):
    from panelflow.plans.refresh import request_forced_refresh
    root = _root()
    silver = read_input(spark, scale_folder("sf0.001"), "silver_obs")
    log, gold, requests = os.path.join(root, "log"), os.path.join(root, "gold"), os.path.join(root, "requests")
    assert refresh_gold(spark, silver, log, gold, requests_path=requests).count() == 2
    assert refresh_gold(spark, silver, log, gold, requests_path=requests).count() == 0
    request_forced_refresh(spark, requests, "silver replay")
    assert refresh_gold(spark, silver, log, gold, requests_path=requests).count() == 2
    assert refresh_gold(spark, silver, log, gold, requests_path=requests).count() == 0


def test_registered_names_follow_the_latest_build(spark):
    silver = read_input(spark, scale_folder("sf0.001"), "silver_obs")
    for _ in range(2):
        root = _root()
        refresh_gold(spark, silver, os.path.join(root, "log"), os.path.join(root, "gold"), register=True)
        assert spark.table(RANKING_TABLE).count() == read_table(
            spark, gold_path(os.path.join(root, "gold"), RANKING_TABLE)).count()
        assert spark.table("gold.gold_refresh_log").count() == 2
