"""Jobs that find tables in use: loads, withdrawals, replays and re-cleaning.  All feed rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from panelflow.operators.clean import clean_rows
from panelflow.operators.refresh import log_row
from panelflow.plans.history import change_feed, load_versions
from panelflow.schemas import  SILVER_COLUMNS
from panelflow.sinks.tables import append_table
from panelflow.streaming.monitors import change_feed_stream
from tests import fixtures as fx


def rows(df):
    return sorted(map(str, df.select(*SILVER_COLUMNS).collect()))


@pytest.fixture
def split_reads(spark):
    """Read files in splits of 500 bytes."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for k in before:
        spark.conf.set(k, "500")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("cut", [1, 3, 6])
def test_a_load_in_two_parts_has_one_change_per_key(spark, tmp_path, cut):
    """Each load brings some keys twice; its parts arrive in micro-batches of their own."""
    every = []
    for i, batch in enumerate("CAB"):
        at = dt.datetime(2024, 3, 1 + i, tzinfo=fx.UTC)
        first = fx.bronze_rows(batch, at)
        again = [r[:8] + (value,) + r[9:] for r, value in zip(first, ("70", "999", "125", "n/a", None, "1"))]
        load = first + again
        every += load
        for part in (load[:cut], load[cut:]):
            append_table(spark.createDataFrame(part, fx.BRONZE_DDL).coalesce(1), f"{tmp_path}/bronze")
    want = change_feed(load_versions(clean_rows(spark.createDataFrame(every, fx.BRONZE_DDL)))).collect()
    found = change_feed_stream(spark, f"{tmp_path}/bronze", f"{tmp_path}/feed", f"{tmp_path}/held", f"{tmp_path}/cp", 1).collect()
    assert sorted(map(str, found)) == sorted(map(str, want)) and len(found) > 10
