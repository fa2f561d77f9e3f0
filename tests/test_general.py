"""The operators take their keys and orders as parameters: a second shape of data."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelflow.operators.analytics import rank_within, share_of_total
from panelflow.operators.versions import first_per_group
from tests.conftest import duck, scale_folder
from tests.frames import assert_same

LATEST_EVENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, event_type ORDER BY ts DESC NULLS LAST, event_id DESC) AS rn
  FROM read_parquet('{path}')
) WHERE rn = 1
"""


def events(spark):
    return spark.read.parquet(f"{scale_folder('sf0.001')}/events.parquet")


def test_latest_event_per_user_and_type(spark):
    df = events(spark)
    latest = first_per_group(df, ["user_id", "event_type"], F.struct("ts", "event_id"), df.columns)
    path = f"{scale_folder('sf0.001')}/events.parquet"
    assert_same(latest, duck(scale_folder("sf0.001")), LATEST_EVENT_SQL.format(path=path))


def test_ranks_and_shares_on_other_groups(spark):
    df = events(spark).filter(F.col("value").isNotNull())
    ranked = rank_within(df, ["event_type"], "value", "rank")
    top = {r.event_type: r.value for r in ranked.filter("rank = 1").collect()}
    best = {r.event_type: r.m for r in df.groupBy("event_type").agg(F.max("value").alias("m")).collect()}
    assert top == best
    shares = share_of_total(df, ["event_type"], "value").groupBy("event_type").agg(F.sum("share_pct").alias("s"))
    assert all(abs(r.s - 100) < 1e-6 for r in shares.collect() if r.s is not None)
