"""Silver survives re-cleans, replays and failures between its writers.  The rows are made up for the test."""

from __future__ import annotations

import json
import re

import pytest

from panelflow.functions.parse import iso_instant, json_members
from panelflow.schemas import BRONZE_READ_SCHEMA
from panelflow.session import DEFAULT_CONF


@pytest.fixture
def package_session(spark):
    """The session with the settings that the package itself gives it."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, DEFAULT_CONF[key])
    yield spark
    spark.conf.set(key, before)


def bronze(spark, indicator, years, value="1"):
    rows = [{"country": json.dumps({"id": "AB", "value": "A"}), "indicator": json.dumps({"id": indicator, "value": "I"}),
             "date": str(y), "value": value, "_batch_id": "b", "_indicator": indicator, "_ingestion_timestamp": "2024-01-01T00:00:00+00:00"}
            for y in years]
    return spark.createDataFrame([{f.name: r.get(f.name) for f in BRONZE_READ_SCHEMA} for r in rows], BRONZE_READ_SCHEMA)


def test_strict_parsing(spark):
    stamps = {"2024-01-02T03:04:05+00:00": True, "2024-01-02T03:04:05.5Z": True, "T12:30:00+00:00": False, "2024": False, "2024-01-02": False, "2024-01-02T03:04:05": False}
    rows = spark.createDataFrame([(s,) for s in stamps], "s string").select("s", iso_instant("s").isNotNull()).collect()
    assert dict(rows) == stamps
    texts = {'{"id": "a"}': "a", "{'id': 'a'}": None, '{"id": "a"} x': None, '{"id": "a"}, {"id": "b"}': None, "": None, "{}": None}
    rows = spark.createDataFrame([(s,) for s in texts], "s string").select("s", json_members("s").getField("id")).collect()
    assert dict(rows) == texts
