"""Edge cases of the feed on small hand-made batches (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelflow.operators.analytics import yearly_growth, yearly_ranking
from panelflow.operators.clean import clean_rows, flag_quality, trim_strings
from panelflow.operators.refresh import log_row, needs_refresh
from panelflow.operators.versions import latest_per_key
from panelflow.schemas import REFRESH_LOG_SCHEMA
from tests import fixtures as fx


def silver_values(df):
    return sorted((r.country_code, r.year, r.gdp_value) for r in df.collect())


def expected_values():
    return sorted((c, y, v) for c, y, v, *_ in fx.EXPECTED)


def test_latest_version_wins_and_padding_collapses(spark):
    silver = latest_per_key(clean_rows(fx.bronze(spark)))
    assert silver_values(silver) == expected_values()


def test_gold_tables_from_expected_silver(spark):
    silver = latest_per_key(clean_rows(fx.bronze(spark)))
    ranks = {(r.country_code, r.year): r.gdp_rank_in_year for r in yearly_ranking(silver).collect()}
    growth = {(r.country_code, r.year): (r.prev_year_gdp, r.yoy_growth_pct) for r in yearly_growth(silver).collect()}
    for c, y, _, rank, prev, pct in fx.EXPECTED:
        assert ranks[(c, y)] == rank
        got_prev, got_pct = growth[(c, y)]
        assert got_prev == prev
        assert (got_pct is None and pct is None) or abs(got_pct - pct) < 1e-9


@pytest.mark.parametrize("date,value,corrupt,cid,flag", [
    ("2019", "1.5", None, "AA", "ok"),
    ("2019", None, None, "AA", "ok"),
    (" 2018", " 2.5 ", None, "AA", "ok"),
    ("2020Q1", "1", None, "AA", "bad_year"),
    ("", "1", None, "AA", "bad_year"),
    ("2019", "1", None, None, "missing_key"),
    ("2019", "1", None, "  ", "missing_key"),
    ("2019", "n/a", None, "AA", "bad_value"),
    ("2019", "NaN", None, "AA", "bad_value"),
    ("2019", "1,234.5", None, "AA", "bad_value"),
    ("2019", "1e999", None, "AA", "bad_value"),
    (None, None, "{bad", None, "corrupt_record"),
])
def test_quality_rules(spark, date, value, corrupt, cid, flag):
    country = None if corrupt else '{"id":%s,"value":"Alpha"}' % ("null" if cid is None else f'"{cid}"')
    row = (country, "AAA", date, None, '{"id":"I1","value":"Output"}', None, "", "", value, "b", "I1",
           "2024-01-01T00:00:00+00:00", "s", corrupt, dt.datetime(2024, 1, 1), "t")
    got = flag_quality(spark.createDataFrame([row], fx.BRONZE_DDL)).first()
    assert got.dq_flag == flag
    if corrupt:
        assert got.country_code is None and got._batch_id is None and got.ingestion_timestamp is not None


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([("  a b  ", "\tx ", None, "   ")], "a string, b string, c string, d string")
    row = trim_strings(df).first()
    assert (row.a, row.b, row.c, row.d) == ("a b", "\tx ", None, "")


T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 2, 1)


@pytest.mark.parametrize("mark,logged,expected", [
    (None, [("gold.t", T1)], (False, None)),
    (T1, [], (True, T1)),
    (T1, [("gold.other", T2)], (True, T1)),
    (T1, [("gold.t", T1)], (False, T1)),
    (T2, [("gold.t", T1)], (True, T2)),
    (T1, [("gold.t", T2)], (False, T1)),
    (T2, [("gold.t", T2), ("gold.t", T1)], (False, T2)),
])
def test_refresh_cases(spark, mark, logged, expected):
    log = spark.createDataFrame([(t, T2, m) for t, m in logged], REFRESH_LOG_SCHEMA)
    assert needs_refresh(mark, log, "gold.t") == expected


def test_log_row_is_utc_now(spark):
    row = log_row(spark, "gold.t", T1).first()
    assert row.table_name == "gold.t" and row.silver_max_last_updated == T1


def test_monitors_do_not_depend_on_the_micro_batch_split(spark):
    from panelflow.plans.history import change_feed, load_versions
    from panelflow.streaming.monitors import (
        change_feed_stream,
        first_arrival_stream,
        first_arrivals,
        quality_counts,
    )
    everything = fx.bronze(spark)
    clean = clean_rows(everything)
    expected_feed = sorted(map(tuple, change_feed(load_versions(clean)).collect()), key=repr)
    expected_first = sorted(map(tuple, first_arrivals(clean).collect()), key=repr)
    expected_counts = sorted(map(tuple, flag_quality(everything).groupBy("dq_flag").agg(
        F.count(F.lit(1)), F.max("ingestion_timestamp")).collect()))
    for per_trigger in (1, None):
        root = tempfile.mkdtemp(prefix="panelflow-fixture-")
        src = os.path.join(root, "bronze")
        fx.write_batches(spark, src)
        feed = change_feed_stream(spark, src, os.path.join(root, "feed"), os.path.join(root, "held"),
                                  os.path.join(root, "_cp1"), max_files_per_trigger=per_trigger)
        assert sorted(map(tuple, feed.collect()), key=repr) == expected_feed
        first = first_arrival_stream(spark, src, os.path.join(root, "first"), os.path.join(root, "_cp2"),
                                     max_files_per_trigger=per_trigger)
        assert sorted(map(tuple, first.collect()), key=repr) == expected_first
        counts = quality_counts(spark, src, os.path.join(root, "counts"), os.path.join(root, "_cp3"),
                                max_files_per_trigger=per_trigger)
        assert sorted(map(tuple, counts.collect())) == expected_counts


@pytest.mark.parametrize("stamp,code,flag", [("  ", "", "missing_key"), (None, "I9", "ok"), (" I1 ", "I1", "ok")])
def test_indicator_stamp_wins_before_trimming(spark, stamp, code, flag):
    row = ('{"id":"AA","value":"Alpha"}', "AAA", "2019", None, '{"id":"I9","value":"Own"}', None, "", "", "1",
           "b", stamp, "2024-01-01T00:00:00+00:00", "s", None, dt.datetime(2024, 1, 1), "t")
    got = flag_quality(spark.createDataFrame([row], fx.BRONZE_DDL)).first()
    assert (got.indicator_code, got.dq_flag) == (code, flag)


@pytest.mark.parametrize("failing", [0, 1])
def test_change_feed_survives_a_failure_after_its_state_update(spark, failing):
    from panelflow.plans.history import change_feed, load_versions
    from panelflow.streaming.monitors import change_feed_stream
    expected = sorted(map(tuple, change_feed(load_versions(clean_rows(fx.bronze(spark)))).collect()), key=repr)
    root = tempfile.mkdtemp(prefix="panelflow-fixture-")
    src = os.path.join(root, "bronze")
    fx.write_batches(spark, src)
    args = (spark, src, os.path.join(root, "feed"), os.path.join(root, "held"), os.path.join(root, "_cp"))
    with pytest.raises(Exception):
        change_feed_stream(*args, max_files_per_trigger=1, fail_after_batch=failing)
    feed = change_feed_stream(*args, max_files_per_trigger=1)
    assert sorted(map(tuple, feed.collect()), key=repr) == expected


def test_quality_counts_resume_without_counting_twice(spark):
    from panelflow.streaming.monitors import first_arrival_stream, quality_counts
    root = tempfile.mkdtemp(prefix="panelflow-fixture-")
    src = os.path.join(root, "bronze")
    fx.write_batches(spark, src, ("A", "B"))
    out, cp = os.path.join(root, "counts"), os.path.join(root, "_cp")
    first_out, first_cp = os.path.join(root, "first"), os.path.join(root, "_cp_first")
    assert {r.dq_flag: r.row_count for r in quality_counts(spark, src, out, cp).collect()} == {"ok": 12}
    first_arrival_stream(spark, src, first_out, first_cp)
    spark.createDataFrame(fx.bronze_rows("C", dt.datetime(2024, 3, 2, tzinfo=fx.UTC)), fx.BRONZE_DDL) \
        .write.mode("append").parquet(src)
    assert {r.dq_flag: r.row_count for r in quality_counts(spark, src, out, cp).collect()} == {"ok": 13}
    assert quality_counts(spark, src, out, cp).count() == 1
    firsts = first_arrival_stream(spark, src, first_out, first_cp)
    assert firsts.count() == 10
    assert {r.first_value for r in firsts.filter("country_code = 'AA' AND year = 2019").collect()} == {90.0}
