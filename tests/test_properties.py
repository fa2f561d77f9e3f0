"""Laws of the merge and cleaning operators on generated rows."""

from __future__ import annotations

import datetime as dt
import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelflow.operators.clean import flag_quality, split_quality, trim_strings

SILVER_DDL = ("country_code string, country_name string, countryiso3code string, indicator_code string, "
              "indicator_name string, year int, gdp_value double, _batch_id string, _ingestion_timestamp string, "
              "ingestion_timestamp timestamp")

codes = st.sampled_from(["AA", "BB", " AA"])
stamps = st.one_of(st.none(), st.sampled_from(["2024-01-01T00:00:00+00:00", "2024-01-01T01:00:00+01:00",
                                               "2024-02-01T00:00:00+00:00", "not a time"]))
rows = st.tuples(codes, st.sampled_from(["n1", "n2", None]), st.just("ISO"), st.just("I1"), st.just("ind"),
                 st.sampled_from([2019, 2020]), st.one_of(st.none(), st.sampled_from([0.0, 1.5, -2.0])),
                 st.sampled_from(["b1", "b2", None]), stamps,
                 st.sampled_from([dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)]))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def as_set(df):
    return sorted(map(tuple, df.collect()), key=repr)


@SETTINGS
@given(st.lists(rows, min_size=0, max_size=8))
def test_trim_is_idempotent(spark, some_rows):
    df = spark.createDataFrame(some_rows, SILVER_DDL)
    assert as_set(trim_strings(trim_strings(df))) == as_set(trim_strings(df))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(['{"id":"AA","value":"x"}', '{"id":null}', "{bad", None]),
                          st.sampled_from(["2019", "2020Q1", " 2018", None, ""]),
                          st.sampled_from(["1.5", "n/a", None, "NaN", " 2 "]),
                          st.sampled_from([None, "{bad line"])), min_size=1, max_size=10))
def test_clean_and_rejected_partition_the_input(spark, raw):
    ddl = "country string, date string, value string, _corrupt_record string, ingestion_timestamp timestamp"
    bronze = spark.createDataFrame([r + (dt.datetime(2024, 1, 1),) for r in raw], ddl) \
        .selectExpr("*", "'I1' AS _indicator", "'b' AS _batch_id")
    clean, rejected = split_quality(flag_quality(bronze))
    assert clean.count() + rejected.count() == len(raw)
