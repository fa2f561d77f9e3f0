"""Physical plans: no Python evaluation in reports, partitioned windows, pruned scans."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from panelflow.plans import bronze, gold, history, landing, pages, refresh, silver
from tests.conftest import scale_folder

# Reports that only read and transform; jobs that write return a plain scan.
REPORTS = [
    (m, n) for m in (bronze, gold, history, landing, pages, refresh, silver)
    for n, f in inspect.getmembers(m, inspect.isfunction)
    if f.__module__ == m.__name__ and not n.startswith("_")
    and list(inspect.signature(f).parameters)[:2] == ["spark", "folder"]
    and n not in ("gdp_by_country_year", "gdp_yoy_growth", "silver_reclean", "keyed_upsert", "upsert_newer_only",
                  "ingest_pages_to_landing")
]
# Windows over all rows are allowed only after a limit, on the kept rows.
WHOLE_TABLE_WINDOW_OK = {"ranking_preview"}


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("module,name", REPORTS, ids=[f"{m.__name__.split('.')[-1]}.{n}" for m, n in REPORTS])
def test_report_plan(spark, module, name):
    plan = physical_plan(getattr(module, name)(spark, scale_folder("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name not in WHOLE_TABLE_WINDOW_OK:
        assert not re.search(r"Window \[.*\], \[\], \[", plan), plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark):
    plan = physical_plan(bronze.fetch_load_lag(spark, scale_folder("sf0.001")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "country" not in schema and "value" not in schema
    assert "IsNotNull(_batch_id)" in plan


def test_hot_key_is_reduced_before_the_shuffle(spark):
    """One key holds a third of the rows (made-up rows); it is combined per map task."""
    import datetime as dt

    from panelflow.operators.versions import latest_per_key

    ddl = ("country_code string, country_name string, countryiso3code string, indicator_code string, "
           "indicator_name string, year int, gdp_value double, _batch_id string, _ingestion_timestamp string, "
           "ingestion_timestamp timestamp")
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        code = "HOT" if hot else f"C{i % 97}"
        year = 2000 if hot else 2000 + i % 20
        stamp = f"2024-01-{1 + i % 28:02d}T00:00:00+00:00"
        rows.append((code, "n", "iso", "I1", "ind", year, float(i), f"b{i % 50:02d}", stamp,
                     dt.datetime(2024, 2, 1) + dt.timedelta(seconds=i)))
    df = spark.createDataFrame(rows, ddl).repartition(8)
    picked = latest_per_key(df)
    plan = physical_plan(picked)
    assert "partial_max" in plan and plan.index("partial_max") > plan.index("Exchange")

    def order(r):
        return (r[8], r[7], r[9], r[6], r[1], r[2], r[4], r[8])

    best = {}
    for r in rows:
        k = (r[0], r[3], r[5])
        if k not in best or order(r) > order(best[k]):
            best[k] = r
    got = {(r.country_code, r.indicator_code, r.year): r.gdp_value for r in picked.collect()}
    assert got == {k: v[6] for k, v in best.items()}


def test_copies_of_one_row_reach_the_growth_window_once(spark):
    """A row copied a thousand times (made-up rows) gives exact growth for every copy."""
    import datetime as dt

    from panelflow.operators.analytics import yearly_growth

    ddl = ("country_code string, country_name string, countryiso3code string, indicator_code string, "
           "indicator_name string, year int, gdp_value double, _batch_id string, _ingestion_timestamp string, "
           "ingestion_timestamp timestamp")
    at = dt.datetime(2024, 1, 1)
    base = [("AA", "n", "iso", "I1", "ind", y, float(v), "b", "2024-01-01T00:00:00+00:00", at)
            for y, v in ((2018, 10), (2019, 20), (2021, 40))]
    hot = [("AA", "n", "iso", "I1", "ind", 2020, 30.0, "b", "2024-01-01T00:00:00+00:00", at)] * 1000
    growth = yearly_growth(spark.createDataFrame(base + hot, ddl).repartition(8))
    plan = physical_plan(growth)
    assert plan.index("Window") < plan.index("partial_count")
    rows = sorted((r.year, r.prev_year_gdp) for r in growth.collect())
    expected = [(2018, None), (2019, 10.0), (2020, 20.0)] + [(2020, 30.0)] * 999 + [(2021, 30.0)]
    assert rows == sorted(expected, key=lambda t: (t[0], -1 if t[1] is None else t[1]))
