"""Approximate statistics within their stated error bounds, against exact counts."""

from __future__ import annotations


import pytest

from panelflow.plans import bronze, gold
from tests.conftest import duck, scale_folder

EXACT_KEYS_SQL = bronze.CLEAN_ROWS_SQL.replace("SELECT * FROM clean", """
SELECT _batch_id, count(DISTINCT (country_code, indicator_code, year)) AS exact_keys, count(*) AS row_count
FROM clean WHERE _batch_id IS NOT NULL GROUP BY _batch_id
""")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_keys_per_fetch_within_bounds(spark, scale):
    folder = scale_folder(scale)
    got = {r._batch_id: (r.approx_keys, r.row_count)
           for r in bronze.approx_distinct_keys_per_fetch(spark, folder).collect()}
    exact = {b: (k, n) for b, k, n in duck(folder).sql(EXACT_KEYS_SQL).fetchall()}
    assert got.keys() == exact.keys()
    errors = []
    for b, (k, n) in exact.items():
        approx, rows = got[b]
        assert rows == n
        if k <= 100:
            assert approx == k
        errors.append(abs(approx - k) / k)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_value_quantiles_within_rank_bounds(spark, scale):
    folder = scale_folder(scale)
    con = duck(folder)
    con.execute(f"CREATE TABLE v AS SELECT indicator_code, year, gdp_value FROM ({gold.CLEAN_SILVER_SQL}) "
                "WHERE gdp_value IS NOT NULL")
    for r in gold.approx_value_quantiles(spark, folder).collect():
        values = sorted(x for (x,) in con.execute(
            "SELECT gdp_value FROM v WHERE indicator_code = ? AND year = ?", [r.indicator_code, r.year]).fetchall())
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            positions = [i + 1 for i, x in enumerate(values) if x == got]
            assert positions, "the estimate must be a value of the group"
            best = min(abs(p - q * r.n) for p in positions)
            assert best <= 0.01 * r.n + 1


