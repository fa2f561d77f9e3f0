"""Sources and sinks: the paged API, landing files, stamps and catalog tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import urllib.parse

import pytest

from panelflow.operators.clean import stamp_load
from panelflow.sinks.tables import ensure_typed_table
from panelflow.sources.pages import (
    IncompleteFetch, due_requests, explode_records, fetch_audit, fetch_pages, first_requests, http_source)
from panelflow.sources.tables import read_table


def made_up_api(calls: str, failing: dict[tuple[str, int], int]):
    """A stand-in for the paged API (made up for the test): 3 pages of 2 records per indicator, except
    indicator 'SHORT', which has 1 page.  Every call leaves a file; ``failing`` says how often a page fails."""
    def get(url: str, timeout: float):
        page = int(urllib.parse.parse_qs(urllib.parse.urlparse(url).query)["page"][0])
        indicator = url.split("/indicator/")[1].split("?")[0]
        before = [x for x in os.listdir(calls) if x.startswith(f"{indicator}-{page}-")]
        open(os.path.join(calls, f"{indicator}-{page}-{len(before)}"), "w").close()
        if len(before) < failing.get((indicator, page), 0):
            raise OSError("no answer")
        pages = 1 if indicator == "SHORT" else 3
        recs = [{"country": {"id": f"C{page}{i}", "value": "Name"}, "countryiso3code": "CCC",
                 "indicator": {"id": indicator, "value": "Made up"}, "date": "2020", "value": 1.5 * i,
                 "decimal": 0} for i in range(2)]
        return 200, json.dumps([{"page": page, "pages": pages, "total": 2 * pages}, recs])
    return get


@pytest.fixture
def fetch(spark, tmp_path):
    """Fetch three made-up indicators from a source that fails as told."""
    calls = tmp_path / "calls"
    calls.mkdir()
    fetches = spark.createDataFrame([("f1", "IND"), ("f2", "SHORT"), ("f3", "BAD")], "fetch_id string, indicator_code string")

    def run(failing, **options):
        source = http_source(get=made_up_api(str(calls), failing), connections=2)
        done, given_up = fetch_pages(first_requests(fetches, "http://api.invalid/v2", per_page=2), f"{tmp_path}/raw", source, **options)
        return done, given_up, sorted(os.listdir(calls))
    return run


def test_every_announced_page_is_fetched_once(fetch):
    done, given_up, calls = fetch({})
    assert done.count() == 7 == len(calls) and given_up.count() == 0
    records = explode_records(done).collect()
    assert len(records) == 14 and {r.decimal for r in records} == {"0"}
    assert {r.complete for r in fetch_audit(done).collect()} == {True}


def test_failed_pages_are_requested_again(fetch):
    done, given_up, calls = fetch({("IND", 1): 1, ("IND", 3): 2, ("SHORT", 1): 2})
    assert given_up.count() == 0 and {r.complete for r in fetch_audit(done).collect()} == {True}
    assert len(calls) == 7 + 5


def test_a_fetch_that_stays_incomplete(fetch):
    always = {("BAD", 2): 99, ("BAD", 3): 99}
    with pytest.raises(IncompleteFetch, match=r"f3 \(pages \[2, 3\]\)"):
        fetch(always)
    done, given_up, calls = fetch(always, incomplete="report")
    assert {r.fetch_id for r in done.collect()} == {"f1", "f2"}
    assert [tuple(r) for r in given_up.collect()] == [("f3", [2, 3])]


def test_due_requests(spark):
    """Made-up responses: a page that failed, one never requested, a fetch without records, one that told nothing."""
    def page(fetch, page, body, status=200):
        return (fetch, f"http://api.invalid/indicator/I?page={page}&per_page=5", page, 5, status, body)

    meta = lambda pages, total: json.dumps([{"pages": pages, "total": total}, [{}] if total else None])
    rows = [page("a", 1, meta(3, 11)), page("a", 2, "<html>", 503), page("a", 2, meta(3, 11) + " junk"),
            page("b", 1, meta(0, 0)), page("c", 1, "<html>", 500), page("d", 2, meta(2, 6)), page("e", 1, meta(1, 1))]
    pages = spark.createDataFrame(rows, "fetch_id string, request_url string, page int, per_page int, http_status int, body string")
    due = due_requests(pages).orderBy("fetch_id", "page").collect()
    assert [(r.fetch_id, r.page, r.failed_responses) for r in due] == [("a", 2, 2), ("a", 3, 0), ("c", 1, 1), ("d", 1, 0)]
    assert all(r.request_url == f"http://api.invalid/indicator/I?page={r.page}&per_page=5" for r in due)


def test_load_stamp(spark):
    row = stamp_load(spark.range(1), "feed").first()
    assert row.source == "feed" and row.ingestion_timestamp is not None


def test_typed_table_created_once_and_kept(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="panelflow-ddl-"), "log")
    ddl = "table_name STRING, last_refreshed_at TIMESTAMP, silver_max_last_updated TIMESTAMP"
    ensure_typed_table(spark, "fixture_gold.refresh_log", ddl, path)
    spark.sql("INSERT INTO fixture_gold.refresh_log VALUES ('gold.t', TIMESTAMP'2024-01-01', NULL)")
    ensure_typed_table(spark, "fixture_gold.refresh_log", ddl, path)
    assert spark.table("fixture_gold.refresh_log").count() == 1
    assert read_table(spark, path).count() == 1
