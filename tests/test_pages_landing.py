"""API-page and landing reports against their reference SQL."""

from __future__ import annotations

import pytest

from panelflow.plans import landing, pages
from tests.conftest import duck, scale_folder
from tests.frames import assert_same

CASES = [
    ("page_records", pages.page_records, pages.INGEST_PAGES_TO_LANDING_SQL),
    ("landed_records", pages.ingest_pages_to_landing, pages.INGEST_PAGES_TO_LANDING_SQL),
    ("landed_records_roundtrip", pages.landed_records_roundtrip, pages.LANDED_RECORDS_ROUNDTRIP_SQL),
    ("unfinished_fetch_requests", pages.unfinished_fetch_requests, pages.UNFINISHED_FETCH_REQUESTS_SQL),
    ("page_fetch_audit", pages.page_fetch_audit, pages.PAGE_FETCH_AUDIT_SQL),
    ("page_retry_duplicates", pages.page_retry_duplicates, pages.PAGE_RETRY_DUPLICATES_SQL),
    ("landing_inventory", landing.landing_inventory, landing.LANDING_INVENTORY_SQL),
    ("landing_schema_discovery", landing.landing_schema_discovery, landing.LANDING_SCHEMA_DISCOVERY_SQL),
    ("duplicate_landing_files", landing.duplicate_landing_files, landing.DUPLICATE_LANDING_FILES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, scale, name, plan, sql):
    folder = scale_folder(scale)
    assert_same(plan(spark, folder), duck(folder), sql)
