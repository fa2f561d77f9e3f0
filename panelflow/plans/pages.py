"""Reports and the landing job over raw API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.functions.json_text import json_fields, strict_json, with_text_member
from panelflow.functions.parse import iso_instant
from panelflow.session import run_dir
from panelflow.sinks.tables import replace_table
from panelflow.sources.landing import land_lines, read_record_lines
from panelflow.sources.pages import (
    Source, due_requests, explode_records, fetch_audit, fetch_pages, record_columns, record_texts, retry_duplicates)
from panelflow.sources.tables import read_input

# Stamps put on every landed record: the source tag of the API.
SOURCE_TAG = "indicator_feed_api"


def api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The raw API responses of ``folder``, one row per page request."""
    return read_input(spark, folder, "api_pages")


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every counted page: usable, and the first response of its page."""
    return explode_records(api_pages(spark, folder))


# What landing adds to a record.
STAMPS = ("_ingestion_timestamp", "_source", "_indicator", "_batch_id", "_page", "_record_no")


def landing_lines(records: DataFrame, source: str = SOURCE_TAG) -> DataFrame:
    """Whole page records as JSON lines, each with the stamps of its fetch before its own members.

    Every member a record came with is kept as it was written, explicit nulls included; only
    ``decimal`` always lands, as text or null.
    """
    stamps = F.struct(
        F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx").alias("_ingestion_timestamp"),
        F.lit(source).alias("_source"), F.col("indicator_code").alias("_indicator"), F.col("fetch_id").alias("_batch_id"),
        F.col("page").alias("_page"), F.col("record_no").alias("_record_no"))
    own = with_text_member(F.when(F.startswith("record", F.lit("{")), F.col("record")).otherwise("{}"), "decimal")
    line = F.concat(F.rtrim(F.to_json(stamps, {"ignoreNullFields": "false"}), F.lit("}")), F.lit(","), F.substring(own, 2, 2**31 - 1))
    return records.select("fetch_id", "page", "record_no", line.alias("line"))


def landed_records(spark: SparkSession, landing: str) -> DataFrame:
    """The page records of a landing folder, read back from its files."""
    parsed = read_record_lines(spark, landing).select(strict_json("line").alias("r"))

    def stamp(name: str, kind: str = "string") -> Column:
        return F.try_variant_get(F.col("r"), f"$.{name}", kind)

    return parsed.select(
        stamp("_batch_id").alias("fetch_id"), stamp("_page", "int").alias("page"), stamp("_record_no", "int").alias("record_no"),
        stamp("_indicator").alias("indicator_code"), iso_instant(stamp("_ingestion_timestamp")).alias("fetched_at"),
        *record_columns(F.col("r")))


def landed_fields(spark: SparkSession, landing: str) -> DataFrame:
    """Every top-level field of every landed record: its text or its number, or neither for a JSON null."""
    fields = read_record_lines(spark, landing).select(json_fields("line").alias("f"))

    def stamp(name: str) -> Column:
        return F.col("f")[name]

    return fields.select(
        stamp("_batch_id")["text"].alias("fetch_id"), stamp("_page")["number"].cast("int").alias("page"),
        stamp("_record_no")["number"].cast("int").alias("record_no"), F.explode("f").alias("field", "v"),
    ).where(~F.col("field").isin(*STAMPS)).select(
        "fetch_id", "page", "record_no", "field", F.col("v.text").alias("text_value"),
        F.col("v.number").cast("double").alias("number_value"))


def ingest_pages(spark: SparkSession, pages: DataFrame, landing: str, incomplete: str | None = None) -> DataFrame:
    """Land the records of ``pages`` as JSON Lines, one file per fetch, and read them back.

    With ``incomplete``, fetches that lack pages or records are reported in a table there.
    """
    land_lines(landing_lines(record_texts(pages)), landing, by="fetch_id", order=("page", "record_no"))
    if incomplete:
        replace_table(fetch_audit(pages).where(~F.col("complete")), incomplete)
    return landed_records(spark, landing)


def fetch_and_land(spark: SparkSession, requests: DataFrame, source: Source, root: str, attempts: int = 3,
                   incomplete: str = "raise") -> DataFrame:
    """Fetch every page that ``requests`` lead to, and land the records of complete fetches under ``root``.

    Nothing of a fetch that stays incomplete lands; it is listed with its failing pages in the
    table ``given_up``, or ends the run (see :func:`panelflow.sources.pages.fetch_pages`).
    Returns the landed records.
    """
    complete, given_up = fetch_pages(requests, f"{root}/responses", source, attempts, incomplete)
    replace_table(given_up, f"{root}/given_up")
    return ingest_pages(spark, complete, f"{root}/landing")


def page_fetch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch: pages and records announced versus usable and received."""
    return fetch_audit(api_pages(spark, folder))


def page_retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Pages received more than once, and whether the repeated responses agree."""
    return retry_duplicates(api_pages(spark, folder))


def ingest_pages_to_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the records of every counted page as JSON Lines and return them as landed."""
    root = run_dir(spark, "ingest-pages")
    return ingest_pages(spark, api_pages(spark, folder), f"{root}/landing", f"{root}/incomplete_fetches")


def landed_records_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Land every page record whole and list the fields of what landed."""
    landing = f"{run_dir(spark, 'landed-records')}/landing"
    ingest_pages(spark, api_pages(spark, folder), landing)
    return landed_fields(spark, landing)


def unfinished_fetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The page requests still needed to complete every fetch."""
    return due_requests(api_pages(spark, folder)).select("fetch_id", "page", "request_url", "failed_responses")


# Reference SQL (DuckDB) for the page reports.

_USABLE_PAGES_SQL = """
WITH pages AS (
  SELECT p.*, regexp_extract(request_url, '/indicator/([^/?#]+)', 1) AS indicator_code,
         CASE WHEN json_valid(body) THEN body END AS j
  FROM api_pages p
), usable AS (
  SELECT *, row_number() OVER (PARTITION BY fetch_id, page ORDER BY requested_at, response_id) AS pick
  FROM pages
  WHERE http_status = 200 AND j IS NOT NULL AND json_type(j) = 'ARRAY' AND json_type(j, '$[1]') = 'ARRAY'
), counted AS (SELECT * FROM usable WHERE pick = 1)
"""

INGEST_PAGES_TO_LANDING_SQL = _USABLE_PAGES_SQL + """
, recs AS (
  SELECT c.fetch_id, c.page, c.indicator_code, r.rec, r.pos
  FROM counted c, LATERAL (
    SELECT unnest(CAST(json_extract(c.j, '$[1]') AS JSON[])) AS rec,
           generate_subscripts(CAST(json_extract(c.j, '$[1]') AS JSON[]), 1) AS pos
  ) r
)
SELECT r.fetch_id, r.page, CAST(r.pos AS INTEGER) AS record_no, r.indicator_code, f.fetched_at,
       json_extract_string(rec, '$.country.id') AS country_id,
       json_extract_string(rec, '$.country.value') AS country_value,
       json_extract_string(rec, '$.countryiso3code') AS countryiso3code,
       json_extract_string(rec, '$.indicator.id') AS indicator_id,
       json_extract_string(rec, '$.indicator.value') AS indicator_value,
       json_extract_string(rec, '$.date') AS date,
       CASE WHEN json_type(rec, '$.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(json_extract(rec, '$.value') AS DOUBLE) END AS value,
       CASE WHEN json_type(rec, '$.value') = 'VARCHAR' THEN json_extract_string(rec, '$.value') END AS value_text,
       json_extract_string(rec, '$.decimal') AS decimal
FROM recs r JOIN (SELECT fetch_id, min(requested_at) AS fetched_at FROM api_pages GROUP BY 1) f USING (fetch_id)
"""

PAGE_FETCH_AUDIT_SQL = _USABLE_PAGES_SQL + """
, per_page AS (
  SELECT fetch_id, page, coalesce(bool_or(http_status = 200 AND j IS NOT NULL AND json_type(j) = 'ARRAY'
                                          AND json_type(j, '$[1]') = 'ARRAY'), FALSE) AS ok
  FROM pages GROUP BY fetch_id, page
), meta AS (
  SELECT fetch_id, max(indicator_code) AS indicator_code,
         max(CAST(json_extract(j, '$[0].pages') AS INTEGER)) FILTER (WHERE pick IS NOT NULL) AS pages_expected,
         max(CAST(json_extract(j, '$[0].total') AS BIGINT)) FILTER (WHERE pick IS NOT NULL) AS records_expected
  FROM pages LEFT JOIN (SELECT response_id, pick FROM usable) u USING (response_id) GROUP BY fetch_id
), got AS (
  SELECT fetch_id, sum(json_array_length(j, '$[1]')) AS records_received FROM counted GROUP BY fetch_id
)
SELECT m.fetch_id, m.indicator_code, m.pages_expected,
       CAST(count(*) FILTER (WHERE ok) AS INTEGER) AS pages_usable,
       CAST(count(*) FILTER (WHERE NOT ok) AS INTEGER) AS pages_failed,
       m.records_expected, CAST(coalesce(g.records_received, 0) AS BIGINT) AS records_received,
       coalesce(m.pages_expected IS NOT NULL
         AND count(*) FILTER (WHERE ok AND page BETWEEN 1 AND m.pages_expected) = m.pages_expected
         AND coalesce(g.records_received, 0) = m.records_expected, FALSE) AS complete
FROM meta m JOIN per_page p USING (fetch_id) LEFT JOIN got g USING (fetch_id)
GROUP BY m.fetch_id, m.indicator_code, m.pages_expected, m.records_expected, g.records_received
"""

LANDED_RECORDS_ROUNDTRIP_SQL = _USABLE_PAGES_SQL + """
, recs AS (
  SELECT fetch_id, page, unnest(CAST(json_extract(j, '$[1]') AS JSON[])) AS rec,
         generate_subscripts(CAST(json_extract(j, '$[1]') AS JSON[]), 1) AS record_no
  FROM counted
), fields AS (
  SELECT *, json_type(rec, path) AS kind
  FROM (SELECT *, '$."' || field || '"' AS path
        FROM (SELECT *, unnest(list_distinct(list_append(json_keys(rec), 'decimal'))) AS field FROM recs))
)
SELECT fetch_id, page, CAST(record_no AS INTEGER) AS record_no, field,
       CASE WHEN kind = 'NULL' THEN NULL
            WHEN kind = 'VARCHAR' OR field = 'decimal' THEN json_extract_string(rec, path)
            WHEN kind IN ('OBJECT', 'ARRAY', 'BOOLEAN') THEN CAST(json_extract(rec, path) AS VARCHAR) END AS text_value,
       CASE WHEN field <> 'decimal' AND kind IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(json_extract(rec, path) AS DOUBLE) END AS number_value
FROM fields
"""

UNFINISHED_FETCH_REQUESTS_SQL = _USABLE_PAGES_SQL + """
, fetches AS (
  SELECT p.fetch_id, any_value(p.request_url) AS url,
         max(CAST(json_extract(p.j, '$[0].pages') AS INTEGER)) FILTER (WHERE u.pick IS NOT NULL) AS expected,
         coalesce(bool_or(p.http_status = 200 AND CAST(json_extract(p.j, '$[0].total') AS BIGINT) = 0), FALSE) AS empty
  FROM pages p LEFT JOIN usable u USING (response_id) GROUP BY p.fetch_id
), due AS (
  SELECT *, unnest(generate_series(1, coalesce(expected, 1))) AS page FROM fetches WHERE expected IS NOT NULL OR NOT empty
)
SELECT d.fetch_id, CAST(d.page AS INTEGER) AS page,
       regexp_replace(d.url, '([?&]page=)[0-9]+', '\\1' || d.page) AS request_url,
       (SELECT count(*) FROM api_pages a WHERE a.fetch_id = d.fetch_id AND a.page = d.page) AS failed_responses
FROM due d
WHERE expected IS NULL OR NOT EXISTS (SELECT 1 FROM counted c WHERE c.fetch_id = d.fetch_id AND c.page = d.page)
"""

PAGE_RETRY_DUPLICATES_SQL = """
SELECT fetch_id, page, count(*) AS responses,
       count(DISTINCT body) + max(CASE WHEN body IS NULL THEN 1 ELSE 0 END) AS distinct_bodies,
       list_sort(array_agg(DISTINCT http_status)) AS statuses, min(requested_at) AS first_at,
       max(requested_at) AS last_at
FROM api_pages GROUP BY fetch_id, page HAVING count(*) > 1
"""

