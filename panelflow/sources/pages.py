"""The paged indicator API: requesting pages until every fetch is complete, and unpacking responses.

A response body is a JSON array ``[metadata, records]``.  The metadata says how many pages its
fetch has, so what is still due follows from the responses at hand: a request plan is a DataFrame,
and so are the answers to it.  Rounds of requests go on until nothing is due or every page that is
has failed often enough; no list of fetches or pages reaches the driver.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.json_text import json_element_array, strict_json
from panelflow.functions.parse import variant_kind
from panelflow.operators.joins import join_few
from panelflow.sinks.tables import append_table

# Pages are requested in executor Python workers; ship this module's code with them, so the
# package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Numeric JSON types a VARIANT can hold.
NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")

RESPONSE_SCHEMA = ("fetch_id string, request_url string, page int, per_page int, requested_at timestamp, "
                   "http_status int, body string")


def indicator_of(url: Column) -> Column:
    """The indicator code: the URL path segment after ``/indicator/``."""
    return F.regexp_extract(url, r"/indicator/([^/?#]+)", 1)


def unpack(pages: DataFrame) -> DataFrame:
    """Parse response bodies: ``usable`` marks a 200 with a ``[metadata, records]`` array.

    Adds ``pages_announced``, ``total_announced``, ``records`` (array of VARIANT) and
    ``indicator_code``.  A records element that is JSON null, a missing one, an error
    message instead of the array, and text that is not one JSON value all make the page unusable.
    """
    v = F.col("v")
    # One element through a generator: no filter moves below it, so each body is parsed once.
    parsed = pages.select(*pages.columns, F.explode(F.array(F.struct(strict_json("body").alias("v")))).alias("_body"))
    unpacked = parsed.select(*pages.columns, "_body.v").select(
        *pages.columns,
        indicator_of(F.col("request_url")).alias("indicator_code"),
        F.try_variant_get(v, "$[0].pages", "int").alias("pages_announced"),
        F.try_variant_get(v, "$[0].total", "bigint").alias("total_announced"),
        F.try_variant_get(v, "$[1]", "array<variant>").alias("records"))
    usable = (F.col("http_status") == 200) & F.col("records").isNotNull()
    return unpacked.withColumn("usable", F.coalesce(usable, F.lit(False)))


def counted_pages(pages: DataFrame) -> DataFrame:
    """One usable response per (fetch, page), unpacked: the earliest request, then the lowest id.

    Only responses to pages received more than once are compared with each other; a count finds
    those pages without looking at bodies, and the bodies of all others stay where they are.
    """
    again = pages.groupBy("fetch_id", "page").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    repeated = unpack(join_few(pages, again, ["fetch_id", "page"], "left_semi")).where("usable")
    order = Window.partitionBy("fetch_id", "page").orderBy("requested_at", "response_id")
    spare = repeated.select("response_id", F.row_number().over(order).alias("n")).where("n > 1").select("response_id")
    return unpack(join_few(pages, spare, ["response_id"], "left_anti")).where("usable")


def with_fetch_time(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """``pages`` with ``fetched_at``, the earliest request of their fetch among all ``responses``."""
    return join_few(pages, responses.groupBy("fetch_id").agg(F.min("requested_at").alias("fetched_at")), ["fetch_id"])


def record_columns(r: Column) -> list[Column]:
    """The columns of a page record, given as a VARIANT."""
    value = F.try_variant_get(r, "$.value", "variant")
    kind = variant_kind(value)

    def member(path: str) -> Column:
        return F.try_variant_get(r, path, "string")

    return [
        member("$.country.id").alias("country_id"),
        member("$.country.value").alias("country_value"),
        member("$.countryiso3code").alias("countryiso3code"),
        member("$.indicator.id").alias("indicator_id"),
        member("$.indicator.value").alias("indicator_value"),
        member("$.date").alias("date"),
        F.when(kind.isin(*NUMERIC_KINDS) | kind.startswith("DECIMAL"), F.try_variant_get(value, "$", "double"))
        .alias("value"),
        F.when(kind == "STRING", F.try_variant_get(value, "$", "string")).alias("value_text"),
        member("$.decimal").alias("decimal"),
    ]


def explode_records(pages: DataFrame) -> DataFrame:
    """Records of the counted pages, numbered from 1 within their page, with fetch time."""
    recs = with_fetch_time(counted_pages(pages), pages).select(
        "fetch_id", "page", "indicator_code", "fetched_at", F.posexplode("records").alias("pos", "r"))
    return recs.select("fetch_id", "page", (F.col("pos") + 1).cast("int").alias("record_no"), "indicator_code",
                       "fetched_at", *record_columns(F.col("r")))


def record_texts(pages: DataFrame) -> DataFrame:
    """Records of the counted pages as compact JSON texts: every member they came with, in its
    order, with numbers as they were written."""
    recs = with_fetch_time(counted_pages(pages).drop("records"), pages).select(
        "fetch_id", "page", "indicator_code", "fetched_at", F.posexplode(json_element_array("body", 1)).alias("pos", "record"))
    return recs.withColumn("record_no", (F.col("pos") + 1).cast("int")).drop("pos")


def fetch_audit(pages: DataFrame) -> DataFrame:
    """Per fetch: pages and records announced versus usable and received.

    A fetch is complete when every announced page is usable and the records received
    add up to the announced total; a missing records list with a positive total, a
    failed page and a fetch that stopped early all leave it incomplete.  Bodies are
    parsed once: a per-page aggregate keeps only numbers, and a per-fetch aggregate
    (with the small set of usable page numbers) finishes the audit.
    """
    unpacked = unpack(pages)
    usable = F.col("usable")
    first_usable = F.min(F.struct((~usable).alias("bad"), "requested_at", "response_id",
                                  F.size("records").alias("n")))
    per_page = unpacked.groupBy("fetch_id", "page").agg(
        F.max("indicator_code").alias("indicator_code"),
        F.max(usable.cast("int")).alias("ok"),
        first_usable.alias("_first"),
        F.max(F.when(usable, F.col("pages_announced"))).alias("pages"),
        F.max(F.when(usable, F.col("total_announced"))).alias("total"),
    )
    ok = F.col("ok") == 1
    audit = per_page.groupBy("fetch_id").agg(
        F.max("indicator_code").alias("indicator_code"),
        F.max("pages").alias("pages_expected"),
        F.count(F.when(ok, 1)).cast("int").alias("pages_usable"),
        F.count(F.when(~ok, 1)).cast("int").alias("pages_failed"),
        F.max("total").alias("records_expected"),
        F.sum(F.when(ok, F.col("_first.n")).otherwise(F.lit(0))).cast("long").alias("records_received"),
        F.collect_set(F.when(ok, F.col("page"))).alias("_usable_pages"),
    )
    expected = F.col("pages_expected")
    covered = F.size(F.filter("_usable_pages", lambda p: (p >= 1) & (p <= expected)))
    complete = expected.isNotNull() & (covered == expected) & (F.col("records_received") == F.col("records_expected"))
    return audit.select("fetch_id", "indicator_code", "pages_expected", "pages_usable", "pages_failed",
                        "records_expected", "records_received", F.coalesce(complete, F.lit(False)).alias("complete"))


def retry_duplicates(pages: DataFrame) -> DataFrame:
    """Pages of a fetch received more than once, and whether the repeated responses agree.

    Retried pages are found first from a per-page count, which moves no bodies; only the
    responses of those pages are then compared, so response bodies are never shuffled
    for the many pages received once.
    """
    retried = (pages.groupBy("fetch_id", "page").agg(F.count(F.lit(1)).alias("responses"))
               .filter(F.col("responses") > 1))
    repeated = pages.join(retried.select("fetch_id", "page"), ["fetch_id", "page"], "left_semi")
    bodies = repeated.groupBy("fetch_id", "page").agg(
        (F.countDistinct("body") + F.max(F.col("body").isNull().cast("int"))).alias("distinct_bodies"),
        F.array_sort(F.collect_set("http_status")).alias("statuses"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )
    return retried.join(bodies, ["fetch_id", "page"]).select(
        "fetch_id", "page", "responses", "distinct_bodies", "statuses", "first_at", "last_at")


def page_results(pages: DataFrame) -> DataFrame:
    """Per (fetch, page) requested: responses, whether one is usable, and what its metadata says."""
    unpacked = unpack(pages)
    usable = F.col("usable")
    return unpacked.groupBy("fetch_id", "page").agg(
        F.min("request_url").alias("request_url"), F.min("per_page").alias("per_page"),
        F.count(F.lit(1)).alias("responses"), F.bool_or(usable).alias("ok"),
        F.max(F.when(usable, F.col("pages_announced"))).alias("pages"),
        F.bool_or((F.col("http_status") == 200) & (F.col("total_announced") == 0)).alias("empty"))


def due_requests(pages: DataFrame) -> DataFrame:
    """The requests still needed to complete every fetch of ``pages``.

    A page is due if its fetch announces it and no response to it is usable, be it that all
    failed or that it was never requested.  A fetch that has not told its number of pages needs
    page 1, unless it said that it holds no records.  ``failed_responses`` counts the responses
    to that page so far.
    """
    results = page_results(pages)
    fetches = results.groupBy("fetch_id").agg(
        F.max("pages").alias("pages"), F.coalesce(F.bool_or("empty"), F.lit(False)).alias("empty"),
        F.min("request_url").alias("request_url"), F.min("per_page").alias("per_page"))
    known = F.col("pages").isNotNull()
    announced = fetches.where((known & (F.col("pages") > 0)) | (~known & ~F.col("empty"))).select(
        "fetch_id", "request_url", "per_page", (~known).alias("unknown"),
        F.explode(F.sequence(F.lit(1), F.coalesce("pages", F.lit(1)))).alias("page"))
    asked = results.select("fetch_id", "page", "responses", "ok")
    due = announced.join(asked, ["fetch_id", "page"], "left").where(F.col("unknown") | ~F.coalesce("ok", F.lit(False)))
    url, number = F.col("request_url"), F.col("page").cast("string")
    with_page = F.when(url.rlike("[?&]page="), F.regexp_replace(url, F.lit("([?&]page=)[^&#]*"), F.concat(F.lit("$1"), number))) \
        .otherwise(F.concat(url, F.when(F.contains(url, F.lit("?")), "&page=").otherwise("?page="), number))
    return due.select("fetch_id", "page", "per_page", with_page.alias("request_url"),
                      F.coalesce("responses", F.lit(0)).alias("failed_responses"))


# Answers a DataFrame of requests with one of responses (``RESPONSE_SCHEMA``).
Source = Callable[[DataFrame], DataFrame]


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url``; HTTP errors are returned as their status and body, not raised."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def http_source(timeout: float = 30.0, get: Callable[[str, float], tuple[int, str]] = http_get,
                connections: int = 64) -> Source:
    """A source that requests pages over HTTP from the executors, over so many tasks.

    A request without an answer becomes a response with status 599.
    """
    def respond(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                at = dt.datetime.now(dt.timezone.utc)
                try:
                    status, body = get(r.request_url, timeout)
                except OSError as err:
                    status, body = 599, f"request failed: {err}"
                yield pd.DataFrame([(r.fetch_id, r.request_url, r.page, r.per_page, at, status, body)],
                                   columns=[c.split()[0] for c in RESPONSE_SCHEMA.split(", ")])

    return lambda requests: (requests.select("fetch_id", "request_url", "page", "per_page")
                             .repartition(connections).mapInPandas(respond, RESPONSE_SCHEMA))


def first_requests(fetches: DataFrame, base: str, per_page: int = 1000) -> DataFrame:
    """Requests for page 1 of each of ``fetches`` (``fetch_id``, ``indicator_code``)."""
    query = urllib.parse.urlencode({"format": "json", "per_page": per_page, "page": 1})
    url = F.concat(F.lit(f"{base.rstrip('/')}/indicator/"), F.col("indicator_code"), F.lit(f"?{query}"))
    return fetches.select("fetch_id", url.alias("request_url"), F.lit(1).alias("page"), F.lit(per_page).alias("per_page"),
                          F.lit(0).cast("long").alias("failed_responses"))


class IncompleteFetch(RuntimeError):
    """Pages are still missing after the last attempt."""


def fetch_pages(requests: DataFrame, responses: str, source: Source, attempts: int = 3,
                incomplete: str = "raise") -> tuple[DataFrame, DataFrame]:
    """Request pages in rounds until every fetch is complete, keeping all responses at ``responses``.

    A failed page is requested up to ``attempts`` times, page 1 included.  Responses are written
    before any other use, so nothing is requested again to compute a result, and a run that
    stopped goes on with what its table lacks.  If pages still fail, ``incomplete="raise"`` raises
    :class:`IncompleteFetch`, and ``"report"`` goes on.  Returns the responses of complete
    fetches, and the fetches given up with their failing pages.
    """
    spark = requests.sparkSession

    def ask(some: DataFrame) -> None:
        got = source(some)
        rid = F.xxhash64("fetch_id", "request_url", "requested_at").alias("response_id")
        append_table(got.select(rid, *got.columns), responses)

    ask(requests)
    while True:
        all_responses = spark.read.parquet(responses)
        due = due_requests(all_responses)
        again = due.where(F.col("failed_responses") < attempts)
        if again.isEmpty():
            break
        ask(again)
    given_up = due.groupBy("fetch_id").agg(F.array_sort(F.collect_list("page")).alias("failing_pages"))
    if incomplete == "raise" and (some := given_up.take(3)):
        raise IncompleteFetch(f"{given_up.count()} fetches stay incomplete, such as "
                              + ", ".join(f"{r.fetch_id} (pages {r.failing_pages[:5]})" for r in some))
    return join_few(all_responses, given_up.select("fetch_id"), ["fetch_id"], "left_anti"), given_up
