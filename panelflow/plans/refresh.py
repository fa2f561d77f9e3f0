"""Refresh tracking of the gold tables, and the gated and incremental rebuilds."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.operators.analytics import indicator_coverage, yearly_growth, yearly_ranking
from panelflow.operators import refresh as r
from panelflow.operators.joins import join_few
from panelflow.plans.catalog import stacked
from panelflow.plans.silver import clean_silver
from panelflow.schemas import (
    COVERAGE_TABLE,
    GOLD_ROW_SCHEMA,
    GOLD_RANKING_COLUMNS,
    GOLD_TARGETS,
    GROWTH_TABLE,
    LOG_TABLE,
    RANKING_TABLE,
    REFRESH_LOG_SCHEMA,
    REFRESH_REQUEST_SCHEMA,
    SERIES,
)
from panelflow.sinks.tables import append_table, register_table, replace_table
from panelflow.sources.tables import read_input, read_table, table_exists
from panelflow.streaming.silver import SilverTables, refine_silver


def _coverage(silver: DataFrame) -> DataFrame:
    return indicator_coverage(clean_silver(silver))


# How each gold table is built from silver.
BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    RANKING_TABLE: lambda silver: yearly_ranking(silver).select(*GOLD_RANKING_COLUMNS),
    GROWTH_TABLE: yearly_growth,
    COVERAGE_TABLE: _coverage,
}


def gold_path(gold_root: str, target: str) -> str:
    """Location of gold table ``target`` (``schema.table``) under ``gold_root``."""
    return f"{gold_root.rstrip('/')}/{target.split('.')[-1]}"


def silver_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly one row: the latest load time of any silver row, NULL when empty."""
    return r.high_water(read_input(spark, folder, "silver_obs"))


def last_refreshed_per_target(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged target: the largest mark it was built from and its latest rebuild."""
    return r.last_refreshed(read_input(spark, folder, "refresh_log"))


def refresh_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per derived table: silver's mark, the logged mark, and whether to rebuild."""
    return r.refresh_status(read_input(spark, folder, "silver_obs"), read_input(spark, folder, "refresh_log"))


def refresh_log_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh-log rows with a missing mark, a mark after the refresh, a mark going back,
    or an identical repeat."""
    return r.log_anomalies(read_input(spark, folder, "refresh_log"))


def touched_series(silver: DataFrame, log: DataFrame, target: str) -> DataFrame:
    """Series with silver rows loaded after ``target``'s largest logged mark.

    The mark is a scalar subquery; a target never logged counts every row as new.
    """
    mark = r.last_refreshed(log).filter(F.col("table_name") == target).select("last_mark").scalar()
    new = silver.filter(mark.isNull() | (F.col("ingestion_timestamp") > mark))
    return new.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("new_rows"),
        F.min("ingestion_timestamp").alias("first_new_load"),
    )


def series_touched_since_refresh(spark: SparkSession, folder: str, target: str = GROWTH_TABLE) -> DataFrame:
    """Series an incremental rebuild of ``target`` must redo."""
    return touched_series(read_input(spark, folder, "silver_obs"), read_input(spark, folder, "refresh_log"), target)


def request_forced_refresh(spark: SparkSession, requests_path: str, reason: str,
                           targets: Sequence[str] = GOLD_TARGETS) -> None:
    """Ask for ``targets`` to be rebuilt at the next refresh whatever their marks say."""
    append_table(r.request_rows(spark, reason, targets), requests_path)


def refresh_gold(spark: SparkSession, silver: DataFrame, log_path: str, gold_root: str, force: bool = False,
                 targets: Sequence[str] = GOLD_TARGETS, requests_path: str | None = None,
                 register: bool = False) -> DataFrame:
    """Rebuild each stale gold table in full, then log the silver mark it was built from.

    The silver mark is read once, before any rebuild, so a crash between a rebuild and
    its log entry costs only a repeated rebuild.  ``force`` rebuilds and logs every
    target, as does a request in ``requests_path`` newer than the target's last rebuild
    (left by a silver replay or re-clean); a missing target table is rebuilt even when
    fresh, without a log entry, as the log already holds a mark at least as new.  With
    ``register`` the gold tables and the log are also registered under their names
    (``gold.gdp_by_country_year``, ``gold.gold_refresh_log``, ...).  Returns the log rows
    appended.
    """
    mark = r.high_water_value(silver)
    log = read_table(spark, log_path, REFRESH_LOG_SCHEMA)
    requested = set()
    if requests_path is not None:
        requests = read_table(spark, requests_path, REFRESH_REQUEST_SCHEMA)
        requested = {row.table_name for row in r.pending_requests(requests, log).collect()}
    appended = []
    for target in targets:
        path = gold_path(gold_root, target)
        should, _ = r.needs_refresh(mark, log, target)
        should = should or target in requested
        if force or should or not table_exists(spark, path):
            replace_table(BUILDERS[target](silver), path)
        if force or should:
            at = dt.datetime.now(dt.timezone.utc)
            append_table(r.log_row(spark, target, mark, at), log_path)
            appended.append((target, at, mark))
    if register:
        for target in targets:
            if table_exists(spark, gold_path(gold_root, target)):
                register_table(spark, target, gold_path(gold_root, target))
        if table_exists(spark, log_path):
            register_table(spark, LOG_TABLE, log_path)
    written = spark.createDataFrame(appended, REFRESH_LOG_SCHEMA)
    keys = ["table_name", "last_refreshed_at"]
    return read_table(spark, log_path, REFRESH_LOG_SCHEMA).join(written.select(*keys), keys, "left_semi")


def gold_with_marks(spark: SparkSession, gold_root: str, written: DataFrame) -> DataFrame:
    """All rows of the gold tables in ``written`` (log rows), each with the silver mark logged there."""
    marks = written.select("table_name", "silver_max_last_updated")
    tables = {r["table_name"]: read_table(spark, gold_path(gold_root, r["table_name"])) for r in marks.collect()}
    return join_few(stacked(tables, GOLD_ROW_SCHEMA, "table_name"), marks, ["table_name"])


def rebuild_after_replay(spark: SparkSession, bronze: str, tables: SilverTables, log_path: str, gold_root: str) -> DataFrame:
    """Replay silver and quarantine from ``bronze``, then rebuild and log every gold table.

    ``tables`` must name a checkpoint that silver has never used.  The mark logged is that of the
    replayed silver, even if the log holds later ones from the silver before.  Returns the rows of
    the gold tables with that mark.
    """
    silver = refine_silver(spark, bronze, tables, replay=True)
    written = refresh_gold(spark, silver, log_path, gold_root, force=True)
    return gold_with_marks(spark, gold_root, written)


def refresh_growth_incrementally(spark: SparkSession, silver: DataFrame, log_path: str, gold_root: str) -> DataFrame:
    """Recompute growth only for series touched since the last logged mark.

    The touched series are recomputed from all their silver rows and swapped into the
    gold table, whose other series are kept; then the new silver mark is logged.
    Series keys match NULL to NULL.  Both marks are read as values first, so that the
    log entry written at the end cannot change which series the plan selects.
    Returns the replaced series as read back from the gold table.
    """
    path = gold_path(gold_root, GROWTH_TABLE)
    log = read_table(spark, log_path, REFRESH_LOG_SCHEMA)
    mark = r.high_water_value(silver)
    logged = log.filter(F.col("table_name") == GROWTH_TABLE).agg(F.max("silver_max_last_updated")).first()[0]
    since = F.lit(logged).cast("timestamp")
    new = silver.filter(since.isNull() | (F.col("ingestion_timestamp") > since))
    touched = new.select(*SERIES).distinct()

    def semi(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return df.join(touched, [df[c].eqNullSafe(touched[c]) for c in SERIES], how)

    redo = yearly_growth(semi(silver))
    staged = f"{gold_root.rstrip('/')}/_staged/{GROWTH_TABLE.split('.')[-1]}-{uuid.uuid4().hex[:12]}"
    if table_exists(spark, path):
        replace_table(semi(read_table(spark, path), "left_anti").unionByName(redo), staged)
    else:
        replace_table(yearly_growth(silver), staged)
    replace_table(read_table(spark, staged), path)
    append_table(r.log_row(spark, GROWTH_TABLE, mark), log_path)
    return semi(read_table(spark, path))


# Reference SQL (DuckDB) for the refresh reports.

SILVER_HIGH_WATER_SQL = "SELECT max(ingestion_timestamp) AS silver_mark FROM silver_obs"

LAST_REFRESHED_PER_TARGET_SQL = """
SELECT table_name, max(silver_max_last_updated) AS last_mark, max(last_refreshed_at) AS last_refreshed_at,
       count(*) AS log_rows
FROM refresh_log GROUP BY table_name
"""

REFRESH_STATUS_SQL = f"""
WITH targets AS (
  SELECT 'gold.gdp_by_country_year' AS table_name UNION SELECT 'gold.gdp_yoy_growth'
  UNION SELECT table_name FROM refresh_log
), marks AS ({LAST_REFRESHED_PER_TARGET_SQL})
SELECT t.table_name, (SELECT max(ingestion_timestamp) FROM silver_obs) AS silver_mark, m.last_mark AS logged_mark,
       CASE WHEN (SELECT max(ingestion_timestamp) FROM silver_obs) IS NULL THEN FALSE
            WHEN m.last_mark IS NULL THEN TRUE
            ELSE (SELECT max(ingestion_timestamp) FROM silver_obs) > m.last_mark END AS needs_refresh
FROM targets t LEFT JOIN marks m ON m.table_name = t.table_name
"""

REFRESH_LOG_ANOMALIES_SQL = """
SELECT table_name, last_refreshed_at, silver_max_last_updated, issues FROM (
  SELECT l.*, list_filter([
    CASE WHEN silver_max_last_updated IS NULL THEN 'null_mark' END,
    CASE WHEN silver_max_last_updated > last_refreshed_at THEN 'mark_after_refresh' END,
    CASE WHEN EXISTS (SELECT 1 FROM refresh_log o WHERE o.table_name = l.table_name
                      AND o.last_refreshed_at < l.last_refreshed_at
                      AND o.silver_max_last_updated > l.silver_max_last_updated) THEN 'mark_went_back' END,
    CASE WHEN (SELECT count(*) FROM refresh_log o WHERE o.table_name = l.table_name
               AND o.last_refreshed_at = l.last_refreshed_at
               AND o.silver_max_last_updated IS NOT DISTINCT FROM l.silver_max_last_updated) > 1
         THEN 'repeated' END
  ], lambda x: x IS NOT NULL) AS issues
  FROM refresh_log l
) WHERE len(issues) > 0
"""

SERIES_TOUCHED_SINCE_REFRESH_SQL = """
WITH mark AS (
  SELECT max(silver_max_last_updated) AS m FROM refresh_log WHERE table_name = 'gold.gdp_yoy_growth'
)
SELECT country_code, indicator_code, count(*) AS new_rows, min(ingestion_timestamp) AS first_new_load
FROM silver_obs, mark WHERE mark.m IS NULL OR ingestion_timestamp > mark.m
GROUP BY country_code, indicator_code
"""
