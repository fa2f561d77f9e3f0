"""Version history of observations: snapshots, revisions, late loads and merges.

A *fetch version* of a key is the first row, by the version order, that one fetch
(``_batch_id``) delivered for it.  Versions are found with one combinable aggregate per
(key, fetch); only then do per-key windows order them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelflow.functions.order import version_order
from panelflow.functions.parse import iso_instant
from panelflow.operators.clean import clean_rows
from panelflow.operators.versions import first_per_group, latest_per_key
from panelflow.plans.bronze import (
    FLAGGED_BRONZE_SQL,
    SILVER_COLUMNS_SQL,
    VERSION_ORDER_ASC_SQL,
    VERSION_ORDER_DESC_SQL,
    version_order_sql,
)
from panelflow.plans.silver import CLEAN_SILVER_SQL, NEWEST_BRONZE_VERSIONS_SQL, reclean, silver_obs
from panelflow.schemas import KEY, SILVER_COLUMNS
from panelflow.sources.tables import read_input


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_rows(read_input(spark, folder, "bronze_records"))


def fetch_versions(clean: DataFrame) -> DataFrame:
    """One row per (key, fetch): its first row by the version order, plus its ``version``
    struct, its smallest load time ``loaded_at`` and smallest fetch stamp text."""
    group = (*KEY, "_batch_id")
    rest = [c for c in SILVER_COLUMNS if c not in group]
    packed = F.struct(version_order().alias("o"), F.struct(*[F.col(c) for c in rest]).alias("r"))
    agg = clean.groupBy(*group).agg(
        F.max(packed).alias("_pick"),
        F.min("ingestion_timestamp").alias("loaded_at"),
        F.min("_ingestion_timestamp").alias("first_stamp"),
    )
    return agg.select(*[F.col(c) if c in group else F.col(f"_pick.r.{c}").alias(c) for c in SILVER_COLUMNS],
                      F.col("_pick.o").alias("version"), "loaded_at", "first_stamp")


def latest_per_key_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The newest clean version of each observation key."""
    return latest_per_key(_clean(spark, folder))


def as_of_snapshot(spark: SparkSession, folder: str, as_of: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Silver as it stood at load time ``as_of``, rebuilt from bronze history."""
    cutoff = F.to_timestamp(F.lit(as_of))
    return latest_per_key(_clean(spark, folder).filter(F.col("ingestion_timestamp") <= cutoff))


def _oldest_first(versions: DataFrame) -> Window:
    return Window.partitionBy(*KEY).orderBy(F.col("version").asc())


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each fetch that changed an observation's value, from its first fetch on."""
    versions = fetch_versions(_clean(spark, folder))
    w = _oldest_first(versions)
    seq = versions.select(
        *KEY, "_batch_id", "_ingestion_timestamp", "version", "gdp_value",
        F.lag("gdp_value").over(w).alias("old_value"),
        F.row_number().over(w).alias("_n"),
    )
    changed = seq.filter((F.col("_n") == 1) | ~F.col("gdp_value").eqNullSafe(F.col("old_value")))
    change = (F.when(F.col("_n") == 1, F.lit("initial"))
              .when(F.col("gdp_value").isNull(), F.lit("set_null"))
              .when(F.col("old_value").isNull(), F.lit("filled"))
              .otherwise(F.lit("revised")))
    numbered = changed.withColumn("revision_no", F.row_number().over(_oldest_first(changed)).cast("int"))
    return numbered.select(*KEY, "revision_no", "_batch_id", "_ingestion_timestamp",
                           F.when(F.col("_n") > 1, F.col("old_value")).alias("old_value"),
                           F.col("gdp_value").alias("new_value"), change.alias("change"))


def fetch_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch: keys it brought new, changed, or repeated unchanged."""
    versions = fetch_versions(_clean(spark, folder))
    w = _oldest_first(versions)
    seq = versions.select("_batch_id", "gdp_value", "first_stamp",
                          F.lag("gdp_value").over(w).alias("_prev"), F.row_number().over(w).alias("_n"))
    new = F.col("_n") == 1
    changed = ~new & ~F.col("gdp_value").eqNullSafe(F.col("_prev"))
    return seq.groupBy("_batch_id").agg(
        F.min("first_stamp").alias("fetched_at"),
        F.count(F.when(new, 1)).alias("new_keys"),
        F.count(F.when(changed, 1)).alias("changed_keys"),
        F.count(F.when(~new & ~changed, 1)).alias("unchanged_keys"),
    )


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch versions loaded after a newer fetch of the same key was already loaded.

    A running maximum of the version order over strictly earlier load times gives the
    newest version already loaded; a version is late when that one's fetch is newer.
    """
    versions = fetch_versions(_clean(spark, folder))
    earlier = (Window.partitionBy(*KEY).orderBy(F.unix_micros("loaded_at"))
               .rangeBetween(Window.unboundedPreceding, -1))
    newest = F.max(F.struct(F.col("version").alias("o"), F.col("_batch_id").alias("b"),
                            F.col("_ingestion_timestamp").alias("t"))).over(earlier)
    scored = versions.withColumn("_newest", newest)
    late = scored.filter(F.col("version.fetched_at").isNotNull()
                         & (F.col("_newest.o.fetched_at") > F.col("version.fetched_at")))
    return late.select(*KEY, "_batch_id", "_ingestion_timestamp", "loaded_at",
                       F.col("_newest.b").alias("newer_batch_id"), F.col("_newest.t").alias("newer_fetched_at"))


def conflicting_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys one fetch delivered more than once with different values."""
    clean = _clean(spark, folder)
    agg = clean.groupBy(*KEY, "_batch_id").agg(
        F.array_sort(F.collect_set("gdp_value")).alias("_values"),
        F.count(F.lit(1)).alias("row_count"),
        F.count("gdp_value").alias("_valued"),
        F.max(F.struct(version_order().alias("o"), F.col("gdp_value").alias("v"))).alias("_kept"),
    )
    has_null = F.col("row_count") > F.col("_valued")
    values = F.when(has_null, F.concat(F.array(F.lit(None).cast("double")), F.col("_values"))) \
        .otherwise(F.col("_values"))
    return agg.select(*KEY, "_batch_id", values.alias("values"), "row_count", F.col("_kept.v").alias("kept_value")) \
        .filter(F.size("values") > 1)


def load_order_merge_unguarded(spark: SparkSession, folder: str) -> DataFrame:
    """Silver as merging bronze loads in load order leaves it: the last load wins.

    Sequential unguarded merges keep, per key, the first version of the latest load that
    held the key, so one grouped maximum over (load time, version order) computes it.
    """
    order = F.struct(F.col("ingestion_timestamp").alias("loaded"), version_order().alias("v"))
    return first_per_group(_clean(spark, folder), KEY, order, SILVER_COLUMNS)


def merge_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys where unguarded merges in load order end on an older fetch than the newest.

    Both sides are one grouped maximum per key over the same clean rows, so the join is
    on two key-partitioned results of equal size.
    """
    clean = _clean(spark, folder)
    newest = latest_per_key(clean).select(
        *KEY, F.col("_batch_id").alias("newest_batch_id"), F.col("_ingestion_timestamp").alias("newest_fetched_at"),
        F.col("gdp_value").alias("newest_value"))
    order = F.struct(F.col("ingestion_timestamp").alias("loaded"), version_order().alias("v"))
    merged = first_per_group(clean, KEY, order, SILVER_COLUMNS).select(
        *KEY, F.col("_batch_id").alias("merged_batch_id"), F.col("_ingestion_timestamp").alias("merged_fetched_at"),
        F.col("gdp_value").alias("merged_value"), F.col("ingestion_timestamp").alias("merged_loaded_at"))
    both = newest.join(merged, list(KEY))
    differs = (~F.col("newest_batch_id").eqNullSafe(F.col("merged_batch_id"))
               | ~F.col("newest_fetched_at").eqNullSafe(F.col("merged_fetched_at"))
               | ~F.col("newest_value").eqNullSafe(F.col("merged_value")))
    return both.filter(differs).select(
        *KEY, "newest_batch_id", "newest_fetched_at", "newest_value", "merged_batch_id", "merged_fetched_at",
        "merged_value", "merged_loaded_at",
        (F.col("newest_value").eqNullSafe(F.col("merged_value"))).alias("same_value"))


def load_versions(clean: DataFrame, *more: Column) -> DataFrame:
    """One row per (key, load): the load's first clean row for the key by version order.

    ``more`` are further aggregates over the load's rows.
    """
    group = (*KEY, "ingestion_timestamp")
    rest = [c for c in SILVER_COLUMNS if c not in group]
    packed = F.struct(version_order().alias("o"), F.struct(*[F.col(c) for c in rest]).alias("r"))
    agg = clean.groupBy(*group).agg(F.max(packed).alias("_pick"), *more)
    return agg.select(*[F.col(c) if c in group else F.col(f"_pick.r.{c}").alias(c) for c in SILVER_COLUMNS],
                      *agg.columns[len(group) + 1:])


def change_feed(loads: DataFrame, held: str | None = None, again: str | None = None) -> DataFrame:
    """Inserts and value changes from applying loads in load order with the fetch guard.

    Under the guard "replace when the source fetch is not older", the row held after a
    load is the version with the greatest (fetch instant, load time) so far, an unknown
    instant lowest.  A running maximum over the key's loads therefore replays the
    sequence of merges; a load emits a row when its version is the one held afterwards
    and its value differs from the one held before.  Rows flagged by the boolean column
    ``held`` are the rows a key already holds: they seed the sequence and are never
    emitted themselves.  Rows flagged by ``again`` replace what was emitted for their load
    before; without a change they are emitted with NULL as their ``change``.
    """
    rank = F.struct(F.col("_at").alias("at"), F.col("ingestion_timestamp").alias("loaded"),
                    F.col("gdp_value").alias("value"))
    by_load = Window.partitionBy(*KEY).orderBy("ingestion_timestamp")
    held_after = F.max(rank).over(by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    held_before = F.max(rank).over(by_load.rowsBetween(Window.unboundedPreceding, -1))
    seq = loads.withColumn("_at", iso_instant(F.col("_ingestion_timestamp"))) \
        .withColumn("_after", held_after).withColumn("_before", held_before)
    won = F.col("_after.loaded") == F.col("ingestion_timestamp")
    insert = F.col("_before").isNull()
    update = ~insert & ~F.col("gdp_value").eqNullSafe(F.col("_before.value"))
    keep = won & (insert | update)
    if held is not None:
        keep = keep & ~F.col(held)
    emitted = seq.withColumn("_keep", F.coalesce(keep, F.lit(False)))
    emitted = emitted.filter(F.col("_keep") if again is None else F.col("_keep") | F.col(again))
    return emitted.select(
        *KEY, F.col("ingestion_timestamp").alias("loaded_at"),
        F.when(F.col("_keep"), F.when(insert, F.lit("insert")).otherwise(F.lit("update"))).alias("change"),
        F.col("_before.value").alias("old_value"), F.col("gdp_value").alias("new_value"), "_batch_id")


def streaming_change_feed_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed computed over all of bronze at once."""
    return change_feed(load_versions(_clean(spark, folder)))


def bronze_silver_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Keys where stored silver differs from the newest clean bronze versions."""
    left = latest_per_key(_clean(spark, folder)).select(
        *KEY, F.col("gdp_value").alias("bronze_value"), F.col("_batch_id").alias("_b_batch"))
    right = reclean(silver_obs(spark, folder)).filter(
        F.col("country_code").isNotNull() & F.col("indicator_code").isNotNull() & F.col("year").isNotNull()
    ).select(*KEY, F.col("gdp_value").alias("silver_value"), F.col("_batch_id").alias("_s_batch"),
             F.lit(True).alias("_in_silver"))
    left = left.withColumn("_in_bronze", F.lit(True))
    both = left.join(right, list(KEY), "full")
    status = (F.when(F.col("_in_silver").isNull(), F.lit("missing_in_silver"))
              .when(F.col("_in_bronze").isNull(), F.lit("extra_in_silver"))
              .when(~F.col("bronze_value").eqNullSafe(F.col("silver_value"))
                    | ~F.col("_b_batch").eqNullSafe(F.col("_s_batch")), F.lit("value_differs")))
    return both.select(*KEY, status.alias("status"), "bronze_value", "silver_value") \
        .filter(F.col("status").isNotNull())




# Reference SQL (DuckDB) for the history reports.

LATEST_PER_KEY_SQL = NEWEST_BRONZE_VERSIONS_SQL + "SELECT * FROM newest"

AS_OF_SNAPSHOT_SQL = FLAGGED_BRONZE_SQL + f"""
SELECT {SILVER_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code, indicator_code, year
                               ORDER BY {VERSION_ORDER_DESC_SQL}) AS rn
  FROM clean WHERE ingestion_timestamp <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
) WHERE rn = 1
"""

# One row per (key, fetch): its first row by the version order, with its load time.
FETCH_VERSIONS_SQL = FLAGGED_BRONZE_SQL + f"""
, versions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code, indicator_code, year, _batch_id
                                 ORDER BY {VERSION_ORDER_DESC_SQL}) AS rn,
           min(ingestion_timestamp) OVER (PARTITION BY country_code, indicator_code, year, _batch_id) AS loaded_at
    FROM clean
  ) WHERE rn = 1
), ordered AS (
  SELECT *, lag(gdp_value) OVER k AS prev_value, row_number() OVER k AS n
  FROM versions WINDOW k AS (PARTITION BY country_code, indicator_code, year ORDER BY {VERSION_ORDER_ASC_SQL})
)
"""

REVISION_HISTORY_SQL = FETCH_VERSIONS_SQL + f"""
SELECT country_code, indicator_code, year,
       CAST(row_number() OVER (PARTITION BY country_code, indicator_code, year ORDER BY n) AS INTEGER)
         AS revision_no,
       _batch_id, _ingestion_timestamp, CASE WHEN n > 1 THEN prev_value END AS old_value, gdp_value AS new_value,
       CASE WHEN n = 1 THEN 'initial' WHEN gdp_value IS NULL THEN 'set_null'
            WHEN prev_value IS NULL THEN 'filled' ELSE 'revised' END AS change
FROM ordered WHERE n = 1 OR gdp_value IS DISTINCT FROM prev_value
"""

FETCH_CHANGE_SUMMARY_SQL = FETCH_VERSIONS_SQL + """
SELECT o._batch_id, f.fetched_at,
       count(*) FILTER (WHERE n = 1) AS new_keys,
       count(*) FILTER (WHERE n > 1 AND gdp_value IS DISTINCT FROM prev_value) AS changed_keys,
       count(*) FILTER (WHERE n > 1 AND gdp_value IS NOT DISTINCT FROM prev_value) AS unchanged_keys
FROM ordered o
JOIN (SELECT _batch_id, min(_ingestion_timestamp) AS fetched_at FROM clean GROUP BY _batch_id) f
  ON f._batch_id IS NOT DISTINCT FROM o._batch_id
GROUP BY o._batch_id, f.fetched_at
"""

LATE_ARRIVALS_SQL = FETCH_VERSIONS_SQL + f"""
, pairs AS (
  SELECT v.country_code, v.indicator_code, v.year, v._batch_id, v._ingestion_timestamp, v.loaded_at,
         e._batch_id AS newer_batch_id, e._ingestion_timestamp AS newer_fetched_at,
         try_cast(e._ingestion_timestamp AS TIMESTAMPTZ) AS e_at, try_cast(v._ingestion_timestamp AS TIMESTAMPTZ) AS v_at,
         row_number() OVER (PARTITION BY v.country_code, v.indicator_code, v.year, v._batch_id
                            ORDER BY {version_order_sql("e")}) AS pick
  FROM versions v JOIN versions e
    ON e.country_code = v.country_code AND e.indicator_code = v.indicator_code AND e.year = v.year
   AND e.loaded_at < v.loaded_at
)
SELECT country_code, indicator_code, year, _batch_id, _ingestion_timestamp, loaded_at, newer_batch_id,
       newer_fetched_at
FROM pairs WHERE pick = 1 AND v_at IS NOT NULL AND e_at > v_at
"""

CONFLICTING_VERSIONS_SQL = FLAGGED_BRONZE_SQL + f"""
, groups AS (
  SELECT country_code, indicator_code, year, _batch_id,
         coalesce(list_sort(array_agg(DISTINCT gdp_value) FILTER (WHERE gdp_value IS NOT NULL)), []) AS vals,
         count(*) AS row_count, count(*) > count(gdp_value) AS has_null
  FROM clean GROUP BY country_code, indicator_code, year, _batch_id
), kept AS (
  SELECT country_code, indicator_code, year, _batch_id, gdp_value AS kept_value FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code, indicator_code, year, _batch_id
                                 ORDER BY {VERSION_ORDER_DESC_SQL}) AS rn FROM clean
  ) WHERE rn = 1
)
SELECT g.country_code, g.indicator_code, g.year, g._batch_id,
       CASE WHEN has_null THEN list_prepend(CAST(NULL AS DOUBLE), vals) ELSE vals END AS "values",
       row_count, kept_value
FROM groups g JOIN kept k
  ON k.country_code = g.country_code AND k.indicator_code = g.indicator_code AND k.year = g.year
 AND k._batch_id IS NOT DISTINCT FROM g._batch_id
WHERE len(vals) + CASE WHEN has_null THEN 1 ELSE 0 END > 1
"""

LOAD_ORDER_MERGE_UNGUARDED_SQL = FLAGGED_BRONZE_SQL + f"""
SELECT {SILVER_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code, indicator_code, year
                               ORDER BY ingestion_timestamp DESC, {VERSION_ORDER_DESC_SQL}) AS rn
  FROM clean
) WHERE rn = 1
"""

# The change feed replayed merge by merge with a recursive query.
STREAMING_CHANGE_FEED_SQL = FLAGGED_BRONZE_SQL.replace("WITH src AS", "WITH RECURSIVE src AS", 1) + f"""
, loads AS (
  SELECT *, try_cast(_ingestion_timestamp AS TIMESTAMPTZ) AS fetch_at,
         row_number() OVER (PARTITION BY country_code, indicator_code, year ORDER BY ingestion_timestamp) AS k
  FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code, indicator_code, year, ingestion_timestamp
                                 ORDER BY {VERSION_ORDER_DESC_SQL}) AS rn FROM clean
  ) WHERE rn = 1
), steps AS (
  SELECT country_code, indicator_code, year, k, ingestion_timestamp AS loaded_at, 'insert' AS change,
         CAST(NULL AS DOUBLE) AS old_value, gdp_value AS new_value, _batch_id, TRUE AS emitted,
         fetch_at AS held_at, gdp_value AS held_value
  FROM loads WHERE k = 1
  UNION ALL
  SELECT l.country_code, l.indicator_code, l.year, l.k, l.ingestion_timestamp,
         'update', s.held_value, l.gdp_value, l._batch_id,
         (s.held_at IS NULL OR (l.fetch_at IS NOT NULL AND l.fetch_at >= s.held_at))
           AND l.gdp_value IS DISTINCT FROM s.held_value,
         CASE WHEN s.held_at IS NULL OR (l.fetch_at IS NOT NULL AND l.fetch_at >= s.held_at) THEN l.fetch_at ELSE s.held_at END,
         CASE WHEN s.held_at IS NULL OR (l.fetch_at IS NOT NULL AND l.fetch_at >= s.held_at) THEN l.gdp_value
              ELSE s.held_value END
  FROM steps s JOIN loads l
    ON l.country_code = s.country_code AND l.indicator_code = s.indicator_code AND l.year = s.year
   AND l.k = s.k + 1
)
SELECT country_code, indicator_code, year, loaded_at, change, old_value, new_value, _batch_id
FROM steps WHERE emitted
"""

BRONZE_SILVER_RECONCILE_SQL = NEWEST_BRONZE_VERSIONS_SQL + f"""
, s AS (SELECT * FROM ({CLEAN_SILVER_SQL}))
SELECT coalesce(b.country_code, s.country_code) AS country_code,
       coalesce(b.indicator_code, s.indicator_code) AS indicator_code, coalesce(b.year, s.year) AS year,
       CASE WHEN s.country_code IS NULL THEN 'missing_in_silver' WHEN b.country_code IS NULL THEN 'extra_in_silver'
            ELSE 'value_differs' END AS status,
       b.gdp_value AS bronze_value, s.gdp_value AS silver_value
FROM newest b FULL OUTER JOIN s
  ON b.country_code = s.country_code AND b.indicator_code = s.indicator_code AND b.year = s.year
WHERE s.country_code IS NULL OR b.country_code IS NULL
   OR b.gdp_value IS DISTINCT FROM s.gdp_value OR b._batch_id IS DISTINCT FROM s._batch_id
"""

MERGE_REGRESSIONS_SQL = f"""
WITH n AS ({LATEST_PER_KEY_SQL}), m AS ({LOAD_ORDER_MERGE_UNGUARDED_SQL})
SELECT n.country_code, n.indicator_code, n.year, n._batch_id AS newest_batch_id,
       n._ingestion_timestamp AS newest_fetched_at, n.gdp_value AS newest_value, m._batch_id AS merged_batch_id,
       m._ingestion_timestamp AS merged_fetched_at, m.gdp_value AS merged_value, m.ingestion_timestamp AS merged_loaded_at,
       n.gdp_value IS NOT DISTINCT FROM m.gdp_value AS same_value
FROM n JOIN m ON n.country_code = m.country_code AND n.indicator_code = m.indicator_code AND n.year = m.year
WHERE n._batch_id IS DISTINCT FROM m._batch_id OR n._ingestion_timestamp IS DISTINCT FROM m._ingestion_timestamp
   OR n.gdp_value IS DISTINCT FROM m.gdp_value
"""
