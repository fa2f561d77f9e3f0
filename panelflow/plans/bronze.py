"""Reports over the raw bronze table: quality, catalogs, audits and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.functions.order import version_order
from panelflow.functions.parse import iso_instant, json_members
from panelflow.operators.clean import BAD_VALUE, BAD_YEAR, OK, clean_rows, flag_quality, flatten_records
from panelflow.schemas import KEY, QUARANTINE_COLUMNS, SILVER_COLUMNS
from panelflow.sources.tables import read_input


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The raw bronze table of ``folder``."""
    return read_input(spark, folder, "bronze_records")


def _maybe(df: DataFrame, name: str):
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def flatten_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Every intact bronze row as the ten typed, trimmed silver columns."""
    b = bronze(spark, folder)
    return flatten_records(b.filter(F.col("_corrupt_record").isNull()))


def quality_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze row, flattened, with the first quality rule it breaks."""
    return flag_quality(bronze(spark, folder)).select(*SILVER_COLUMNS, "dq_flag")


def clean_rows_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows that pass the quality rules, flattened and trimmed."""
    return clean_rows(bronze(spark, folder))


def silver_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows that fail a quality rule, with the flag and the offending raw text."""
    flagged = flag_quality(bronze(spark, folder))
    return flagged.filter(F.col("dq_flag") != OK).select(*QUARANTINE_COLUMNS)


def quality_summary_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per fetch batch and quality flag, with the load-time range."""
    flagged = flag_quality(bronze(spark, folder))
    return flagged.groupBy(F.col("_batch_id").alias("batch_id"), "dq_flag").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("ingestion_timestamp").alias("first_loaded"),
        F.max("ingestion_timestamp").alias("last_loaded"),
    )


def bad_value_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw texts that failed to parse as a year or a value, with frequencies."""
    flagged = flag_quality(bronze(spark, folder), carry=("_batch_id",))
    bad = flagged.filter(F.col("dq_flag").isin(BAD_YEAR, BAD_VALUE)).select(
        F.when(F.col("dq_flag") == BAD_YEAR, F.lit("date")).otherwise(F.lit("value")).alias("field"),
        F.when(F.col("dq_flag") == BAD_YEAR, F.col("raw_date")).otherwise(F.col("raw_value")).alias("raw_text"),
        F.col("bronze__batch_id").alias("_batch_id"),
    )
    return bad.groupBy("field", "raw_text").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("_batch_id").alias("batches"),
    )


def indicator_tag_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose requested indicator stamp differs from the indicator the record names."""
    b = bronze(spark, folder).filter(F.col("_corrupt_record").isNull())
    tagged = b.select(
        F.trim(F.col("_indicator")).alias("tag"),
        F.trim(json_members("indicator").getField("id")).alias("own"),
        F.trim(F.col("_batch_id")).alias("batch_id"),
    )
    differ = tagged.filter(~F.col("tag").eqNullSafe(F.col("own")))
    return differ.groupBy("tag", "own", "batch_id").agg(F.count(F.lit(1)).alias("row_count"))


def country_name_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Country codes seen with more than one name or ISO3 code in clean rows."""
    clean = clean_rows(bronze(spark, folder))
    per_code = clean.groupBy("country_code").agg(
        F.array_sort(F.collect_set("country_name")).alias("names"),
        F.array_sort(F.collect_set("countryiso3code")).alias("iso3_codes"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return per_code.filter((F.size("names") > 1) | (F.size("iso3_codes") > 1))


def country_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw country ids that differ only by surrounding spaces or letter case."""
    ids = bronze(spark, folder).select(json_members("country").getField("id").alias("raw_id")) \
        .filter(F.col("raw_id").isNotNull())
    grouped = ids.groupBy(F.upper(F.trim(F.col("raw_id"))).alias("normal_id")).agg(
        F.array_sort(F.collect_set("raw_id")).alias("variants"),
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct(F.trim(F.col("raw_id"))).alias("_trimmed"),
    )
    return grouped.filter(F.size("variants") > 1).select(
        "normal_id", "variants", "row_count", (F.col("_trimmed") > 1).alias("splits_key"))


def indicator_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every indicator in clean rows: current name, coverage and number of fetches."""
    clean = clean_rows(bronze(spark, folder))
    agg = clean.groupBy("indicator_code").agg(
        F.max(F.struct(version_order().alias("o"), F.col("indicator_name").alias("name"))).alias("_newest"),
        F.countDistinct("country_code").alias("countries"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.countDistinct("_batch_id").alias("fetches"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return agg.select("indicator_code", F.col("_newest.name").alias("indicator_name"), "countries",
                      "min_year", "max_year", "fetches", "row_count")


def country_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every country id in clean rows: current name and ISO3 code, and coverage."""
    clean = clean_rows(bronze(spark, folder))
    newest = F.struct(version_order().alias("o"), F.col("country_name").alias("name"),
                      F.col("countryiso3code").alias("iso3"))
    agg = clean.groupBy("country_code").agg(
        F.max(newest).alias("_newest"),
        F.countDistinct("indicator_code").alias("indicators"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return agg.select("country_code", F.col("_newest.name").alias("country_name"),
                      F.col("_newest.iso3").alias("countryiso3code"), "indicators", "min_year", "max_year",
                      "row_count")


def bronze_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, fetches, corrupt rows and rows with the later-added field, per load."""
    b = bronze(spark, folder)
    return b.groupBy("ingestion_timestamp").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("_corrupt_record").alias("corrupt_rows"),
        F.countDistinct("_batch_id").alias("batches"),
        F.count(_maybe(b, "note")).alias("new_field_rows"),
    )


def bronze_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of bronze rows equal in every column, NULL equal to NULL, with group size."""
    b = bronze(spark, folder)
    return b.groupBy(*b.columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def bronze_reloaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Source records loaded more than once, at different load times."""
    b = bronze(spark, folder).filter(F.col("_corrupt_record").isNull())
    record = [c for c in b.columns if c not in ("ingestion_timestamp", "source")]
    groups = b.groupBy(*record).agg(
        F.countDistinct("ingestion_timestamp").alias("loads"),
        F.min("ingestion_timestamp").alias("first_loaded"),
        F.max("ingestion_timestamp").alias("last_loaded"),
    )
    return groups.filter(F.col("loads") > 1).select(
        "_batch_id", "country", "indicator", "date", "loads", "first_loaded", "last_loaded")


def bronze_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fill, distinct values, longest text and first load with a value, per bronze column.

    Columns are unpivoted to ``(column, value)`` pairs and reduced in two combinable
    aggregations: per distinct value, then per column.  A value held by every row is
    reduced on the map side, so no task sees a column whole.
    """
    b = bronze(spark, folder)
    text = {f.name for f in b.schema.fields if f.dataType.simpleString() == "string"}
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 F.lit(c in text).alias("is_text"))
        for c in b.columns
    ])
    cells = b.select(F.explode(pairs).alias("p"), "ingestion_timestamp").select("p.*", "ingestion_timestamp")
    per_value = cells.groupBy("column_name", "value", "is_text").agg(
        F.count(F.lit(1)).alias("n"), F.min("ingestion_timestamp").alias("first"))
    profile = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(F.lit(0))).cast("long").alias("non_null"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(F.col("is_text"), F.char_length("value"))).cast("int").alias("max_chars"),
        F.min(F.when(F.col("value").isNotNull(), F.col("first"))).alias("first_loaded"),
    )
    return profile


def fetch_load_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How long each fetch took to reach bronze, and over how many loads."""
    b = bronze(spark, folder).filter(F.col("_batch_id").isNotNull())
    agg = b.groupBy("_batch_id").agg(
        F.min(iso_instant(F.trim(F.col("_ingestion_timestamp")))).alias("fetched_at"),
        F.min("ingestion_timestamp").alias("first_loaded"),
        F.max("ingestion_timestamp").alias("last_loaded"),
        F.countDistinct("ingestion_timestamp").alias("loads"),
    )
    lag = F.floor((F.unix_micros("first_loaded") - F.unix_micros("fetched_at")) / F.lit(1_000_000)).cast("long")
    return agg.select("_batch_id", "fetched_at", "first_loaded", "last_loaded",
                      F.when(F.col("fetched_at").isNotNull(), lag).alias("lag_seconds"), "loads")


def approx_distinct_keys_per_fetch(spark: SparkSession, folder: str, lg_nom_entries: int = 14) -> DataFrame:
    """Distinct observation keys per fetch, estimated with a theta sketch.

    The sketch is exact until it holds ``2**lg_nom_entries`` keys and mergeable across
    partitions, so each fetch costs a fixed-size state however many rows it has.
    """
    clean = clean_rows(bronze(spark, folder)).filter(F.col("_batch_id").isNotNull())
    key = F.concat_ws("\u001f", *[F.col(k).cast("string") for k in KEY])
    agg = clean.groupBy("_batch_id").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(key, lg_nom_entries)).alias("approx_keys"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return agg.select("_batch_id", F.col("approx_keys").cast("long"), "row_count")


def approx_heavy_countries(spark: SparkSession, folder: str, min_share: float = 0.05) -> DataFrame:
    """Country ids holding at least ``min_share`` of the bronze rows that name one.

    Counting per id combines on the map side, so even an id holding a third of all rows
    costs one partial count per task; the total enters as a scalar subquery.
    """
    ids = bronze(spark, folder).select(F.trim(json_members("country").getField("id")).alias("country_id")) \
        .filter(F.col("country_id").isNotNull())
    counts = ids.groupBy("country_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.agg(F.sum("est_rows")).scalar()
    return counts.select("country_id", "est_rows", (F.col("est_rows") / total).alias("est_share")) \
        .filter(F.col("est_share") >= min_share)


# Reference SQL (DuckDB, over views named after the tables) stating what each report
# returns; the test suite compares the Spark plans with it.

# Bronze rows flattened, trimmed and flagged, as CTEs ``flat``, ``flagged`` and ``clean``.
FLAGGED_BRONZE_SQL = """
WITH src AS (
  SELECT b.*,
         CASE WHEN json_valid(country) THEN country END AS _cj,
         CASE WHEN json_valid(indicator) THEN indicator END AS _ij
  FROM bronze_records b
), flat AS (
  SELECT
    CASE WHEN _corrupt_record IS NULL THEN trim(json_extract_string(_cj, '$.id'), ' ') END AS country_code,
    CASE WHEN _corrupt_record IS NULL THEN trim(json_extract_string(_cj, '$.value'), ' ') END AS country_name,
    CASE WHEN _corrupt_record IS NULL THEN trim(countryiso3code, ' ') END AS countryiso3code,
    CASE WHEN _corrupt_record IS NULL
         THEN trim(coalesce(_indicator, json_extract_string(_ij, '$.id')), ' ') END AS indicator_code,
    CASE WHEN _corrupt_record IS NULL THEN trim(json_extract_string(_ij, '$.value'), ' ') END AS indicator_name,
    CASE WHEN _corrupt_record IS NULL AND regexp_full_match(trim(date, ' '), '[+-]?[0-9]+')
         THEN try_cast(trim(date, ' ') AS INTEGER) END AS year,
    CASE WHEN _corrupt_record IS NULL
          AND regexp_full_match(trim(value, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(try_cast(trim(value, ' ') AS DOUBLE))
         THEN try_cast(trim(value, ' ') AS DOUBLE) END AS gdp_value,
    CASE WHEN _corrupt_record IS NULL THEN trim(_batch_id, ' ') END AS _batch_id,
    CASE WHEN _corrupt_record IS NULL THEN trim(_ingestion_timestamp, ' ') END AS _ingestion_timestamp,
    ingestion_timestamp,
    date AS raw_date, value AS raw_value, _corrupt_record AS raw_record, _batch_id AS bronze_batch_id
  FROM src
), flagged AS (
  SELECT *,
    CASE
      WHEN raw_record IS NOT NULL THEN 'corrupt_record'
      WHEN raw_date IS NOT NULL AND year IS NULL THEN 'bad_year'
      WHEN country_code IS NULL OR country_code = '' OR indicator_code IS NULL OR indicator_code = ''
           OR year IS NULL THEN 'missing_key'
      WHEN raw_value IS NOT NULL AND gdp_value IS NULL THEN 'bad_value'
      ELSE 'ok'
    END AS dq_flag
  FROM flat
), clean AS (
  SELECT country_code, country_name, countryiso3code, indicator_code, indicator_name, year, gdp_value,
         _batch_id, _ingestion_timestamp, ingestion_timestamp
  FROM flagged WHERE dq_flag = 'ok'
)
"""

SILVER_COLUMNS_SQL = ("country_code, country_name, countryiso3code, indicator_code, indicator_name, year, "
                      "gdp_value, _batch_id, _ingestion_timestamp, ingestion_timestamp")


def version_order_sql(alias: str = "", newest_first: bool = True) -> str:
    """The version order as an SQL ORDER BY list; the fetch stamp text settles what the
    order leaves tied."""
    p = f"{alias}." if alias else ""
    d = "DESC NULLS LAST" if newest_first else "ASC NULLS FIRST"
    cols = [f"try_cast({p}_ingestion_timestamp AS TIMESTAMPTZ)", f"{p}_batch_id", f"{p}ingestion_timestamp",
            f"{p}gdp_value", f"{p}country_name", f"{p}countryiso3code", f"{p}indicator_name",
            f"{p}_ingestion_timestamp"]
    return ", ".join(f"{c} {d}" for c in cols)


VERSION_ORDER_DESC_SQL = version_order_sql()
VERSION_ORDER_ASC_SQL = version_order_sql(newest_first=False)

QUALITY_FLAGS_SQL = FLAGGED_BRONZE_SQL + f"SELECT {SILVER_COLUMNS_SQL}, dq_flag FROM flagged"

CLEAN_ROWS_SQL = FLAGGED_BRONZE_SQL + "SELECT * FROM clean"

FLATTEN_BRONZE_SQL = FLAGGED_BRONZE_SQL + f"SELECT {SILVER_COLUMNS_SQL} FROM flat WHERE raw_record IS NULL"

SILVER_QUARANTINE_SQL = FLAGGED_BRONZE_SQL + (
    f"SELECT {SILVER_COLUMNS_SQL}, dq_flag, raw_date, raw_value, raw_record FROM flagged WHERE dq_flag <> 'ok'")

QUALITY_SUMMARY_PER_BATCH_SQL = FLAGGED_BRONZE_SQL + """
SELECT _batch_id AS batch_id, dq_flag, count(*) AS row_count,
       min(ingestion_timestamp) AS first_loaded, max(ingestion_timestamp) AS last_loaded
FROM flagged GROUP BY _batch_id, dq_flag
"""

BAD_VALUE_TEXTS_SQL = FLAGGED_BRONZE_SQL + """
SELECT CASE WHEN dq_flag = 'bad_year' THEN 'date' ELSE 'value' END AS field,
       CASE WHEN dq_flag = 'bad_year' THEN raw_date ELSE raw_value END AS raw_text,
       count(*) AS row_count, count(DISTINCT bronze_batch_id) AS batches
FROM flagged WHERE dq_flag IN ('bad_year', 'bad_value') GROUP BY 1, 2
"""

INDICATOR_TAG_MISMATCH_SQL = """
SELECT tag, own, batch_id, count(*) AS row_count FROM (
  SELECT trim(_indicator, ' ') AS tag,
         trim(json_extract_string(CASE WHEN json_valid(indicator) THEN indicator END, '$.id'), ' ') AS own,
         trim(_batch_id, ' ') AS batch_id
  FROM bronze_records WHERE _corrupt_record IS NULL
) WHERE tag IS DISTINCT FROM own GROUP BY tag, own, batch_id
"""

COUNTRY_NAME_DRIFT_SQL = FLAGGED_BRONZE_SQL + """
SELECT country_code,
       coalesce(list_sort(array_agg(DISTINCT country_name) FILTER (WHERE country_name IS NOT NULL)), []) AS names,
       coalesce(list_sort(array_agg(DISTINCT countryiso3code) FILTER (WHERE countryiso3code IS NOT NULL)), [])
         AS iso3_codes,
       count(*) AS row_count
FROM clean GROUP BY country_code
HAVING count(DISTINCT country_name) > 1 OR count(DISTINCT countryiso3code) > 1
"""

COUNTRY_ID_VARIANTS_SQL = """
WITH ids AS (
  SELECT json_extract_string(CASE WHEN json_valid(country) THEN country END, '$.id') AS raw_id
  FROM bronze_records
)
SELECT upper(trim(raw_id, ' ')) AS normal_id, list_sort(array_agg(DISTINCT raw_id)) AS variants,
       count(*) AS row_count, count(DISTINCT trim(raw_id, ' ')) > 1 AS splits_key
FROM ids WHERE raw_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT raw_id) > 1
"""

INDICATOR_CATALOG_SQL = FLAGGED_BRONZE_SQL + f"""
, named AS (
  SELECT indicator_code, indicator_name,
         row_number() OVER (PARTITION BY indicator_code ORDER BY {VERSION_ORDER_DESC_SQL}) AS rn
  FROM clean
)
SELECT c.indicator_code, n.indicator_name, count(DISTINCT c.country_code) AS countries,
       min(c.year) AS min_year, max(c.year) AS max_year, count(DISTINCT c._batch_id) AS fetches,
       count(*) AS row_count
FROM clean c JOIN named n ON n.indicator_code = c.indicator_code AND n.rn = 1
GROUP BY c.indicator_code, n.indicator_name
"""

COUNTRY_CATALOG_SQL = FLAGGED_BRONZE_SQL + f"""
, named AS (
  SELECT country_code, country_name, countryiso3code,
         row_number() OVER (PARTITION BY country_code ORDER BY {VERSION_ORDER_DESC_SQL}) AS rn
  FROM clean
)
SELECT c.country_code, n.country_name, n.countryiso3code, count(DISTINCT c.indicator_code) AS indicators,
       min(c.year) AS min_year, max(c.year) AS max_year, count(*) AS row_count
FROM clean c JOIN named n ON n.country_code = c.country_code AND n.rn = 1
GROUP BY c.country_code, n.country_name, n.countryiso3code
"""

BRONZE_LOAD_AUDIT_SQL = """
SELECT ingestion_timestamp, count(*) AS row_count, count(_corrupt_record) AS corrupt_rows,
       count(DISTINCT _batch_id) AS batches, count(note) AS new_field_rows
FROM bronze_records GROUP BY ingestion_timestamp
"""

BRONZE_EXACT_DUPLICATES_SQL = """
SELECT country, countryiso3code, date, decimal, indicator, note, obs_status, unit, value, _batch_id,
       _indicator, _ingestion_timestamp, _source, _corrupt_record, ingestion_timestamp, source, count(*) AS copies
FROM bronze_records GROUP BY ALL HAVING count(*) > 1
"""

BRONZE_RELOADED_ROWS_SQL = """
SELECT _batch_id, country, indicator, date, count(DISTINCT ingestion_timestamp) AS loads,
       min(ingestion_timestamp) AS first_loaded, max(ingestion_timestamp) AS last_loaded
FROM bronze_records WHERE _corrupt_record IS NULL
GROUP BY country, countryiso3code, date, decimal, indicator, note, obs_status, unit, value, _batch_id,
         _indicator, _ingestion_timestamp, _source, _corrupt_record
HAVING count(DISTINCT ingestion_timestamp) > 1
"""

# Bronze columns as the feed lays them out, for the profile's reference SQL.
_PROFILED = ("country", "countryiso3code", "date", "decimal", "indicator", "note", "obs_status", "unit", "value",
             "_batch_id", "_indicator", "_ingestion_timestamp", "_source", "_corrupt_record",
             "ingestion_timestamp", "source")
BRONZE_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(DISTINCT {c}) AS distinct_values, "
    + ("CAST(NULL AS INTEGER)" if c == "ingestion_timestamp" else f"CAST(max(length({c})) AS INTEGER)")
    + f" AS max_chars, min(CASE WHEN {c} IS NOT NULL THEN ingestion_timestamp END) AS first_loaded "
    f"FROM bronze_records"
    for c in _PROFILED
)

FETCH_LOAD_LAG_SQL = """
SELECT _batch_id, fetched_at, first_loaded, last_loaded,
       CASE WHEN fetched_at IS NOT NULL
            THEN CAST(floor((epoch_us(first_loaded) - epoch_us(fetched_at)) / 1000000.0) AS BIGINT) END
         AS lag_seconds,
       loads
FROM (
  SELECT _batch_id, min(try_cast(trim(_ingestion_timestamp, ' ') AS TIMESTAMPTZ)) AS fetched_at,
         min(ingestion_timestamp) AS first_loaded, max(ingestion_timestamp) AS last_loaded,
         count(DISTINCT ingestion_timestamp) AS loads
  FROM bronze_records WHERE _batch_id IS NOT NULL GROUP BY _batch_id
)
"""

APPROX_HEAVY_COUNTRIES_SQL = """
WITH ids AS (
  SELECT trim(json_extract_string(CASE WHEN json_valid(country) THEN country END, '$.id'), ' ') AS country_id
  FROM bronze_records
), counts AS (
  SELECT country_id, count(*) AS est_rows FROM ids WHERE country_id IS NOT NULL GROUP BY 1
)
SELECT country_id, est_rows, est_rows / (SELECT sum(est_rows) FROM counts) AS est_share
FROM counts WHERE est_rows / (SELECT sum(est_rows) FROM counts) >= 0.05
"""
