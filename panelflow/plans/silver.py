"""Jobs and audits over the keyed silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.operators.clean import clean_rows, conform, trim_strings
from panelflow.operators.merge import Guard, newer_fetch_guard, upsert
from panelflow.operators.versions import latest_per_key
from panelflow.plans.bronze import FLAGGED_BRONZE_SQL, SILVER_COLUMNS_SQL, VERSION_ORDER_DESC_SQL
from panelflow.operators.refresh import request_rows
from panelflow.schemas import KEY, SILVER_COLUMNS, SILVER_SCHEMA
from panelflow.session import run_dir
from panelflow.sinks.buckets import replace_all
from panelflow.sinks.tables import append_table, register_table
from panelflow.sources.tables import read_input, read_table, table_path


def silver_obs(spark: SparkSession, folder: str) -> DataFrame:
    """The stored silver table of ``folder``, as earlier merges left it."""
    return read_input(spark, folder, "silver_obs")


def reclean(silver: DataFrame) -> DataFrame:
    """Trim every text column, then keep the newest row per key.

    Keys that become equal after trimming are versions of one key; NULL key parts
    group together.  No row is dropped for NULL values.
    """
    return latest_per_key(trim_strings(silver))


def clean_silver(silver: DataFrame) -> DataFrame:
    """Re-cleaned silver rows whose key parts are all present: the input of the reports."""
    return reclean(silver).filter(F.col("country_code").isNotNull() & F.col("indicator_code").isNotNull()
                                  & F.col("year").isNotNull())


def trim_string_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Silver with leading and trailing spaces stripped from every text column."""
    return trim_strings(silver_obs(spark, folder))


def silver_reclean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean a stored silver table in place: trim, keep one newest row per key, replace the table."""
    root = run_dir(spark, "silver-reclean")
    name = f"{root.rsplit('/', 1)[-1].replace('-', '_')}.silver"
    register_table(spark, name, table_path(folder, "silver_obs"))
    return reclean_in_place(spark, name, f"{root}/silver", f"{root}/refresh_requests")


def reclean_in_place(spark: SparkSession, name: str, path: str, requests_path: str | None = None) -> DataFrame:
    """Replace table ``name`` with its re-cleaned rows, written to the new ``path``, and read it back.

    The table's entry moves to the finished rows in one step; its old data stays where it is.
    Gold tables built from the old rows are marked for a forced refresh at ``requests_path``.
    """
    spark.catalog.refreshTable(name)  # merges may have written to its files since it was last read
    stored = conform(spark.table(name))
    replace_all(reclean(stored), path, stored.count())
    register_table(spark, name, path)
    if requests_path:
        append_table(request_rows(spark, "silver re-clean"), requests_path)
    return spark.table(name).select(*SILVER_COLUMNS)


def silver_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows with padded text, missing key parts, or a key held more than once.

    Duplicate keys are counted with a combinable aggregate and joined back, so that a key
    held by a large share of rows is reduced on the map side and split by adaptive skew
    handling in the join rather than sorted in one window task.
    """
    s = silver_obs(spark, folder)
    text = [f.name for f in s.schema.fields if f.dataType.simpleString() == "string"]
    padded = None
    for c in text:
        differs = F.col(c) != F.trim(F.col(c))
        padded = differs if padded is None else (padded | differs)
    null_key = (F.col("country_code").isNull() | F.col("indicator_code").isNull() | F.col("year").isNull()
                | (F.trim(F.col("country_code")) == "") | (F.trim(F.col("indicator_code")) == ""))
    keyed = s.withColumn("_k_country", F.trim("country_code")).withColumn("_k_indicator", F.trim("indicator_code"))
    full = F.col("_k_country").isNotNull() & F.col("_k_indicator").isNotNull() & F.col("year").isNotNull()
    held = (keyed.filter(full).groupBy("_k_country", "_k_indicator", "year")
            .agg(F.count(F.lit(1)).alias("_held")).filter(F.col("_held") > 1))
    joined = keyed.join(held, ["_k_country", "_k_indicator", "year"], "left")
    issues = F.filter(F.array(
        F.when(F.coalesce(padded, F.lit(False)), F.lit("padded")),
        F.when(null_key, F.lit("null_key")),
        F.when(F.col("_held").isNotNull(), F.lit("duplicate_key")),
    ), lambda x: x.isNotNull())
    return joined.select(*s.columns, issues.alias("issues")).filter(F.size("issues") > 0)


def newest_bronze_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The newest clean version of every key in bronze."""
    return latest_per_key(clean_rows(read_input(spark, folder, "bronze_records")))


def merge_into(spark: SparkSession, target: DataFrame, source: DataFrame, out: str,
               guard: Guard | None = None) -> DataFrame:
    """Merge ``source`` into ``target`` by key, write the result to ``out`` and read it back.

    The source feeds three joins of the merge; it is kept for the write so that it is
    computed once (a lost block is recomputed from its lineage).
    """
    src = source.select(*SILVER_COLUMNS).persist()
    try:
        replace_all(upsert(target.select(*SILVER_COLUMNS), src, KEY, guard), out, target.count() + src.count())
    finally:
        src.unpersist()
    return read_table(spark, out, SILVER_SCHEMA).select(*SILVER_COLUMNS)


def keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the newest bronze versions into stored silver, matches updated unconditionally."""
    out = f"{run_dir(spark, 'keyed-upsert')}/silver"
    return merge_into(spark, silver_obs(spark, folder), newest_bronze_versions(spark, folder), out)


def upsert_newer_only(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the newest bronze versions into stored silver; an older fetch never wins."""
    out = f"{run_dir(spark, 'upsert-newer-only')}/silver"
    return merge_into(spark, silver_obs(spark, folder), newest_bronze_versions(spark, folder), out,
                      newer_fetch_guard)


# Reference SQL (DuckDB) for the silver jobs and audits.

TRIMMED_SILVER_SQL = """
SELECT trim(country_code, ' ') AS country_code, trim(country_name, ' ') AS country_name,
       trim(countryiso3code, ' ') AS countryiso3code, trim(indicator_code, ' ') AS indicator_code,
       trim(indicator_name, ' ') AS indicator_name, year, gdp_value, trim(_batch_id, ' ') AS _batch_id,
       trim(_ingestion_timestamp, ' ') AS _ingestion_timestamp, ingestion_timestamp
FROM silver_obs
"""

TRIM_STRING_COLUMNS_SQL = TRIMMED_SILVER_SQL

SILVER_RECLEAN_SQL = f"""
SELECT {SILVER_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code, indicator_code, year
                               ORDER BY {VERSION_ORDER_DESC_SQL}) AS rn
  FROM ({TRIMMED_SILVER_SQL})
) WHERE rn = 1
"""

# Re-cleaned silver with every key part present: the input of the gold reports.
CLEAN_SILVER_SQL = f"""
SELECT * FROM ({SILVER_RECLEAN_SQL})
WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL
"""

SILVER_QUALITY_AUDIT_SQL = f"""
WITH s AS (
  SELECT *, count(*) OVER (PARTITION BY trim(country_code, ' '), trim(indicator_code, ' '), year) AS held
  FROM silver_obs
)
SELECT {SILVER_COLUMNS_SQL}, issues FROM (
  SELECT *, list_filter([
    CASE WHEN country_code <> trim(country_code, ' ') OR country_name <> trim(country_name, ' ')
           OR countryiso3code <> trim(countryiso3code, ' ') OR indicator_code <> trim(indicator_code, ' ')
           OR indicator_name <> trim(indicator_name, ' ') OR _batch_id <> trim(_batch_id, ' ')
           OR _ingestion_timestamp <> trim(_ingestion_timestamp, ' ') THEN 'padded' END,
    CASE WHEN country_code IS NULL OR indicator_code IS NULL OR year IS NULL
           OR trim(country_code, ' ') = '' OR trim(indicator_code, ' ') = '' THEN 'null_key' END,
    CASE WHEN country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL AND held > 1
         THEN 'duplicate_key' END
  ], lambda x: x IS NOT NULL) AS issues
  FROM s
) WHERE len(issues) > 0
"""

NEWEST_BRONZE_VERSIONS_SQL = FLAGGED_BRONZE_SQL + f"""
, newest AS (
  SELECT {SILVER_COLUMNS_SQL} FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code, indicator_code, year
                                 ORDER BY {VERSION_ORDER_DESC_SQL}) AS rn
    FROM clean
  ) WHERE rn = 1
)
"""

_MERGE_SQL = NEWEST_BRONZE_VERSIONS_SQL + """
, matched AS (
  SELECT t.*, s.country_code AS s_country_code, s.country_name AS s_country_name,
         s.countryiso3code AS s_countryiso3code, s.indicator_code AS s_indicator_code,
         s.indicator_name AS s_indicator_name, s.year AS s_year, s.gdp_value AS s_gdp_value,
         s._batch_id AS s__batch_id, s._ingestion_timestamp AS s__ingestion_timestamp,
         s.ingestion_timestamp AS s_ingestion_timestamp,
         s.country_code IS NOT NULL AND ({guard}) AS take
  FROM silver_obs t LEFT JOIN newest s
    ON t.country_code = s.country_code AND t.indicator_code = s.indicator_code AND t.year = s.year
)
SELECT CASE WHEN take THEN s_country_code ELSE country_code END AS country_code,
       CASE WHEN take THEN s_country_name ELSE country_name END AS country_name,
       CASE WHEN take THEN s_countryiso3code ELSE countryiso3code END AS countryiso3code,
       CASE WHEN take THEN s_indicator_code ELSE indicator_code END AS indicator_code,
       CASE WHEN take THEN s_indicator_name ELSE indicator_name END AS indicator_name,
       CASE WHEN take THEN s_year ELSE year END AS year,
       CASE WHEN take THEN s_gdp_value ELSE gdp_value END AS gdp_value,
       CASE WHEN take THEN s__batch_id ELSE _batch_id END AS _batch_id,
       CASE WHEN take THEN s__ingestion_timestamp ELSE _ingestion_timestamp END AS _ingestion_timestamp,
       CASE WHEN take THEN s_ingestion_timestamp ELSE ingestion_timestamp END AS ingestion_timestamp
FROM matched
UNION ALL
SELECT * FROM newest s WHERE NOT EXISTS (
  SELECT 1 FROM silver_obs t
  WHERE t.country_code = s.country_code AND t.indicator_code = s.indicator_code AND t.year = s.year)
"""

KEYED_UPSERT_SQL = _MERGE_SQL.replace("{guard}", "TRUE")

UPSERT_NEWER_ONLY_SQL = _MERGE_SQL.replace("{guard}", (
    "try_cast(t._ingestion_timestamp AS TIMESTAMPTZ) IS NULL OR "
    "(try_cast(s._ingestion_timestamp AS TIMESTAMPTZ) IS NOT NULL AND "
    "try_cast(s._ingestion_timestamp AS TIMESTAMPTZ) >= try_cast(t._ingestion_timestamp AS TIMESTAMPTZ))"))
