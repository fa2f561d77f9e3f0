"""Column layouts of the feed's tables."""

from pyspark.sql import types as T

# Observation key of the silver table.
KEY = ("country_code", "indicator_code", "year")
# A country and indicator series.
SERIES = ("country_code", "indicator_code")

SILVER_SCHEMA = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("countryiso3code", T.StringType()),
    T.StructField("indicator_code", T.StringType()),
    T.StructField("indicator_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("gdp_value", T.DoubleType()),
    T.StructField("_batch_id", T.StringType()),
    T.StructField("_ingestion_timestamp", T.StringType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
])
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)

QUARANTINE_SCHEMA = T.StructType(SILVER_SCHEMA.fields + [
    T.StructField("dq_flag", T.StringType()),
    T.StructField("raw_date", T.StringType()),
    T.StructField("raw_value", T.StringType()),
    T.StructField("raw_record", T.StringType()),
])
QUARANTINE_COLUMNS = tuple(f.name for f in QUARANTINE_SCHEMA.fields)

# Source fields every landed record carries, before any field the source adds later.
BRONZE_SOURCE_FIELDS = (
    "country", "countryiso3code", "date", "decimal", "indicator",
    "obs_status", "unit", "value",
    "_batch_id", "_indicator", "_ingestion_timestamp", "_source",
)

# Bronze columns the cleaning rules read; streams over bronze use this schema, so no
# micro-batch infers a schema from the table's files, and older files without a column
# read it as NULL.
BRONZE_READ_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in BRONZE_SOURCE_FIELDS]
    + [T.StructField("_corrupt_record", T.StringType()), T.StructField("ingestion_timestamp", T.TimestampType()),
       T.StructField("source", T.StringType())]
)

GOLD_RANKING_COLUMNS = (
    "country_code", "country_name", "countryiso3code", "year", "gdp_value", "gdp_rank_in_year",
)
GOLD_GROWTH_COLUMNS = (
    "country_code", "country_name", "countryiso3code", "indicator_code", "indicator_name",
    "year", "gdp_value", "prev_year_gdp", "yoy_growth_pct",
)

# The columns of both gold tables.
GOLD_ROW_SCHEMA = T.StructType(SILVER_SCHEMA.fields[:7] + [
    T.StructField("gdp_rank_in_year", T.IntegerType()),
    T.StructField("prev_year_gdp", T.DoubleType()),
    T.StructField("yoy_growth_pct", T.DoubleType()),
])

REFRESH_LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("last_refreshed_at", T.TimestampType()),
    T.StructField("silver_max_last_updated", T.TimestampType()),
])

# Catalog name of the raw table.
BRONZE_TABLE = "bronze.indicator_feed"

# Requests to rebuild derived tables regardless of staleness (after a replay or re-clean).
REFRESH_REQUEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

# Gold tables tracked by the refresh log.
RANKING_TABLE = "gold.gdp_by_country_year"
GROWTH_TABLE = "gold.gdp_yoy_growth"
COVERAGE_TABLE = "gold.indicator_coverage"
LOG_TABLE = "gold.gold_refresh_log"
GOLD_TARGETS = (RANKING_TABLE, GROWTH_TABLE)
