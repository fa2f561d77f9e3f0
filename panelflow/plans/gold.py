"""Gold reports: yearly rankings, growth, shares, smoothing, coverage and trend fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelflow.operators.analytics import (
    consecutive_growth,
    indicator_coverage,
    rank_within,
    rolling_mean,
    share_of_total,
    trend_fit,
    yearly_growth,
    yearly_ranking,
    zscore_outliers,
)
from panelflow.plans.bronze import VERSION_ORDER_ASC_SQL
from panelflow.plans.silver import CLEAN_SILVER_SQL, clean_silver, silver_obs
from panelflow.schemas import GOLD_RANKING_COLUMNS, SERIES
from panelflow.session import run_dir
from panelflow.sinks.tables import replace_table
from panelflow.sources.tables import read_table


def gdp_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Total per country and year over silver as stored, ranked within each year.

    The table is replaced in full and returned as read back.
    """
    out = f"{run_dir(spark, 'gold-ranking')}/gdp_by_country_year"
    replace_table(yearly_ranking(silver_obs(spark, folder)).select(*GOLD_RANKING_COLUMNS), out)
    return read_table(spark, out)


def gdp_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Every silver row with the previous row's value in its series and the change.

    The table is replaced in full and returned as read back.
    """
    out = f"{run_dir(spark, 'gold-growth')}/gdp_yoy_growth"
    replace_table(yearly_growth(silver_obs(spark, folder)), out)
    return read_table(spark, out)


def ranking_per_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Rank countries within each indicator and year, never adding indicators together."""
    ranked = rank_within(clean_silver(silver_obs(spark, folder)), ["indicator_code", "year"], "gdp_value",
                         "rank_in_year")
    return ranked.select("indicator_code", "country_code", "country_name", "year", "gdp_value", "rank_in_year")


def _consecutive(spark: SparkSession, folder: str) -> DataFrame:
    return consecutive_growth(clean_silver(silver_obs(spark, folder)))


def consecutive_year_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Growth only where the series has the immediately preceding calendar year."""
    return _consecutive(spark, folder).select("country_code", "indicator_code", "year", "gdp_value", "prev_value",
                                              "growth_pct")


def growth_rank_within_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rank countries by year-on-year growth within each indicator and year."""
    growth = _consecutive(spark, folder).filter(F.col("growth_pct").isNotNull())
    ranked = rank_within(growth, ["indicator_code", "year"], "growth_pct", "growth_rank")
    return ranked.select("indicator_code", "year", "country_code", "growth_pct", "growth_rank")


def top_countries_per_year(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The yearly ranking's rows ranked ``top`` or better; ties at the edge included."""
    ranked = yearly_ranking(silver_obs(spark, folder)).select(*GOLD_RANKING_COLUMNS)
    return ranked.filter(F.col("gdp_rank_in_year") <= top)


def ranking_preview(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """The first rows of the yearly ranking in reading order, numbered.

    The limit is taken as a distributed top-k; only the kept rows are numbered.
    """
    order = [F.col("year").asc_nulls_first(), F.col("gdp_rank_in_year").asc_nulls_first(),
             F.col("country_code").asc_nulls_first(), F.col("country_name").asc_nulls_first(),
             F.col("countryiso3code").asc_nulls_first()]
    ranked = yearly_ranking(silver_obs(spark, folder)).select(*GOLD_RANKING_COLUMNS)
    head = ranked.orderBy(*order).limit(rows)
    numbered = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("position", *GOLD_RANKING_COLUMNS)


def value_share_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each observation's percent share of its indicator's total in that year."""
    shared = share_of_total(clean_silver(silver_obs(spark, folder)), ["indicator_code", "year"])
    return shared.select("indicator_code", "year", "country_code", "gdp_value", "year_total", "share_pct")


def series_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: the span of years with values and the years missing inside it."""
    valued = clean_silver(silver_obs(spark, folder)).filter(F.col("gdp_value").isNotNull())
    spans = valued.groupBy(*SERIES).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.countDistinct("year").cast("int").alias("years_present"),
        F.collect_set("year").alias("_years"),
    )
    missing = F.array_except(F.sequence(F.col("first_year"), F.col("last_year")), F.col("_years"))
    return spans.select(*SERIES, "first_year", "last_year", "years_present", missing.alias("missing_years"))


def series_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: coverage, extremes and the latest reported value."""
    clean = clean_silver(silver_obs(spark, folder))
    has_value = F.col("gdp_value").isNotNull()
    latest = F.max(F.struct(F.when(has_value, F.col("year")).alias("y"), F.col("gdp_value").alias("v")))
    agg = clean.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("gdp_value").alias("value_count"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.min("gdp_value").alias("min_value"),
        F.max("gdp_value").alias("max_value"),
        latest.alias("_latest"),
    )
    return agg.select(*SERIES, "row_count", "value_count", "min_year", "max_year", "min_value", "max_value",
                      F.col("_latest.y").alias("latest_year"),
                      F.when(F.col("_latest.y").isNotNull(), F.col("_latest.v")).alias("latest_value"))


def rolling_three_year_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Each series smoothed by the mean over the current and two preceding calendar years."""
    smoothed = rolling_mean(clean_silver(silver_obs(spark, folder)))
    return smoothed.select("country_code", "indicator_code", "year", "gdp_value", "values_used", "mean_3y")


def growth_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Growth rates more than three deviations from other countries' in the same year."""
    growth = _consecutive(spark, folder).filter(F.col("growth_pct").isNotNull())
    flagged = zscore_outliers(growth, ["indicator_code", "year"], "growth_pct")
    return flagged.select("indicator_code", "year", "country_code", "growth_pct", "group_mean", "z_score")


def series_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """A least-squares line per series and its projection one year past the last value."""
    return trend_fit(clean_silver(silver_obs(spark, folder)))


def indicator_coverage_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per indicator and year: countries with a value out of those the indicator covers."""
    return indicator_coverage(clean_silver(silver_obs(spark, folder)))


def approx_value_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of values per indicator and year, from a mergeable sketch."""
    valued = clean_silver(silver_obs(spark, folder)).filter(F.col("gdp_value").isNotNull())
    agg = valued.groupBy("indicator_code", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("gdp_value", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("indicator_code", "year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))




# Reference SQL (DuckDB) for the gold reports.

GDP_BY_COUNTRY_YEAR_SQL = """
SELECT country_code, country_name, countryiso3code, year, gdp_value,
       CAST(rank() OVER (PARTITION BY year ORDER BY gdp_value DESC NULLS LAST) AS INTEGER) AS gdp_rank_in_year
FROM (
  SELECT country_code, country_name, countryiso3code, year, sum(gdp_value) AS gdp_value
  FROM silver_obs GROUP BY country_code, country_name, countryiso3code, year
)
"""

GDP_YOY_GROWTH_SQL = f"""
SELECT country_code, country_name, countryiso3code, indicator_code, indicator_name, year, gdp_value,
       prev_year_gdp,
       CASE WHEN prev_year_gdp IS NOT NULL AND prev_year_gdp <> 0 AND gdp_value IS NOT NULL
            THEN (gdp_value - prev_year_gdp) / prev_year_gdp * 100 END AS yoy_growth_pct
FROM (
  SELECT *, lag(gdp_value) OVER (PARTITION BY country_code, indicator_code
                                 ORDER BY year ASC NULLS FIRST, {VERSION_ORDER_ASC_SQL}) AS prev_year_gdp
  FROM silver_obs
)
"""

RANKING_PER_INDICATOR_SQL = f"""
SELECT indicator_code, country_code, country_name, year, gdp_value,
       CAST(rank() OVER (PARTITION BY indicator_code, year ORDER BY gdp_value DESC NULLS LAST) AS INTEGER)
         AS rank_in_year
FROM ({CLEAN_SILVER_SQL})
"""

CONSECUTIVE_GROWTH_SQL = f"""
WITH c AS ({CLEAN_SILVER_SQL})
SELECT c.country_code, c.indicator_code, c.year, c.gdp_value, p.gdp_value AS prev_value,
       CASE WHEN p.gdp_value IS NOT NULL AND p.gdp_value <> 0 AND c.gdp_value IS NOT NULL
            THEN (c.gdp_value - p.gdp_value) / p.gdp_value * 100 END AS growth_pct
FROM c LEFT JOIN c p
  ON p.country_code = c.country_code AND p.indicator_code = c.indicator_code AND p.year = c.year - 1
"""

CONSECUTIVE_YEAR_GROWTH_SQL = CONSECUTIVE_GROWTH_SQL

GROWTH_RANK_WITHIN_YEAR_SQL = f"""
SELECT indicator_code, year, country_code, growth_pct,
       CAST(rank() OVER (PARTITION BY indicator_code, year ORDER BY growth_pct DESC) AS INTEGER) AS growth_rank
FROM ({CONSECUTIVE_GROWTH_SQL}) WHERE growth_pct IS NOT NULL
"""

TOP_COUNTRIES_PER_YEAR_SQL = f"SELECT * FROM ({GDP_BY_COUNTRY_YEAR_SQL}) WHERE gdp_rank_in_year <= 10"

RANKING_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY year ASC NULLS FIRST, gdp_rank_in_year ASC NULLS FIRST,
            country_code ASC NULLS FIRST, country_name ASC NULLS FIRST, countryiso3code ASC NULLS FIRST)
            AS INTEGER) AS position,
       country_code, country_name, countryiso3code, year, gdp_value, gdp_rank_in_year
FROM ({GDP_BY_COUNTRY_YEAR_SQL})
QUALIFY position <= 20
"""

VALUE_SHARE_OF_YEAR_SQL = f"""
SELECT indicator_code, year, country_code, gdp_value, year_total,
       CASE WHEN gdp_value IS NOT NULL AND year_total IS NOT NULL AND year_total <> 0
            THEN gdp_value / year_total * 100 END AS share_pct
FROM (SELECT *, sum(gdp_value) OVER (PARTITION BY indicator_code, year) AS year_total FROM ({CLEAN_SILVER_SQL}))
"""

SERIES_COVERAGE_GAPS_SQL = f"""
SELECT country_code, indicator_code, first_year, last_year, years_present,
       coalesce(list_sort(list_filter(range(first_year, last_year + 1), lambda y: NOT list_contains(years, y))),
                []) AS missing_years
FROM (
  SELECT country_code, indicator_code, min(year) AS first_year, max(year) AS last_year,
         CAST(count(DISTINCT year) AS INTEGER) AS years_present, list(year) AS years
  FROM ({CLEAN_SILVER_SQL}) WHERE gdp_value IS NOT NULL GROUP BY country_code, indicator_code
)
"""

SERIES_SUMMARY_SQL = f"""
SELECT country_code, indicator_code, count(*) AS row_count, count(gdp_value) AS value_count,
       min(year) AS min_year, max(year) AS max_year, min(gdp_value) AS min_value, max(gdp_value) AS max_value,
       max(year) FILTER (WHERE gdp_value IS NOT NULL) AS latest_year,
       arg_max(gdp_value, year) FILTER (WHERE gdp_value IS NOT NULL) AS latest_value
FROM ({CLEAN_SILVER_SQL}) GROUP BY country_code, indicator_code
"""

ROLLING_THREE_YEAR_MEAN_SQL = f"""
WITH c AS ({CLEAN_SILVER_SQL})
SELECT c.country_code, c.indicator_code, c.year, c.gdp_value,
       CAST(count(p.gdp_value) AS INTEGER) AS values_used, avg(p.gdp_value) AS mean_3y
FROM c LEFT JOIN c p
  ON p.country_code = c.country_code AND p.indicator_code = c.indicator_code
 AND p.year BETWEEN c.year - 2 AND c.year
GROUP BY c.country_code, c.indicator_code, c.year, c.gdp_value
"""

GROWTH_OUTLIERS_SQL = f"""
SELECT indicator_code, year, country_code, growth_pct, group_mean, z_score FROM (
  SELECT *, (growth_pct - group_mean) / sd AS z_score FROM (
    SELECT *, count(*) OVER g AS n, avg(growth_pct) OVER g AS group_mean, stddev_pop(growth_pct) OVER g AS sd
    FROM ({CONSECUTIVE_GROWTH_SQL}) WHERE growth_pct IS NOT NULL
    WINDOW g AS (PARTITION BY indicator_code, year)
  ) WHERE n >= 5 AND sd > 0
) WHERE abs(z_score) > 3
"""

SERIES_TREND_FIT_SQL = f"""
SELECT country_code, indicator_code, n, slope, intercept, r2, last_year,
       intercept + slope * (last_year + 1) AS forecast_next
FROM (
  SELECT country_code, indicator_code, count(*) AS n,
         regr_slope(gdp_value, CAST(year AS DOUBLE)) AS slope,
         regr_intercept(gdp_value, CAST(year AS DOUBLE)) AS intercept,
         CASE WHEN var_pop(gdp_value) > 0 THEN regr_r2(gdp_value, CAST(year AS DOUBLE)) END AS r2,
         max(year) AS last_year
  FROM ({CLEAN_SILVER_SQL}) WHERE gdp_value IS NOT NULL GROUP BY country_code, indicator_code
) WHERE n >= 3
"""

INDICATOR_COVERAGE_SQL = f"""
WITH c AS ({CLEAN_SILVER_SQL}),
known AS (SELECT indicator_code, count(DISTINCT country_code) AS countries_known FROM c GROUP BY 1)
SELECT y.indicator_code, y.year, y.countries_reported, k.countries_known,
       y.countries_reported / k.countries_known * 100 AS coverage_pct
FROM (SELECT indicator_code, year, count(DISTINCT country_code) FILTER (WHERE gdp_value IS NOT NULL)
             AS countries_reported FROM c GROUP BY 1, 2) y
JOIN known k USING (indicator_code)
"""
