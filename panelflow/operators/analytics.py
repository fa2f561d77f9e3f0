"""Yearly reports over keyed observations: totals, ranks, growth, smoothing, fits.

Windows are always partitioned: by series (country and indicator), or by indicator
and year, or by year after aggregation, so no window pulls a whole table into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.order import version_order
from panelflow.schemas import GOLD_GROWTH_COLUMNS, SERIES


def growth_pct(value: Column, base: Column) -> Column:
    """Percent change from ``base`` to ``value``; NULL for a NULL or zero base.

    A negative base flips the sign, as plain arithmetic does (-20 to -10 is -50%).
    The zero guard also keeps ANSI division from raising.
    """
    return F.when(base.isNotNull() & (base != 0) & value.isNotNull(), (value - base) / base * 100)


def totals(df: DataFrame, keys: Sequence[str], value: str = "gdp_value", out: str | None = None) -> DataFrame:
    """Sum of ``value`` per group; NULL values are ignored and an all-NULL group is NULL."""
    return df.groupBy(*keys).agg(F.sum(value).alias(out or value))


def rank_within(df: DataFrame, partition_by: Sequence[str], value: str, out: str) -> DataFrame:
    """Rank by descending ``value`` within each partition; ties share a rank and leave a gap.

    NULL values rank after all others, tied with each other.
    """
    w = Window.partitionBy(*partition_by).orderBy(F.col(value).desc_nulls_last())
    return df.withColumn(out, F.rank().over(w).cast("int"))


def yearly_ranking(silver: DataFrame) -> DataFrame:
    """Total per country and year across indicators, ranked within each year.

    Two exchanges: the partial/final aggregation, then the rank window by year, which
    only ever sees one row per country group.
    """
    keys = ["country_code", "country_name", "countryiso3code", "year"]
    return rank_within(totals(silver, keys), ["year"], "gdp_value", "gdp_rank_in_year")


def with_previous(df: DataFrame, keys: Sequence[str], order_by: str, value: str, out: str,
                  tie_break: Sequence[Column] = ()) -> DataFrame:
    """The ``value`` of the preceding row of each series (rows, not calendar steps).

    ``tie_break`` orders rows that share a period, so the result is reproducible.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).asc_nulls_first(), *tie_break)
    return df.withColumn(out, F.lag(value).over(w))


def yearly_growth(silver: DataFrame) -> DataFrame:
    """Every row with the previous row's value in its series and the percent change.

    Gaps between years are bridged and NULL values are not skipped.  Rows of one year
    in a series (a key stored twice) are taken oldest version first.  Exact copies of a
    row are first counted with a combinable aggregate, so a row repeated millions of
    times reaches its series' window once; the copies are expanded afterwards: the
    first takes the previous distinct row's value, the others the row's own value,
    exactly as if every copy had been ordered next to each other.
    """
    cols = list(silver.columns)
    copies = silver.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    ties = (version_order(), F.col("_ingestion_timestamp"), F.col("countryiso3code"))
    prev = with_previous(copies, SERIES, "year", "gdp_value", "_prev_distinct", ties)
    expanded = prev.select("*", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"))
    previous = F.when(F.col("_copy") == 1, F.col("_prev_distinct")).otherwise(F.col("gdp_value"))
    return expanded.withColumn("prev_year_gdp", previous).withColumn(
        "yoy_growth_pct", growth_pct(F.col("gdp_value"), F.col("prev_year_gdp"))
    ).select(*GOLD_GROWTH_COLUMNS)


def consecutive_growth(df: DataFrame, keys: Sequence[str] = SERIES, period: str = "year",
                       value: str = "gdp_value") -> DataFrame:
    """Growth only from the immediately preceding period of the same series.

    Expects one row per series and period.  A range frame of exactly one period back
    finds that row, or nothing when the period is missing.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(period)).rangeBetween(-1, -1)
    prev = F.first(F.col(value)).over(w)
    return df.withColumn("prev_value", prev).withColumn(
        "growth_pct", growth_pct(F.col(value), F.col("prev_value"))
    )


def rolling_mean(df: DataFrame, keys: Sequence[str] = SERIES, period: str = "year", value: str = "gdp_value",
                 periods: int = 3) -> DataFrame:
    """Mean of the values over the current and the preceding ``periods - 1`` periods."""
    w = Window.partitionBy(*keys).orderBy(F.col(period)).rangeBetween(-(periods - 1), 0)
    used = F.count(F.col(value)).over(w)
    return df.withColumn("values_used", used.cast("int")).withColumn(
        "mean_3y", F.when(F.col("values_used") > 0, F.avg(F.col(value)).over(w))
    )


def share_of_total(df: DataFrame, partition_by: Sequence[str], value: str = "gdp_value") -> DataFrame:
    """Each row's percent share of its partition's total of non-NULL values."""
    w = Window.partitionBy(*partition_by)
    total = F.sum(F.col(value)).over(w)
    return df.withColumn("year_total", total).withColumn(
        "share_pct",
        F.when(F.col(value).isNotNull() & F.col("year_total").isNotNull() & (F.col("year_total") != 0),
               F.col(value) / F.col("year_total") * 100),
    )


def zscore_outliers(df: DataFrame, partition_by: Sequence[str], value: str, min_rows: int = 5,
                    threshold: float = 3.0) -> DataFrame:
    """Rows whose value lies more than ``threshold`` population deviations from the mean."""
    w = Window.partitionBy(*partition_by)
    scored = (
        df.withColumn("_n", F.count(F.col(value)).over(w))
        .withColumn("group_mean", F.avg(F.col(value)).over(w))
        .withColumn("_sd", F.stddev_pop(F.col(value)).over(w))
        .filter((F.col("_n") >= min_rows) & (F.col("_sd") > 0))
        .withColumn("z_score", (F.col(value) - F.col("group_mean")) / F.col("_sd"))
    )
    return scored.filter(F.abs(F.col("z_score")) > threshold).drop("_n", "_sd")


def trend_fit(df: DataFrame, keys: Sequence[str] = SERIES, x: str = "year", y: str = "gdp_value",
              min_points: int = 3) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per series, projected one step past the last ``x``.

    Built from combinable aggregates, so each series is reduced on the map side.
    """
    xs = F.col(x).cast("double")
    ys = F.col(y)
    fit = df.filter(ys.isNotNull() & F.col(x).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(ys, xs).alias("slope"),
        F.regr_intercept(ys, xs).alias("intercept"),
        F.regr_r2(ys, xs).alias("_r2"),
        F.var_pop(ys).alias("_var_y"),
        F.max(F.col(x)).alias("last_year"),
    )
    return fit.filter(F.col("n") >= min_points).select(
        *keys, "n", "slope", "intercept",
        F.when(F.col("_var_y") > 0, F.col("_r2")).alias("r2"),
        F.col("last_year").cast("int").alias("last_year"),
        (F.col("intercept") + F.col("slope") * (F.col("last_year") + 1)).alias("forecast_next"),
    )


def indicator_coverage(clean: DataFrame) -> DataFrame:
    """Per indicator and year: countries reporting a value, out of the countries the
    indicator ever covers, and the percent covered.

    Both counts are distinct counts over combinable aggregates; the per-indicator count
    is one row per indicator and joins back without a wide shuffle.
    """
    per_year = clean.groupBy("indicator_code", "year").agg(
        F.countDistinct(F.when(F.col("gdp_value").isNotNull(), F.col("country_code"))).alias("countries_reported"))
    known = clean.groupBy("indicator_code").agg(F.countDistinct("country_code").alias("countries_known"))
    return per_year.join(known, "indicator_code").select(
        "indicator_code", "year", "countries_reported", "countries_known",
        (F.col("countries_reported") / F.col("countries_known") * 100).alias("coverage_pct"))
