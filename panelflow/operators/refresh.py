"""Tracking which derived tables are stale.

A derived table records, at each rebuild, the largest load time its source held (the
source's high-water mark).  It is stale when the source's mark has since moved past the
largest mark logged for it.  Marks are read as one-row aggregates; nothing but those
scalars ever reaches the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelflow.schemas import GOLD_TARGETS, REFRESH_LOG_SCHEMA, REFRESH_REQUEST_SCHEMA


def high_water(df: DataFrame, col: str = "ingestion_timestamp", out: str = "silver_mark") -> DataFrame:
    """Exactly one row: the largest ``col``, NULL for an empty table."""
    return df.agg(F.max(F.col(col)).alias(out))


def high_water_value(df: DataFrame, col: str = "ingestion_timestamp"):
    """The high-water mark as a Python value, or ``None``."""
    return high_water(df, col).first()[0]


def last_refreshed(log: DataFrame) -> DataFrame:
    """Per logged target: the largest mark it was built from, latest rebuild, row count."""
    return log.groupBy("table_name").agg(
        F.max("silver_max_last_updated").alias("last_mark"),
        F.max("last_refreshed_at").alias("last_refreshed_at"),
        F.count(F.lit(1)).alias("log_rows"),
    )


def stale(silver_mark: Column, logged_mark: Column) -> Column:
    """Stale when the source has a mark and the target has none or a smaller one."""
    return (
        F.when(silver_mark.isNull(), F.lit(False))
        .when(logged_mark.isNull(), F.lit(True))
        .otherwise(silver_mark > logged_mark)
    )


def refresh_status(silver: DataFrame, log: DataFrame, targets: Sequence[str] = GOLD_TARGETS) -> DataFrame:
    """Per target (the given ones and every logged one): marks and whether to rebuild.

    The silver mark enters as a scalar subquery, computed once for all targets.
    """
    spark = silver.sparkSession
    given = spark.createDataFrame([(t,) for t in targets], "table_name string")
    names = given.unionByName(log.select("table_name")).distinct()
    marks = last_refreshed(log).select("table_name", F.col("last_mark").alias("logged_mark"))
    silver_mark = high_water(silver).scalar()
    return (
        names.join(marks, "table_name", "left")
        .select("table_name", silver_mark.alias("silver_mark"), "logged_mark")
        .withColumn("needs_refresh", stale(F.col("silver_mark"), F.col("logged_mark")))
    )


def needs_refresh(silver_mark, log: DataFrame, target: str) -> tuple[bool, object]:
    """``(should_rebuild, silver_mark)`` for one target, given the source mark."""
    if silver_mark is None:
        return False, None
    logged = log.filter(F.col("table_name") == target).agg(F.max("silver_max_last_updated")).first()[0]
    return (logged is None or silver_mark > logged), silver_mark


def log_row(spark: SparkSession, target: str, mark, at: dt.datetime | None = None) -> DataFrame:
    """One refresh-log row: target, UTC time of logging, source mark."""
    when = at or dt.datetime.now(dt.timezone.utc)
    return spark.createDataFrame([(target, when, mark)], REFRESH_LOG_SCHEMA)


def log_anomalies(log: DataFrame) -> DataFrame:
    """Log rows with a missing mark, a mark after the refresh, a mark going back, or repeats.

    ``mark_went_back``: another row of the target has a strictly earlier refresh time
    and a strictly larger mark, found as the running maximum of marks over strictly
    earlier refresh times.
    """
    at = F.unix_micros(F.col("last_refreshed_at"))
    earlier = Window.partitionBy("table_name").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    same = Window.partitionBy("table_name", "last_refreshed_at", "silver_max_last_updated")
    mark = F.col("silver_max_last_updated")
    flagged = log.select(
        "table_name", "last_refreshed_at", "silver_max_last_updated",
        F.max(mark).over(earlier).alias("_earlier_max"),
        F.count(F.lit(1)).over(same).alias("_copies"),
    )
    issues = F.filter(F.array(
        F.when(mark.isNull(), F.lit("null_mark")),
        F.when(mark > F.col("last_refreshed_at"), F.lit("mark_after_refresh")),
        F.when(F.col("_earlier_max") > mark, F.lit("mark_went_back")),
        F.when(F.col("_copies") > 1, F.lit("repeated")),
    ), lambda x: x.isNotNull())
    return flagged.select("table_name", "last_refreshed_at", "silver_max_last_updated", issues.alias("issues")) \
        .filter(F.size("issues") > 0)


def request_rows(spark: SparkSession, reason: str, targets: Sequence[str] = GOLD_TARGETS,
                 at: dt.datetime | None = None) -> DataFrame:
    """Rows asking for a forced rebuild of ``targets``, stamped with the UTC time."""
    when = at or dt.datetime.now(dt.timezone.utc)
    return spark.createDataFrame([(t, when, reason) for t in targets], REFRESH_REQUEST_SCHEMA)


def pending_requests(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Targets with a request newer than their latest rebuild (or never rebuilt)."""
    latest = log.groupBy("table_name").agg(F.max("last_refreshed_at").alias("_built"))
    asked = requests.groupBy("table_name").agg(F.max("requested_at").alias("_asked"))
    return asked.join(latest, "table_name", "left") \
        .filter(F.col("_built").isNull() | (F.col("_asked") > F.col("_built"))).select("table_name")
