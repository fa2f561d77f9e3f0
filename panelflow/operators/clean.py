"""Flattening, trimming, conforming and quality routing of raw records.

All of it is projection and filtering: no shuffle, one pass, inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelflow.functions.parse import json_members, strict_double, strict_int
from panelflow.schemas import KEY, SILVER_COLUMNS, SILVER_SCHEMA

# Quality flags, in the order the rules are tried; the first match wins.
CORRUPT_RECORD = "corrupt_record"
BAD_YEAR = "bad_year"
MISSING_KEY = "missing_key"
BAD_VALUE = "bad_value"
OK = "ok"
FLAGS = (CORRUPT_RECORD, BAD_YEAR, MISSING_KEY, BAD_VALUE, OK)

# Raw texts kept beside the flattened columns, for the quality rules and quarantine.
RAW_COLUMNS = ("raw_date", "raw_value", "raw_record")


def _column_or_null(df: DataFrame, name: str, dtype: str = "string") -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def stamp_load(df: DataFrame, source: str, at: dt.datetime | None = None) -> DataFrame:
    """Add the load time (one value per micro-batch unless given) and a constant load tag."""
    loaded = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumns({"ingestion_timestamp": loaded, "source": F.lit(source)})


def trim_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Strip leading and trailing U+0020 spaces from every string column.

    Columns are found from the schema; other columns and the column order are kept.
    Tabs and no-break spaces stay, NULL stays NULL and an all-space value becomes ''.
    """
    names = set(columns) if columns is not None else None
    exprs = []
    for field in df.schema.fields:
        wanted = names is None or field.name in names
        if wanted and isinstance(field.dataType, T.StringType):
            exprs.append(F.trim(F.col(field.name)).alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)


def conform(df: DataFrame, schema: T.StructType = SILVER_SCHEMA, strict: bool = False) -> DataFrame:
    """Select, order and cast columns to ``schema``; absent columns become typed NULLs."""
    exprs = []
    for field in schema.fields:
        c = _column_or_null(df, field.name, field.dataType.simpleString())
        exprs.append((c.cast(field.dataType) if strict else c.try_cast(field.dataType)).alias(field.name))
    return df.select(*exprs)


def flatten_records(bronze: DataFrame, keep_raw: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Flatten and type raw records into the ten silver columns, trimmed.

    ``country`` and ``indicator`` hold ``{id, value}`` JSON text; each is parsed once.
    The indicator code is the requested indicator stamp when present (even if blank),
    else the record's own indicator id.  ``date`` becomes ``year`` and ``value`` becomes
    ``gdp_value`` under strict rules.  With ``keep_raw`` the source ``date``, ``value``
    and ``_corrupt_record`` texts are kept as ``raw_*`` columns, and every bronze column
    named in ``carry`` is passed through unchanged as ``bronze_<name>``.
    """
    carried = [_column_or_null(bronze, c).alias(f"bronze_{c}") for c in carry]
    parsed = bronze.select(
        json_members(_column_or_null(bronze, "country")).alias("_country"),
        json_members(_column_or_null(bronze, "indicator")).alias("_indicator_obj"),
        _column_or_null(bronze, "countryiso3code").alias("countryiso3code"),
        _column_or_null(bronze, "_indicator").alias("_indicator"),
        _column_or_null(bronze, "date").alias("raw_date"),
        _column_or_null(bronze, "value").alias("raw_value"),
        _column_or_null(bronze, "_batch_id").alias("_batch_id"),
        _column_or_null(bronze, "_ingestion_timestamp").alias("_ingestion_timestamp"),
        _column_or_null(bronze, "ingestion_timestamp", "timestamp").alias("ingestion_timestamp"),
        _column_or_null(bronze, "_corrupt_record").alias("raw_record"),
        *carried,
    )
    intact = F.col("raw_record").isNull()

    def keep(c: Column) -> Column:
        # A corrupt line carries no source fields at all.
        return F.when(intact, c)

    columns = [
        keep(F.trim(F.col("_country.id"))).alias("country_code"),
        keep(F.trim(F.col("_country.value"))).alias("country_name"),
        keep(F.trim(F.col("countryiso3code"))).alias("countryiso3code"),
        keep(F.trim(F.coalesce(F.col("_indicator"), F.col("_indicator_obj.id")))).alias("indicator_code"),
        keep(F.trim(F.col("_indicator_obj.value"))).alias("indicator_name"),
        keep(strict_int("raw_date")).alias("year"),
        keep(strict_double("raw_value")).alias("gdp_value"),
        keep(F.trim(F.col("_batch_id"))).alias("_batch_id"),
        keep(F.trim(F.col("_ingestion_timestamp"))).alias("_ingestion_timestamp"),
        F.col("ingestion_timestamp"),
        *[F.col(c) for c in RAW_COLUMNS],
        *[F.col(f"bronze_{c}") for c in carry],
    ]
    # The row is produced by a one-element generator: filters on its columns (the quality
    # split) cannot be pushed below a generator, so each record is parsed once rather
    # than once in the filter and again in the projection.
    flat = parsed.select(F.inline(F.array(F.struct(*columns))))
    if keep_raw:
        return flat
    return flat.select(*SILVER_COLUMNS, *[f"bronze_{c}" for c in carry])


def quality_flag(keys: Sequence[str] = KEY) -> Column:
    """The first quality rule a flattened row breaks, or ``'ok'``.

    Expects the columns of :func:`flatten_records` with ``keep_raw``.  A NULL value is
    valid data; only text that fails to parse is bad.
    """
    missing = None
    for k in keys:
        c = F.col(k)
        blank = c.isNull() | (F.trim(c.cast("string")) == "")
        missing = blank if missing is None else (missing | blank)
    return (
        F.when(F.col("raw_record").isNotNull(), F.lit(CORRUPT_RECORD))
        .when(F.col("raw_date").isNotNull() & F.col("year").isNull(), F.lit(BAD_YEAR))
        .when(missing, F.lit(MISSING_KEY))
        .when(F.col("raw_value").isNotNull() & F.col("gdp_value").isNull(), F.lit(BAD_VALUE))
        .otherwise(F.lit(OK))
    )


def flag_quality(bronze: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Flattened rows with their ``dq_flag`` and the raw texts the rules looked at."""
    flat = flatten_records(bronze, keep_raw=True, carry=carry)
    return flat.select(*SILVER_COLUMNS, quality_flag().alias("dq_flag"), *RAW_COLUMNS,
                       *[f"bronze_{c}" for c in carry])


def split_quality(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flagged rows into clean silver rows and quarantined rows.

    Together the two hold every input row exactly once.
    """
    clean = flagged.filter(F.col("dq_flag") == OK).select(*SILVER_COLUMNS)
    rejected = flagged.filter(F.col("dq_flag") != OK)
    return clean, rejected


def clean_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows that pass every quality rule, flattened and trimmed."""
    return split_quality(flag_quality(bronze))[0]
