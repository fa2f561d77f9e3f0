"""The feed's tables by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelflow.operators.clean import conform
from panelflow.sinks.tables import register_table


def register_tables(spark: SparkSession, paths: Mapping[str, str], nested: tuple[str, ...] = ()) -> None:
    """Register existing data under the names in ``paths``; doing so again only adds new columns.

    Tables named in ``nested`` keep their files in subfolders, as bronze does with its loads.
    """
    for name, path in paths.items():
        register_table(spark, name, path, nested=name in nested)


def stacked(tables: Mapping[str, DataFrame], schema: T.StructType, label: str) -> DataFrame:
    """All rows of all ``tables`` in the columns of ``schema``, with each table's key in ``label``.

    A column that a table lacks is NULL; one that ``schema`` lacks is left out.
    """
    parts = [conform(df, schema).select(F.lit(name).alias(label), *schema.names) for name, df in tables.items()]
    first, *others = parts
    for part in others:
        first = first.unionByName(part)
    return first
