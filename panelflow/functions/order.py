"""The version order that decides which row of a key is the newest.

Rows of one key are ordered newest first by the instant of the fetch stamp, then by
greater batch id, later load time, greater value and greater names.  NULL is lowest
everywhere, so ``max`` over this struct picks the newest version.  Text compares by
code point, as Spark compares UTF-8 bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelflow.functions.parse import iso_instant

VERSION_FIELDS = (
    "_batch_id", "ingestion_timestamp", "gdp_value",
    "country_name", "countryiso3code", "indicator_name",
)


def version_order(prefix: str = "") -> Column:
    """A struct whose ascending order is the version order, oldest first."""
    fields = [iso_instant(F.col(f"{prefix}_ingestion_timestamp")).alias("fetched_at")]
    fields += [F.col(f"{prefix}{name}").alias(name) for name in VERSION_FIELDS]
    return F.struct(*fields)
