"""Strict text parsing as Catalyst expressions.

Spark's casts accept more than the feed's rules allow (``'2020.6'`` to an integer,
``'NaN'`` to a double), so every parse is guarded by a pattern first and then done with
``try_cast``, which never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A decimal number with an optional exponent; no thousands separators, no NaN or Infinity.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Date, time to the minute at least, and offset from UTC.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
# Schema of the nested {id, value} objects of the source records.
MEMBER_SCHEMA = "id: string, value: string"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c) -> Column:
    """INT when the text, without surrounding spaces, is a sign and digits in range."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def finite_double(x: Column) -> Column:
    """``x`` unless it is infinite or NaN."""
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def strict_double(c) -> Column:
    """DOUBLE when the text, without surrounding spaces, is a finite decimal number."""
    t = F.trim(_col(c))
    return finite_double(F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double")))


def iso_instant(c) -> Column:
    """The instant an ISO-8601 text with date, time and offset denotes; NULL when unreadable."""
    return F.when(_col(c).rlike(ISO_INSTANT), F.try_to_timestamp(_col(c)))


def json_members(c) -> Column:
    """The ``{id, value}`` members of a JSON object text as a struct.

    Missing members, JSON nulls and text that is not one JSON object give NULL members.  The text
    is read as the first of two array elements, the second holding its hash, so that anything
    after the object is an error.
    """
    text = _col(c)
    check = F.xxhash64(text).cast("string")
    both = F.from_json(F.concat(F.lit("["), text, F.lit(',{"id":"'), check, F.lit('"}]')), f"array<struct<{MEMBER_SCHEMA}>>",
                       {"allowSingleQuotes": "false"})
    return F.when(F.get(both, F.lit(1))["id"] == check, F.get(both, F.lit(0)))


def variant_kind(v: Column) -> Column:
    """The JSON type of a VARIANT value: ``'STRING'``, ``'BIGINT'``, ``'DECIMAL(p,s)'``, ..."""
    return F.schema_of_variant(v)
