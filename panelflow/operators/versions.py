"""Choosing one version per key.

The newest version of a key is found with a grouped ``max`` over a struct of the
version order followed by the whole row.  Unlike a window, the aggregate combines on
the map side, so a key fetched millions of times never reaches one task whole, and the
whole row as the last field settles every remaining tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.functions.order import version_order
from panelflow.schemas import KEY


def first_per_group(df: DataFrame, keys: Sequence[str], order: Column, columns: Sequence[str] | None = None,
                    newest: bool = True) -> DataFrame:
    """One row per ``keys``: the row that is greatest (or least) by ``order``.

    NULL key parts group together.  Ties on ``order`` are broken by the row itself.
    """
    cols = list(columns) if columns is not None else df.columns
    rest = [c for c in cols if c not in keys]
    packed = F.struct(order.alias("o"), F.struct(*[F.col(c) for c in rest]).alias("r"))
    pick = F.max(packed) if newest else F.min(packed)
    # Keys come from the grouping columns, so the result keeps the aggregate's hash
    # partitioning and a following join or window on the key needs no new exchange.
    picked = df.groupBy(*keys).agg(pick.alias("_pick"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_pick.r.{c}").alias(c) for c in cols])


def latest_per_key(df: DataFrame, keys: Sequence[str] = KEY, order: Column | None = None) -> DataFrame:
    """The newest version of each key, all columns from that row."""
    return first_per_group(df, keys, order if order is not None else version_order())
