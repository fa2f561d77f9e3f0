"""Order-insensitive comparison of Spark results with reference SQL results."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x, digits) for x in seq)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(values, columns, digits: int = 9):
    return [tuple(_norm(row[c], digits) for c in columns) for row in values]


def spark_rows(df, digits: int = 9):
    cols = df.columns
    return cols, rows_of([r.asDict(recursive=True) for r in df.collect()], cols, digits)


def duck_rows(con, sql: str, digits: int = 9):
    rel = con.sql(sql)
    cols = rel.columns
    data = rel.fetchall()
    return cols, rows_of([dict(zip(cols, r)) for r in data], cols, digits)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(df, con, sql: str, digits: int = 9):
    s_cols, s_rows = spark_rows(df, digits)
    d_cols, d_rows = duck_rows(con, sql, digits)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    if s_sorted != d_sorted:
        s_set, d_set = set(s_sorted), set(d_sorted)
        only_s = [r for r in s_sorted if r not in d_set][:5]
        only_d = [r for r in d_sorted if r not in s_set][:5]
        raise AssertionError(
            f"{len(s_rows)} vs {len(d_rows)} rows; only in Spark: {only_s}; only in reference: {only_d}")
