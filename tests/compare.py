"""Order-insensitive comparison of query results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        ts = ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
        # Dates come back as midnight timestamps from one engine and dates from the other.
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> Counter:
    out = Counter()
    for rec in df[columns].itertuples(index=False, name=None):
        out[tuple(_norm(v) for v in rec)] += 1
    return out


def assert_same_rows(spark_df, duck_df: pd.DataFrame, drop: tuple[str, ...] = ()) -> None:
    columns = [c for c in spark_df.columns if c not in drop]
    got = spark_df.toPandas()
    got = got.astype(object).where(got.notna(), None)
    want = duck_df.astype(object).where(duck_df.notna(), None)
    assert list(want.columns) == columns or sorted(want.columns) == sorted(columns), (list(want.columns), columns)
    g, w = rows_of(got, columns), rows_of(want, columns)
    missing, extra = w - g, g - w
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
