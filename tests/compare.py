"""Order-free comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item"):
        return value.item()
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 1)) for v in row)


def assert_same_rows(spark_df, duck_rel, tol: float = 0.0101, columns=None):
    """Same multiset of rows; numbers may differ by ``tol`` (rounding ties differ between engines)."""
    columns = columns or spark_df.columns
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_df.select(*columns).collect()]
    index = [duck_rel.columns.index(c) for c in columns]
    want = [tuple(_norm(rec[i]) for i in index) for rec in duck_rel.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, (c, g, w)
                if a is not None:
                    assert abs(a - b) <= tol, (c, g, w)
            else:
                assert a == b, (c, g, w)
