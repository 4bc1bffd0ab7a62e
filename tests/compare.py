"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in sorted(v.items()))
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer, int)):
        return int(v)
    if isinstance(v, (np.floating, float, Decimal)):
        return round(float(v), 9)
    if isinstance(v, bytes):
        return v
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in row) for row in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(norm(x) for x in row) for row in cur.fetchall()]


def assert_same_rows(df, con, sql: str, columns: list[str] | None = None) -> None:
    names, expected = duck_rows(con, sql)
    cols = columns or names
    got = spark_rows(df.select(*cols))
    idx = [names.index(c) for c in cols]
    expected = [tuple(r[i] for i in idx) for r in expected]
    if Counter(got) != Counter(expected):
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; "
            f"missing {list(missing.items())[:3]}; unexpected {list(extra.items())[:3]}")
