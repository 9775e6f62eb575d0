"""Comparing Spark results with DuckDB results row for row."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.8g}"))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(f"{float(v):.8g}") if abs(v) > 2**53 else float(v))
    if v is None:
        return ("null",)
    return ("v", v)


def normalize(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def assert_same_rows(actual, expected, ordered: bool = False):
    a, e = normalize(actual), normalize(expected)
    if ordered:
        assert a == e
        return
    ca, ce = Counter(a), Counter(e)
    missing = list((ce - ca).elements())[:5]
    extra = list((ca - ce).elements())[:5]
    assert not missing and not extra, f"missing={missing} extra={extra} ({len(a)} vs {len(e)})"
