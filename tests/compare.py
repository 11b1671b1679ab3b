"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_bag(spark_rows, other_rows, columns=None, show=5):
    a, b = bag(spark_rows), bag(other_rows)
    if a == b:
        return
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    raise AssertionError(
        f"rows differ: {sum(a.values())} vs {sum(b.values())} rows; columns={columns}\n"
        f"only in first: {only_a}\nonly in second: {only_b}"
    )
