"""Helpers to compare Spark results with DuckDB results row by row."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(norm(float(x)) for x in v.toArray())
    return v


def key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) if not isinstance(x, tuple) else (False, "t", x) for x in row)


def rows_of_spark(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=key)


def rows_of_duck(con, sql):
    return sorted((tuple(norm(v) for v in r) for r in con.sql(sql).fetchall()), key=key)


def assert_same(spark_rows, duck_rows, tol=2e-6):
    assert len(spark_rows) == len(duck_rows), f"{len(spark_rows)} rows vs {len(duck_rows)}"
    for a, b in zip(spark_rows, duck_rows):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (a, b)
            elif isinstance(x, tuple) and isinstance(y, tuple):
                assert len(x) == len(y), (a, b)
                for p, q in zip(x, y):
                    if isinstance(p, float) or isinstance(q, float):
                        assert (p is None and q is None) or abs(p - q) <= tol * max(1.0, abs(q)), (a, b)
                    else:
                        assert p == q, (a, b)
            else:
                assert x == y, (a, b)
