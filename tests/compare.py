"""Multiset comparison of Spark results with DuckDB reference results."""

import datetime
import math
from collections import Counter


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "is_integer") and not isinstance(v, int):
        return _norm(float(v), digits)
    return v


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def multiset(rows, digits=6):
    """Rows as a Counter, with NaN made comparable and floats rounded."""
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_rows, duck_rows, digits=6):
    a = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    assert a == b, f"rows differ: spark-only {only_a} reference-only {only_b} (sizes {len(spark_rows)} vs {len(duck_rows)})"
