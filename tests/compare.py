"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 4)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def rows_equal(spark_rows, duck_rows) -> tuple[bool, str]:
    left = sorted(spark_rows, key=lambda r: _key(tuple(_norm(x) for x in r)))
    right = sorted(duck_rows, key=lambda r: _key(tuple(_norm(x) for x in r)))
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for a, b in zip(left, right):
        if not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"first difference:\n spark  {a}\n duckdb {b}"
    return True, ""


def compare_query(spark_df, con, sql: str):
    cols = spark_df.columns
    spark_rows = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    rel = con.sql(sql)
    duck_cols = rel.columns
    missing = [c for c in cols if c not in duck_cols]
    assert not missing, f"SQL lacks columns {missing}"
    idx = [duck_cols.index(c) for c in cols]
    duck_rows = [tuple(r[i] for i in idx) for r in rel.fetchall()]
    return rows_equal(spark_rows, duck_rows)
