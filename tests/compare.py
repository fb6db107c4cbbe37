"""Helpers that compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("captures", "parking_history", "traffic_history", "region_fallback", "car_park_names")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "is_nan") and hasattr(v, "quantize"):  # Decimal
        return float(v)
    return v


def _sort_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = ("f", round(x, 6)) if not math.isnan(x) else ("nan",)
        out.append((x is None, str(type(x)), str(x)))
    return tuple(out)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def diff_rows(spark_rows, duck_rows, limit=5):
    """Describe the difference between two row multisets (floats within 1e-9), or ''."""
    a, b = normalise(spark_rows), normalise(duck_rows)
    if len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)):
        return ""
    bad = [(x, y) for x, y in zip(a, b) if not _same(x, y)][:limit]
    return f"spark {len(a)} rows, sql {len(b)} rows; first differing pairs: {bad}"
