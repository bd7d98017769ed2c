"""Order-insensitive comparison of Spark rows with DuckDB rows, tolerant on floats."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

INPUT_TABLES = ("case_reports", "country_indicators", "indicator_updates", "report_requests")


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cursor = con.execute(sql)
    cols = [d[0] for d in cursor.description]
    return cols, [tuple(r) for r in cursor.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _key(row):
    """Exact non-float fields first, then the floats themselves."""
    exact, floats = [], []
    for v in row:
        if isinstance(v, float):
            floats.append(v if not math.isnan(v) else math.inf)
        elif v is None:
            exact.append((0, ""))
        else:
            exact.append((2, repr(v)))
    return tuple(exact), tuple((0, f) if f is not None else (1, 0.0) for f in floats)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck, label=""):
    """Same multiset of rows (floats equal to 1e-9 relative)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck), key=_key)
    assert len(left) == len(right), f"{label}: {len(left)} rows vs {len(right)} expected"
    for a, b in zip(left, right):
        assert len(a) == len(b), f"{label}: {a} vs {b}"
        assert all(_close(x, y) for x, y in zip(a, b)), f"{label}: {a} != {b}"
