"""Comparing Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["raw_records", "messages", "stored_results", "result_changes", "api_requests", "detector_config"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, digits=9):
    """A hashable, comparable form: floats to 10 significant digits, NaN kept, times as UTC micros."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "Inf" if v > 0 else "-Inf"
        return float(f"{v:.{digits}e}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of_spark(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def rows_of_duck(con, sql):
    return sorted((norm(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)


def columns_of_duck(con, sql):
    return [d[0] for d in con.execute(sql).description]


def close(a, b, rel=1e-8) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff(got, want, limit=5):
    """Rows that differ (after pairing the sorted lists), at most ``limit``."""
    out = []
    if len(got) != len(want):
        out.append(f"row counts differ: {len(got)} != {len(want)}")
    for g, w in zip(got, want):
        if not close(g, w):
            out.append(f"got  {g!r:.300}\nwant {w!r:.300}")
            if len(out) >= limit:
                break
    return out
