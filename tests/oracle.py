"""Comparing a Spark result with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb

TABLES = ("flights", "flight_listings", "detail_payloads", "bronze_files", "events", "nation", "part")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


def close(a: list[tuple], b: list[tuple], tol: float = 1e-6) -> bool:
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > tol * max(1.0, abs(x), abs(y)):
                    return False
            elif x != y:
                return False
    return True


def compare(df, con, sql: str, tol: float = 1e-6, ordered: bool = False) -> None:
    got_raw = [tuple(r) for r in df.collect()]
    exp_raw = con.sql(sql).fetchall()
    if ordered:
        got = [tuple(norm(v) for v in r) for r in got_raw]
        exp = [tuple(norm(v) for v in r) for r in exp_raw]
    else:
        got, exp = rows_of(got_raw), rows_of(exp_raw)
    if not close(got, exp, tol):
        diff_g = [r for r in got if r not in exp][:5]
        diff_e = [r for r in exp if r not in got][:5]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected; only ours {diff_g}; only expected {diff_e}")
