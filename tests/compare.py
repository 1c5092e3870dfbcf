"""Helpers to compare a Spark result with the same query run on DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("recipe_dump", "dump_files", "change_feed")


def duckdb_connection(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _exact_part(row):
    return tuple(None if isinstance(x, float) else x for x in row)


def _close(r1, r2, rel: float) -> bool:
    for x, y in zip(r1, r2):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-12):
                return False
        elif x != y:
            return False
    return True


def diff(spark_rows, duck_rows, limit: int = 5, rel: float = 1e-9):
    """List of differences between two row sets, compared without order.

    Floating-point values match within a relative tolerance; everything else
    must be equal.
    """
    a, b = normalized(spark_rows), normalized(duck_rows)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count spark={len(a)} duckdb={len(b)}")
    pool = {}
    for r in b:
        pool.setdefault(_exact_part(r), []).append(r)
    only_a = []
    for r in a:
        candidates = pool.get(_exact_part(r), [])
        for i, c in enumerate(candidates):
            if _close(r, c, rel):
                del candidates[i]
                break
        else:
            only_a.append(r)
    only_b = [r for rs in pool.values() for r in rs]
    only_a, only_b = only_a[:limit], only_b[:limit]
    if only_a:
        problems.append(f"only in spark: {only_a}")
    if only_b:
        problems.append(f"only in duckdb: {only_b}")
    return problems
