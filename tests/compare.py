"""Helpers to run reference SQL in DuckDB and compare results with Spark."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["posting_docs", "search_pages", "area_roots", "label_map", "skill_classes", "category_allowlist", "vacancy_archive"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _rounded_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.4f}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, str(v)))
    return tuple(out)


def assert_same_rows(spark_rows, spark_cols, ref_rows, ref_cols, label: str = "") -> None:
    assert list(spark_cols) == list(ref_cols), f"{label}: columns {spark_cols} != {ref_cols}"
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_rounded_key)
    right = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_rounded_key)
    assert len(left) == len(right), f"{label}: {len(left)} rows != {len(right)} reference rows"
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    assert not bad, f"{label}: {len(bad)} differing rows, first: {bad[0]}"
