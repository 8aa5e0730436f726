"""Row-set comparison between Spark results and reference SQL results."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("sales_txn", "sales_postings", "inventory_snap", "stores", "products", "calendar_days", "landing_files")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, int(v)))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.9g}")))
        elif isinstance(v, (int, Decimal)):
            out.append((1, v))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, rel: float = 1e-9) -> int:
    """Assert a Spark DataFrame returns the same multiset of rows as the SQL."""
    scols = spark_df.columns
    srows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    dcols, drows = duck_rows(folder, sql)
    drows = [tuple(_norm(v) for v in r) for r in drows]
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    assert len(srows) == len(drows), f"row count {len(srows)} != {len(drows)}"
    srows.sort(key=_sort_key)
    drows.sort(key=_sort_key)
    bad = [(s, d) for s, d in zip(srows, drows) if not _same(s, d, rel)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
    return len(srows)
