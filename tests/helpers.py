"""Comparison helpers: Spark rows against DuckDB rows, order-insensitive."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    return v


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same(df, folder: str, sql: str):
    cols, rows = duck(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got, want = bag(df.collect()), bag(rows)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
