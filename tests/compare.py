"""Helpers to compare Spark results with DuckDB reference results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            path = os.path.join(root, f)
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float | decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list | tuple):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def rows(seq) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in seq]
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return rows(df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return rows(con.execute(sql).fetchall())
