"""Small comparison helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb


def norm(v, places: int = 9):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, places)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def as_multiset(records, places: int = 9):
    out = [tuple(norm(v, places) for v in r) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def duck(folder: str, tables: list[str], sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.sql(sql).fetchall()
