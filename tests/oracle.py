"""Comparing a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_over(folder: str):
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return bool(v)
    return v


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    got = rel.columns
    idx = [got.index(c) for c in columns]
    out = []
    for r in rel.fetchall():
        out.append(tuple(_norm(_duck_value(r[i])) for i in idx))
    return out


def _duck_value(v):
    # DuckDB returns MAP values as {'key': [...], 'value': [...]} or dicts.
    if isinstance(v, dict) and set(v) == {"key", "value"}:
        return dict(zip(v["key"], v["value"]))
    return v


def assert_same_rows(df, con, sql):
    """The Spark frame and the SQL give the same multiset of rows."""
    left = spark_rows(df)
    right = duck_rows(con, sql, df.columns)
    lc, rc = Counter(left), Counter(right)
    if lc != rc:
        only_left = list((lc - rc).elements())[:5]
        only_right = list((rc - lc).elements())[:5]
        raise AssertionError(
            f"{len(left)} spark rows vs {len(right)} sql rows\n"
            f"only in spark: {only_left}\nonly in sql: {only_right}")
