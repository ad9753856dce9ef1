"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("search_regions", "listing_pages", "listing_snapshots", "staging_listings")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6g}" if isinstance(v, float) else str(v))
                 for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, tol: float = 1e-9):
    cols, expected = duck(data_dir, sql)
    got_df = spark_df.select(*cols)
    got = [tuple(_norm(v) for v in r) for r in got_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        ok = all(_close(a, b, tol) for a, b in zip(g, e))
        assert ok, f"row differs:\n spark  {g}\n duckdb {e}\n columns {cols}"
