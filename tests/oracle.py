"""Compare a Spark result with a DuckDB reference query, ignoring row order."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb
from pyspark.sql import Row

TABLES = [
    "medicines",
    "batches",
    "retail_orders",
    "order_items",
    "receipt_requests",
    "order_requests",
    "status_requests",
    "cart_entries",
]


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def duck(data_dir: str, sql: str, tables=TABLES):
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, data_dir: str, sql: str):
    cols, expected = duck(data_dir, sql)
    got = df.collect()
    assert list(df.columns) == cols, (df.columns, cols)
    left = collections.Counter(norm(tuple(r)) for r in got)
    right = collections.Counter(norm(tuple(r)) for r in expected)
    missing = right - left
    extra = left - right
    assert not missing and not extra, (
        f"{len(got)} vs {len(expected)} rows; missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
    )
