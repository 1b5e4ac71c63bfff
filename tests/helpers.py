"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = [
    "order_uploads",
    "order_export_rows",
    "shop_directory",
    "ad_material_rows",
    "video_payloads",
    "sync_requests",
    "delivery_receipts",
]


def duck(folder) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, con, sql: str):
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    exp_rows = normalized(expected.fetchall())
    got = normalized(spark_df.select(*names).collect())
    assert len(got) == len(exp_rows), f"row count {len(got)} != {len(exp_rows)}"
    for g, e in zip(got, exp_rows):
        assert g == e, f"first difference:\n spark  {g}\n duckdb {e}"
