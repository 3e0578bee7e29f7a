"""Helpers to compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("sku_dim", "store_dim", "fact_sales", "stock_snapshots", "stock_openings", "stock_receipts",
          "pos_lines", "flat_orders")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalize(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def compare(spark_rows, duck_rows, places: int = 6) -> str | None:
    """None when both row multisets agree (doubles to ``places`` places), else a message."""
    a, b = normalize(spark_rows, places), normalize(duck_rows, places)
    if a == b:
        return None
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return f"rows {sum(a.values())} vs {sum(b.values())}; spark only {only_a}; duckdb only {only_b}"
