"""Helpers to compare Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

from erpstar.reference_sql import load_reference_sql

INPUT_TABLES = ["anagrafe", "magart", "magana", "maggrp", "magcls", "caumag", "lotti", "doctes",
                "docrig", "magmov", "departments", "operators", "maintenance_tasks",
                "maintenance_rules", "maintenance_events", "maintenance_notification_log"]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, columns=None) -> Counter:
    cols = columns or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(cols).collect())


def duck_rows(con, sql: str, columns=None) -> Counter:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    cols = columns or names
    idx = [names.index(c) for c in cols]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rows)


def reference(name: str, include_approximate: bool = False) -> str:
    return load_reference_sql(include_approximate)[name]
