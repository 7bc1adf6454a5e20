"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["payment_methods", "markets", "plans", "plan_prices", "customers", "subscriptions",
          "payments", "sessions", "activity", "activity_feed"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same(df, sql: str, data_dir: str, ordered: bool = False) -> int:
    """Assert equal column names and equal multisets of rows; return the row count."""
    scols, srows = rows_of_spark(df)
    dcols, drows = rows_of_sql(duck(data_dir), sql)
    assert scols == dcols, (scols, dcols)
    if not ordered:
        srows, drows = sorted(srows, key=_key), sorted(drows, key=_key)
    if srows != drows:
        extra = [r for r in srows if r not in drows][:5]
        missing = [r for r in drows if r not in srows][:5]
        raise AssertionError(f"{len(srows)} vs {len(drows)} rows; spark-only {extra}; sql-only {missing}")
    return len(srows)
