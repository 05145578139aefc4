"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("payments", "products", "campaigns", "order_exclusions", "refresh_runs", "payment_feed")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _cell(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral() else v
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_cell(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def sql_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duck(tables_dir)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def assert_same_rows(got, expected, label: str = "") -> None:
    g, e = normalise(got), normalise(expected)
    if g != e:
        gs, es = set(g), set(e)
        only_g = sorted(gs - es, key=str)[:5]
        only_e = sorted(es - gs, key=str)[:5]
        raise AssertionError(
            f"{label}: {len(g)} rows vs {len(e)} expected\n only in result: {only_g}\n only expected: {only_e}"
        )
