"""Compare a Spark result with reference SQL run in DuckDB, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from starloom.model import ALL_STAGING


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else str(v.normalize())
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return str(v)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in ALL_STAGING:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_rows, sql_rows) -> tuple[Counter, Counter]:
    a, b = multiset(spark_rows), multiset(sql_rows)
    return a - b, b - a
